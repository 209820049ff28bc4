"""Rounded ratios of counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half up to 4 decimals, as double.

    NULL when the denominator is 0 or NULL.  Both inputs are non-negative
    integers, so the rounding is done exactly in integer arithmetic:
    ``floor((20000 n + d) / (2 d))`` is ``10000 n / d`` rounded half up.
    Floating-point division followed by ``round`` can miss a half (57/800
    must give 0.0713), and plain ``/`` raises on zero under ANSI mode.
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("long")
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast("long")
    scaled = F.call_function("div", n * 20000 + d, d * 2)
    return F.when(d > 0, scaled / F.lit(10000.0)).cast("double")
