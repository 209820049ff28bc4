"""Traffic segments: a paid source and campaign pair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Segment:
    """Sessions whose ``utm_source`` and ``utm_campaign`` equal these values.

    Comparison is exact: letter case and spaces count and NULL never
    matches.  Callers who want looser matching can clean the columns first.
    """

    source: str = "gsearch"
    campaign: str = "nonbrand"


DEFAULT_SEGMENT = Segment()


def in_segment(segment: Segment = DEFAULT_SEGMENT) -> Column:
    """Predicate selecting the sessions of ``segment``."""
    return (F.col("utm_source") == F.lit(segment.source)) & (
        F.col("utm_campaign") == F.lit(segment.campaign)
    )
