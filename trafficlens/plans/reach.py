"""Distinct sessions of any range of days, from small sketches kept per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.bounds import Bound, as_date
from trafficlens.functions.calendar import calendar_date

SID = "website_session_id"

#: Registers of a sketch as a power of two: some 3 kB a day, and an error of about 1.6 %.
SKETCH_BITS = 12


def daily_sketches(pageviews: DataFrame) -> DataFrame:
    """One sketch per day of the sessions with a pageview on it.

    Sketches of different days can be merged, which counts of distinct
    sessions can't.  Later days are added without reading earlier ones.
    """
    return pageviews.groupBy(calendar_date("created_at").alias("day")).agg(
        F.hll_sketch_agg(SID, SKETCH_BITS).alias("sessions_sketch")
    )


def sessions_between(sketches: DataFrame, first: Bound, last: Bound) -> DataFrame:
    """One row: about how many distinct sessions had a pageview from ``first`` to ``last``."""
    chosen = sketches.where(F.col("day").between(as_date(first), as_date(last)))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sessions_sketch")), F.lit(0)).alias("sessions"))


def rolling_reach(sketches: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """About how many distinct sessions were active in the last days up to each
    day, for windows of several lengths.  Each day's sketch goes to the days
    whose window holds it; days after the last one are left out."""
    last = sketches.select(F.max("day")).scalar()
    length = F.explode(F.array(*[F.lit(n) for n in windows]))
    spread = sketches.withColumn("window_days", length).select(
        "window_days",
        "sessions_sketch",
        F.explode(F.sequence("day", F.expr("date_add(day, window_days - 1)"))).alias("day"),
    )
    return (
        spread.where(F.col("day") <= last)
        .groupBy("day", "window_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sessions_sketch")).alias("sessions"))
    )
