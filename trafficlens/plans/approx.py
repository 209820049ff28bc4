"""Approximate reports built on mergeable sketches.

Each sketch is built per task and merged in the shuffle, so no pageview
row is shuffled: HyperLogLog++ (``approx_count_distinct``) for distinct
sessions and pageviews, and Greenwald-Khanna summaries
(``percentile_approx``) for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.calendar import calendar_date, year_week
from trafficlens.operators.sessions import session_rollup

SID = "website_session_id"
PVID = "website_pageview_id"
URL = "pageview_url"

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_weekly_active_sessions(pageviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct sessions with pageviews per year-week, with the
    week's earliest pageview date."""
    return pageviews.groupBy(year_week("created_at").alias("year_week")).agg(
        F.min(calendar_date("created_at")).alias("week_start_date"),
        F.approx_count_distinct(SID, rsd).cast("double").alias("sessions_estimate"),
    )


def approx_page_reach(pageviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct sessions that viewed each URL."""
    return pageviews.groupBy(URL).agg(
        F.approx_count_distinct(SID, rsd).cast("double").alias("sessions_estimate")
    )


def approx_top_pages(pageviews: DataFrame, k: int = 5, rsd: float = DISTINCT_RSD) -> DataFrame:
    """The ``k`` URLs with the most pageviews, by an estimate of their
    distinct pageview ids.  The sketch also absorbs repeated deliveries,
    so no deduplication shuffle is needed."""
    estimates = pageviews.groupBy(URL).agg(
        F.approx_count_distinct(PVID, rsd).cast("double").alias("pageviews_estimate")
    )
    return estimates.orderBy(F.col("pageviews_estimate").desc(), F.col(URL).asc_nulls_first()).limit(k)


def approx_pageviews_per_session_quantiles(
    pageviews: DataFrame,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Quartiles and 99th percentile of distinct pageviews per session."""
    counts = session_rollup(pageviews, with_landing=False)
    q = F.percentile_approx("pageview_count", [0.25, 0.5, 0.75, 0.99], accuracy)
    return counts.agg(q.alias("_q")).select(
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])]
    )
