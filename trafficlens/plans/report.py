"""The full traffic analysis report over one snapshot of the tables.

Runs every analysis of sessions, pageviews and orders with its default
parameters and writes each result as a table under one report version,
then returns one row per analysis: its name, row count and folder.  The
pageviews are written without repeated deliveries first, so no analysis
shuffles them by id again, and so is the per-session rollup, which those
built on it (weekly bounce rates, landing-page test and trend, the
pageviews-per-session histogram) read.  A few analyses run at a time, so that the
last tasks of one don't leave the cluster idle.  Each commits its own result,
so a failure costs at most the analyses that were running.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.orders import session_order_counts
from trafficlens.operators.pageviews import distinct_pageviews, marked_distinct
from trafficlens.operators.sessions import session_rollup
from trafficlens.plans import bounce, changes, funnel, journeys, pages, quality, traffic
from trafficlens.sources import storage
from trafficlens.sources.tables import WebTables

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)

#: Analyses that run at the same time.
AT_A_TIME = 4


def report_analyses(
    t: WebTables, rollup: DataFrame | None = None, clean: DataFrame | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Every analysis of the report, by name, with default parameters.

    ``rollup`` is the stored whole-table session rollup; the analyses built
    on it read it instead of re-shuffling the pageviews.  ``clean`` are the
    stored pageviews without repeated deliveries; only the counts of what is
    wrong with the tables look at the pageviews as delivered.
    """
    s, p, o = t.sessions, clean or t.pageviews, t.orders
    r = rollup
    return {
        "traffic_sources": lambda: traffic.traffic_sources(s),
        "conversion_rate": lambda: traffic.conversion_rate(s, o),
        "conversion_by_device": lambda: traffic.conversion_by_device(s, o),
        "conversion_by_source": lambda: traffic.conversion_by_source(s, o),
        "conversion_by_landing_page": lambda: bounce.conversion_by_landing_page(p, o),
        "conversion_by_source_and_device": lambda: traffic.conversion_by_source_and_device(s, o),
        "weekly_conversion_by_device": lambda: traffic.weekly_conversion_by_device(s, o),
        "weekly_source_share": lambda: traffic.weekly_source_share(s),
        "daily_sessions_by_device": lambda: traffic.daily_sessions_by_device(s),
        "sessions_by_hour": lambda: traffic.sessions_by_hour(s),
        "session_calendar_keys": lambda: traffic.session_calendar_keys(s),
        "segment_sessions": lambda: traffic.segment_sessions(s),
        "session_order_counts": lambda: session_order_counts(s, o),
        "multi_order_sessions": lambda: traffic.multi_order_sessions(o),
        "weekly_sessions": lambda: traffic.weekly_sessions(s),
        "weekly_sessions_by_device": lambda: traffic.weekly_sessions_by_device(s),
        "weekly_sessions_by_source": lambda: traffic.weekly_sessions_by_source(s),
        "weekly_conversion": lambda: traffic.weekly_conversion(s, o),
        "device_mix_by_week": lambda: traffic.device_mix_by_week(s),
        "top_pages": lambda: pages.top_pages(p),
        "weekly_top_pages": lambda: pages.weekly_top_pages(p),
        "first_pageview": lambda: pages.first_pageview(p),
        "session_landing_page": lambda: pages.session_landing_page(p),
        "landing_id_time_mismatch": lambda: pages.landing_id_time_mismatch(p),
        "page_transitions": lambda: pages.page_transitions(p),
        "entry_pages": lambda: pages.entry_pages(p),
        "entry_pages_by_source": lambda: bounce.entry_pages_by_source(s, p),
        "exit_pages": lambda: pages.exit_pages(p),
        "page_reach": lambda: pages.page_reach(p),
        "pageviews_per_session_histogram": lambda: pages.pageviews_per_session_histogram(p, r),
        "bounce_rate": lambda: bounce.bounce_rate(p),
        "bounced_sessions": lambda: bounce.bounced_sessions(p),
        "session_pageview_stats": lambda: bounce.session_pageview_stats(s, p),
        "session_landing_profile": lambda: bounce.session_landing_profile(s, p),
        "bounce_rate_by_landing_page": lambda: bounce.bounce_rate_by_landing_page(p),
        "bounce_rate_by_device": lambda: bounce.bounce_rate_by_device(s, p),
        "bounce_rate_by_source": lambda: bounce.bounce_rate_by_source(s, p),
        "weekly_bounce_rate": lambda: bounce.weekly_bounce_rate(p, r),
        "weekly_bounce_rate_by_landing_page": lambda: bounce.weekly_bounce_rate_by_landing_page(p, r),
        "landing_page_test": lambda: bounce.landing_page_test(s, p, rollup=r),
        "landing_page_trend": lambda: bounce.landing_page_trend(s, p, rollup=r),
        "landing_page_trend_by_device": lambda: bounce.landing_page_trend_by_device(s, p),
        "funnel_page_flags": lambda: funnel.funnel_page_flags(s, p),
        "session_funnel_flags": lambda: funnel.session_funnel_flags(s, p),
        "funnel_counts_by_device": lambda: funnel.funnel_counts_by_device(s, p),
        "funnel_counts_by_landing_page": lambda: funnel.funnel_counts_by_landing_page(s, p),
        "funnel_counts": lambda: funnel.funnel_counts(s, p),
        "funnel_rates": lambda: funnel.funnel_rates(s, p),
        "funnel_clickthrough_rates": lambda: funnel.funnel_clickthrough_rates(s, p),
        "weekly_funnel_counts": lambda: funnel.weekly_funnel_counts(s, p),
        "funnel_by_landing_page_test": lambda: funnel.funnel_by_landing_page_test(s, p),
        "funnel_clickthrough_by_landing_page_test": lambda: funnel.funnel_clickthrough_by_landing_page_test(s, p),
        "daily_traffic_summary": lambda: quality.daily_traffic_summary(s, p, o),
        "orphan_reference_counts": lambda: quality.orphan_reference_counts(s, t.pageviews, o),
        "distinct_entity_counts": lambda: quality.distinct_entity_counts(s, p, o),
        "ordered_funnel": lambda: journeys.ordered_funnel(p),
        "visit_segments": lambda: journeys.visit_segments(p),
        "frequent_page_paths": lambda: journeys.frequent_page_paths(p, o),
        "page_removal_effect": lambda: journeys.page_removal_effect(p, o),
        "order_last_page": lambda: journeys.order_last_page(p, o),
        "traffic_anomalies": lambda: changes.traffic_anomalies(s),
        "conversion_change_drivers": lambda: changes.conversion_change_drivers(s, o),
        "landing_page_confidence": lambda: changes.landing_page_confidence(p, o),
    }


def traffic_analysis_report(spark: SparkSession, tables: WebTables, root: str) -> DataFrame:
    """Write every analysis of the report and return the summary rows."""
    version = storage.new_version()
    clean = storage.write_version(distinct_pageviews(tables.pageviews), f"{root}/pageviews", version)
    pageviews = marked_distinct(spark.read.parquet(clean))
    rollup_path = storage.write_version(session_rollup(pageviews), f"{root}/session_rollup", version)
    rollup = spark.read.parquet(rollup_path)
    rows = [("session_rollup", rollup.count(), rollup_path)]

    def write(analysis: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int, str]:
        name, build = analysis
        path = storage.write_version(build(), f"{root}/{name}", version)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(AT_A_TIME) as pool:
        # Wrapped one by one: each has its own copy of the caller's local properties.
        started = [
            pool.submit(inheritable_thread_target(spark)(write), analysis)
            for analysis in report_analyses(tables, rollup, pageviews).items()
        ]
        try:
            rows += [analysis.result() for analysis in started]
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
    return spark.createDataFrame(rows, SUMMARY_SCHEMA).orderBy(F.col("analysis"))
