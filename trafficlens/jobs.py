"""Runnable jobs: each reads the web tables from ``base_dir`` and returns
one analysis as a DataFrame, with the default parameters of the analysis.

``base_dir`` is a folder holding ``web_sessions.parquet``,
``web_pageviews.parquet``, ``web_orders.parquet`` and, for the sales
reports, ``web_order_items.parquet``.  Jobs that write tables or keep
stream state do so under ``output_root``, by default
``<spark.checkpoint.dir>/trafficlens``, in a subfolder named for the job
and the input, and return the table they committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.plans import (
    approx,
    bounce,
    changes,
    funnel,
    journeys,
    likelihood,
    outputs,
    pages,
    quality,
    reach,
    report,
    sales,
    traffic,
)
from trafficlens.sources import storage
from trafficlens.sources.tables import read_table, read_web_tables
from trafficlens import streaming


def _sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_sessions")


def _pageviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_pageviews")


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_orders")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_order_items")


def _root(spark: SparkSession, job: str, base_dir: str, output_root: str | None) -> str:
    return storage.table_root(spark, f"{job}/{outputs.input_fingerprint(base_dir)}", output_root)


# Traffic and conversion


def traffic_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.traffic_sources(_sessions(spark, base_dir))


def conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.conversion_rate(_sessions(spark, base_dir), _orders(spark, base_dir))


def conversion_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.conversion_by_device(_sessions(spark, base_dir), _orders(spark, base_dir))


def conversion_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.conversion_by_source(_sessions(spark, base_dir), _orders(spark, base_dir))


def weekly_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_conversion(_sessions(spark, base_dir), _orders(spark, base_dir))


def weekly_conversion_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_conversion_by_device(_sessions(spark, base_dir), _orders(spark, base_dir))


def conversion_by_source_and_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.conversion_by_source_and_device(_sessions(spark, base_dir), _orders(spark, base_dir))


def weekly_source_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_source_share(_sessions(spark, base_dir))


def weekly_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_sessions(_sessions(spark, base_dir))


def weekly_sessions_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_sessions_by_device(_sessions(spark, base_dir))


def weekly_sessions_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_sessions_by_source(_sessions(spark, base_dir))


def device_mix_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.device_mix_by_week(_sessions(spark, base_dir))


def daily_sessions_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.daily_sessions_by_device(_sessions(spark, base_dir))


def sessions_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.sessions_by_hour(_sessions(spark, base_dir))


def session_calendar_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.session_calendar_keys(_sessions(spark, base_dir))


def segment_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.segment_sessions(_sessions(spark, base_dir))


def session_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from trafficlens.operators.orders import session_order_counts as counts

    return counts(_sessions(spark, base_dir), _orders(spark, base_dir))


def multi_order_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.multi_order_sessions(_orders(spark, base_dir))


# Pages


def top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.top_pages(_pageviews(spark, base_dir))


def first_pageview(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.first_pageview(_pageviews(spark, base_dir))


def session_landing_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.session_landing_page(_pageviews(spark, base_dir))


def entry_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.entry_pages(_pageviews(spark, base_dir))


def exit_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.exit_pages(_pageviews(spark, base_dir))


def page_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.page_reach(_pageviews(spark, base_dir))


def weekly_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.weekly_top_pages(_pageviews(spark, base_dir))


def pageviews_per_session_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.pageviews_per_session_histogram(_pageviews(spark, base_dir))


def landing_id_time_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.landing_id_time_mismatch(_pageviews(spark, base_dir))


# Bounce and landing pages


def bounce_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.bounce_rate(_pageviews(spark, base_dir))


def bounced_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.bounced_sessions(_pageviews(spark, base_dir))


def bounce_rate_by_landing_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.bounce_rate_by_landing_page(_pageviews(spark, base_dir))


def bounce_rate_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.bounce_rate_by_device(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def bounce_rate_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.bounce_rate_by_source(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def entry_pages_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.entry_pages_by_source(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def conversion_by_landing_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.conversion_by_landing_page(_pageviews(spark, base_dir), _orders(spark, base_dir))


def weekly_bounce_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.weekly_bounce_rate(_pageviews(spark, base_dir))


def weekly_bounce_rate_by_landing_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.weekly_bounce_rate_by_landing_page(_pageviews(spark, base_dir))


def session_pageview_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.session_pageview_stats(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def session_landing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.session_landing_profile(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def landing_page_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.landing_page_trend(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def landing_page_trend_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.landing_page_trend_by_device(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def landing_page_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounce.landing_page_test(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def funnel_by_landing_page_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_by_landing_page_test(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def funnel_clickthrough_by_landing_page_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_clickthrough_by_landing_page_test(
        _sessions(spark, base_dir), _pageviews(spark, base_dir)
    )


# Funnels


def funnel_page_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_page_flags(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def session_funnel_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.session_funnel_flags(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_counts(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def funnel_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_rates(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def funnel_clickthrough_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_clickthrough_rates(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def funnel_counts_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_counts_by_device(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def funnel_counts_by_landing_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.funnel_counts_by_landing_page(_sessions(spark, base_dir), _pageviews(spark, base_dir))


def weekly_funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnel.weekly_funnel_counts(_sessions(spark, base_dir), _pageviews(spark, base_dir))


# Data quality and volume


def distinct_entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_web_tables(spark, base_dir)
    return quality.distinct_entity_counts(t.sessions, t.pageviews, t.orders)


def orphan_reference_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_web_tables(spark, base_dir)
    return quality.orphan_reference_counts(t.sessions, t.pageviews, t.orders)


def daily_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_web_tables(spark, base_dir)
    return quality.daily_traffic_summary(t.sessions, t.pageviews, t.orders)


# Approximate reports


def approx_weekly_active_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_weekly_active_sessions(_pageviews(spark, base_dir))


def approx_page_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_page_reach(_pageviews(spark, base_dir))


def approx_top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_pages(_pageviews(spark, base_dir))


def approx_pageviews_per_session_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_pageviews_per_session_quantiles(_pageviews(spark, base_dir))


# Jobs that write tables


def ingest_web_tables(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "ingest_web_tables", base_dir, output_root)
    return outputs.ingest_web_tables(spark, base_dir, root).table


def clean_pageviews(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "clean_pageviews", base_dir, output_root)
    return outputs.clean_pageviews(_pageviews(spark, base_dir), root).table


def validate_pageviews(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "validate_pageviews", base_dir, output_root)
    return outputs.validate_pageviews(_sessions(spark, base_dir), _pageviews(spark, base_dir), root).table


def partition_pageviews_by_date(
    spark: SparkSession, base_dir: str, output_root: str | None = None
) -> DataFrame:
    root = _root(spark, "partition_pageviews_by_date", base_dir, output_root)
    return outputs.partition_pageviews_by_date(_pageviews(spark, base_dir), root).counts["per_date"]


def sessions_with_date_parts(
    spark: SparkSession, base_dir: str, output_root: str | None = None
) -> DataFrame:
    root = _root(spark, "sessions_with_date_parts", base_dir, output_root)
    return outputs.sessions_with_date_parts(_sessions(spark, base_dir), root).table


def session_rollup(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "session_rollup", base_dir, output_root)
    return outputs.write_session_rollup(_pageviews(spark, base_dir), root).table


def upsert_session_rollup(
    spark: SparkSession, base_dir: str, output_root: str | None = None
) -> DataFrame:
    store = _root(spark, "upsert_session_rollup", base_dir, output_root)
    return outputs.upsert_session_rollup(_pageviews(spark, base_dir), store)


def standardize_pageviews(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "standardize_pageviews", base_dir, output_root)
    return outputs.standardize_pageviews(_pageviews(spark, base_dir), root).table


def expire_stored_versions(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "expire_stored_versions", base_dir, output_root)
    return outputs.expire_stored_versions(_pageviews(spark, base_dir), root)


def order_facts(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "order_facts", base_dir, output_root)
    t = read_web_tables(spark, base_dir)
    return outputs.write_order_facts(t.sessions, t.pageviews, t.orders, _items(spark, base_dir), root).table


def separate_crawlers(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "separate_crawlers", base_dir, output_root)
    return outputs.separate_crawlers(_pageviews(spark, base_dir), root).table


def traffic_subtotals(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "traffic_subtotals", base_dir, output_root)
    t = read_web_tables(spark, base_dir)
    return outputs.write_traffic_subtotals(t.sessions, t.pageviews, t.orders, _items(spark, base_dir), root).table


def stored_reach(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    root = _root(spark, "stored_reach", base_dir, output_root)
    return reach.rolling_reach(outputs.store_daily_sketches(_pageviews(spark, base_dir), root).table)


def traffic_analysis_report(
    spark: SparkSession, base_dir: str, output_root: str | None = None
) -> DataFrame:
    root = storage.table_root(spark, "traffic_analysis_report", output_root)
    return report.traffic_analysis_report(spark, read_web_tables(spark, base_dir), root)


# Sales and paths


def revenue_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.revenue_by_source(_sessions(spark, base_dir), _orders(spark, base_dir), _items(spark, base_dir))


def monthly_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.monthly_product_sales(_orders(spark, base_dir), _items(spark, base_dir))


def product_page_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.product_page_conversion(
        _pageviews(spark, base_dir), _orders(spark, base_dir), _items(spark, base_dir)
    )


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.products_bought_together(_items(spark, base_dir))


def frequent_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.frequent_baskets(_items(spark, base_dir))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.page_transitions(_pageviews(spark, base_dir))


# Journeys


def ordered_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.ordered_funnel(_pageviews(spark, base_dir))


def visit_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.visit_segments(_pageviews(spark, base_dir))


def frequent_page_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.frequent_page_paths(_pageviews(spark, base_dir), _orders(spark, base_dir))


def page_removal_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.page_removal_effect(_pageviews(spark, base_dir), _orders(spark, base_dir))


def order_last_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.order_last_page(_pageviews(spark, base_dir), _orders(spark, base_dir))


# Changes and forecasts


def traffic_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.traffic_anomalies(_sessions(spark, base_dir))


def conversion_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.conversion_change_drivers(_sessions(spark, base_dir), _orders(spark, base_dir))


def landing_page_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.landing_page_confidence(_pageviews(spark, base_dir), _orders(spark, base_dir))


def order_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    return likelihood.order_likelihood(_sessions(spark, base_dir), _orders(spark, base_dir))


# Streaming reports


def _stream_root(spark: SparkSession, output_root: str | None) -> str:
    return storage.table_root(spark, "streams", output_root)


def stream_top_pages(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    return streaming.stream_top_pages(spark, base_dir, _stream_root(spark, output_root))


def stream_traffic_sources(
    spark: SparkSession, base_dir: str, output_root: str | None = None
) -> DataFrame:
    return streaming.stream_traffic_sources(spark, base_dir, _stream_root(spark, output_root))


def stream_session_rollup(
    spark: SparkSession, base_dir: str, output_root: str | None = None
) -> DataFrame:
    return streaming.stream_session_rollup(spark, base_dir, _stream_root(spark, output_root))


def stream_weekly_sessions(
    spark: SparkSession, base_dir: str, output_root: str | None = None
) -> DataFrame:
    return streaming.stream_weekly_sessions(spark, base_dir, _stream_root(spark, output_root))


def stream_session_orders(
    spark: SparkSession, base_dir: str, output_root: str | None = None
) -> DataFrame:
    return streaming.stream_session_orders(spark, base_dir, _stream_root(spark, output_root))


def stream_bounce_rate(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    return streaming.stream_bounce_rate(spark, base_dir, _stream_root(spark, output_root))
