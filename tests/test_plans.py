"""Physical plans: no Python in the hot path, no cartesian products, no
row-multiplying ``Expand``, filters and column pruning at the scan, and
one pageview scan where the pageviews are read twice."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from trafficlens import jobs

ANALYSES = [
    "traffic_sources",
    "conversion_rate",
    "weekly_sessions",
    "conversion_by_device",
    "weekly_sessions_by_device",
    "top_pages",
    "entry_pages",
    "bounce_rate",
    "bounce_rate_by_landing_page",
    "landing_page_trend",
    "funnel_page_flags",
    "funnel_counts",
    "funnel_rates",
    "page_reach",
    "distinct_entity_counts",
    "orphan_reference_counts",
    "landing_id_time_mismatch",
    "revenue_by_source",
    "monthly_product_sales",
    "product_page_conversion",
    "products_bought_together",
    "page_transitions",
    "ordered_funnel",
    "visit_segments",
    "order_last_page",
    "traffic_anomalies",
    "conversion_change_drivers",
]


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_stays_on_the_jvm(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Expand"):
        assert forbidden not in text, forbidden


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(jobs.top_pages(spark, sf001))
    assert "LessThan(created_at,2012-06-09T00:00)" in text.split("PushedFilters:")[1].split("\n")[0]
    assert "ReadSchema: struct<website_pageview_id:bigint,created_at:timestamp_ntz,pageview_url:string>" in text
    text = plan_text(jobs.traffic_sources(spark, sf001))
    assert "ReadSchema: struct<website_session_id:bigint,created_at:timestamp_ntz,utm_source:string,utm_campaign:string,http_referer:string>" in text


def test_bounce_rate_reads_pageviews_once(spark, sf001):
    text = plan_text(jobs.bounce_rate(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_rollup_with_landing_page_shuffles_pageviews_once(spark, sf001):
    df = jobs.bounce_rate_by_landing_page(spark, sf001)
    df.collect()
    text = plan_text(df)
    final = text.split("Initial Plan")[0]
    assert "ReusedExchange" in final
    assert "SortAggregate" not in text


def test_orphan_counts_read_each_table_once_without_a_join(spark, sf001):
    """References are counted per session id on stacked rows, so no join
    shuffles raw pageviews or orders on their (possibly hot) session id."""
    text = plan_text(jobs.orphan_reference_counts(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 3
    assert "Join" not in text


@pytest.mark.parametrize(
    "name", ["landing_page_test", "funnel_by_landing_page_test", "funnel_clickthrough_by_landing_page_test"]
)
def test_landing_page_tests_shuffle_pageviews_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    final = plan_text(df, "simple").split("Initial Plan")[0]
    shuffles = [ln for ln in final.splitlines() if "REPARTITION_BY_COL" in ln and "Reused" not in ln]
    assert len(shuffles) == 1
