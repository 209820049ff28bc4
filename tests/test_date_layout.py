"""Reports over pageviews laid out by ``created_date`` folders give the
same answers and prune folders."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.compare import diff
from trafficlens import jobs
from trafficlens.functions.calendar import calendar_date
from trafficlens.sources.tables import read_table


@pytest.fixture(scope="module")
def dated_dir(spark, tmp_path_factory, data_root):
    src = f"{data_root}/sf0.01"
    out = str(tmp_path_factory.mktemp("dated"))
    for name in ("web_sessions", "web_orders"):
        read_table(spark, src, name).write.parquet(f"{out}/{name}.parquet")
    pv = read_table(spark, src, "web_pageviews")
    pv.withColumn("created_date", calendar_date("created_at")).write.partitionBy("created_date").parquet(
        f"{out}/web_pageviews.parquet"
    )
    return src, out


@pytest.mark.parametrize(
    "name",
    ["top_pages", "entry_pages", "exit_pages", "page_reach", "funnel_counts", "funnel_page_flags", "bounce_rate"],
)
def test_same_answers_on_date_layout(spark, dated_dir, name):
    src, dated = dated_dir
    plain = [tuple(r) for r in getattr(jobs, name)(spark, src).collect()]
    by_date = getattr(jobs, name)(spark, dated)
    assert "created_date" not in by_date.columns
    assert diff(plain, [tuple(r) for r in by_date.collect()]) == ""


def test_date_bounded_report_prunes_folders(spark, dated_dir):
    _, dated = dated_dir
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.top_pages(spark, dated).explain(mode="formatted")
    filters = [line for line in buf.getvalue().splitlines() if line.startswith("PartitionFilters:")]
    assert filters and "created_date" in filters[0] and "2012-06-09" in filters[0]
