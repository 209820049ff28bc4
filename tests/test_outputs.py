"""Jobs that write tables: versioned commits, incremental upserts,
cleaning, validation, date layout and schema checks."""

from __future__ import annotations

import inspect
import os
import threading

import pytest
from pyspark.sql import functions as F

from tests.fixtures import PAGEVIEWS, frames
from trafficlens.plans import outputs
from trafficlens.sources import storage
from trafficlens.sources.schemas import PAGEVIEWS_SCHEMA
from trafficlens.sources.tables import SchemaMismatch, read_checked, read_table
from trafficlens.streaming.sources import read_stream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_never_overwrite(spark, out_root):
    root = f"{out_root}/t"
    assert storage.latest_path(spark, root) is None
    first = storage.write_version(spark.range(3), root)
    second = storage.write_version(spark.range(5), root)
    assert first != second
    assert storage.read_latest(spark, root).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_incomplete_folders_are_not_read(spark, out_root):
    """A folder without its success mark is what a job that died leaves."""
    done = storage.write_version(spark.range(3), f"{out_root}/b1")
    died = storage.write_version(spark.range(5), f"{out_root}/b10")
    os.remove(f"{died}/_SUCCESS")
    assert {label: path.removeprefix("file:") for label, path in storage.batches(spark, out_root).items()} == {"b1": done}
    assert storage.read_latest(spark, f"{out_root}/b10") is None
    # A second attempt at a batch doesn't replace the first one, which others may have read.
    storage.write_version(spark.range(9), f"{out_root}/b1")
    assert storage.batches(spark, out_root)["b1"].endswith(done)


def test_clean_and_validate(spark, out_root):
    s, p, _ = frames(spark, pageview_copies=True)
    cleaned = outputs.clean_pageviews(p, f"{out_root}/clean")
    assert cleaned.counts["copies_removed"] == len(PAGEVIEWS)
    assert cleaned.table.count() == len(PAGEVIEWS)
    checked = outputs.validate_pageviews(s, p, f"{out_root}/valid")
    assert checked.counts == {
        "valid": len(PAGEVIEWS) - 1,
        "quarantined": 1,
        "quarantine_path": checked.counts["quarantine_path"],
    }
    quarantine = spark.read.parquet(checked.counts["quarantine_path"])
    assert rows(quarantine.select("website_session_id", "reason")) == [(99, "unknown_session")]


def test_validation_writes_the_distinct_pageviews_once(spark, out_root):
    s, p, _ = frames(spark, pageview_copies=True)
    checkpoints = spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:")
    before = set(os.listdir(checkpoints))
    outputs.validate_pageviews(s, p, f"{out_root}/valid")
    assert set(os.listdir(checkpoints)) == before
    assert not os.listdir(f"{out_root}/valid/distinct")


def test_partition_by_date_layout_and_rerun(spark, out_root):
    _, p, _ = frames(spark, pageview_copies=True)
    first = outputs.partition_pageviews_by_date(p, f"{out_root}/bydate")
    second = outputs.partition_pageviews_by_date(p, f"{out_root}/bydate")
    assert rows(first.counts["per_date"]) == rows(second.counts["per_date"])
    assert sum(r["pageviews"] for r in second.counts["per_date"].collect()) == len(PAGEVIEWS)
    folders = sorted(d for d in os.listdir(second.path) if d.startswith("created_date="))
    assert folders[0] == "created_date=2012-06-02" and len(folders) == 8
    pruned = spark.read.parquet(second.path).where(F.col("created_date") == "2012-06-03")
    assert pruned.count() == 4


def test_report_writes_every_analysis(spark, data_root, out_root):
    from trafficlens import jobs
    from trafficlens.plans.report import report_analyses
    from trafficlens.sources.tables import read_web_tables

    base = f"{data_root}/sf0.001"
    summary = {r["analysis"]: (r["rows"], r["path"]) for r in jobs.traffic_analysis_report(spark, base, out_root).collect()}
    analyses = report_analyses(read_web_tables(spark, base))  # computed without the stored rollup
    # Every job that takes a folder and writes nothing, but for sales reports, estimates and forecasts.
    others = ("approx_", "revenue_", "monthly_product", "product", "frequent_baskets", "order_likelihood")
    own = {n: f for n, f in vars(jobs).items() if inspect.isfunction(f) and f.__module__ == jobs.__name__}
    plain = {n for n, f in own.items() if list(inspect.signature(f).parameters) == ["spark", "base_dir"]}
    assert set(summary) == {n for n in plain if not n.startswith(("_", *others))} | {"session_rollup"}
    for name, build in analyses.items():
        rows_written, path = summary[name]
        assert rows_written == build().count()
        assert sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) == sorted(
            map(tuple, build().collect()), key=repr
        )


def test_report_runs_analyses_side_by_side(spark, data_root, out_root, monkeypatch):
    from trafficlens import jobs
    from trafficlens.plans import report

    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(report, "report_analyses", lambda *_: dict.fromkeys("ab", lambda: both.wait() < 2 and spark.range(3)))
    summary = jobs.traffic_analysis_report(spark, f"{data_root}/sf0.001", out_root)
    assert [tuple(r)[:2] for r in summary.collect()][:2] == [("a", 3), ("b", 3)]


def test_cli_lists_jobs(capsys):
    from trafficlens.__main__ import main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "bounce_rate" in listed and "stream_top_pages" in listed


def test_intake_fails_when_one_file_lacks_a_column(spark, sf001, out_root):
    """A report reads one footer; the intake checks every file."""
    base = f"{out_root}/in"
    for name in ("web_sessions", "web_orders"):
        read_table(spark, sf001, name).write.parquet(f"{base}/{name}.parquet")
    path = f"{base}/web_pageviews.parquet"
    pv = spark.createDataFrame(PAGEVIEWS, PAGEVIEWS_SCHEMA).coalesce(1)
    pv.write.parquet(path)
    assert {r["table_name"]: r["row_count"] for r in outputs.ingest_web_tables(spark, base, f"{out_root}/a").table.collect()}["web_pageviews"] == len(PAGEVIEWS)
    pv.drop("pageview_url").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column pageview_url"):
        outputs.ingest_web_tables(spark, base, f"{out_root}/b")
    assert storage.latest_path(spark, f"{out_root}/b/web_pageviews") is None


def test_intake_fails_when_one_file_has_another_type(spark, out_root):
    path = f"{out_root}/web_pageviews.parquet"
    pv = spark.createDataFrame(PAGEVIEWS, PAGEVIEWS_SCHEMA).coalesce(1)
    pv.write.parquet(path)
    pv.withColumn("website_session_id", F.col("website_session_id").cast("int")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="different types"):
        read_checked(spark, out_root, "web_pageviews")


def test_reports_and_streams_fail_on_another_schema(spark, out_root):
    pv = spark.createDataFrame(PAGEVIEWS, PAGEVIEWS_SCHEMA)
    pv.drop("pageview_url").write.parquet(f"{out_root}/web_pageviews.parquet")
    for read in (read_table, read_stream):
        with pytest.raises(SchemaMismatch, match="missing column pageview_url"):
            read(spark, out_root, "web_pageviews")


def test_opening_a_table_takes_the_same_jobs_for_many_files(spark, out_root):
    pv = spark.createDataFrame(PAGEVIEWS * 8, PAGEVIEWS_SCHEMA)
    jobs = {}
    for files in (1, 60):
        pv.repartition(files).write.parquet(f"{out_root}/{files}/web_pageviews.parquet")
        spark.sparkContext.setJobGroup(f"open-{files}", "open a table")
        assert read_table(spark, f"{out_root}/{files}", "web_pageviews").columns == pv.columns
        jobs[files] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"open-{files}"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] == jobs[60]


def test_large_day_is_written_by_several_tasks(spark, out_root):
    """Made-up pageviews of one day; the counts stay with the result."""
    day = spark.range(60_000).selectExpr("id AS website_pageview_id", "TIMESTAMP_NTZ'2012-06-02 10:00:00' AS created_at", "id % 3 AS website_session_id", "repeat(sha2(string(id), 256), 3) AS pageview_url")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        written = outputs.partition_pageviews_by_date(day, out_root)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(written.table.inputFiles()) > 1
    assert [r["pageviews"] for r in written.counts["per_date"].collect()] == [60_000]


def test_counts_are_kept_beside_the_result(spark, out_root):
    _, p, _ = frames(spark, pageview_copies=True)
    outputs.clean_pageviews(p, out_root)
    counts = {r["name"]: r["value"] for r in storage.read_latest(spark, f"{out_root}/counts").collect()}
    assert counts == {"rows_read": 2 * len(PAGEVIEWS), "rows_written": len(PAGEVIEWS), "copies_removed": len(PAGEVIEWS)}


def test_merging_rollups_shuffles_a_row_once(spark):
    stored = spark.createDataFrame(
        [(7, 20, "/b", 1), (7, 10, None, 2), (8, 5, "/a", 1)],
        f"{outputs.SID} bigint, first_pageview_id bigint, landing_page string, pageview_count bigint",
    ).withColumns({c: F.lit("2012-04-01").cast("timestamp_ntz") for c in ("first_pageview_at", "last_pageview_at")})
    merged = outputs.merge_rollups(stored)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows(merged.select(outputs.SID, "first_pageview_id", "landing_page", "pageview_count")) == [(7, 10, None, 3), (8, 5, "/a", 1)]
