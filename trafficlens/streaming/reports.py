"""The streaming reports.

Each function starts (or resumes) a query over the tables in
``base_dir``, runs it until every file present is processed
(``availableNow``), and returns the final result read from its sink.
State and sink live under ``<root>/<report>-<input fingerprint>``, so a
second run over the same input resumes, and another input gets its own
state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.calendar import calendar_date, sunday_week, year_of
from trafficlens.functions.ratios import safe_ratio
from trafficlens.functions.segments import DEFAULT_SEGMENT, Segment, in_segment
from trafficlens.plans.outputs import input_fingerprint, merge_pageview_batch, read_stored_rollup
from trafficlens.streaming.sinks import UpsertSink
from trafficlens.streaming.sources import read_stream

SID = "website_session_id"
PVID = "website_pageview_id"


#: State grows with the stream, so it is kept on disk with a bounded cache, not in the executors' heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """The session with some settings, which it has back as they were afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming report keeps its checkpoint and sink."""

    checkpoint: str
    sink: UpsertSink


def _home(root: str, name: str, base_dir: str) -> str:
    return f"{root.rstrip('/')}/{name}-{input_fingerprint(base_dir)}"


def _process(rows: DataFrame, home: str, mode: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand all that has arrived since the last run to ``write``, by micro-batch."""
    query = (
        rows.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(write)
        .queryName(home.rsplit("/", 1)[1].replace("-", "_"))
        .start()
    )
    query.awaitTermination()


def _run(
    aggregated: DataFrame, root: str, name: str, base_dir: str, keys: list[str]
) -> StreamRun:
    home = _home(root, name, base_dir)
    sink = UpsertSink(f"{home}/sink", keys)
    with _settings(aggregated.sparkSession, STATE_STORE):
        _process(aggregated, home, "update", sink)
    return StreamRun(f"{home}/checkpoint", sink)


def _result(spark: SparkSession, run: StreamRun, empty: DataFrame) -> DataFrame:
    table = run.sink.read(spark)
    return table if table is not None else empty


def _distinct_pageview_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pageview stream with repeated deliveries dropped: the state keeps
    every pageview id seen, so a copy in a later file never counts again."""
    return read_stream(spark, base_dir, "web_pageviews").dropDuplicates([PVID])


def stream_top_pages(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Running distinct pageviews per URL; each micro-batch upserts the
    changed URLs' counts into the sink."""
    counts = (
        _distinct_pageview_stream(spark, base_dir)
        .groupBy("pageview_url")
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )
    run = _run(counts, root, "stream_top_pages", base_dir, ["pageview_url"])
    return _result(spark, run, spark.createDataFrame([], "pageview_url string, pageviews bigint"))


def stream_traffic_sources(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Running sessions per source, campaign and referrer."""
    keys = ["utm_source", "utm_campaign", "http_referer"]
    counts = read_stream(spark, base_dir, "web_sessions").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    run = _run(counts, root, "stream_traffic_sources", base_dir, keys)
    return _result(
        spark,
        run,
        spark.createDataFrame(
            [], "utm_source string, utm_campaign string, http_referer string, sessions bigint"
        ),
    )


def stream_session_rollup(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Per session: lowest pageview id, its URL and distinct pageviews, kept
    current; a late pageview with a lower id replaces the landing page.

    Each micro-batch is merged into a stored rollup that also holds the ids of
    its pageviews, so a copy in a later file never counts again.  The stream
    itself keeps no state: its memory doesn't grow with the pageviews seen.
    """
    home = _home(root, "stream_session_batches", base_dir)
    store = f"{home}/rollup"

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_pageview_batch(batch.sparkSession, store, batch, str(batch_id))

    _process(read_stream(spark, base_dir, "web_pageviews"), home, "append", merge)
    return read_stored_rollup(spark, store).select(SID, "first_pageview_id", "landing_page", "pageview_count")


def stream_weekly_sessions(
    spark: SparkSession, base_dir: str, root: str, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Segment sessions per (calendar year, Sunday week), labelled by the
    week's earliest session date."""
    weekly = (
        read_stream(spark, base_dir, "web_sessions")
        .where(in_segment(segment))
        .groupBy(year_of("created_at").alias("year"), sunday_week("created_at").alias("week"))
        .agg(
            F.min(calendar_date("created_at")).alias("week_start_date"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )
    run = _run(weekly, root, "stream_weekly_sessions", base_dir, ["year", "week"])
    table = run.sink.read(spark)
    if table is None:
        return spark.createDataFrame([], "week_start_date date, sessions bigint")
    return table.select("week_start_date", "sessions")


def stream_session_orders(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Orders per session, from the session and order streams in any
    relative order.

    Rather than a stream-stream outer join, which would need a watermark
    and so drop late rows, both streams are folded into one aggregate per
    session id: whether the session has arrived and how many orders name
    it.  Sessions appear in the result once they arrive, orders that
    arrived earlier included.
    """
    sessions = read_stream(spark, base_dir, "web_sessions").select(
        SID, F.lit(1).alias("is_session"), F.lit(0).alias("is_order")
    )
    orders = read_stream(spark, base_dir, "web_orders").select(
        SID, F.lit(0).alias("is_session"), F.lit(1).alias("is_order")
    )
    per_session = sessions.unionByName(orders).groupBy(SID).agg(
        F.max("is_session").alias("known"), F.sum("is_order").cast("long").alias("orders")
    )
    run = _run(per_session, root, "stream_session_orders", base_dir, [SID])
    table = run.sink.read(spark)
    if table is None:
        return spark.createDataFrame([], "website_session_id bigint, orders bigint")
    return table.where(F.col("known") == 1).select(SID, "orders")


def stream_bounce_rate(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Overall bounce rate over the pageview stream.

    The stream keeps distinct pageviews per session (a session stops being
    a bounce when its second pageview arrives); the one-row rate is an
    aggregate over that per-session sink table.
    """
    per_session = (
        _distinct_pageview_stream(spark, base_dir)
        .groupBy(SID)
        .agg(F.count(F.lit(1)).alias("pageview_count"))
    )
    run = _run(per_session, root, "stream_bounce_rate", base_dir, [SID])
    table = _result(
        spark, run, spark.createDataFrame([], "website_session_id bigint, pageview_count bigint")
    )
    bounced = F.count_if(F.col("pageview_count") == 1)
    return table.agg(
        bounced.alias("bounced_sessions"),
        F.count(F.lit(1)).alias("sessions"),
        safe_ratio(bounced, F.count(F.lit(1))).alias("bounced_rate"),
    )
