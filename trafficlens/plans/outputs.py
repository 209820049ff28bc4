"""Jobs that write tables: ingestion, cleaning, validation, date layout,
enriched sessions, the session rollup and its incremental upsert.

Every table is written as a new committed version (see
``trafficlens.sources.storage``), so reruns replace what readers see and
never append to or delete an earlier result.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.calendar import calendar_date
from trafficlens.functions.urls import page_of, query_of
from trafficlens.operators.pageviews import distinct_pageviews
from trafficlens.operators.sessions import session_rollup
from trafficlens.plans.pages import session_rollup_table
from trafficlens.plans.reach import daily_sketches
from trafficlens.plans.sales import order_facts, traffic_subtotals
from trafficlens.sources import storage
from trafficlens.sources.schemas import TABLE_SCHEMAS
from trafficlens.sources.tables import SchemaMismatch, read_checked

SID = "website_session_id"
PVID = "website_pageview_id"
INGESTED_TABLES = ("web_sessions", "web_pageviews", "web_orders")


def input_fingerprint(*parts: str) -> str:
    """Short stable name for an input, so state kept for one input is never
    mixed with another's."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


@dataclass(frozen=True)
class Written:
    """A committed table and the counts its job reports."""

    path: str
    table: DataFrame
    counts: dict


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(path)


def _write_counts(table: DataFrame, root: str, counts: dict[str, int]) -> None:
    """Keep a job's counts as a table of (name, value) beside its result, at ``<root>/counts``."""
    rows = table.sparkSession.createDataFrame(list(counts.items()), "name string, value bigint")
    storage.write_version(rows, f"{root}/counts")


def clean_pageviews(pageviews: DataFrame, root: str) -> Written:
    """Write the pageviews with repeated deliveries removed, one row per
    pageview id, and report how many copies were removed.  Orphans, NULL
    and odd URLs stay."""
    path = storage.write_version(distinct_pageviews(pageviews), root)
    table = _read_back(pageviews, path)
    read, kept = pageviews.count(), table.count()
    counts = {"rows_read": read, "rows_written": kept, "copies_removed": read - kept}
    _write_counts(table, root, counts)
    return Written(path, table, counts)


def validate_pageviews(sessions: DataFrame, pageviews: DataFrame, root: str) -> Written:
    """Write the distinct pageviews whose session exists, and quarantine the
    others with reason ``unknown_session``.

    The distinct pageviews are written once and feed both tables.  Both
    joins read the session ids as they are, without a grouping: that lets
    adaptive execution split the partition of a busy session.  The counts
    are kept at ``<root>/counts``.
    """
    known = sessions.select(SID)
    version = storage.new_version()
    folders = storage.OwnFolders(pageviews.sparkSession)
    distinct_path = folders.write(distinct_pageviews(pageviews), f"{root}/distinct", version)
    views = _read_back(pageviews, distinct_path)
    columns = list(TABLE_SCHEMAS["web_pageviews"].fieldNames())
    valid = views.join(known, SID, "left_semi").select(*columns)
    orphans = views.join(known, SID, "left_anti").select(
        *columns, F.lit("unknown_session").alias("reason")
    )
    valid_path = storage.write_version(valid, f"{root}/valid", version)
    orphan_path = storage.write_version(orphans, f"{root}/quarantine", version)
    folders.remove(distinct_path)
    table = _read_back(pageviews, valid_path)
    counts = {"valid": table.count(), "quarantined": _read_back(pageviews, orphan_path).count()}
    _write_counts(table, root, counts)
    return Written(valid_path, table, counts | {"quarantine_path": orphan_path})


def separate_crawlers(pageviews: DataFrame, root: str, max_pageviews: int = 200) -> Written:
    """Write the pageviews of visitors and of crawlers, sessions with more
    than ``max_pageviews`` distinct pageviews, as two tables at
    ``<version>/crawler=false`` and ``<version>/crawler=true``.

    One write makes both, so readers never see one without the other.  The
    few crawlers are joined to the pageviews, which stay where they are.
    """
    views = distinct_pageviews(pageviews.select(*TABLE_SCHEMAS["web_pageviews"].fieldNames()))
    busy = views.groupBy(SID).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_pageviews)
    split = views.join(F.broadcast(busy.select(SID, F.lit(True).alias("crawler"))), SID, "left")
    split = split.select(*views.columns, F.coalesce("crawler", F.lit(False)).alias("crawler"))
    path = storage.write_version(split, root, partition_by=["crawler"])
    read = pageviews.sparkSession.read.schema(split.schema).parquet(path)
    visitors, crawlers = (read.where(F.col("crawler") == kind).drop("crawler") for kind in (False, True))
    return Written(path, visitors, {"crawlers": crawlers})


def write_traffic_subtotals(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, items: DataFrame, root: str
) -> Written:
    """Write the table of totals that dashboards read (see ``sales.traffic_subtotals``)."""
    path = storage.write_version(traffic_subtotals(sessions, pageviews, orders, items), root)
    return Written(path, _read_back(orders, path), {})


def store_daily_sketches(pageviews: DataFrame, root: str) -> Written:
    """Write a sketch of the sessions of each day (see ``reach``)."""
    path = storage.write_version(daily_sketches(pageviews), root)
    return Written(path, _read_back(pageviews, path), {})


def partition_pageviews_by_date(pageviews: DataFrame, root: str) -> Written:
    """Write every distinct pageview once, laid out in ``created_date=...``
    folders so that a date-bounded read lists only the days it needs.

    Rows are clustered by date before the write, so each task writes few
    date folders; a day with more rows than one task should write is split
    over several.
    """
    dated = distinct_pageviews(pageviews).withColumn("created_date", calendar_date("created_at"))
    path = storage.write_version(
        dated.hint("rebalance", "created_date"), root, partition_by=["created_date"]
    )
    table = _read_back(pageviews, path)
    per_date = table.groupBy("created_date").agg(F.count(F.lit(1)).alias("pageviews"))
    return Written(path, table, {"per_date": per_date})


def ingest_web_tables(spark: SparkSession, base_dir: str, root: str) -> Written:
    """Read the three raw tables with their declared schemas, fail on a
    column that any file lacks or stores with another type, write each as a
    table and summarise them.

    Returns, per table, the rows read, the distinct values of its id column
    and the rows whose id is NULL.
    """
    summaries = []
    version = storage.new_version()
    folders = storage.OwnFolders(spark)
    for name in INGESTED_TABLES:
        df, check = read_checked(spark, base_dir, name)
        written = folders.write(df, f"{root}/{name}", version)
        try:
            check()
        except SchemaMismatch:
            folders.remove(written)
            raise
        stored = spark.read.parquet(written)
        stored.createOrReplaceTempView(name)
        id_col = df.columns[0]
        per_id = stored.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
        null_ids = F.sum(F.when(F.col(id_col).isNull(), F.col("n")).otherwise(0))
        summaries.append(
            per_id.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                F.count(id_col).alias("distinct_ids"),
                F.coalesce(null_ids, F.lit(0)).alias("null_ids"),
            )
        )
    result = summaries[0].unionByName(summaries[1]).unionByName(summaries[2])
    return Written(root, result, {})


def sessions_with_date_parts(sessions: DataFrame, root: str) -> Written:
    """Write the sessions with ``created_date`` and ``created_time`` added,
    as a new version of the enriched table."""
    from trafficlens.plans.traffic import with_date_parts

    path = storage.write_version(with_date_parts(sessions), root)
    return Written(path, _read_back(sessions, path), {})


def write_session_rollup(pageviews: DataFrame, root: str) -> Written:
    """Write the per-session rollup table, clustered by session id."""
    rollup = session_rollup_table(pageviews)
    path = storage.write_version(rollup.repartition(SID).sortWithinPartitions(SID), root)
    return Written(path, _read_back(pageviews, path), {})


def write_order_facts(
    sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, items: DataFrame, root: str
) -> Written:
    """Write the order table that revenue reports read (see ``sales.order_facts``)."""
    path = storage.write_version(order_facts(sessions, pageviews, orders, items), root)
    return Written(path, _read_back(orders, path), {})


def standardize_pageviews(pageviews: DataFrame, root: str) -> Written:
    """Write the distinct pageviews with one spelling per page and the query
    string apart (see ``functions.urls``)."""
    url = F.col("pageview_url")
    table = distinct_pageviews(pageviews.select(*TABLE_SCHEMAS["web_pageviews"].fieldNames()))
    path = storage.write_version(table.withColumns({"page": page_of(url), "query": query_of(url)}), root)
    return Written(path, _read_back(pageviews, path), {})


ROLLUP_COLUMNS = [
    SID,
    "first_pageview_id",
    "landing_page",
    "first_pageview_at",
    "last_pageview_at",
    "pageview_count",
]
ROLLUP_SCHEMA = (
    f"{SID} bigint, first_pageview_id bigint, landing_page string, "
    "first_pageview_at timestamp_ntz, last_pageview_at timestamp_ntz, pageview_count bigint"
)
#: Stored batches also keep the ids of their pageviews and their calendar day.
DAY = "day"
BATCH_SCHEMA = f"{ROLLUP_SCHEMA}, pageview_ids array<bigint>, {DAY} date"
#: Pageview ids that share a row of a stored batch, at most.
ROW_IDS = 4096


def merge_rollups(rows: DataFrame) -> DataFrame:
    """One row per session from rollup rows of disjoint pageview sets.

    The first pageview is the lowest id and brings its URL, times take the
    earliest and latest value and counts add up.  One grouping does it all, so
    a row is shuffled once, however often a stored rollup is merged again.
    """
    first = F.struct("first_pageview_id", "landing_page")
    merged = rows.where(F.col(SID).isNotNull() & F.col("first_pageview_id").isNotNull()).groupBy(SID).agg(
        F.min(first).alias("_first"),
        F.min("first_pageview_at").alias("first_pageview_at"),
        F.max("last_pageview_at").alias("last_pageview_at"),
        F.sum("pageview_count").cast("long").alias("pageview_count"),
    )
    return merged.select("*", "_first.*").select(*ROLLUP_COLUMNS)


def _stored_batches(spark: SparkSession, store: str) -> DataFrame:
    """Rows of all merged batches, read as one table."""
    paths = list(storage.batches(spark, store).values())
    return spark.read.schema(BATCH_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], BATCH_SCHEMA)


def merge_pageview_batch(spark: SparkSession, store: str, batch: DataFrame, label: str) -> bool:
    """Merge one batch of pageviews into the stored session rollup.

    A batch is stored as rollup rows of its new pageviews, in a folder of
    its own; ``read_stored_rollup`` groups the rows of all batches by
    session.  A pageview that an earlier batch brought is skipped, so
    repeats across batches count once.  A batch whose label is stored is
    not merged again, which is how a stopped run resumes.  Returns whether
    the batch was merged.

    The rows also carry the ids of their pageviews, in order of the calendar
    day.  Copies of a pageview are identical, time included, so a batch
    looks up the ids of its own days only, however much is stored: Parquet
    skips the others by its statistics (the list of days is fetched; it is
    bounded by the calendar).  A row holds the
    pageviews of one session, day and range of ids, so that a crawler's are
    many rows.
    """
    if label in storage.batches(spark, store):
        return False
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS["web_pageviews"].fields])
    days = [r["d"] for r in batch.select(calendar_date("created_at").alias("d")).distinct().collect()]
    seen = _stored_batches(spark, store).where(F.col(DAY).isin(days)).select(F.explode("pageview_ids").alias(PVID))
    fresh = distinct_pageviews(batch).join(seen, PVID, "left_anti")
    views = F.array_sort(F.collect_list(F.struct(PVID, "pageview_url")))
    rows = (
        fresh.groupBy(SID, calendar_date("created_at").alias(DAY), F.floor(F.col(PVID) / ROW_IDS).alias("_range"))
        .agg(
            views.alias("_views"),
            F.min("created_at").alias("first_pageview_at"),
            F.max("created_at").alias("last_pageview_at"),
        )
        .withColumns(
            {
                "first_pageview_id": F.col("_views")[0][PVID],
                "landing_page": F.col("_views")[0]["pageview_url"],
                "pageview_count": F.size("_views").cast("long"),
                "pageview_ids": F.col(f"_views.{PVID}"),
            }
        )
        .select(*ROLLUP_COLUMNS, "pageview_ids", DAY)
    )
    storage.write_version(rows.hint("rebalance", DAY).sortWithinPartitions(DAY), f"{store}/{label}")
    return True


def read_stored_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The stored rollup: the rows of all merged batches, grouped by session."""
    return merge_rollups(_stored_batches(spark, store).select(*ROLLUP_COLUMNS))


def _month(created_at: str):
    return F.date_trunc("month", F.col(created_at).cast("timestamp_ntz")).cast("date")


def _in_month(pageviews: DataFrame, month: dt.date) -> DataFrame:
    """The pageviews of a calendar month, by a range that the scan can use."""
    start = F.lit(month).cast("timestamp_ntz")
    end = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
    return pageviews.where((F.col("created_at") >= start) & (F.col("created_at") < end))


@dataclass(frozen=True)
class Month:
    """The pageviews of a calendar month, and a name that changes with them."""

    start: dt.date
    contents: str
    pageviews: DataFrame


def pageview_months(pageviews: DataFrame) -> list[Month]:
    """The calendar months of ``created_at`` that have pageviews, in order: the
    way a monthly feed arrives.  Only one row per month is fetched."""
    contents = F.bit_xor(F.xxhash64(*TABLE_SCHEMAS["web_pageviews"].fieldNames()))
    found = pageviews.groupBy(_month("created_at").alias("m")).agg(F.count(F.lit(1)).alias("n"), contents.alias("h"))
    return [
        Month(r["m"], f"m{r['m']:%Y%m}n{r['n']}h{r['h'] % (1 << 64):016x}", _in_month(pageviews, r["m"]))
        for r in found.where("m IS NOT NULL").orderBy("m").collect()
    ]


def upsert_session_rollup(pageviews: DataFrame, store: str) -> DataFrame:
    """Merge the pageviews into the stored rollup month by month, and return
    the stored table.

    A month that has grown since it was merged is a new batch; the merge
    skips what it has seen of it.
    """
    spark = pageviews.sparkSession
    for month in pageview_months(pageviews):
        merge_pageview_batch(spark, store, month.pageviews, month.contents)
    return read_stored_rollup(spark, store)


def expire_stored_versions(pageviews: DataFrame, root: str, keep: int = 2) -> DataFrame:
    """Store the session rollup once per calendar month, each version
    covering all pageviews up to the end of its month, and remove all but
    the newest ``keep`` versions.

    A version is the one before merged with the month's own rollup, so a
    month's pageviews are read once.  Its folder is named for the pageviews
    in it: a further run over the same ones finds the newest versions
    stored and writes nothing, and a run over a table that has grown goes on
    from the newest version that still holds.  Only versions that this run
    wrote are removed; ``superseded_versions`` lists what a grown table
    leaves of earlier runs.  Returns, for each of the newest versions, its
    number, last month, sessions and pageviews.
    """
    if keep < 1:
        raise ValueError("keep at least the newest version")
    spark = pageviews.sparkSession
    months = pageview_months(pageviews)
    names = _version_names(months)
    stored = storage.batches(spark, root)
    newest = range(max(0, len(months) - keep), len(months))
    if not all(names[k] in stored for k in newest):
        folders = storage.OwnFolders(spark)
        first = next((k + 1 for k in reversed(range(newest[0] + 1)) if names[k] in stored), 0)
        for k in range(first, len(months)):
            rows = session_rollup(months[k].pageviews).select(*ROLLUP_COLUMNS)
            if k:
                rows = rows.unionByName(spark.read.schema(ROLLUP_SCHEMA).parquet(stored[names[k - 1]]))
            stored[names[k]] = folders.write(merge_rollups(rows), f"{root}/{names[k]}", storage.new_version())
            if k >= keep:
                folders.remove(stored[names[k - keep]])
    result = spark.createDataFrame([], "version int, through_month date, sessions bigint, pageviews bigint")
    for k in newest:
        counts = spark.read.schema(ROLLUP_SCHEMA).parquet(stored[names[k]]).agg(
            F.lit(k + 1).alias("version"),
            F.lit(months[k].start).alias("through_month"),
            F.count(F.lit(1)).alias("sessions"),
            F.sum("pageview_count").alias("pageviews"),
        )
        result = result.unionByName(counts)
    return result


def _version_names(months: list[Month]) -> list[str]:
    """A name for each version that depends on all pageviews in it."""
    return [f"v{k:05d}-{input_fingerprint(*[m.contents for m in months[:k]])}" for k in range(1, len(months) + 1)]


def superseded_versions(pageviews: DataFrame, root: str, keep: int = 2) -> list[str]:
    """Folders of versions that earlier runs left and that are no longer among
    the newest ``keep``, for whoever looks after the storage."""
    newest = _version_names(pageview_months(pageviews))[-keep:]
    return [path for name, path in storage.batches(pageviews.sparkSession, root).items() if name not in newest]
