"""Reading the web tables from a folder of Parquet files.

A table ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a
folder of part files).  Reading a table compares one footer with the
declared schema, however many files there are; ``read_checked`` compares
all of them and is meant for the job that takes new files in.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.sources.schemas import TABLE_SCHEMAS
from trafficlens.sources.storage import bytes_of, size_of


class SchemaMismatch(ValueError):
    """A file lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present
    with its declared type.  Extra columns are allowed."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


DATE_PARTITION = "created_date"
#: Stored bytes of a table for each partition that its shuffles start with.
PARTITION_BYTES = 4 << 20
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Most bytes that one task takes, whatever the size of a table: of a file, of merged
#: partitions, and of a busy session's partition before a join splits it.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}


def fit_shuffles(spark: SparkSession, path: str) -> None:
    """Let the session's tasks stay small, by giving a larger table more of them.

    With a fixed number of partitions, a task's memory grows with the table, and
    a busy session's partition doesn't stand out enough to be split. Adaptive
    execution merges partitions that turn out small, up to ``TASK_BYTES``:
    pageviews shrink to a tenth in files and shuffles, so Spark's own limits let a
    task hold gigabytes. The number is only ever raised and the limits are only
    ever lowered, so the largest table that a session reads decides.
    """
    now = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    needed = -(-size_of(spark, path) // PARTITION_BYTES)
    if needed > int(now):
        spark.conf.set(_INITIAL_PARTITIONS, str(needed))
    for name, most in TASK_BYTES.items():
        if bytes_of(spark, spark.conf.get(name)) > most:
            spark.conf.set(name, str(most))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The declared columns of one web table.

    Spark takes the schema from the footer of one file, which is compared
    with the declaration.  A table laid out in ``created_date=...`` folders
    keeps that column, so time-bounded reports can prune folders (see
    ``trafficlens.functions.bounds.restrict_time``).
    """
    path = table_path(base_dir, name)
    table = spark.read.parquet(path)
    check_schema(table.schema, TABLE_SCHEMAS[name], path)
    fit_shuffles(spark, path)
    dated = [DATE_PARTITION] if DATE_PARTITION in table.columns else []
    return table.select(*TABLE_SCHEMAS[name].fieldNames(), *dated)


def _absent_value(data_type: T.DataType) -> str:
    """SQL for a value of a declared type that no row holds."""
    if isinstance(data_type, T.StringType):
        return f"'{uuid.uuid4().hex}'"
    if isinstance(data_type, T.LongType):
        return "CAST('-9223372036854775808' AS BIGINT)"
    return "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def read_checked(spark: SparkSession, base_dir: str, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """One web table for a job that writes it, and a check to call after the write.

    Both parts of the check are distributed.  Spark merges the schemas of
    all footers in one job, which finds columns of another type.  A column
    that one file lacks would be read as NULL; a default value that stands
    in for it is counted while the rows are written, and the check raises
    ``SchemaMismatch`` if there was any.
    """
    path, declared = table_path(base_dir, name), TABLE_SCHEMAS[name]
    try:
        found = spark.read.option("mergeSchema", True).parquet(path).schema
    except Exception as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: files store a column with different types") from error
    check_schema(found, declared, path)
    marked, absent = T.StructType(), {}
    for field in declared.fields:
        value = _absent_value(field.dataType)
        marked.add(field.name, field.dataType, True, {"CURRENT_DEFAULT": value, "EXISTS_DEFAULT": value})
        absent[field.name] = F.count_if(F.col(field.name) == F.expr(value))
    counts = Observation()
    table = spark.read.schema(marked).parquet(path).observe(counts, *[n.alias(c) for c, n in absent.items()])

    def check() -> None:
        missing = [c for c, n in counts.get.items() if n]
        if missing:
            raise SchemaMismatch(f"{path}: a file has missing column " + ", ".join(missing))

    return table.select(*[F.col(c).alias(c, metadata={}) for c in declared.fieldNames()]), check


@dataclass(frozen=True)
class WebTables:
    """The three input tables of one snapshot."""

    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame


def read_web_tables(spark: SparkSession, base_dir: str) -> WebTables:
    """Read ``web_sessions``, ``web_pageviews`` and ``web_orders``."""
    return WebTables(
        sessions=read_table(spark, base_dir, "web_sessions"),
        pageviews=read_table(spark, base_dir, "web_pageviews"),
        orders=read_table(spark, base_dir, "web_orders"),
    )


def register_web_tables(spark: SparkSession, base_dir: str) -> WebTables:
    """Read the three tables and register them as temporary views named
    ``web_sessions``, ``web_pageviews`` and ``web_orders`` for SQL."""
    tables = read_web_tables(spark, base_dir)
    tables.sessions.createOrReplaceTempView("web_sessions")
    tables.pageviews.createOrReplaceTempView("web_pageviews")
    tables.orders.createOrReplaceTempView("web_orders")
    return tables
