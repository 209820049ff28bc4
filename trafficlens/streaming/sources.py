"""Reading a web table as a stream of appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.sources.schemas import TABLE_SCHEMAS
from trafficlens.sources.storage import is_file
from trafficlens.sources.tables import read_table, table_path


def read_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` with its declared schema.

    A table stored as a folder is streamed as that folder: files appended
    to it later are picked up by the next micro-batch.  A table stored as a
    single ``<name>.parquet`` file is streamed from ``base_dir`` with a
    file-name filter, so only that table's files are read.
    """
    read_table(spark, base_dir, name)  # fails on another schema
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, table_path(base_dir, name)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(table_path(base_dir, name))
