"""An idempotent upsert sink for ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources import storage

BATCH = "_batch"


class UpsertSink:
    """Keep the newest row per key from update-mode micro-batches.

    A micro-batch carries the new values of the groups it changed and is
    stored as it is, in a folder named for its id, so writing costs only the
    changed rows.  Reading takes, per key, the row of the highest batch: one
    read of all folders and one shuffle on the key.  A batch that is already
    stored is skipped: Spark replays the last batch after a restart and it
    must not be applied twice.  Keys are compared NULL-safely by the
    grouping, so a NULL group is one key.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in storage.batches(batch.sparkSession, self.root):
            storage.write_version(batch, f"{self.root}/{batch_id}")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current table, or None before the first batch."""
        paths = storage.batches(spark, self.root).values()
        if not paths:
            return None
        folder = F.element_at(F.split("_metadata.file_path", "/"), -3)
        rows = spark.read.parquet(*paths).withColumn(BATCH, folder.cast("long"))
        values = [c for c in rows.columns if c not in self.keys and c != BATCH]
        newest = rows.groupBy(*self.keys).agg(F.max(F.struct(BATCH, *values)).alias(BATCH))
        return newest.select(*self.keys, *[F.col(f"{BATCH}.{c}").alias(c) for c in values])
