"""Joins of documents with a list of document ids or of row keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import checkpointed

#: Ids that are sent to every executor, some ten megabytes at most; longer lists are joined by a shuffle.
BROADCAST_IDS = 500_000
#: Bits for each key of a long list, and most bits for a list: 32 MB.
KEY_BITS, MOST_BITS = 64, 1 << 28


def _is_short(ids: DataFrame) -> bool:
    return ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS


def _distinct(ids: DataFrame) -> DataFrame:
    """The ids, computed once and marked for a broadcast where there are few enough of them."""
    ids = checkpointed(ids.select("doc_id").distinct())
    return F.broadcast(ids) if _is_short(ids) else ids


def may_be_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for ``where`` that is true for all keys of a list (its only column), and for few others.

    Each key sets a bit. Documents that fail the test need no join with the
    list, so their texts aren't shuffled. In a list so long that most bits are
    set, the test only spares fewer of them. Spark looks the bits up in a
    table that it broadcasts, so no text goes through Python for this.
    """
    size = min(MOST_BITS, 1 << max(15, (KEY_BITS * keys.count()).bit_length()))

    def number(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(size)) + 1  # Spark counts places from 1

    place = number(F.col(keys.columns[0]))
    table = checkpointed(keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))

    def test(key: Column) -> Column:
        position = F.bitmap_bit_position(number(key)).outer()
        byte = F.conv(F.hex(F.substring("bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        is_set = F.getbit(byte, (position % 8).cast("int")) == 1
        return F.broadcast(table).where((F.col("part") == F.bitmap_bucket_number(number(key)).outer()) & is_set).exists()

    return test


def marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with ``is_marked``: whether their id is in the list."""
    found = _distinct(ids.where("doc_id IS NOT NULL")).withColumn("is_marked", F.lit(True))
    return docs.join(found, "doc_id", "left").withColumn("is_marked", F.coalesce("is_marked", F.lit(False)))


def row_key() -> Column:
    """Hash of a document's id and text: never null, and equal for equal rows only."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def keyed(docs: DataFrame) -> DataFrame:
    """The texts with their row keys as ``doc_id``, so that results tell rows apart that have no id or the same one."""
    return docs.select(row_key().alias("doc_id"), "text")


def _joined(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """(row_key, doc) of the documents that a join with the list leaves; ``doc`` has their own columns."""
    rows, keys = docs.select(row_key().alias("row_key"), F.struct("*").alias("doc")), _distinct(keys)
    listed = keys.withColumnRenamed("doc_id", "row_key")
    if _is_short(keys):
        return rows.join(listed, "row_key", how)
    possible = may_be_in(keys)(F.col("row_key"))
    found = rows.where(possible).join(listed, "row_key", how)
    return found.union(rows.where(~possible)) if how == "left_anti" else found


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row key isn't in the list, a table with the keys as ``doc_id``."""
    return _joined(docs, keys, "left_anti").select("doc.*")


def one_of_each(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One document for each row key in the list."""
    return _joined(docs, keys, "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def having(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in the list."""
    ids = _distinct(ids.where("doc_id IS NOT NULL"))
    possible = docs if _is_short(ids) else docs.where(may_be_in(ids)(F.col("doc_id")))
    return possible.join(ids, "doc_id", "left_semi")
