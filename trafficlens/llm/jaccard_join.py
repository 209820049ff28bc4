"""Exact groups of documents with similar sets of word shingles.

Two documents are linked when their sets of five-word shingles have a
Jaccard similarity of ``SIMILARITY`` or more. The join treats sets by size:

* Small sets list all their subsets of the size that a linked pair must
  share. Documents with an equal subset are linked without a comparison.
* Large sets are put into inverted lists by their rarest shingles. Documents
  that meet in a list form families, within which lists of all shingles are
  scanned to find the links. A large family that hangs together by short
  lists is scanned list by list instead.

Equal sets are one class from the start, and documents most of whose shingles
stand nowhere else are left out before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .exchange import Totals, shards_for, sum_over_keys
from .graph import connected_components
from .ids import having, keyed, row_key
from .words import checkpointed, shingle_sets, slices

#: Least similarity of linked documents, in hundredths.
SIMILARITY = 80
#: Shingles that one task counts to order them by frequency.
SHARD_SHINGLES = 4_000_000
#: Largest size of a small set: up to it a set lists 20 subsets at most, soon after it hundreds.
MOST_SMALL = 9
#: Shingles that one task holds to compare documents.
FAMILY_SHINGLES = 1_500_000


def shared_needed(n: int, m: int) -> int:
    """Shingles that sets of sizes n and m must share to be linked."""
    return -(-SIMILARITY * (n + m) // (100 + SIMILARITY))


def differing(n: np.ndarray | int) -> np.ndarray | int:
    """Most shingles of a set of size n that a linked set may lack."""
    return n * (100 - SIMILARITY) // 100


def partner_sizes(n: int) -> range:
    """Sizes of the sets that one of size n can be linked with."""
    return range(-(-SIMILARITY * n // 100), 100 * n // SIMILARITY + 1)


def _class_of(shingles: np.ndarray) -> int:
    """Equal sets have equal classes."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


def profile(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, row_key, n_shingles, class (null without words) and ``total``, a bound on how many shingles it shares.

    By a fixed order of shingles, the first ones of two linked sets overlap
    (``differing`` of them may be missing, each further one counts). So only
    about two fifths of the shingles are looked up in other documents.
    """
    fields = T.StructType([docs.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in ("row_key", "n_shingles", "class"))])

    def entries(part: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
        sets = list(shingle_sets(part.column("text")))
        classes = np.array([_class_of(s) if len(s) else -1 for s in sets], np.int64)
        sizes = np.array([len(s) for s in sets], np.int64)
        first = [s[: 2 * differing(len(s)) + 1] for s in sets]
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in first])
        columns = [part.column("doc_id"), part.column("row_key"), pa.array(sizes), pa.array(classes, mask=sizes == 0)]
        return pa.RecordBatch.from_arrays(columns, fields.names), owner, np.concatenate([*first, np.empty(0, np.uint64)]), classes.view(np.uint64)

    def value(least: np.ndarray, most: np.ndarray, *_: np.ndarray) -> np.ndarray:
        """One for a shingle that sets of different classes have."""
        return (least != most).astype(np.float64)

    totals = Totals(lambda classes, counts: (classes.view(np.int64),) * 2, ("min", "max"))
    return sum_over_keys(docs.select("doc_id", row_key().alias("row_key"), "text"), entries, totals, value, fields, shards)


def _sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """class, n and the sorted shingles of one document of each class (class, row_key)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s for s in shingle_sets(part.column("text")) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([_class_of(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["class", "n", "shingles"])

    sets = having(keyed(docs), classes.select(F.col("row_key").alias("doc_id"))).select("text").mapInArrow(read, "class long, n long, shingles binary")
    return sets.join(classes.select("class"), "class", "left_semi").dropDuplicates(["class"])


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """Entries (key, class) of the inverted lists: of each set, the first ``differing`` + 1 shingles by frequency.

    Shingles are dealt to shards that count them exactly, so the lists of a
    large corpus are as short as those of a small one. A shingle of one set
    takes its place in the order, but needs no list. Within a shard 32 bits
    tell shingles apart; two with the same bits share a list.
    """
    shards = -(-(sets.agg(F.sum("n")).first()[0] or 1) // SHARD_SHINGLES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                names, sizes, raw = (batch.slice(at, 1024).column(c) for c in ("class", "n", "shingles"))
                flat, owner = np.frombuffer(b"".join(raw.to_pylist()), np.uint64), np.repeat(np.arange(len(raw)), sizes.to_numpy())
                place = owner * shards + ((flat >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(place, kind="stable")
                keys, place = flat[order].astype(np.uint32), place[order]
                starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
                owner, shard = np.divmod(place[starts], shards)
                parts = [keys[a:b].tobytes() for a, b in zip(starts, np.r_[starts[1:], len(keys)])]
                yield pa.RecordBatch.from_arrays([pa.array(shard), names.take(pa.array(owner)), sizes.take(pa.array(owner)), pa.array(parts, pa.binary())], ["shard", "class", "n", "keys"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """The shingles that several sets have, below their counts."""
        shared, counts = np.unique(np.frombuffer(b"".join(rows["keys"]), np.uint32), return_counts=True)
        shared, counts = shared[counts > 1], counts[counts > 1].astype(np.uint64) << np.uint64(32)
        parts = []
        for at in range(0, len(rows) if len(shared) else 0, 4096):  # ranks of a whole shard take several times the memory of its keys
            raw = rows["keys"].iloc[at : at + 4096]
            keys = np.frombuffer(b"".join(raw), np.uint32)
            places = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
            found = shared[places] == keys
            ends = np.r_[0, np.cumsum(found)][np.cumsum([len(x) // 4 for x in raw])]
            parts += [x.tobytes() for x in np.split(counts[places[found]] | keys[found], ends[:-1])]
        rows["ranks"] = parts or b""
        return rows.loc[rows["ranks"] != b"", ["shard", "class", "n", "ranks"]]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, classes = [np.empty(0, np.int64)], []
            for name, n, parts in zip(*(batch.column(c).to_pylist() for c in ("class", "n", "parts"))):
                ranks = np.frombuffer(b"".join(x["ranks"] for x in parts), np.uint64)
                shard = np.repeat([x["shard"] for x in parts], [len(x["ranks"]) // 8 for x in parts])
                names = (shard << 32) | (ranks & np.uint64(0xFFFFFFFF)).astype(np.int64)
                needed = max(0, differing(n) + 1 - (n - len(ranks)))
                keys.append(np.unique(names[np.lexsort((names, ranks >> np.uint64(32)))[:needed]]))
                classes += [name] * len(keys[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(classes, pa.int64())], ["key", "class"])

    dealt = sets.select("class", "n", "shingles").mapInArrow(deal, "shard long, class long, n long, keys binary")
    shared = dealt.groupBy("shard").applyInPandas(count, "shard long, class long, n long, ranks binary")
    return shared.groupBy("class", "n").agg(F.collect_list(F.struct("shard", "ranks")).alias("parts")).mapInArrow(first, "key long, class long")


def subset_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) of sets of at most ``MOST_SMALL`` shingles.

    A pair of sizes (n, m), n <= m, must share so many shingles; sets that
    share a subset of that size with one of size n are linked with it.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                keys, classes, least = [], [], []
                for name, n, shingles in zip(*(batch.slice(a, 256).column(c).to_pylist() for c in ("class", "n", "shingles"))):
                    elements = [shingles[8 * i : 8 * i + 8] for i in range(n)]
                    for m in partner_sizes(n):
                        pair = bytes([min(n, m), max(n, m)])
                        for subset in combinations(elements, shared_needed(n, m)):
                            keys.append(xxhash.xxh3_64_intdigest(pair + b"".join(subset)) >> 1)
                            classes.append(name)
                            least.append(n <= m)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(classes, pa.int64()), pa.array(least, pa.bool_())], ["key", "class", "least"])

    rows = sets.where(F.col("n") <= MOST_SMALL).mapInArrow(listed, "key long, class long, least boolean")
    first = rows.groupBy("key").agg(F.min(F.when(F.col("least"), F.col("class"))).alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
    return rows.join(first, "key").where("class <> first").select(F.col("class").alias("a"), F.col("first").alias("b")).distinct()


def list_families(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inverted lists (key, class) of the sets' rarest shingles, and (node, component) of the sets that they connect.

    Of two linked sets, the first ``differing`` + 1 shingles of each overlap in
    any common order; rare ones come first, so that lists are short.
    """
    entries = rarest_shingles(sets)
    first = entries.groupBy("key").agg(F.min("class").alias("first"), F.count("*").alias("n")).where("n > 1")
    lists = checkpointed(entries.join(first, "key").select("key", "class", "first"))
    return lists.select("key", "class"), connected_components(lists.select(F.col("class").alias("a"), F.col("first").alias("b")).distinct())


def scan_lists(names: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all linked sets of a group, found by scanning the list of each shingle.

    A set is compared with those that no link has reached yet, and each is
    reached once, so many copies of one text cost little more than one scan.
    """
    links, sizes = [], np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.r_[0, np.cumsum(sizes)]
    own = [numbers[a:b] for a, b in zip(bounds, bounds[1:])]
    waiting = np.ones(len(sets), bool)
    listed = 0
    queue: list[int] = []
    while waiting.any():
        if not queue:
            queue.append(int(np.argmax(waiting)))
            waiting[queue[0]] = False
        left = int(waiting.sum())
        if not left:
            break
        if not listed or left < listed // 2:  # lists with those that still wait
            members = np.flatnonzero(waiting)
            keys = np.concatenate([own[i] for i in members])
            order = np.argsort(keys, kind="stable")
            lists, listed = np.repeat(members, sizes[members])[order], left
            starts = np.searchsorted(keys[order], np.arange(numbers.max() + 2))
        i = queue.pop()
        begin, count = starts[own[i]], starts[own[i] + 1] - starts[own[i]]
        places = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(lists[places], minlength=len(sets))
        near = np.flatnonzero(waiting & (100 * common >= SIMILARITY * (sizes[i] + sizes - common)))
        waiting[near] = False
        queue += near.tolist()
        links += [(int(names[i]), int(names[j])) for j in near]
    return links


def _blocks(rows: DataFrame, *group: str) -> DataFrame:
    """Size of each group in shingles, and the number of blocks it is compared in."""
    return rows.groupBy(*group).agg(F.sum("n").alias("size"), F.ceil(F.sum("n") / FAMILY_SHINGLES).alias("blocks"))


def loose_families(members: DataFrame, lists: DataFrame) -> DataFrame:
    """Components of several blocks in which comparing list by list sends fewer shingles than comparing all blocks.

    A block is sent once for every other one. Sets that are all alike share
    nearly all lists, so their family is better compared as a whole; a family
    that hangs together by short lists is not.
    """
    large = _blocks(members, "component").where("blocks > 1").select("component", (F.col("size") * F.col("blocks")).alias("whole"))
    parts = _blocks(members.join(large, "component").join(lists, "class"), "component", "whole", "key")
    return parts.groupBy("component", "whole").agg(F.sum(F.col("size") * F.col("blocks")).alias("listed")).where("listed < whole").select("component")


def family_links(sets: DataFrame, lists: DataFrame, families: DataFrame) -> DataFrame:
    """Links (a, b) within families, or within each list of a large family where that is cheaper."""
    families = families.withColumnRenamed("node", "class")
    members = sets.select("class", "n").join(families, "class")
    if not _blocks(members, "component").where("blocks > 1").isEmpty():
        loose = checkpointed(loose_families(members, lists))
        by_list = lists.join(families.join(loose, "component", "left_semi"), "class").select("class", F.col("key").alias("component"))
        families = checkpointed(families.join(loose, "component", "left_anti").select("class", "component").union(by_list))
    return group_links(sets.join(families, "class"))


def group_links(members: DataFrame) -> DataFrame:
    """Links (a, b) within each ``component``. A large one is cut into blocks, and each pair of blocks is a task of its own."""
    members = members.join(_blocks(members, "component").drop("size"), "component").withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array("block"))))
    pairs = members.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        links = scan_lists(rows["class"].to_numpy(), [np.frombuffer(x, np.uint64) for x in rows["shingles"]])
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return pairs.select("component", "low", "high", "class", "shingles").groupBy("component", "low", "high").applyInPandas(scan, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach, itself
    included. Texts without words, null ones among them, are linked with
    nothing; repeated rows and exact copies are linked. Rows without an id
    link others like any row, but null doesn't count as the smallest id, so
    component_id is null only where no other id is in reach.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    documents = checkpointed(profile(docs, shards_for(size // 8)))
    # A partner can be smaller, and then fewer of its first shingles are sure to overlap.
    least = F.floor(F.ceil(F.col("n_shingles") * SIMILARITY / 100) * (100 - SIMILARITY) / 100) + 1
    classes = documents.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.max(F.col("total") >= least).alias("open"))
    sets = checkpointed(_sets(docs, classes.where("open")))
    large = sets.where(F.col("n") >= partner_sizes(MOST_SMALL + 1).start)
    links = subset_links(sets).union(family_links(large, *list_families(large)))
    found = connected_components(links).withColumnRenamed("node", "class")
    joined = classes.select("class", "doc_id").join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    components = joined.join(smallest, "component").select("class", "component_id")
    return documents.join(components, "class", "left").select("doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
