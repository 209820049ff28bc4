"""Sums over documents' keys that depend on all documents with the same key.

Corpora have far more n-grams than rows worth shuffling one by one. Here the
keys of some thousand documents travel together, packed by shard; a shard
sees every occurrence of its keys and sends back one sum per document. The
number of shards grows with the corpus.

A key that many documents have would fill one shard alone. Such keys are found
in a sample, and their totals are summed by all tasks and sent to all of them,
so that they are never shuffled. Which keys these are changes the load, not the
result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import slices

#: Documents whose keys travel together; their numbers and a key share 64 bits.
CHUNK_DOCS = 1 << 12
_KEY_BITS = np.uint64(52)
_PART = np.uint64(32)
#: Keys that one shard should hold.
SHARD_KEYS = 1_000_000
#: Documents in which frequent keys are looked for, and how many of them must have such a key.
SAMPLE_DOCS = 10_000
FREQUENT_DOCS = 20
#: Frequent keys that are sent to all tasks, twelve megabytes at most.
MOST_FREQUENT = 500_000
_KEY = np.uint64((1 << 52) - 1)
_MERGE = {"sum": (np.add, 0), "min": (np.minimum, np.iinfo(np.int64).max), "max": (np.maximum, np.iinfo(np.int64).min)}

Entries = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]


def shards_for(keys: int) -> int:
    """Number of shards for about so many keys."""
    return int(min(1 << 20, max(1, -(-keys // SHARD_KEYS))))


@dataclass(frozen=True)
class Totals:
    """Two numbers for each key, merged over all documents that have it.

    ``parts`` gives both numbers of some entries from their documents' labels
    and their counts; ``merge`` names how each is merged: sum, min or max.
    """

    parts: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    merge: tuple[str, str]

    def empty(self, size: int) -> list[np.ndarray]:
        return [np.full(size, _MERGE[how][1], np.int64) for how in self.merge]

    def add(self, totals: list[np.ndarray], numbers: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        """Merge entries into the totals of their keys, which ``numbers`` names."""
        for total, how, part in zip(totals, self.merge, self.parts(labels, counts)):
            _MERGE[how][0].at(total, numbers, part)


@dataclass(frozen=True)
class FrequentKeys:
    """Sorted keys that many documents have, with their totals."""

    keys: np.ndarray
    totals: list[np.ndarray]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are frequent, and the numbers of those."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return found, at[found]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            for at in range(0, part.num_rows, CHUNK_DOCS):
                yield part.slice(at, CHUNK_DOCS)


def _distinct(owners: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key of each document once: the document, the key's upper 52 bits and how often it has it."""
    distinct, counts = np.unique((owners.astype(np.uint64) << _KEY_BITS) | (keys >> np.uint64(12)), return_counts=True)
    return (distinct >> _KEY_BITS).astype(np.int64), distinct & _KEY, counts


def frequent_keys(docs: DataFrame, entries: Entries, totals: Totals) -> FrequentKeys:
    """Keys that many sampled documents have, with their totals over all documents."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _chunks(batches):
            _, owners, keys, _ = entries(part)
            found, counts = np.unique(_distinct(owners, keys)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts)], ["key", "docs"])

    share = SAMPLE_DOCS / max(1, docs.count())
    sample = docs if share >= 1 else docs.where(F.rand(0) < share)
    rows = sample.mapInArrow(sampled, "key long, docs long").groupBy("key").agg(F.sum("docs").alias("docs"))
    rows = rows.where(F.col("docs") >= FREQUENT_DOCS).orderBy(F.desc("docs"), "key").limit(MOST_FREQUENT)
    keys = np.sort(rows.select("key").toArrow()["key"].to_numpy()).astype(np.uint64)
    frequent = FrequentKeys(keys, totals.empty(len(keys)))
    if not len(keys):
        return frequent

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = totals.empty(len(keys)), np.zeros(len(keys), bool)
        for part in _chunks(batches):
            _, owners, found, labels = entries(part)
            owners, found, counts = _distinct(owners, found)
            inside, numbers = frequent.find(found)
            totals.add(sums, numbers, labels[owners[inside]], counts[inside])
            seen[numbers] = True
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(x[used]) for x in sums)], ["number", "a", "b"])

    merged = [getattr(F, how)(name).alias(name) for how, name in zip(totals.merge, "ab")]
    table = docs.mapInArrow(add, "number long, a long, b long").groupBy("number").agg(*merged).toArrow()
    for total, name in zip(frequent.totals, "ab"):
        total[table["number"].to_numpy()] = table[name].to_numpy()
    return frequent


def _packed(fields: pa.RecordBatch, owner: np.ndarray, keys: np.ndarray, counts: np.ndarray, labels: np.ndarray, shards: int, chunk: int) -> pa.RecordBatch:
    """The keys of one chunk by shard. The first row also carries the documents' own columns."""
    low = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    shard = (keys >> _PART) % np.uint64(shards)
    shard = shard.astype(np.uint16 if shards <= 1 << 16 else np.uint32)
    order = np.argsort(shard, kind="stable")
    shard, low = shard[order], low[order]
    owner, counts = owner.astype(np.uint16)[order], counts.astype(np.uint16 if counts.max(initial=0) < 1 << 16 else np.uint32)[order]
    runs = np.flatnonzero(np.r_[True, (shard[1:] != shard[:-1]) | (owner[1:] != owner[:-1])][: len(shard)])  # one for each document in a shard
    starts = np.flatnonzero(np.r_[True, shard[runs][1:] != shard[runs][:-1]][: max(1, len(runs))])
    ends = np.r_[starts[1:], len(runs)]
    cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    edges = np.r_[runs, len(shard)]
    cut_keys = lambda values: pa.array([values[edges[a] : edges[b]].tobytes() for a, b in zip(starts, ends)], pa.binary())
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, fields.schema) as writer:
        writer.write_batch(fields)
    header = pa.array([sink.getvalue().to_pybytes(), *[None] * (len(starts) - 1)], pa.binary())
    names = ["shard", "chunk", "fields", "owners", "labels", "sizes", "keys", "counts"]
    rows = pa.array(shard[runs[starts]] if len(runs) else [chunk % shards], pa.int32())
    sizes = np.diff(edges).astype(np.uint32)
    return pa.RecordBatch.from_arrays([rows, pa.array([chunk] * len(starts)), header, cut(owner[runs]), cut(labels[owner[runs]]), cut(sizes), cut_keys(low), cut_keys(counts)], names)


def sum_over_keys(
    docs: DataFrame,
    entries: Entries,
    totals: Totals,
    value: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    fields: T.StructType,
    shards: int,
) -> DataFrame:
    """One row per document with its ``fields`` and ``total``, the sum of its keys' values.

    ``entries`` gives, for some documents, their output columns, the document
    and the 64-bit key of each entry, and a 64-bit label of each document.
    ``value`` gets both ``totals`` of some entries' keys, the label of the
    document that has each, how often it has it, and bit 12 of the key, which
    tells kinds of keys apart; it returns a number for each.
    """
    packed_schema = "shard int, chunk long, fields binary, owners binary, labels binary, sizes binary, keys binary, counts binary"
    frequent = frequent_keys(docs, entries, totals)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for chunk, part in enumerate(_chunks(batches), first):
            columns, owners, keys, labels = entries(part)
            owners, keys, counts = _distinct(owners, keys)
            inside, numbers = frequent.find(keys)
            values = value(*(x[numbers] for x in frequent.totals), labels[owners[inside]], counts[inside], (keys[inside] & np.uint64(1)).astype(bool))
            known = pa.array(np.bincount(owners[inside], values, part.num_rows))
            columns = pa.RecordBatch.from_arrays([*columns.columns, known], [*fields.names, "total"])
            yield _packed(columns, owners[~inside], keys[~inside], counts[~inside], labels, shards, chunk)

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        joined = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
        keys, sizes = joined("keys", np.uint32), joined("sizes", np.uint32)
        counts = [np.frombuffer(c, np.uint16 if 2 * len(c) == len(k) else np.uint32) for c, k in zip(rows["counts"], rows["keys"])]
        run, counts = np.repeat(np.arange(len(sizes)), sizes), np.concatenate(counts).astype(np.int64)
        distinct, numbers = np.unique(keys, return_inverse=True)
        labels, merged = joined("labels", np.uint64)[run], totals.empty(len(distinct))
        totals.add(merged, numbers, labels, counts)
        values = value(*(x[numbers] for x in merged), labels, counts, (keys & 1).astype(bool))
        sums = np.bincount(run, values, len(sizes)).astype(np.float32)
        ends = np.cumsum([len(x) // 4 for x in rows["sizes"]])
        parts = [x.tobytes() for x in np.split(sums, ends[:-1])]
        return pd.DataFrame({"chunk": rows["chunk"], "fields": rows["fields"], "owners": rows["owners"], "sums": parts})

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        header = next(x for x in rows["fields"] if x is not None)
        out = pa.ipc.open_stream(header).read_all().to_pandas(types_mapper=pd.ArrowDtype)
        owners, sums = np.frombuffer(b"".join(rows["owners"]), np.uint16), np.frombuffer(b"".join(rows["sums"]), np.float32)
        out["total"] = out["total"].to_numpy(np.float64) + np.bincount(owners, sums, len(out))
        return out

    packed = docs.mapInArrow(pack, packed_schema)
    if shards > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        packed = packed.repartition(shards, "shard")
    sums = packed.groupBy("shard").applyInPandas(weigh, "chunk long, fields binary, owners binary, sums binary")
    return sums.groupBy("chunk").applyInPandas(gather, T.StructType([*fields.fields, T.StructField("total", T.DoubleType())]))
