"""Removal of lines that many documents share.

Hashes of all lines are range-partitioned by hash and document and sorted by
document and position, so equal lines follow each other and a task decides
on them while they stream past. What comes back is a compressed bitmap of
the lines to keep for each document that loses any, not text.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ids import may_be_in
from .words import WHITE_SPACE, checkpointed, slices, texts_of


def line_keys(text: bytes | None) -> list[bytes]:
    """A key for each line: without white space at its ends and with A-Z lower-cased."""
    return [line.strip(WHITE_SPACE).lower() for line in (text or b"").split(b"\n")]


def line_hashes(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """One row for each line whose key has ``min_chars`` or more: line_hash, doc_id, text_hash, position, n_lines."""
    schema = T.StructType([T.StructField("line_hash", T.LongType()), docs.schema["doc_id"], T.StructField("text_hash", T.LongType()), T.StructField("position", T.IntegerType()), T.StructField("n_lines", T.IntegerType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, owners, positions, sizes = [], [], [], []
                for i, text in enumerate(texts_of(part)):
                    keys = line_keys(text)
                    for k, key in enumerate(keys):
                        if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
                            hashes.append(xxhash.xxh3_64_intdigest(key))
                            owners.append(i)
                            positions.append(k)
                            sizes.append(len(keys))
                owners = pa.array(owners, pa.int64())
                columns = [pa.array(np.array(hashes, np.uint64).view(np.int64)), part.column("doc_id").take(owners), part.column("text_hash").take(owners), pa.array(positions, pa.int32()), pa.array(sizes, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(split, schema)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last hash of a partition, each with its number of documents there."""
    docs: dict[int, int] = {}
    first = before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, ids = batch.column("line_hash").to_numpy(), batch.column("doc_id")
        codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (codes[1:] != codes[:-1])]
        new[0] = before != (hashes[0], ids[0].as_py())
        first = hashes[0] if first is None else first
        for h in {first, hashes[-1]}:
            docs[h] = docs.get(h, 0) + int(new[hashes == h].sum())
        docs = {h: docs[h] for h in {first, hashes[-1]}}
        before = (hashes[-1], ids[-1].as_py())
    part = TaskContext.get().partitionId()
    yield pa.RecordBatch.from_arrays([pa.array([part] * len(docs), pa.int32()), pa.array(list(docs), pa.int64()), pa.array(list(docs.values()), pa.int64())], ["part", "line_hash", "docs"])


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, min_chars: int = 1) -> DataFrame:
    """One row per document that loses lines: doc_id, text_hash, n_lines, n_dropped, keep.

    A line is dropped where its key stands in ``min_docs`` or more documents;
    with ``keep_first``, its first occurrence by document and position stays.
    ``keep`` is a zlib-compressed bitmap with a bit for each line. Rows with
    equal doc_id are one document; a null doc_id is an id like any other.
    Null and empty texts have one empty line, which is never dropped while
    ``min_chars`` is 1 or more.
    """
    lines = checkpointed(line_hashes(docs, min_chars).repartitionByRange("line_hash", "doc_id").sortWithinPartitions("line_hash", "doc_id", "position", "text_hash"))
    found = defaultdict(dict)
    for row in lines.mapInArrow(_edges, "part int, line_hash long, docs long").collect():  # two rows a partition
        found[row.line_hash][row.part] = row.docs
    spread = {h: (sum(parts.values()), min(parts)) for h, parts in found.items() if len(parts) > 1}
    schema = T.StructType([docs.schema["doc_id"], T.StructField("text_hash", T.LongType()), T.StructField("n_lines", T.IntegerType()), T.StructField("position", T.IntegerType())])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold the lines of a hash until it is known to be frequent, then pass them on as they come."""
        part = TaskContext.get().partitionId()
        current = kept = last_doc = None
        held: list[tuple] = []
        seen = 0
        for batch in batches:
            out = []
            for h, *row in zip(*(batch.column(name).to_pylist() for name in ("line_hash", "doc_id", "text_hash", "n_lines", "position"))):
                if h != current:
                    current, last_doc, held = h, (), []
                    total, home = spread.get(h, (0, part))
                    seen = min_docs if total >= min_docs else 0
                    kept = row if keep_first and home == part else None
                if seen < min_docs and row[0] != last_doc:
                    seen, last_doc = seen + 1, row[0]
                if row != kept:
                    (out if seen >= min_docs else held).append(row)
                if seen >= min_docs and held:
                    out += held
                    held = []
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 4, (batch.schema.field(n) for n in schema.names))], schema.names)

    dropped = lines.mapInArrow(decide, schema).groupBy("doc_id", "text_hash", "n_lines").agg(F.collect_set("position").alias("positions"))
    bitmap = T.StructType([*schema.fields[:3], T.StructField("n_dropped", T.IntegerType()), T.StructField("keep", T.BinaryType())])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, maps = batch.column("positions").to_pylist(), []
            for n, gone in zip(batch.column("n_lines").to_pylist(), positions):
                keep = np.ones(n, bool)
                keep[gone] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([len(set(x)) for x in positions], pa.int32()), pa.array(maps, pa.binary())], bitmap.names)

    return dropped.mapInArrow(compress, bitmap)


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The documents with the lines that stay, and ``n_lines`` (before) and ``n_dropped``.

    All columns of ``docs`` are in ``doc``, but for the text, which is in ``text``.
    Only texts that can lose lines are joined with the bitmaps; the others stay
    where they are.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    maps = checkpointed(bitmaps.select(F.col("doc_id").alias("map_id"), "text_hash", "n_dropped", "keep"))
    loses = may_be_in(maps.select("text_hash"))(F.xxhash64("text"))
    some, others = rows.where(loses), rows.where(~loses)
    joined = some.join(maps, some["doc.doc_id"].eqNullSafe(maps.map_id) & (F.xxhash64(some.text) == maps.text_hash), "left").select("doc", "text", "n_dropped", "keep")
    joined = joined.union(others.select("doc", "text", *[F.lit(None).cast(maps.schema[c].dataType).alias(c) for c in ("n_dropped", "keep")]))
    schema = T.StructType([*rows.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, sizes = texts_of(part), []
                for i, bits in enumerate(part.column("keep").to_pylist()):
                    sizes.append((texts[i] or b"").count(b"\n") + 1)
                    if bits is not None:
                        kept = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=sizes[-1])
                        texts[i] = b"\n".join(line for line, stays in zip(texts[i].split(b"\n"), kept.tolist()) if stays)
                dropped = part.column("n_dropped").fill_null(0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), dropped], schema.names)

    return joined.mapInArrow(keep, schema)
