"""Ranked search for documents that share rare terms with an item, whole corpus, exact.

A document is a vector of term impacts, an item one of term weights, and the
score of a pair is their product. Each task goes through its documents in
order of vector length. A bucket of them is left out where its longest vector
can't reach an item's tenth best score, by Cauchy and Schwarz, and so are all
that follow it. Inside a bucket, the item's heaviest terms are multiplied out
and only the rest is bounded by lengths. What can still reach the tenth best
score is computed in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import checkpointed, find_words, slices

#: Everything in ASCII but letters and digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of item texts that are searched for at once.
BLOCK_BYTES = 2 << 20
#: Documents whose scores give the first lower bounds.
FIRST_DOCS = 1_000
#: Pairs of a document and an item that are bounded in one step.
PAIRS = 1 << 20
#: Share of an item's squared length that may be left to the bound by lengths.
REST = 0.02
_SLACK = 1 + 1e-9
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Items:
    """Items with their distinct terms; a term is a place in ``terms``, the sorted hashes."""

    ids: pa.Array
    terms: np.ndarray
    #: One entry for each term of each item, by item.
    owner: np.ndarray
    term: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        texts = table["text"].combine_chunks()
        words = find_words(texts, SEPARATORS, lower=True)
        terms, numbers = np.unique(words.hashes, return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        pairs = np.unique(owner * max(1, len(terms)) + numbers)
        return cls(table["item_id"].combine_chunks(), terms, pairs // max(1, len(terms)), pairs % max(1, len(terms)))


@dataclass
class Search:
    """Items with the statistics of the corpus, ready to be multiplied with documents."""

    items: Items
    weights: np.ndarray
    n_docs: int
    n_terms: int
    keep: int

    def __post_init__(self) -> None:
        owner, term = self.items.owner, self.items.term
        n = len(self.items.ids)
        self.starts = np.searchsorted(owner, np.arange(n + 1))
        squares = self.weights[term].astype(np.float64) ** 2
        total = np.bincount(owner, squares, n)
        self.lengths = np.sqrt(total)
        # An item's heaviest terms come first; those behind them hold at most REST of its squared length.
        order = np.lexsort((-squares, owner))
        before = np.cumsum(squares[order]) - squares[order]
        before -= before[np.minimum(self.starts[:-1], max(0, len(before) - 1))][owner] if len(before) else 0
        heavy = before < (1 - REST) * total[owner]
        self.rest = np.sqrt(np.bincount(owner[~heavy], squares[order][~heavy], n)) * _SLACK
        heavy = order[heavy]
        heavy = heavy[np.argsort(term[heavy], kind="stable")]
        self.heavy_owner = owner[heavy]
        self.heavy_starts = np.searchsorted(term[heavy], np.arange(len(self.items.terms) + 1))
        self.least = np.ones(n, np.int64)

    def run(self, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, ids and scores of the best documents; these must come with the longest vectors first."""
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        size = max(1, PAIRS // max(1, len(self.items.ids)))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                open_items = self.lengths * part.column("length")[0].as_py() * _SLACK >= self.least
                if not open_items.any():
                    return best
                best = self._merge(best, self._score(part, open_items))
        return best

    def _score(self, docs: pa.RecordBatch, open_items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, n_items, n_terms = docs.num_rows, len(self.items.ids), len(self.items.terms)
        ids = docs.column("doc_id").fill_null(_NO_ID).to_numpy()
        doc = np.repeat(np.arange(n), docs.column("terms").value_lengths().to_numpy())
        term, count = (docs.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        size = 10 + 90 * docs.column("n_terms").to_numpy() * self.n_docs // self.n_terms
        impact = 1_000_000_000 * count // (1000 * count + 8 * size[doc])

        matches = np.diff(self.heavy_starts)[term]
        entry = np.repeat(np.arange(len(term)), matches)
        place = np.arange(len(entry)) - np.repeat(np.cumsum(matches) - matches, matches) + self.heavy_starts[term[entry]]
        pair, value = self.heavy_owner[place] * n + doc[entry], impact[entry].astype(np.float64)
        sums = np.bincount(pair, value * self.weights[term[entry]], n_items * n).reshape(n_items, n)
        squares = np.bincount(pair, value**2, n_items * n).reshape(n_items, n)
        left = np.maximum(np.bincount(doc, impact.astype(np.float64) ** 2, n) * _SLACK - squares, 0)
        reach = (sums + self.rest[:, None] * np.sqrt(left)) * _SLACK
        item, row = np.nonzero((reach >= self.least[:, None]) & open_items[:, None])

        scores, keys = np.zeros(len(item), np.int64), doc * n_terms + term
        sizes = np.diff(self.starts)[item]
        ends, first = np.cumsum(sizes), 0
        while first < len(item):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + PAIRS, "right")))
            own = np.repeat(np.arange(first, last), sizes[first:last])
            begins = ends[first:last] - sizes[first:last] - (ends[first] - sizes[first])
            terms = self.items.term[self.starts[item[own]] + np.arange(len(own)) - begins[own - first]]
            wanted = row[own] * n_terms + terms
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            scores[first:last] = np.add.reduceat(np.where(keys[at] == wanted, self.weights[terms] * impact[at], 0), begins)
            first = last
        found = scores > 0
        return item[found], ids[row[found]], scores[found]

    def _merge(self, *found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best of both lists; ``least`` rises to the last score that an item keeps."""
        item, ids, scores = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ids, -scores, item))
        item, ids, scores = item[order], ids[order], scores[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.keep - 1
        self.least[item[last]] = np.maximum(self.least[item[last]], scores[last])
        return item[rank < self.keep], ids[rank < self.keep], scores[rank < self.keep]


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n_terms, and which of ``terms`` each document has how often; documents without any term are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), SEPARATORS, lower=True)
                at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[at] == words.hashes
                owner = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
                pairs, counts = np.unique(owner[known] * len(terms) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (pairs % len(terms), counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.bounds)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")
    return rows.where("n_terms > 0")


def _search_block(docs: DataFrame, table: pa.Table, keep: int, schema: T.StructType) -> DataFrame | None:
    """The best documents of each task for the items of a table; none if either side has no terms."""
    items = Items.of(table)
    if not len(items.terms):
        return None
    vectors = checkpointed(term_vectors(docs, items.terms))
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    if not n_docs:
        return None
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(items.terms), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held["count"].to_pylist()]
    search = Search(items, weights, n_docs, n_terms, keep)

    size = F.expr(f"10 + 90 * n_terms * {n_docs} div {n_terms}")
    squares = F.aggregate("counts", F.lit(0.0), lambda total, c: total + F.pow(1e9 * c / (1000 * c + 8 * size), F.lit(2.0)))
    vectors = vectors.where(F.size("terms") > 0).withColumn("length", F.sqrt(squares))
    longest = vectors.select("length").orderBy(F.desc("length")).limit(FIRST_DOCS).agg(F.min("length")).first()[0] or 0.0
    first = vectors.where(F.col("length") >= longest).limit(FIRST_DOCS).toArrow()
    search.run(iter(first.sort_by([("length", "descending")]).combine_chunks().to_batches()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, ids, scores = search.run(batches)
        yield pa.RecordBatch.from_arrays([items.ids.take(pa.array(item)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], schema.names)

    return vectors.sortWithinPartitions(F.desc("length")).mapInArrow(find, schema)


def rank_documents(docs: DataFrame, benchmark: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` documents that score highest for each item: item_id, rank, doc_id and score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. Only scores above 0 count, and of equal ones the smaller
    doc_id comes first, null last. Rows of ``benchmark`` with the same item_id
    are one item with the terms of all of them. Items and documents without
    terms (null and empty texts too) have no results. Repeated documents each
    have their own rank.
    """
    items = checkpointed(benchmark.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    schema = T.StructType([items.schema["item_id"], T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = _search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow(), keep, schema)
        found = found.union(part) if part else found
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep).select("item_id", "rank", "doc_id", "score")
