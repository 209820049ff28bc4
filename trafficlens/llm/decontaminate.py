"""Search of documents for passages of evaluation items.

Windows as long as an item are compared by SimHash fingerprints. The
fingerprints of all items are indexed in blocks, one more than the Hamming
radius, so at least one block of every fingerprint within the radius is equal
and none is missed. Weighted shingles of the texts then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from .words import SHINGLE_WORDS, Words, chain, find_words, slices

RADIUS = 15
#: Items that are sent to the tasks at once; more are searched for in turn.
BLOCK_ITEMS = 20_000
#: Windows that are placed in one step.
STEP_WINDOWS = 1 << 18
_BLOCKS = RADIUS + 1
_BLOCK_BITS = 64 // _BLOCKS


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """SimHash of some words: for each of 64 bits, what most of them have."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).view(np.uint64)[0]


class ItemIndex:
    """Fingerprints and shingles of evaluation items."""

    def __init__(self, texts: list[str], total: int, shared: tuple[np.ndarray, np.ndarray]):
        """Index of some of ``total`` items; ``shared`` are the sorted shingles that several of all items have, and how many."""
        words = find_words(pa.array(texts, pa.string()), lower=True)
        sets = [np.unique(chain(words.of(i), SHINGLE_WORDS)) for i in range(len(texts))]
        self.sizes = np.diff(words.bounds)
        self.shingles, counts = shared
        self.rare = np.log1p(total)
        self.weights = np.log1p(total / counts)
        self.sets = sets
        flat = [chain(words.of(i), SHINGLE_WORDS) for i in range(len(texts))]
        places = np.concatenate([np.arange(len(x)) for x in flat] or [np.empty(0, np.int64)])
        owners, keys = np.repeat(np.arange(len(flat)), [len(x) for x in flat]), np.concatenate([*flat, np.empty(0, np.uint64)])
        #: Where a shingle stands in an item and how long that is; items that agree in both place the same windows.
        widths = self.sizes[owners]
        order = np.lexsort((widths, places, keys))
        keys, places, widths = keys[order], places[order], widths[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (places[1:] != places[:-1]) | (widths[1:] != widths[:-1])][: len(keys)]
        self.keys, self.places, self.widths = keys[new], places[new], widths[new]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        used = [i for i in range(len(texts)) if len(flat[i])]
        self.items = np.array(used, np.int64)
        self.prints = np.array([fingerprint(words.of(i)) for i in used], np.uint64)
        self.blocks = []
        for k in range(_BLOCKS):
            values = self.block(self.prints, k)
            order = np.argsort(values, kind="stable")
            self.blocks.append((order, np.searchsorted(values[order], np.arange((1 << _BLOCK_BITS) + 1))))

    @staticmethod
    def block(prints: np.ndarray, k: int) -> np.ndarray:
        return ((prints >> np.uint64(k * _BLOCK_BITS)) & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.int64)

    def near(self, print_: np.uint64) -> np.ndarray:
        """Items whose fingerprint differs in RADIUS bits or fewer."""
        parts = []
        for k, (order, starts) in enumerate(self.blocks):
            value = int(self.block(print_, k))
            parts.append(order[starts[value] : starts[value + 1]])
        found = np.unique(np.concatenate(parts))
        return self.items[found[np.bitwise_count(self.prints[found] ^ print_) <= RADIUS]]

    def weight(self, shingles: np.ndarray) -> float:
        """Sum of weights; shingles that few items have weigh more."""
        if not len(self.shingles):
            return float(self.rare * len(shingles))
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return float(np.where(self.shingles[at] == shingles, self.weights[at], self.rare).sum())

    def similarity(self, shingles: np.ndarray, item: int) -> float:
        """Weighted share of common shingles among all of both."""
        common = self.weight(np.intersect1d(shingles, self.sets[item], assume_unique=True))
        return common / (self.weight(shingles) + self.weight(self.sets[item]) - common)

    def windows(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, begin, end) of item-sized windows that could match.

        A window without any shingle of an item has no similarity to it, so
        each shared shingle places one window, where the item would lie.
        """
        shingles = chain(words.hashes, SHINGLE_WORDS)
        hits = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        low, high = np.searchsorted(self.keys, shingles[hits], "left"), np.searchsorted(self.keys, shingles[hits], "right")
        text = np.searchsorted(words.bounds, hits, "right") - 1
        inside = (high > low) & (hits + SHINGLE_WORDS <= words.bounds[text + 1])
        hits, text, low, counts = hits[inside], text[inside], low[inside], (high - low)[inside]
        ends, first = np.cumsum(counts), 0
        spans, most = np.empty(0, np.int64), int(self.widths.max(initial=0)) + 1
        while first < len(hits):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] - counts[first] + STEP_WINDOWS, "right")))
            hit = np.repeat(np.arange(first, last), counts[first:last])
            at = low[hit] + np.arange(len(hit)) - (ends[hit] - counts[hit] - ends[first] + counts[first])
            begin = np.maximum(words.bounds[text[hit]], hits[hit] - self.places[at])
            end = np.minimum(words.bounds[text[hit] + 1], hits[hit] - self.places[at] + self.widths[at])
            spans = np.unique(np.r_[spans, begin * most + end - begin])
            first = last
        begin, end = spans // most, spans // most + spans % most
        return zip((np.searchsorted(words.bounds, begin, "right") - 1).tolist(), begin.tolist(), end.tolist())


def shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that two or more items have, and how many have each. All others weigh the same."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True)
                sets = [np.unique(chain(words.of(i), SHINGLE_WORDS)) for i in range(part.num_rows)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64))], ["shingle"])

    counts = items.select("text").mapInArrow(split, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow()
    keys = counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], counts["n"].to_numpy()[order]


def find_passages(docs: DataFrame, items: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, start_word, n_words, similarity.

    A window of the document has to share ``min_similarity`` of the weighted
    five-word shingles with the item, A-Z lower-cased; the best window is
    given. Whole texts are searched without a shuffle. Items under five
    words have no shingle and are never found, null texts hold nothing, and
    repeated rows give repeated results.
    """
    items = items.where("text IS NOT NULL")
    total = items.count()
    blocks = -(-total // BLOCK_ITEMS)
    shared = shared_shingles(items)
    schema = T.StructType([docs.schema["doc_id"], items.schema["item_id"], T.StructField("start_word", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("similarity", T.DoubleType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        if rows:
            part = _search(docs, [r.item_id for r in rows], ItemIndex([r.text for r in rows], total, shared), schema, min_similarity)
            found = part if blocks == 1 else found.union(part)
    return found


def _search(docs: DataFrame, ids: list, index: ItemIndex, schema: T.StructType, min_similarity: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True)
                best: dict[tuple[int, int], tuple] = {}
                for text, begin, end in index.windows(words):
                    inside = words.hashes[begin:end]
                    near = index.near(fingerprint(inside))
                    shingles = np.unique(chain(inside, SHINGLE_WORDS))
                    for item in near.tolist():
                        similarity = index.similarity(shingles, item)
                        if similarity >= min_similarity:
                            match = (similarity, int(words.bounds[text]) - begin, end - begin)
                            best[text, item] = max(match, best.get((text, item), match))
                keys = sorted(best)
                texts = pa.array([t for t, _ in keys], pa.int64())
                columns = [part.column("doc_id").take(texts), [ids[i] for _, i in keys], [-best[k][1] for k in keys], [best[k][2] for k in keys], [best[k][0] for k in keys]]
                kinds = [None, to_arrow_type(schema["item_id"].dataType), pa.int64(), pa.int64(), pa.float64()]
                if keys:
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(search, schema)
