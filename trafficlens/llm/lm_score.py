"""Cross-entropy difference of two n-gram language models.

A target model is counted on trusted documents and a background model on all
others; both are bigram models over the same vocabulary. A document's score
is the mean difference of their losses per word: the lower, the more it reads
like the trusted text. Its own words are left out of the counts that score it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .exchange import Totals, shards_for, sum_over_keys
from .ids import marked
from .words import chain, find_words, slices

#: Added to every count.
SMOOTHING = 0.05
#: Smallest hashes that tell the size of the vocabulary, to about two percent.
_SKETCH = 2048


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Number of words in all texts, and about how many of them are distinct."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, total = np.empty(0, np.uint64), 0
        for batch in batches:
            for part in slices(batch):
                hashes = find_words(part.column("text"), lower=True).hashes
                total += len(hashes)
                if len(least) == _SKETCH:
                    hashes = hashes[hashes < least[-1]]
                least = np.unique(np.concatenate([least, hashes]))[:_SKETCH]
        yield pa.RecordBatch.from_arrays([pa.array((least >> np.uint64(1)).astype(np.int64)), pa.array([total] + [0] * (len(least) - 1))[: len(least)]], ["hash", "words"])

    rows = docs.select("text").mapInArrow(measure, "hash long, words long").groupBy("hash").agg(F.sum("words").alias("words"))
    total = rows.agg(F.sum("words")).first()[0] or 0
    least = [r.hash for r in rows.select("hash").sort("hash").limit(_SKETCH).collect()]
    return total, len(least) if len(least) < _SKETCH else int((_SKETCH - 1) / (least[-1] / 2**63))


def score_cross_entropy(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``n_words``, ``is_target`` and ``score``.

    ``score`` is the target model's loss minus the background model's, in
    nats per word, A-Z lower-cased. ``trusted`` has the doc_id of the target
    documents. The first word of a text has no loss of its own, so null and
    empty texts and those of one word score 0; repeated rows give repeated
    results and count as often as they stand there.
    """
    words, vocabulary = corpus_size(docs)
    id_field = docs.schema["doc_id"]
    fields = T.StructType([id_field, T.StructField("n_words", T.LongType()), T.StructField("is_target", T.BooleanType())])

    def entries(part: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]:
        found = find_words(part.column("text"), lower=True)
        sizes = np.diff(found.bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        followed = np.flatnonzero(owner[1:] == owner[:-1])
        pairs = chain(found.hashes, 2)[followed] if len(followed) else np.empty(0, np.uint64)
        odd, bit = np.uint64(1 << 12), ~np.uint64(1 << 12)  # the lowest bit that is kept of a key: a context, or a pair of words
        keys = np.concatenate([found.hashes[followed] & bit, pairs | odd])
        target = np.array(part.column("is_marked").to_pylist(), bool)
        columns = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(target)], fields.names)
        return columns, np.r_[owner[followed], owner[followed]], keys, target.astype(np.uint64)

    def parts(target: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in trusted documents and in all."""
        return counts * target.astype(np.int64), counts

    def value(trusted_count: np.ndarray, count: np.ndarray, target: np.ndarray, counts: np.ndarray, kind: np.ndarray) -> np.ndarray:
        own = counts * target.astype(np.int64)
        added = np.where(kind, SMOOTHING, SMOOTHING * max(1, vocabulary))
        loss = np.log(count - trusted_count - (counts - own) + added) - np.log(trusted_count - own + added)
        return counts * np.where(kind, loss, -loss)

    totals = Totals(parts, ("sum", "sum"))
    rows = sum_over_keys(marked(docs.select("doc_id", "text"), trusted), entries, totals, value, fields, shards_for(2 * words))
    return rows.select("doc_id", "n_words", "is_target", (F.col("total") / F.greatest(F.col("n_words") - 1, F.lit(1))).alias("score"))
