"""Rule-based quality filter with a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed word n-grams are counted over all documents,
one of trusted text and one of the raw corpus. A document's mean log ratio
tells whether it reads more like the one or the other. The threshold comes
from the trusted documents themselves: each is compared with the counts of
all others. Plain rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ids import having, marked
from .words import WHITE_SPACE, Words, chain, find_words, slices

BUCKETS = 1 << 14
#: Share of trusted documents whose ratio may lie below the threshold's starting point.
LOW_QUANTILE = 0.01
#: How far below that quantile (nats per n-gram) a document is still kept.
MARGIN = 0.02
_SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, and of each word with the next one; -1 where a text ends."""
    single = (chain(words.hashes, 1) % np.uint64(BUCKETS)).astype(np.int64)
    double = np.full(len(single), -1)
    double[:-1] = chain(words.hashes, 2) % np.uint64(BUCKETS)
    double[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = -1
    return single, double


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur twice or more in the text."""
    windows = chain(hashes, size)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(size):
        covered[k : k + len(windows)] |= again
    return int(covered.sum())


def text_statistics(text: bytes, hashes: np.ndarray) -> tuple[int, ...]:
    """The numbers named in STATISTICS for one text and its word hashes."""
    solid = text.translate(None, WHITE_SPACE)
    characters = len(solid) if solid.isascii() else len(solid.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(hashes), characters, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(hashes)


def count_ngrams(docs: DataFrame, trusted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts per bucket over the trusted documents and over all documents.

    Each task sums its documents into two arrays of fixed length, so the
    shuffle and the result are bounded by the number of buckets.
    """
    schema = "bucket int, target long, raw long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, raw = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                good = np.repeat(np.array(part.column("is_marked").to_pylist(), bool), np.diff(words.bounds))
                for buckets in _ngrams(words):
                    raw += np.bincount(buckets[buckets >= 0], minlength=BUCKETS)
                    target += np.bincount(buckets[good & (buckets >= 0)], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(target[used]), pa.array(raw[used])], ["bucket", "target", "raw"])

    rows = marked(docs.select("doc_id", "text"), trusted).select("text", "is_marked").mapInArrow(count, schema).groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")).collect()
    target, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row in rows:
        target[row.bucket], raw[row.bucket] = row.target, row.raw
    return target, raw


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of the two smoothed multinomials' ratio per bucket; zero without trusted text."""
    if not target.sum():
        return np.zeros(BUCKETS)
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def left_out_ratio(buckets: np.ndarray, target: np.ndarray, raw: np.ndarray) -> float:
    """Mean log ratio of a trusted document's n-grams, without their own share in the trusted counts."""
    if not len(buckets):
        return 0.0
    used, counts = np.unique(buckets, return_counts=True)
    trusted = np.log((target[used] - counts + 1) / (target.sum() - len(buckets) + BUCKETS))
    return float(counts @ (trusted - np.log((raw[used] + 1) / (raw.sum() + BUCKETS))) / len(buckets))


def measure_documents(docs: DataFrame, target: np.ndarray, raw: np.ndarray, left_out: bool = False) -> DataFrame:
    """One row per document: its statistics, ``ratio`` and ``base_failed``.

    With ``left_out``, all documents are trusted ones, and each is compared
    with the counts of the others.
    """
    ratios = log_ratios(target, raw)
    fields = [T.StructField(name, T.LongType()) for name in STATISTICS]
    schema = T.StructType([docs.schema["doc_id"], *fields, T.StructField("ratio", T.DoubleType())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                rows = [text_statistics(words.text(i), words.of(i)) for i in range(part.num_rows)]
                single, double = _ngrams(words)
                if left_out:
                    both = [np.r_[single[a:b], double[a:b]] for a, b in zip(words.bounds, words.bounds[1:])]
                    scores = [left_out_ratio(x[x >= 0], target, raw) for x in both]
                else:
                    sums = np.diff(np.r_[0, np.cumsum(ratios[single] + np.where(double < 0, 0, ratios[double]))][words.bounds])
                    scores = sums / np.maximum(2 * np.diff(words.bounds) - 1, 1)
                columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, pa.array(scores, pa.float64())], ["doc_id", *STATISTICS, "ratio"])

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select("doc_id", "text").mapInArrow(measure, schema).withColumn("base_failed", failed)


def least_ratio(docs: DataFrame, trusted: DataFrame, target: np.ndarray, raw: np.ndarray) -> float:
    """Threshold that nearly all trusted documents would reach if they weren't known to be trusted.

    Without trusted documents that pass the base rules there is none. The
    quantile is taken from counts of ratios cut to four places, so it is the
    same in every run.
    """
    measured = measure_documents(having(docs.select("doc_id", "text"), trusted), target, raw, left_out=True)
    counts = measured.where("NOT base_failed").groupBy(F.floor(F.col("ratio") * 10_000).alias("cut")).count().toPandas().sort_values("cut")
    if counts.empty:
        return -np.inf
    below = counts["count"].cumsum().to_numpy()
    return counts["cut"].iloc[np.searchsorted(below, LOW_QUANTILE * below[-1])] / 10_000 - MARGIN


def apply_quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per document: its statistics, ``ratio``, ``base_failed`` and ``kept``.

    A document fails the base rules with under 50 words or with more than
    half of its words in repeated three-word windows. Of the others, those
    whose mean log ratio reaches ``least_ratio`` are kept. ``trusted`` has
    the doc_id of trusted documents. Null and empty texts have no words and
    fail; repeated rows give repeated results.
    """
    target, raw = count_ngrams(docs, trusted)
    kept = ~F.col("base_failed") & (F.col("ratio") >= float(least_ratio(docs, trusted, target, raw)))
    return measure_documents(docs, target, raw).withColumn("kept", kept)
