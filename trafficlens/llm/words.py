"""Helpers for work on words, shared by the operators.

A word is a run of bytes without separators. Words of many texts are found
and hashed together with array operations; the hashes are the same in every
process, so partial results of different tasks meet on equal keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from trafficlens.sources.storage import bytes_of

SHINGLE_WORDS = 5
WHITE_SPACE = b" \t\n\r\v\f"
#: Distinct words that a worker remembers before it starts anew.
CACHE_WORDS = 400_000
#: Bytes of text whose words are hashed in one step.
BLOCK_BYTES = 1 << 20
#: Most bytes of rows that a task hands to Python at once.
BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_FOLD = np.uint64(32)
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(size: int, up: bool) -> np.ndarray:
    """The first powers of the hash's base or of its inverse, modulo 2**64."""
    if len(_powers[up]) < size:
        steps = np.full(max(size, BLOCK_BYTES), _BASE if up else _INVERSE)
        steps[0] = 1
        _powers[up] = np.cumprod(steps)
    return _powers[up][:size]


@dataclass
class Words:
    """The words of several texts, one after the other."""

    data: np.ndarray
    #: Where each text begins in ``data``, and where the last one ends.
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Where each text begins among the words, and where the last one ends.
    bounds: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def text(self, i: int) -> bytes:
        return self.data[self.texts[i] : self.texts[i + 1]].tobytes()

    def of(self, i: int) -> np.ndarray:
        """Hashes of one text's words, in order."""
        return self.hashes[self.bounds[i] : self.bounds[i + 1]]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that any part of them can be used."""
    values = (values ^ (values >> _FOLD)) * _BASE
    return values ^ (values >> _FOLD)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a string column, and where each begins and the last one ends. Null is an empty text."""
    column = pa.concat_arrays([pc.fill_null(column.cast(pa.large_binary()), b"")])
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(column: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False, letters: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """Words of each text in a string column; ``lower`` makes A-Z equal to a-z. Null is an empty text.

    ``letters`` tells which bytes belong to words, where a list of separators can't.
    """
    data, texts = utf8(column)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    solid = letters(data) if letters else inside[data]
    edges = texts[(texts > 0) & (texts < len(data))]
    joined = solid[1:] & solid[:-1]
    joined[edges - 1] = False
    starts = np.flatnonzero(solid & ~np.r_[False, joined][: len(data)])
    ends = np.flatnonzero(solid & ~np.r_[joined, False][: len(data)]) + 1
    hashes = np.empty(len(starts), np.uint64)
    values, first = _LOWER_VALUES if lower else _VALUES, 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, np.searchsorted(ends, begin + BLOCK_BYTES, "right"))
        size = ends[last - 1] - begin
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[begin : begin + size]] * _power(size, True), out=sums[1:])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        hashes[first:last] = (sums[b] - sums[a]) * _power(size, False)[a]
        first = last
    return Words(data, texts, starts, ends, mixed(hashes), np.searchsorted(starts, texts))


class KnownWords:
    """Numbers distinct words, by their hashes, in the order in which they are first met."""

    def __init__(self) -> None:
        self.keys, self.order = np.empty(0, np.uint64), np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and where those stand that weren't known yet."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.keys):
            new = self.keys[np.minimum(at, len(self.keys) - 1)] != distinct
        numbers = np.empty(len(distinct), np.int64)
        numbers[~new] = self.order[at[~new]]
        numbers[new] = len(self.keys) + np.arange(new.sum())
        self.keys, self.order = np.insert(self.keys, at[new], distinct[new]), np.insert(self.order, at[new], numbers[new])
        return numbers[inverse], first[new]


def chain(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive elements."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _BASE
        out += hashes[k : k + n]
    return mixed(out)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct five-word shingles of each text, A-Z lower-cased.

    A text of fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    words = find_words(column, lower=True)
    flat = chain(words.hashes, SHINGLE_WORDS)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            part = np.sort(flat[a : b - SHINGLE_WORDS + 1])
            same = part[1:] == part[:-1]
            yield part[np.r_[True, ~same]] if same.any() else part
        else:
            yield chain(words.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64)


def slices(batch: pa.RecordBatch, limit: int = BLOCK_BYTES, name: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``limit`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def limit_batches(spark: SparkSession) -> None:
    """Let the session's tasks hand rows to Python in small batches.

    By default a batch can hold all texts that a task reads, in Spark and in
    Python at the same time. Operators cut batches into ``slices`` anyway, so
    large ones only take memory, which both keep for later tasks.
    """
    if bytes_of(spark, spark.conf.get(_BATCH_LIMIT)) > BATCH_BYTES:
        spark.conf.set(_BATCH_LIMIT, str(BATCH_BYTES))


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[bytes | None]:
    """UTF-8 bytes of a text column."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder, so that lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def checkpoint_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a folder under the warehouse where that is unset."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
