"""Packing of tokenised documents into training sequences of fixed length.

Documents are cut into full sequences and a remainder. Remainders are packed
by minimum bin slack: of all remaining lengths, a subset-sum program over
bitsets picks the multiset that fills the next sequence closest to its
capacity. Each task packs the documents it reads, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import CACHE_WORDS, KnownWords, Words, find_words, slices

#: How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Remainders that a task holds before it packs them.
WINDOW_PIECES = 8_000
#: Bytes that can begin white space.
_DOUBTFUL = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])
ID_BYTES = 4


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    A single space before a word always begins a token, so a text is put
    together from its words' ids, which are kept; new words are encoded
    together. Texts with more white space around a space are encoded whole.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.begins_word = np.zeros(len(ranks) + 1, bool)
        self.begins_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.forget()

    def forget(self) -> None:
        self.known = KnownWords()
        self.ids, self.starts = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def learn(self, words: Words, places: np.ndarray, unspaced: np.ndarray) -> None:
        """Encode new words, each at its place in ``words``, and keep their ids."""
        spaced = places[~unspaced[places]]
        ids = np.array(self.encoding.encode_ordinary("".join(" " + words.word(i).decode() for i in spaced.tolist())), "<u4")
        sizes = np.empty(len(places), np.int64)
        begins = np.flatnonzero(self.begins_word[ids])
        sizes[~unspaced[places]] = np.diff(np.r_[begins, len(ids)])
        parts, done = [], 0
        for k in np.flatnonzero(unspaced[places]).tolist():  # the first words of texts, which have no space before them
            before = int(sizes[:k][~unspaced[places[:k]]].sum())
            first = np.array(self.encoding.encode_ordinary(words.word(places[k]).decode()), "<u4")
            sizes[k] = len(first)
            parts += [ids[done:before], first]
            done = before
        self.ids = np.concatenate([self.ids, *parts, ids[done:]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, column: pa.Array) -> list[bytes]:
        """Ids of each text; the end-of-text string counts as its own token."""
        if len(self.known) >= CACHE_WORDS:
            self.forget()
        words = find_words(column, b" ")
        whole = np.zeros(len(column), bool)
        spaces = np.flatnonzero(words.data == 32)
        after = np.r_[words.data, 32][spaces + 1]
        doubtful = spaces[_DOUBTFUL[after] | np.isin(spaces + 1, words.texts)]
        for at, text in zip(doubtful.tolist(), (np.searchsorted(words.texts, doubtful, "right") - 1).tolist()):
            if not whole[text]:
                following = words.data[at + 1 : min(at + 5, words.texts[text + 1])].tobytes().decode("utf-8", "ignore")[:1]
                whole[text] = not following or following.isspace()
        unspaced = np.isin(words.starts, words.texts)
        numbers, places = self.known.number(words.hashes ^ unspaced.astype(np.uint64))
        self.learn(words, places, unspaced)
        begins = self.starts[numbers]
        sizes = self.starts[numbers + 1] - begins
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.r_[0, ends][words.bounds]
        out = []
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if whole[i] or END_OF_TEXT.encode() in words.text(i):
                out.append(np.array(self.encoding.encode(words.text(i).decode(), allowed_special="all"), "<u4").tobytes())
            else:
                out.append(ids[a:b].tobytes())
        return out


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """Encoder for a rank file (a base64 token and its rank in each line)."""
    return Encoder(path)


def fill_window(counts: Counter, capacity: int) -> Counter:
    """The multiset of lengths, among ``counts``, whose sum is closest to the capacity from below.

    The longest length is always part of it, so every window makes progress.
    Bit i of a set says that sum i can be reached; the sets after each group
    of equal lengths are kept and read backwards to find how many were used.
    """
    longest = max(counts)
    picked = Counter({longest: 1})
    capacity -= longest
    full, reached, steps = (1 << (capacity + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left = min(counts[length] - (length == longest), capacity // length)
        size = 1
        while left > 0:
            size = min(size, left)
            steps.append((length, size, reached))
            reached |= (reached << (length * size)) & full
            left -= size
            size *= 2
        if reached >> capacity:
            break
    total = reached.bit_length() - 1
    for length, size, before in reversed(steps):
        if not before >> total & 1:
            picked[length] += size
            total -= length * size
    return picked


def pack_lengths(counts: Counter, capacity: int) -> Iterator[tuple[Counter, int]]:
    """Windows that use up all lengths, each with how often it is repeated."""
    counts = Counter({k: v for k, v in counts.items() if v > 0})
    while counts:
        window = fill_window(counts, capacity)
        times = min(counts[length] // n for length, n in window.items())
        yield window, times
        for length, n in window.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    A document's tokens are those of its text and then ``end_id``; ``ids``
    holds a piece's tokens as little-endian unsigned 32-bit integers. Every
    token lies in exactly one piece, and pieces follow each other in their
    sequence from offset 0 without a gap. ``ranks_path`` names the tokenizer's
    rank file, by default ``byte_bpe_50k.tiktoken`` in the folder
    TOKENIZER_DIR. Null and empty texts are one piece with the end token;
    repeated rows are packed like any others.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    id_field = docs.schema["doc_id"]
    names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    kinds = (id_field.dataType, T.LongType(), T.LongType(), T.BinaryType(), T.LongType(), T.LongType(), T.LongType())
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)])
    width = capacity * ID_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        sequence = TaskContext.get().partitionId() << 40  # room for the sequences of each task
        end = np.array([end_id], "<u4").tobytes()
        id_type = None
        waiting: defaultdict[int, deque] = defaultdict(deque)
        held = 0
        rows: list[tuple] = []

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            kinds = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            """Pack what waits; before the end, windows that aren't full wait for more."""
            nonlocal sequence, held
            for window, times in list(pack_lengths(Counter({k: len(v) for k, v in waiting.items()}), capacity)):
                if not last and sum(k * n for k, n in window.items()) < capacity:
                    continue
                for _ in range(times):
                    offset = 0
                    for length, n in window.items():
                        for _ in range(n):
                            doc_id, start, ids, total = waiting[length].popleft()
                            rows.append((doc_id, start, length, ids, total, sequence, offset))
                            offset += length
                            held -= 1
                    sequence += 1
                    if len(rows) >= 4096:
                        yield table()

        for batch in batches:
            id_type = batch.column("doc_id").type
            for part in slices(batch):
                encoded = tokens.encode(part.column("text"))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                    ids += end
                    total = len(ids) // ID_BYTES
                    for at in range(0, len(ids), width):
                        piece = ids[at : at + width]
                        if len(piece) == width:
                            rows.append((doc_id, at // ID_BYTES, capacity, piece, total, sequence, 0))
                            sequence += 1
                        else:
                            waiting[len(piece) // ID_BYTES].append((doc_id, at // ID_BYTES, piece, total))
                            held += 1
                        if len(rows) >= 4096:
                            yield table()
                if held >= WINDOW_PIECES:
                    yield from packed(last=False)
                    if held >= WINDOW_PIECES:
                        yield from packed(last=True)
        yield from packed(last=True)
        if rows:
            yield table()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
