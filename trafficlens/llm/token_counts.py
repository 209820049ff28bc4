"""Token counts for vocabularies that merge pieces of words by rank.

Only the number of tokens is wanted, so no token is ever built: distinct
words are held as ragged arrays of symbols, the best pair of every word is
merged at the same time, and the symbols that are left are counted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import CACHE_WORDS, KnownWords, find_words, slices

SPACE = "▁"
#: Longer words are merged one by one with a queue, which doesn't slow down with their length.
ARRAY_SYMBOLS = 128
_NEVER = np.int64(1) << 62
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


#: Shows whether a vocabulary changes text beyond its spaces.
_PROBE = "ﬁ\u00c1①\t\n  Ａ\u00a0x \u0001"


class PieceCounter:
    """Numbers of tokens for one vocabulary; words that it has counted are kept."""

    def __init__(self, path: str):
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        p = self.processor
        special = {i for i in range(len(p)) if p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i)}
        pieces = {p.id_to_piece(i): i for i in range(len(p)) if i not in special}
        self.size = len(p)
        order = sorted(pieces.values(), key=lambda i: (-p.get_score(i), i))
        rank = {i: r for r, i in enumerate(order)}
        joined = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                left, right = pieces.get(piece[:k]), pieces.get(piece[k:])
                if left is not None and right is not None:
                    joined[left * (self.size + 5) + right] = i
        self.keys = np.array(sorted(joined), np.int64)
        self.merged = np.array([joined[k] for k in self.keys.tolist()], np.int64)
        self.ranks = np.array([rank[i] for i in self.merged.tolist()], np.int64)
        #: Words can be counted apart unless a piece reaches over the space between them.
        self.splits = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.plain = p.normalize(_PROBE) == SPACE + _PROBE.replace(" ", SPACE)
        #: By code point: its piece, or a number beyond the pieces that says how many bytes stand for it.
        self.symbols = np.full(0x110000, self.size + 4, np.int64)
        for size, below in ((3, 0x10000), (2, 0x800), (1, 0x80)):
            self.symbols[:below] = self.size + size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.forget()

    def forget(self) -> None:
        self.known, self.counts = KnownWords(), np.empty(0, np.int64)

    def pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and the piece that it makes; _NEVER where it makes none."""
        key = left * (self.size + 5) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.ranks[at], _NEVER), self.merged[at]

    def count(self, words: Sequence[str]) -> np.ndarray:
        """Number of tokens of each word."""
        out = np.zeros(len(words), np.int64)
        long = [i for i, word in enumerate(words) if len(word) > ARRAY_SYMBOLS]
        for i in long:
            out[i] = self.count_long(words[i])
        short = np.setdiff1d(np.arange(len(words)), long)
        self.merge_all([words[i] for i in short], out, short)
        return out

    def symbols_of(self, text: str) -> np.ndarray:
        return self.symbols[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def merge_all(self, words: Sequence[str], out: np.ndarray, index: np.ndarray) -> None:
        """Merge the lowest-ranked, leftmost pair of every word at once until none is left."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols, owner = self.symbols_of("".join(words)), np.repeat(index, sizes)
        np.add.at(out, owner[symbols >= self.size], symbols[symbols >= self.size] - self.size - 1)
        while len(symbols):
            rank, made = np.full(len(symbols), _NEVER), np.zeros(len(symbols), np.int64)
            rank[:-1], made[:-1] = self.pair(symbols[:-1], symbols[1:])
            rank[:-1][owner[:-1] != owner[1:]] = _NEVER
            while True:
                starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                place = np.where(rank < _NEVER, rank * len(symbols) + np.arange(len(symbols)), _NEVER)
                best = np.minimum.reduceat(place, starts)
                done = best == _NEVER
                lengths = np.diff(np.r_[starts, len(symbols)])
                out[owner[starts[done]]] += lengths[done]
                at = best[~done] % len(symbols)
                if not len(at):
                    return
                symbols[at] = made[at]
                keep = np.repeat(~done, lengths)
                keep[at + 1] = False
                new = np.cumsum(keep)[at] - 1
                symbols, owner, rank, made = symbols[keep], owner[keep], rank[keep], made[keep]
                for i in (new, new[new > 0] - 1):
                    right = np.minimum(i + 1, len(symbols) - 1)
                    rank[i], made[i] = self.pair(symbols[i], symbols[right])
                    rank[i[(owner[i] != owner[right]) | (right == i)]] = _NEVER

    def count_long(self, word: str) -> int:
        """The same merges for one long word, from a queue of pairs."""
        characters = self.symbols_of(word).tolist()
        total = sum(max(0, s - self.size - 1) for s in characters) + len(characters)
        symbols = dict(enumerate(characters))
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        codes = np.array(characters, np.int64)
        ranks, made = self.pair(codes[:-1], codes[1:])
        queue = [(r, i, m, characters[i], characters[i + 1]) for i, (r, m) in enumerate(zip(ranks.tolist(), made.tolist())) if r < _NEVER]
        heapify(queue)
        while queue:
            _, i, piece, left, right = heappop(queue)
            j = after[i] if i in symbols else None
            if j is None or symbols[i] != left or symbols.get(j) != right:
                continue
            symbols[i] = piece
            del symbols[j]
            total -= 1
            after[i] = after[j]
            if after[j] < len(word):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(word):
                    rank, made = self.pair(np.array([symbols[a]]), np.array([symbols[b]]))
                    if rank[0] < _NEVER:
                        heappush(queue, (int(rank[0]), a, int(made[0]), symbols[a], symbols[b]))
        return total

    def count_whole(self, text: str) -> int:
        """Number of tokens of one text of any form."""
        text = self.processor.normalize(text) if text else ""
        return int(self.count(_WORDS.findall(text) if self.splits else [text] * bool(text)).sum())

    def count_texts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text.

        Words between single spaces are counted once each, new ones
        together. Texts with other spacing are counted on their own.
        """
        if len(self.known) >= CACHE_WORDS:
            self.forget()
        words = find_words(column, b" ")
        numbers, places = self.known.number(words.hashes)
        self.counts = np.concatenate([self.counts, self.count([SPACE + words.word(i).decode() for i in places.tolist()])])
        sums = np.r_[0, np.cumsum(self.counts[numbers])][words.bounds]
        out = np.diff(sums)
        spaces, sizes = np.diff(np.r_[0, np.cumsum(words.data == 32)][words.texts]), np.diff(words.texts)
        even = spaces == np.maximum(np.diff(words.bounds) - 1, 0)
        for i in np.flatnonzero(sizes > 0).tolist():
            if not (even[i] and self.plain and self.splits) or SPACE.encode() in words.text(i):
                out[i] = self.count_whole(words.text(i).decode())
        return out


@lru_cache(2)
def piece_counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of sentencepiece for the model, by default
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR, without special
    tokens. Null and empty texts have none; repeated rows give repeated
    results. One pass over whole texts, without a shuffle.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(path)
        for batch in batches:
            for part in slices(batch):
                column = part.column("text")
                sizes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(counter.count_texts(column))], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
