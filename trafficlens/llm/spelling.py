"""Grouping of spelling variants: words that differ by a single edit.

Words of similar length that differ by one inserted, deleted or replaced
letter agree in their first half or in their last half. Words that agree in
one of them stand together in a bucket. There, they are laid out as matrices
of code points, padded to equal length on either side, and compared tile by
tile: a pair is one edit apart where its common beginning and its common end
together reach the longer length minus one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import CACHE_WORDS, KnownWords, checkpointed, find_words, slices

#: Code points that are compared in one step.
TILE = 1 << 21
#: Words of a bucket that one task compares with one another; larger buckets are cut into blocks.
BLOCK_WORDS = 20_000
_LATIN_LEAD = 0xC3


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 texts belong to A-Z, a-z or U+00C0 to U+00FF."""
    lower = data | 32
    lead = data == _LATIN_LEAD
    return ((lower >= 97) & (lower <= 122)) | lead | np.r_[False, lead][: len(data)]


def count_words(docs: DataFrame, prepare: Callable[[pa.Array], pa.Array] | None = None) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z lower-cased, and how often each occurs.

    ``prepare`` can take out what isn't to be counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts, counts = KnownWords(), [], np.zeros(0, np.int64)

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts)], ["word", "n"])

        for batch in batches:
            for part in slices(batch):
                texts_in = part.column("text")
                words = find_words(prepare(texts_in) if prepare else texts_in, lower=True, letters=latin_letters)
                numbers, new = known.number(words.hashes)
                texts += [words.word(i).lower() for i in new.tolist()]
                counts = np.r_[counts, np.zeros(len(new), np.int64)] + np.bincount(numbers, minlength=len(texts))
                if len(known) > CACHE_WORDS:
                    yield flush()
                    known, texts, counts = KnownWords(), [], np.zeros(0, np.int64)
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _buckets(words: DataFrame) -> DataFrame:
    """Each word once for every bucket in which a partner could stand.

    A bucket holds words of ``longer`` letters and of one letter less that
    agree in the first or the last half of ``longer``. Pairs that agree in
    both halves are left to the bucket of the first one, which ``first``
    tells by its hash.
    """
    sized = words.withColumn("size", F.length("word"))
    longer = sized.withColumn("longer", F.explode(F.array("size", F.col("size") + 1)))
    half = F.floor(F.col("longer") / 2).cast("int")
    start, end = F.substring("word", F.lit(1), half), F.substring("word", -half, half)
    first = F.xxhash64(start)
    sides = F.array(F.struct(F.xxhash64(F.lit("start"), "longer", start).alias("bucket"), F.lit(None).cast("long").alias("first")), F.struct(F.xxhash64(F.lit("end"), "longer", end).alias("bucket"), first.alias("first")))
    return longer.select("word", "n", "longer", F.inline(sides))


def _tiled(rows: DataFrame) -> DataFrame:
    """The rows with ``tile``, and ``side`` for those of a bucket that is cut into blocks.

    Each pair of blocks is a tile of its own. Only buckets over
    ``BLOCK_WORDS`` are cut, so the list of them is short.
    """
    large = rows.groupBy("bucket").agg(F.count("*").alias("n_words")).where(F.col("n_words") > BLOCK_WORDS)
    large = large.select("bucket", F.ceil(F.col("n_words") / BLOCK_WORDS).alias("blocks"))
    cut = rows.join(F.broadcast(large), "bucket", "left")
    block = F.pmod(F.xxhash64("word"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    tiles = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))).otherwise(
        F.transform(others, lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))
    )
    return cut.select("bucket", "word", "n", "longer", "first", F.coalesce(block, F.lit(0)).alias("block"), F.inline(tiles))


def single_edits(words: list[bytes], longer: int, first: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of words that are one edit apart, of which i has ``longer`` letters.

    The words have ``longer`` letters or one less, a byte for each. Pairs with
    equal ``first`` are left out.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    left = np.frombuffer(b"".join(w.ljust(longer, b"\0") for w in words), np.uint8).reshape(-1, longer)
    right = np.frombuffer(b"".join(w.rjust(longer, b"\0") for w in words), np.uint8).reshape(-1, longer)[:, ::-1]
    long = np.flatnonzero(sizes == longer)
    columns = max(1, min(len(words), TILE // longer))
    height = max(1, TILE // (longer * columns))
    for a in range(0, len(long), height):
        rows = long[a : a + height]
        for b in range(0, len(words), columns):
            begin = _common(left[rows], left[b : b + columns])
            near = begin + _common(right[rows], right[b : b + columns]) >= longer - 1
            near &= begin < longer
            i, j = np.nonzero(near)
            i, j = rows[i], j + b
            keep = (sizes[j] < longer) | (i < j)
            if first is not None:
                keep &= first[i] != first[j]
            if keep.any():
                yield i[keep], j[keep]


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of a and each row of b."""
    differ = a[:, None, :] != b[None, :, :]
    at = differ.argmax(-1)
    return np.where((at == 0) & ~differ[:, :, 0], a.shape[1], at)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): for each word with near ones, how many there are and the most frequent one.

    ``best`` is a struct of the negated count and the word, so the smallest
    is the most frequent one and, of equally frequent ones, the first.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups follow each other in order; the last one of a batch can go on in the next."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
            keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)]) if table.num_rows else np.zeros(1, np.int64)
            yield from _near_in_groups(table.slice(0, starts[-1]), starts)
            rest = table.slice(starts[-1])
        if rest is not None:
            yield from _near_in_groups(rest, np.array([0, rest.num_rows]))

    rows = _tiled(_buckets(words)).repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    found = rows.mapInArrow(compare, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def _near_in_groups(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Near words within each group of rows; groups begin at ``starts``, of which the last is the end."""
    sizes = np.diff(starts)
    if not len(sizes) or sizes.max() < 2:
        return
    longer, n, block = (table.column(c).to_numpy() for c in ("longer", "n", "block"))
    first, has_first = table.column("first").fill_null(0).to_numpy(), table.column("first").is_valid().to_numpy()
    names, out = table.column("word"), []
    for a, b in zip(starts[:-1][sizes > 1].tolist(), starts[1:][sizes > 1].tolist()):
        group = names.slice(a, b - a).to_pylist()
        between = block[a] != block[a:b]
        for i, j in single_edits([w.encode("latin-1") for w in group], int(longer[a]), first[a:b] if has_first[a] else None):
            if between.any():  # of two blocks, only pairs between them
                apart = block[a + i] != block[a + j]
                i, j = i[apart], j[apart]
            out.append((a + np.r_[i, j], a + np.r_[j, i]))
    if not out:
        return
    word, near = (np.concatenate(x) for x in zip(*out))
    # The rows of a word in one group, its most frequent near word first; ties are left to the grouping by Spark.
    order = np.lexsort((-n[near], word))
    word, near = word[order], near[order]
    runs = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    counts = np.diff(np.r_[runs, len(word)])
    top = n[near] == np.repeat(n[near[runs]], counts)
    near_counts = np.zeros(len(word), np.int64)
    near_counts[runs] = counts
    take = lambda rows: names.take(pa.array(rows)).combine_chunks()
    yield pa.RecordBatch.from_arrays([take(word[top]), pa.array(near_counts[top]), pa.array(n[near[top]]), take(near[top])], ["word", "n_near", "n", "near"])


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that the forms of a word lead to.

    Every step is at least twice as frequent as the one before, so there are
    no circles, and each round doubles the steps that are taken at once.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = checkpointed(roots.join(further, "root", "left"))
        if step.where("further IS NOT NULL").isEmpty():
            return roots
        roots = step.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame, min_chars: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """One row per frequent word: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters of ``min_chars`` or more that occur
    ``min_count`` times or more in all texts, A-Z lower-cased. ``n_near``
    words are one edit away. The most frequent of those is the ``form`` of
    the word if it is at least ``dominance`` times as frequent; of equally
    frequent ones it is the first in code-point order. ``root`` is where the
    forms of forms end, or the word itself. Null and empty texts have no
    words; repeated rows count as often as they occur.
    """
    words = checkpointed(count_words(docs).where((F.col("n") >= min_count) & (F.length("word") >= min_chars)))
    near = words.join(near_words(words), "word", "left")
    is_form = -F.col("best.n") >= dominance * F.col("n")
    table = checkpointed(
        near.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n"))
    )
    roots = follow(table.where("form IS NOT NULL"))
    return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
