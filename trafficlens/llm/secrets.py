"""Scan of texts for credentials.

Three patterns find keys by their form. A fourth kind, ``guess``, looks at
every value that stands after a credential word and keeps those that are
expensive to guess: the value is cut into words, dates, repeats, keyboard
walks and brute-force spans so that the product of the parts' guesses is
smallest, which is what a good guesser would try first. The words are those
that people put into passwords and those that are frequent in the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .spelling import count_words
from .words import checkpointed, slices

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Credential words with a value behind them, more widely than ``assign``: further names, any printable value.
#: A value in quotes ends at the matching one, any other at white space or a quote.
_CONTEXT = re.compile(
    r"""(?:passw(?:or)?d|passphrase|passcode|pwd|secret|token|api[_-]?key|private[_-]?key|access[_-]?key|credentials?)["']?\x20*(?:[:=]|\bis\b)\x20*"""
    r"""(?:"(?!\s)((?:[^"\\\n]|\\.)+)(?<!\s)"|'(?!\s)((?:[^'\\\n]|\\.)+)(?<!\s)'|["']?([!#-&(-~]+))""",
    re.I | re.A,
)
#: One of these is in every text that the two patterns above match.
_NEEDED = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "key", "credential")

#: Words that people put into passwords and placeholders, most common first.
WORDS = """password admin user test secret token example changeme welcome login letmein default
your key api my the pass word dragon monkey master hello love sunshine princess football baseball
shadow superman batman trustno flower iloveyou summer winter spring autumn monday friday january
december secure private public access account system server database root guest demo sample
placeholder insert here value string none null true false qwerty computer internet service client
company office family michael jennifer jordan michelle charlie andrew daniel thomas robert freedom
whatever cheese coffee cookie pepper ginger hunter ranger killer soccer hockey tiger eagle purple
orange silver golden diamond star money magic lucky happy angel baby xxx abc""".split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_RANKS = {word: rank for rank, word in enumerate(WORDS, 2)}
#: Words of the corpus that a guesser knows: so many of the most frequent, of at most so many letters.
CORPUS_WORDS, LONGEST_WORD = 30_000, 20
_PLAIN = str.maketrans("@4301!$5+7", "aaeoiisstt")
_WALKS = {a + b for row in KEY_ROWS for a, b in zip(row, row[1:])} | {b + a for row in KEY_ROWS for a, b in zip(row, row[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
_BEHIND_IS = re.compile(r"\bis\x20*$", re.I)


def _character_bits(value: str) -> float:
    """Bits of one character drawn from the classes that the value uses."""
    size = 26 * any("a" <= c <= "z" for c in value) + 26 * any("A" <= c <= "Z" for c in value)
    return log2(max(10, size + 10 * any(c.isdigit() for c in value) + 33 * any(not c.isalnum() for c in value)))


def known_words(docs: DataFrame, size: int = CORPUS_WORDS) -> dict[str, int]:
    """Rank of each word that a guesser tries: ``WORDS`` first, then the most frequent ones of all texts, at most ``size``.

    Values behind credential words don't count, so a secret that stands in
    many documents doesn't become a word.
    """

    def without_values(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        return pa.array([_CONTEXT.sub(" ", t) if t and _may_hold(t) else t for t in texts], pa.string())

    counts = count_words(docs, without_values).where(F.length("word").between(3, LONGEST_WORD) & (F.col("n") > 1))
    counts = checkpointed(counts.withColumn("level", F.floor(16 * F.log2("n"))))
    # Only levels that fit in as a whole are fetched, so the tasks never send more words than are used.
    levels = sorted(((row.level, row["count"]) for row in counts.groupBy("level").count().collect()), reverse=True)
    whole = [level for (level, _), total in zip(levels, accumulate(n for _, n in levels)) if total <= size]
    rows = counts.where(F.col("level") >= whole[-1]).select("word", "n").collect() if whole else []
    return {row.word: rank for rank, row in enumerate(sorted(rows, key=lambda r: (-r.n, r.word)), len(WORDS) + 2)} | _RANKS


def _may_hold(text: str) -> bool:
    """Whether a credential word can be in a text."""
    lower = text.lower()
    return any(word in lower for word in _NEEDED)


def guess_bits(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """Base-two logarithm of the guesses that the cheapest segmentation needs; ``ranks`` has the known words.

    ``best[i]`` is the least cost of the first ``i`` characters. A part
    costs the logarithm of its guesses, and one bit for being a part of its
    own, so that a string isn't cheaper for being cut up.
    """
    n, bits = len(value), _character_bits(value)
    lower = value.lower()
    plain = lower.translate(_PLAIN)
    dates = {(m.start(), m.end()) for i in range(n) if (m := _DATE.match(value, i))}
    ends: dict[int, list[int]] = {}
    for a, b in dates:
        ends.setdefault(b, []).append(a)
    best = [0.0] * (n + 1)
    run = walk = 0  # where the repeat and the keyboard walk that reach the last character began
    for i in range(1, n + 1):
        cost = best[i - 1] + bits
        for k in range(3, min(i, LONGEST_WORD) + 1):
            part = plain[i - k : i]
            if part in ranks:
                changed = (lower[i - k : i] != part) + (value[i - k : i] != lower[i - k : i])
                cost = min(cost, best[i - k] + 1 + log2(ranks[part]) + 2 * changed)
        if i > 1 and value[i - 1] != value[i - 2]:
            run = i - 1
        if i > 1 and lower[i - 2 : i] not in _WALKS:
            walk = i - 1
        if i - run >= 3:
            cost = min(cost, best[run] + 1 + bits + log2(i - run))
        if i - walk >= 3:
            cost = min(cost, best[walk] + 1 + log2(2 * sum(map(len, KEY_ROWS))) + log2(i - walk))
        for a in ends.get(i, ()):
            cost = min(cost, best[a] + 1 + log2(365 * 100 if i - a > 4 else 200))
        best[i] = cost
    return best[n]


def find_secrets(text: str | None, min_bits: float = 40.0, bits: Callable[[str], float] = guess_bits) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each credential in a text, in code points, by start and then kind.

    ``assign``: credential word, sign and a value of 12 or more characters;
    ``access``: access key ids of 18 or more; ``hex``: 16 or more lower-case
    hexadecimal digits; ``guess``: the value behind a credential word where
    guessing it takes 2**min_bits tries or more; ``bits`` tells how many. A
    word of letters alone behind "is" is prose. None for null.
    """
    if not text:
        return []
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if _may_hold(text):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        for m in _CONTEXT.finditer(text):
            value = m[3].rstrip("`,;.)]}>") if m[3] else m[m.lastindex]
            prose = m[3] and value.isalpha() and _BEHIND_IS.search(text, m.start(), m.start(3))
            if len(value) >= 6 and not prose and bits(value) >= min_bits:
                found.append(("guess", m.start(m.lastindex), m.start(m.lastindex) + len(value)))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan_secrets(docs: DataFrame, min_bits: float = 40.0) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of (kind, start, end).

    Every whole text is read twice: for the frequent words of the corpus, and
    for credentials. Null and empty texts have an empty array; repeated rows
    give repeated results.
    """
    ranks = known_words(docs)
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("secrets", T.ArrayType(span))])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = lru_cache(10_000)(lambda value: guess_bits(value, ranks))
        for batch in batches:
            for part in slices(batch):
                found = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(t, min_bits, bits)] for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
