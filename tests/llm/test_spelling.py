"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from trafficlens.llm import spelling
from trafficlens.llm.spelling import group_spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped(texts):
    """Each frequent word with its form, root and counts, from all pairs."""
    lower = lambda w: re.sub("[A-Z]+", lambda m: m[0].lower(), w)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if words[f] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("block_words", [20_000, 7])
def test_equals_the_comparison_of_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "TILE", 500)
    rnd = random.Random(2)
    words = ["".join(rnd.choice("abÀ") for _ in range(rnd.randrange(4, 9))) for _ in range(150)]
    words += ["letter", "Letter", "lettèr", "ÉTUDE", "étude", "x" * 5000, "x" * 4999]
    counted = [w for w in words for _ in range(rnd.choice([1, 3, 4, 8, 16, 40]))]
    rnd.shuffle(counted)
    texts = [" ".join(counted[i::20]) for i in range(20)] + [None, "", "中文 123 abcde4abcde_abcde", "chain " * 3 + "chair " * 6 + "choir " * 12]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = group_spellings(docs).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == grouped(texts)
    assert ("chain", "chair", "choir", 3, 1, 6) in set(map(tuple, found))


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string")
    assert group_spellings(docs).count() == 0 and group_spellings(docs.limit(0)).count() == 0
