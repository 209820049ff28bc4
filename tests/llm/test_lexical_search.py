"""Ranked search against scores of all pairs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from trafficlens.llm import lexical_search
from trafficlens.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DOCS, ITEMS = "doc_id long, text string, score string, n_terms string", "item_id int, text string, rank string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, keep=10):
    """The best documents of each item, from the scores of all pairs."""
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    out = set()
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for i, c in counted:
            size = 10 + 90 * c.total() * n_docs // n_terms
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in wanted & set(c)), i is None, i))
        out |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:keep], 1)}
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_equals_the_scores_of_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "PAIRS", 200)
    monkeypatch.setattr(lexical_search, "FIRST_DOCS", 20)
    rnd = random.Random(7)
    words = [f"W{int(rnd.paretovariate(0.6)) % 300}" for _ in range(20_000)]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    docs = [(i, text(rnd.choice([0, 1, 5, 40, 200]))) for i in range(400)]
    docs += [(1000 + i, "Rare w1 naïve_中文 rare") for i in range(15)] + [(500, None), (501, " \n-"), (None, "w1 rare x"), (502, text(10_000))]
    items = [(i, text(rnd.choice([1, 8, 30]))) for i in range(30)] + [(40, None), (41, ""), (42, "RARE naïve"), (43, "unknown"), (44, "w1 w2"), (44, "w3"), (44, "w3"), (None, "w5 w7")]
    found = rank_documents(spark.createDataFrame([(*d, None, None) for d in docs], DOCS), spark.createDataFrame([(*i, None) for i in items], ITEMS)).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == ranked(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", None, None)], DOCS), spark.createDataFrame([(1, "a", None)], ITEMS)
    for pair in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id = 2"), items)):
        found = rank_documents(*pair)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and not found.count()
