"""Stages of the corpus pipeline."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rnd: random.Random, n: int) -> str:
    """Made-up words."""
    return " ".join(f"w{rnd.randrange(5000)}" for _ in range(n))


def table(spark, rows):
    """Documents from pairs of id and text."""
    return spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], SCHEMA)


def test_long_passages_stay_once(spark):
    """A passage that two otherwise different documents share stays in the first; near-duplicates go as a whole."""
    rnd = random.Random(41)
    passage, short = sentence(rnd, 60), sentence(rnd, 8)
    own = [f"{short}\n{sentence(rnd, 50)}" for _ in range(2)]
    lines = [sentence(rnd, 60) for _ in range(4)]
    near = [*lines[:3], lines[3] + " changed"]
    docs = table(spark, [(1, f"{own[0]}\n{passage}"), (2, f"{passage}\n{own[1]}"), (3, "\n".join(lines)), (4, "\n".join(near))])
    found = {r.doc_id: (r.text, r.n_chars) for r in pipeline.keep_one_of_similar(spark, docs, "").collect()}
    expected = {1: f"{own[0]}\n{passage}", 2: own[1], 3: "\n".join(lines)}
    assert found == {i: (t, len(t)) for i, t in expected.items()}


def test_languages_that_were_not_learned_go(spark, data_root):
    """English documents without a label among labelled ones in three other languages."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("length(text) > 200")
    known = docs.withColumn("lang", F.when(F.col("lang") != "en", F.col("lang")))
    count = lambda df: {r.known: r["count"] for r in df.groupBy(F.col("lang").isNotNull().alias("known")).count().collect()}
    before, after = count(known), count(pipeline.keep_known_languages(spark, known, ""))
    assert after[True] > 0.98 * before[True]
    assert after.get(False, 0) < 0.1 * before[False]


def test_rows_without_id_and_equal_rows(spark, tmp_path):
    """Rows without an id are judged one by one, and of equal rows one stays."""
    rnd = random.Random(43)
    a, b, c, item = (sentence(rnd, 60) for _ in range(4))
    docs = table(spark, [(None, a), (7, a), (None, b), (None, b), (5, c), (5, c), (5, item)])
    found = sorted(((r.doc_id, r.text) for r in pipeline.keep_one_of_similar(spark, docs, "").collect()), key=str)
    assert found == sorted([(7, a), (None, b), (5, c), (5, item)], key=str)
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = [r.text for r in pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()]
    assert sorted(left) == sorted([b, b, c, c, item])
    labelled = table(spark, [(i, sentence(rnd, 20)) for i in range(40)])
    letterless = table(spark, [(None, "123 456"), (None, "some words")])
    assert [r.text for r in pipeline.keep_known_languages(spark, labelled.union(letterless), "").where("doc_id IS NULL").collect()] == ["some words"]


def test_all_stages(spark, tmp_path):
    """From documents to sequences: null and letterless texts, copies and benchmark passages go, all others stay whole."""
    rnd = random.Random(67)
    texts = [sentence(rnd, 80) for _ in range(60)]
    rows = [*enumerate(texts), (100, texts[3]), (101, texts[4] + " changed"), (102, None), (103, ""), (104, "123 456"), (105, texts[5])]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in rows], SCHEMA)
    docs.withColumn("row_key", F.lit(77)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(range(60)) - {7}
    for i in {p.doc_id for p in pieces}:
        own = [p for p in pieces if p.doc_id == i]
        assert sum(p.length for p in own) == own[0].doc_tokens
    kept = pipeline.drop_benchmark_leaks(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert kept.columns[-1] == "row_key" and kept.where("row_key <> 77").count() == 0


def test_all_stages_on_an_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
