"""Prepares a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, base_dir), works on all documents that the one
before it kept, and returns them with the columns of ``documents``; the last
one returns the pieces of packed sequences. ``run`` writes every stage as
Parquet in the shared checkpoint folder and reads it again for the next one.
Rows are told apart by doc_id and text, so a row without an id is a document
like any other; of equal rows one stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.decontaminate import find_passages
from trafficlens.llm.ids import keyed, one_of_each, row_key, without
from trafficlens.llm.jaccard_join import similar_groups
from trafficlens.llm.language import UNKNOWN, identify_language, score_limits, train_language_model
from trafficlens.llm.line_dedup import drop_lines, keep_bitmaps
from trafficlens.llm.packing import pack_documents
from trafficlens.llm.queries import fold
from trafficlens.llm.words import checkpoint_root, checkpointed, limit_batches

#: Characters of a line that counts as a long passage, some 40 words.
LONG_LINE = 250
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with small batches for Python. The limit stays in the session, as Spark does the work after the stage returns."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        limit_batches(spark)
        return stage(spark, docs, base_dir)

    return limited


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; texts without letters go.

    A fifth of the documents is held out from training and tells which
    scores texts in a known language have.
    """
    model = train_language_model(docs.where(fold(5) != 0))
    rejected = F.col("lang_pred") == UNKNOWN
    for lang, limit in score_limits(docs.where(fold(5) == 0), model).items():
        rejected |= (F.col("lang_pred") == lang) & (F.col("score") < limit)
    return without(docs, identify_language(keyed(docs), model).where(rejected))


def without_shared_lines(docs: DataFrame, min_docs: int, min_chars: int = 1) -> DataFrame:
    """Documents without lines that ``min_docs`` or more share; the first document keeps them, and emptied ones go."""
    kept = drop_lines(docs, keep_bitmaps(docs, min_docs, keep_first=True, min_chars=min_chars))
    kept = kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return kept.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that ten or more share."""
    return without_shared_lines(docs, min_docs=10)


@in_small_batches
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, without long passages that another one has.

    The passages go last: without them, near-duplicates would no longer be
    similar, and what differs in them by a word would stay twice.
    """
    rows = docs.groupBy(row_key().alias("row_key")).agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    groups = similar_groups(keyed(docs)).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    rows = checkpointed(rows.join(groups, "row_key"))
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first")).select("first.row_key")
    gone = rows.join(first, "row_key", "left_anti").select(F.col("row_key").alias("doc_id"))
    repeated = rows.where("n > 1").join(first, "row_key", "left_semi").select(F.col("row_key").alias("doc_id"))
    kept = without(docs, gone.union(repeated)).union(one_of_each(docs, repeated))
    return without_shared_lines(kept, min_docs=2, min_chars=LONG_LINE)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of an evaluation item."""
    return without(docs, find_passages(keyed(docs), spark.read.parquet(f"{base_dir}/benchmark.parquet")))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
