"""The corpus operators applied to the tables of a folder.

Each function takes (spark, base_dir), reads ``documents.parquet`` and what
else it needs there, and returns one row per document, piece or match, with
digests in place of long results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontaminate import find_passages
from .jaccard_join import similar_groups
from .language import identify_language, train_language_model
from .lexical_search import rank_documents
from .line_dedup import drop_lines, keep_bitmaps
from .lm_score import score_cross_entropy
from .ngram_ratio import apply_quality_rules
from .packing import pack_documents
from .quality_pu import score_quality, train_quality_model
from .secrets import scan_secrets
from .token_counts import count_tokens
from .web_archive import read_archives, write_archives
from .words import checkpoint_root


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def trusted_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents that are labelled as good."""
    return read(spark, base_dir, "labels").where("quality = 1").select("doc_id")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind and all spans as text."""
    found = scan_secrets(read(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda x: x["kind"] != "guess")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is good; labels of every fifth fold are held out from training."""
    docs = read(spark, base_dir, "documents")
    model = train_quality_model(docs, trusted_ids(spark, base_dir).where(fold(5) != 0))
    return score_quality(docs, model).select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return apply_quality_rules(read(spark, base_dir, "documents"), trusted_ids(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1024 tokens, with a checksum of their ids."""
    pieces = pack_documents(read(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4096 tokens."""
    return count_tokens(read(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document; one fold of three is held out from training."""
    docs = read(spark, base_dir, "documents")
    found = identify_language(docs, train_language_model(docs.where(fold(3) != 1)))
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents have: counts of lines and a digest of the rest."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    kept = drop_lines(docs, keep_bitmaps(docs, min_docs=10))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place of the passage."""
    return find_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return similar_groups(read(spark, base_dir, "documents"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more a document reads like the trusted ones than like the rest."""
    return score_cross_entropy(read(spark, base_dir, "documents"), trusted_ids(spark, base_dir))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages as web archives give them back after writing: size and digest of each payload, and which record holds it."""
    archives = write_archives(read(spark, base_dir, "pages"), f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}")
    page_id = lambda column: F.substring_index(column, ":", -1).try_cast("long")
    return read_archives(archives).select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
