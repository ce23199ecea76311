"""Predefined queries that run each operator on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from snapledger.llm.embedding_dedup import find_embedding_duplicates
from snapledger.llm.exact_dedup import find_exact_duplicates
from snapledger.llm.language import identify_languages
from snapledger.llm.language_model import train_language_model
from snapledger.llm.near_dedup import find_near_duplicates
from snapledger.llm.piece_coding import encode_pieces
from snapledger.llm.piece_model import read_model
from snapledger.llm.substring_dedup import remove_repeated_passages
from snapledger.llm.suffix_dedup import remove_repeated_bytes
from snapledger.llm.toxicity import held_out, score_toxicity, train_toxicity
from snapledger.sources.tables import read_table

_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which member is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its ids under the default SentencePiece model, checked for parity and decoded again."""
    return encode_pieces(read_table(spark, data_dir, "documents"), read_model(spark))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mixture with mean weights 5, 2 and 1. Returns one row per document, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_curriculum(docs, assign_schedules_round_robin(docs)).withColumn(
        "position", F.get("positions", 0)
    )
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "position",
        "positions",
    )
    return plan_df.select(*columns).orderBy(F.asc_nulls_last("position"), "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 3-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words. Returns each document's word counts and a hash of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes. Returns each document's byte counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("content", 256).alias("kept_sha256"),
        "repeats",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL, training the text model on ``documents``."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label neighbor count (cosine similarity >= 0.98) and connected component."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )
