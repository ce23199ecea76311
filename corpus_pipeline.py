"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last preserve
their input columns, including extra ones. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.llm.corpus import filter_kept_documents
from snapledger.llm.curriculum import (
    restore_stored_order,
    build_training_mix,
    plan_curriculum,
    assign_schedules_round_robin,
)
from snapledger.llm.exact_dedup import find_exact_duplicates
from snapledger.llm.near_dedup import find_near_duplicates
from snapledger.llm.piece_coding import encode_pieces
from snapledger.llm.piece_model import read_model
from snapledger.llm.toxicity import held_out, train_toxicity, filter_out_toxic
from snapledger.sources.scratch import materialize_as_table
from snapledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labeled documents, excluding the 20% holdout, and drop the documents it flags."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return filter_out_toxic(
        docs, train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Also drop rows with a duplicate or null ID."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity on five-word shingles."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, and sort the result in training order."""
    return build_training_mix(
        docs, plan_curriculum(docs, assign_schedules_round_robin(docs))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix and verify that it round-trips. ``sequence`` is its position in training order."""
    return encode_pieces(
        restore_stored_order(docs), read_model(spark), keep=["sequence"]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
