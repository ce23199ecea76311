"""Train a toxicity classifier on labeled texts and score a corpus with it. See ``toxicity_model`` for the model."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.llm.batches import column_to_numpy, split_batches_by_bytes
from snapledger.llm.corpus import select_hashed_texts, text_or_empty, select_texts
from snapledger.llm.string_kernel import SubsequenceKernel
from snapledger.llm.toxicity_model import ToxicityModel, fit_model
from snapledger.operators.frames import union_by_name
from snapledger.sources.scratch import materialize_as_table

_MAX_BATCH_BYTES = 2 << 20


def held_out(n_folds: int = 5) -> Column:
    """Return a boolean column marking the holdout fold, chosen by ``doc_id`` hash and reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    max_landmarks: int = 384,
    max_texts: int = 6000,
    max_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a model on the documents (or single sentences) whose ``toxic`` value in ``labels`` is 0 or 1.

    The training set is a hash-based sample of distinct, untruncated texts, capped at ``max_texts`` and ``max_bytes``,
    with half of each limit allocated to each class. A text with conflicting labels is treated as toxic, and other
    label values are ignored. If a class is missing or no word separates the classes, the model scores every text 0.
    """
    texts_df = select_hashed_texts(docs)
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic in (0, 1)"
    )
    labeled_df = texts_df.select(
        "doc_id", "text_hash", F.octet_length("text").alias("size")
    ).join(valid_labels_df, "doc_id")
    deduped_df = labeled_df.groupBy("text_hash", "size").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
    )
    eligible_df = deduped_df.filter(F.col("size") <= max_bytes // 2)

    def sample_class(label: int) -> DataFrame:
        candidates_df = (
            eligible_df.filter(F.col("toxic") == label)
            .orderBy("text_hash")
            .limit(max_texts // 2)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("text_hash")
        )
        return candidates_df.withColumn("so_far", cumulative_bytes).filter(
            F.col("so_far") <= max_bytes // 2
        )

    sample_keys_df = F.broadcast(
        materialize_as_table(
            union_by_name([sample_class(0), sample_class(1)]).select(
                "doc_id", "text_hash", "toxic"
            )
        )
    )
    train_df = (
        texts_df.join(sample_keys_df, ["doc_id", "text_hash"])
        .withColumn("text", F.make_valid_utf8("text"))
        .distinct()
    )
    train_table = train_df.toArrow().sort_by("text_hash")
    return fit_model(
        train_table["text"],
        column_to_numpy(train_table, "toxic") == 1,
        kernel,
        max_landmarks,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each input row, based only on that row's full text.

    Null and empty texts get the same score as a text with no toxic content. No shuffle is required.
    """
    return select_texts(docs).select(
        "doc_id", _toxicity_score_column(model).alias("score")
    )


def filter_out_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``max_score``, preserving all columns."""
    return docs.filter(_toxicity_score_column(model) < max_score)


def _toxicity_score_column(model: ToxicityModel) -> Column:
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = model.scorer()
        for texts in batches:
            chunks = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], _MAX_BATCH_BYTES
            )
            yield pa.chunked_array(
                [scorer(chunk["text"]) for chunk in chunks], pa.float64()
            ).combine_chunks()

    return F.arrow_udf(score_batches, "double")(F.make_valid_utf8(text_or_empty()))
