"""Record linkage trained on analyst labels: predict whether an inserted row is a correction of a deleted row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.columns import prefix_columns
from snapledger.learning.classifier import Classifier
from snapledger.operators.frames import salted_join
from snapledger.schema import DETAIL_COLUMNS
from snapledger.sources.scratch import checkpoint_frame


def train_matcher(
    reviews_df: DataFrame, history_df: DataFrame, model_dir: str
) -> DataFrame:
    """Train with the latest snapshot's reviews held out, save the model, and score the holdout set."""
    enriched_df = checkpoint_frame(_join_pair_details(reviews_df, history_df))
    is_holdout = F.col("snapshot_date") == F.lit(
        enriched_df.agg(F.max("snapshot_date")).first()[0]
    )
    label = F.col("same_movement")
    model = Classifier.fit(
        enriched_df.filter(~is_holdout & label.isNotNull()),
        _build_pair_features(),
        label,
    )
    model.save(model_dir)
    scored_df = _apply_model(model, enriched_df.filter(is_holdout))
    return scored_df.select(
        "review_id",
        "old_row_hash",
        "new_row_hash",
        "same_movement",
        "score",
        "predicted",
    )


def score_pairs(
    pairs_df: DataFrame, history_df: DataFrame, model_dir: str
) -> DataFrame:
    """Score candidate pairs (``snapshot_date``, ``old_row_hash``, ``new_row_hash``) with the saved model."""
    scored_df = _apply_model(
        Classifier.load(pairs_df.sparkSession, model_dir),
        _join_pair_details(pairs_df, history_df),
    )
    return scored_df.select(*pairs_df.columns, "score", "predicted")


def _apply_model(model: Classifier, enriched_df: DataFrame) -> DataFrame:
    scored_df = model.predict(
        enriched_df, _build_pair_features(), "score", member="old_row_hash"
    )
    return scored_df.withColumn("predicted", F.col("score") >= 0.5)


def _join_pair_details(pairs_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Join each pair to the details of its old and new rows, dropping pairs with either row missing from history."""
    for prefix in ("old_", "new_"):
        details_df = history_df.select(
            F.col("valid_from").alias("snapshot_date"),
            *prefix_columns(prefix, ["row_hash", *DETAIL_COLUMNS]),
        )
        pairs_df = salted_join(
            pairs_df,
            details_df,
            ["snapshot_date", f"{prefix}row_hash"],
            F.struct(*pairs_df.columns),
        )
    return pairs_df


def _build_pair_features() -> dict[str, Column]:
    match_flags = {
        f"same_{name}": F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
        for name in DETAIL_COLUMNS
    }
    old_amount = F.col("old_amount").cast("double")
    new_amount = F.col("new_amount").cast("double")
    tokens = [F.split(f"{prefix}_description", " ") for prefix in ("old", "new")]
    jaccard_similarity = F.array_size(F.array_intersect(*tokens)) / F.array_size(
        F.array_union(*tokens)
    )
    return {
        **match_flags,
        "agreement": F.struct(*match_flags.values()),
        "signs": F.struct(F.signum(old_amount), F.signum(new_amount)),
        "relative_gap": F.ceil(
            8
            * F.try_divide(
                F.abs(new_amount - old_amount), F.abs(new_amount) + F.abs(old_amount)
            )
        ),
        "shared_words": F.ceil(3 * jaccard_similarity),
    }
