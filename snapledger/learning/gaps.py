"""Impute missing amounts and entities, and flag transaction types that are likely incorrect.

Each model is trained on the current rows from earlier loads. Rows from the latest load are held out and
also scored, so accuracy can be evaluated from every result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.columns import make_struct
from snapledger.functions.digests import hash64
from snapledger.learning.effects import EffectsModel
from snapledger.operators.frames import look_up
from snapledger.operators.history import get_current_rows
from snapledger.schema import INFLOW, TYPES
from snapledger.sources.scratch import checkpoint_frame

# Pseudo-count for smoothing each group's entity counts toward the global entity distribution.
_PRIOR_ROWS = 2.0


def estimate_missing_amounts(history: DataFrame) -> DataFrame:
    """Predict the absolute amount for rows with a null amount (``role`` missing) and for holdout rows (test).

    Product and client effects are multiplicative, so they are fitted on the log scale. The estimate is
    therefore a typical amount and, unlike an arithmetic mean, is not inflated by the long tail.
    """
    train_df, predict_df = _split_train_predict(history, "amount")
    abs_amount = F.abs("amount").cast("double")
    # Amounts far below the typical magnitude are effectively zero and must not become outliers on the log scale.
    p75_amount = train_df.agg(F.percentile_approx(abs_amount, 0.75)).first()[0] or 1
    scale = 2.0 ** math.floor(math.log2(p75_amount / 16))
    model = EffectsModel.fit(
        train_df, F.log1p(abs_amount / scale), ["product", "client_id"], default=0.0
    )
    estimate = F.greatest(scale * F.expm1("prediction"), F.lit(0.0)).alias("estimate")
    return model.predict(predict_df).select(
        "row_hash", "valid_from", "amount", "role", estimate
    )


def suggest_entities(
    history: DataFrame, clues: Sequence[str] = ("client_id", "product")
) -> DataFrame:
    """Suggest an entity for rows with a null entity (``role`` missing) and for holdout rows (test).

    Returns the most likely entity given the first feature column in ``clues`` whose value was seen in training.
    """
    train_df, predict_df = _split_train_predict(history, "commercial_name")
    entity = F.col("commercial_name")
    entity_counts_df = checkpoint_frame(train_df.groupBy(entity).count())
    num_entities, total_rows, most_frequent = entity_counts_df.agg(
        F.count("*"), F.sum("count"), F.max(F.struct("count", entity))
    ).first()
    priors_df = entity_counts_df.select(
        entity, (F.col("count") / total_rows).alias("share")
    )

    for feature in clues:
        keyed_df = predict_df.withColumn("level", hash64([feature]))
        predict_df = look_up(
            keyed_df,
            _predict_entity_by_feature(train_df, feature, priors_df),
            ["level"],
            "row_hash",
            "left",
        ).drop("level")

    confidence, fallback_entity = (
        (most_frequent[0] / total_rows, most_frequent[1])
        if num_entities
        else (None, None)
    )
    fallback = make_struct(
        confidence=F.lit(confidence).cast("double"),
        suggested=F.lit(fallback_entity).cast("string"),
    )
    suggestions_df = predict_df.withColumn(
        "choice", F.coalesce(*(f"by_{feature}" for feature in clues), fallback)
    )
    return suggestions_df.select(
        "row_hash",
        "valid_from",
        entity,
        "role",
        "choice.suggested",
        "choice.confidence",
    )


def flag_type_contradictions(history: DataFrame, doubt: float = 0.25) -> DataFrame:
    """Add ``p_inflow`` to the latest load's rows and flag those whose reported type has probability below ``doubt``."""
    train_df, predict_df = _split_train_predict(history, "type")
    has_valid_type = F.col("type").isin(*TYPES)
    is_inflow = F.col("type") == INFLOW
    model = EffectsModel.fit(
        train_df.filter(has_valid_type),
        is_inflow.cast("double"),
        ["description", "product", "client_id"],
        0.5,
    )
    p_inflow = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return model.predict(predict_df.filter(has_valid_type)).select(
        "row_hash",
        "valid_from",
        "description",
        "type",
        p_inflow.alias("p_inflow"),
        F.when(is_inflow, p_inflow < doubt)
        .otherwise(p_inflow > 1 - doubt)
        .alias("contradicted"),
    )


def _predict_entity_by_feature(
    train_df: DataFrame, feature: str, priors_df: DataFrame
) -> DataFrame:
    """Return the most likely entity for each hashed feature value, smoothing its counts with the global priors."""
    counts_df = train_df.groupBy(
        hash64([feature]).alias("level"), "commercial_name"
    ).count()
    top_entity = F.max(
        make_struct(
            weight=F.col("count") + _PRIOR_ROWS * F.col("share"),
            name=F.col("commercial_name"),
        )
    )
    suggestion = make_struct(
        confidence=top_entity["weight"] / (F.sum("count") + _PRIOR_ROWS),
        suggested=top_entity["name"],
    )
    with_priors_df = look_up(counts_df, priors_df, ["commercial_name"], "level")
    return checkpoint_frame(
        with_priors_df.groupBy("level").agg(suggestion.alias(f"by_{feature}"))
    )


def _split_train_predict(
    history: DataFrame, target_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split the current rows into a training set and a prediction set, tagging the latter with ``role``."""
    latest_date = history.agg(F.max("valid_from")).first()[0]
    current_df = get_current_rows(history)
    is_missing = F.isnull(target_col)
    needs_prediction = is_missing | (F.col("valid_from") == F.lit(latest_date))
    return current_df.filter(~needs_prediction), current_df.filter(
        needs_prediction
    ).withColumn("role", F.when(is_missing, "missing").otherwise("test"))
