"""Sketch and ML queries. Results are approximate, so they are tested by error bounds and have no reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.learning import gaps
from snapledger.learning.matcher import score_pairs, train_matcher
from snapledger.learning.revisions import predict_revision_risk, estimate_flow_revisions
from snapledger.matching.ambiguous import link_ambiguous
from snapledger.operators.history import corrections
from snapledger.profiling import sketches
from snapledger.queries.inputs import (
    read_clean_rows,
    read_raw_rows,
    read_stored_history,
    read_stored_timeline,
)
from snapledger.reports.corrections import estimate_correction_sizes
from snapledger.sources.scratch import new_scratch_path
from snapledger.sources.tables import read_table


def approx_profile_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of clients, business keys and row contents, per file and overall."""
    return sketches.estimate_cardinalities(read_clean_rows(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per file and type."""
    return sketches.estimate_quantiles(read_clean_rows(spark, data_dir))


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise file similarity to detect duplicate and truncated deliveries."""
    return sketches.estimate_overlap(read_clean_rows(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that occur in roughly 1% of rows or more, such as a pooled account."""
    return sketches.estimate_frequent_values(read_raw_rows(spark, data_dir))


def approx_correction_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper-tail size of amount corrections per load and product."""
    return estimate_correction_sizes(corrections(read_stored_history(spark, data_dir)))


def learned_correction_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the matcher on analyst labels, save it, and score the latest reviews."""
    reviews_df = read_table(spark, data_dir, "pair_reviews")
    return train_matcher(
        reviews_df,
        read_stored_history(spark, data_dir),
        new_scratch_path(spark, "matcher"),
    )


def scored_ambiguous_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an analyst review queue by scoring unlabeled similarity links with the saved model."""
    reviews_df = read_table(spark, data_dir, "pair_reviews")
    history_df = read_stored_history(spark, data_dir)
    model_path = new_scratch_path(spark, "matcher")
    train_matcher(reviews_df, history_df, model_path)
    links_df = link_ambiguous(history_df).withColumnRenamed(
        "load_date", "snapshot_date"
    )
    labeled_df = reviews_df.dropna(subset="same_movement")
    unlabeled_df = links_df.join(
        labeled_df, ["snapshot_date", "old_row_hash", "new_row_hash"], "left_anti"
    )
    return score_pairs(unlabeled_df, history_df, model_path)


def learned_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing amounts, along with the latest load's known amounts for validation."""
    return gaps.estimate_missing_amounts(read_stored_history(spark, data_dir))


def learned_entity_deduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing entities, along with the latest load's known entities for validation."""
    return gaps.suggest_entities(read_stored_history(spark, data_dir))


def learned_type_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load's movements, flagging those whose type is inconsistent with the other columns."""
    return gaps.flag_type_contradictions(read_stored_history(spark, data_dir))


def learned_revision_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted revision risk for the second-latest state, with actual outcomes from the latest load."""
    return predict_revision_risk(read_stored_timeline(spark, data_dir)).select(
        "row_hash", "valid_from", "revised", "risk"
    )


def unsettled_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the row count and volume that the next snapshot will correct or delete, per product."""
    return estimate_flow_revisions(read_stored_timeline(spark, data_dir))
