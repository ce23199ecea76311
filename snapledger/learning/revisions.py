"""Predict which transactions the next snapshot will correct or delete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.dates import days_between
from snapledger.functions.money import money_sum
from snapledger.learning.classifier import Classifier
from snapledger.operators.history import valid_on, get_versions
from snapledger.operators.timeline import Timeline


def predict_revision_risk(timeline: Timeline, loads_back: int = 1) -> DataFrame:
    """Predict the ``risk`` that the next load revises each row of a snapshot, training on earlier snapshots.

    ``loads_back=0`` scores the latest snapshot and is the forecast to use in reports. For earlier snapshots
    the outcome is known, so ``revised`` provides the ground truth for backtesting.
    """
    scored_load_no = len(timeline.dates) - loads_back
    sign_timeline = timeline.with_column("amount", F.signum("amount"))
    train_df = sign_timeline.exposures(
        ["product", "operation", "amount", "date"]
    ).filter(F.col("load_no") < scored_load_no)
    model = Classifier.fit(
        train_df,
        _build_revision_features(),
        F.col("ended_by_next_load"),
        F.col("row_count"),
    )

    dates_by_load_no = dict(enumerate(timeline.dates, start=1))
    load_date, next_load_date = (
        F.lit(dates_by_load_no.get(load_no)).cast("date")
        for load_no in (scored_load_no, scored_load_no + 1)
    )
    is_revised = (F.col("valid_to") <= next_load_date).eqNullSafe(True)
    snapshot_df = (
        get_versions(timeline.history)
        .filter(valid_on(load_date))
        .withColumns({"load_date": load_date, "revised": is_revised})
    )
    return model.predict(
        snapshot_df, _build_revision_features(), "risk", member="row_hash"
    )


def estimate_flow_revisions(
    timeline: Timeline, group_col: str = "product"
) -> DataFrame:
    """Return the latest snapshot's row count and volume per group, and how much of each is at risk in the next load."""
    volume = F.abs("amount")
    return (
        predict_revision_risk(timeline, loads_back=0)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("row_count"),
            money_sum(volume).alias("volume"),
            F.sum("risk").alias("rows_at_risk"),
            F.sum(F.col("risk") * volume).alias("volume_at_risk"),
        )
    )


def _build_revision_features() -> dict[str, Column]:
    """Build features as of ``load_date``. Recent, recently changed and anomalous rows are more likely to be revised."""
    return {
        "product_name": F.col("product"),
        "arrived_as": F.col("operation"),
        "amount_sign": F.signum("amount"),
        "age": _bucketize_days(days_between("date", "load_date")),
        "time_unchanged": _bucketize_days(days_between("valid_from", "load_date")),
    }


def _bucketize_days(days: Column) -> Column:
    """Bucket a day count: one bucket per day for the first week, then log2-scale buckets."""
    return F.when(days < 8, F.greatest(days, F.lit(-1))).otherwise(
        5 + F.floor(F.log2(days))
    )
