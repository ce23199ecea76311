"""Change detection between consecutive snapshots, using only the snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import changes
from snapledger.queries.inputs import (
    read_clean_rows,
    read_raw_rows,
    read_snapshot_series,
)
from snapledger.schema import DETAIL_COLUMNS


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added and removed in each snapshot, ignoring formatting-only differences."""
    comparison_df = changes.compare_consecutive(
        read_clean_rows(spark, data_dir), read_snapshot_series(spark, data_dir)
    )
    return changes.get_changed_rows(comparison_df)


def correction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections in each snapshot with the movement's old and new values."""
    diff_df = snapshot_diff(spark, data_dir)
    return changes.pair_corrections(
        diff_df, by=["snapshot_date"], carry=["row_hash", *DETAIL_COLUMNS]
    )


def snapshot_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each load's change counts, including the spurious changes that normalization prevents."""
    return changes.compute_change_counts(
        read_raw_rows(spark, data_dir), read_snapshot_series(spark, data_dir)
    )


def business_key_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrections and ambiguous matches produced by each candidate business key."""
    return changes.compute_key_sensitivity(
        read_clean_rows(spark, data_dir), read_snapshot_series(spark, data_dir)
    )
