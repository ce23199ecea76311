"""Input readers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.history import get_current_rows
from snapledger.operators.normalize import normalize
from snapledger.operators.series import SeriesFile, infer_snapshot_dates, collect_series
from snapledger.operators.timeline import Timeline
from snapledger.sources.tables import read_table

RAW_TABLE_NAMES = ("snapshot_rows", "manual_extract", "legacy_extract")


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of all snapshots, including ``file_name``."""
    return read_table(spark, data_dir, "snapshot_rows")


def read_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the rows of all snapshots, keeping ``file_name``."""
    return normalize(read_raw_rows(spark, data_dir), keep=["file_name"])


def read_snapshot_series(spark: SparkSession, data_dir: str) -> list[SeriesFile]:
    """Return one file per snapshot date, in date order."""
    return collect_series(infer_snapshot_dates(read_raw_rows(spark, data_dir)))


def read_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table."""
    return read_table(spark, data_dir, "movement_history")


def read_stored_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rows of the history table."""
    return get_current_rows(read_stored_history(spark, data_dir))


def read_stored_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    """Read the history table as a ``Timeline`` of loads."""
    return Timeline(read_stored_history(spark, data_dir))
