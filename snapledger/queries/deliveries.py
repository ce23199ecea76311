"""Queries on the delivered snapshot files: checksums, dates, load order and schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators import series
from snapledger.operators.frames import labelled
from snapledger.operators.quality import check_columns
from snapledger.profiling.keys import compute_content_fingerprints
from snapledger.queries.inputs import RAW_TABLE_NAMES, read_clean_rows, read_raw_rows
from snapledger.sources.checksums import list_data_files, with_checksums
from snapledger.sources.tables import read_parquet, read_table, table_path


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 checksum of every data file in the raw tables."""
    files_df = labelled(
        {
            name: list_data_files(spark, [table_path(data_dir, name)])
            for name in RAW_TABLE_NAMES
        }
    )
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return with_checksums(files_df).select(
        "table_name", file_name, "size_bytes", "file_checksum"
    )


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's snapshot date, inferred from its latest movement, and its position in the series."""
    return series.add_series_numbers(
        series.infer_snapshot_dates(read_raw_rows(spark, data_dir))
    )


def pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed snapshots that have not been loaded yet, with their load order."""
    listing_df = read_table(spark, data_dir, "snapshot_files")
    audit_df = read_table(spark, data_dir, "load_audit")
    return series.find_pending_files(
        listing_df, audit_df, read_raw_rows(spark, data_dir)
    )


def declared_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the date in each file name with the inferred date, and count rows dated after the declared date."""
    return series.compare_declared_dates(
        read_table(spark, data_dir, "snapshot_files"), read_raw_rows(spark, data_dir)
    )


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw table's Parquet schema for missing required columns."""
    return check_columns(
        {
            name: read_parquet(spark, table_path(data_dir, name))
            for name in RAW_TABLE_NAMES
        }
    )


def snapshot_content_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each file's cleaned content to detect duplicate deliveries, even if reordered or reformatted."""
    return compute_content_fingerprints(read_clean_rows(spark, data_dir))
