"""Date inference and ordering for snapshot files. Files carry no date, so the latest movement date is used."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.dates import extract_filename_date
from snapledger.operators.normalize import cleaned_columns
from snapledger.schema import SUCCESS
from snapledger.spec import MOVEMENTS, FeedSpec

# Possible outcomes for a file in the inbox.
IGNORED = "ignored"
ALREADY_LOADED = "already_loaded"
DUPLICATE = "duplicate"
WAITING = "waiting"
LOADED = "loaded"
REJECTED = "rejected"


class SeriesFile(NamedTuple):
    """The file selected for one snapshot date."""

    series_no: int
    snapshot_date: date
    file_name: str
    row_count: int


def is_snapshot_file(spec: FeedSpec = MOVEMENTS) -> Column:
    """Return whether ``file_name`` has the spec's snapshot prefix and suffix."""
    return F.col("file_name").startswith(spec.file_prefix) & F.col(
        "file_name"
    ).endswith(spec.file_suffix)


def infer_snapshot_dates(raw_df: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Return the row count, count of rows with no valid date, earliest date and snapshot date per ``file_name``."""
    return (
        _parse_movement_dates(raw_df, spec)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("date").isNull()).alias("undated_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("snapshot_date"),
        )
    )


def select_series_files(files_df: DataFrame) -> DataFrame:
    """Given one row per file, keep the file whose name sorts first for each snapshot date."""
    return (
        files_df.withColumn("leads", _is_first_file_for_date())
        .filter("leads")
        .drop("leads")
    )


def collect_series(files_df: DataFrame) -> list[SeriesFile]:
    """Collect the series to the driver. It has at most one entry per calendar day, regardless of file size."""
    rows = sorted(
        select_series_files(files_df)
        .select("snapshot_date", "file_name", "row_count")
        .collect()
    )
    return [SeriesFile(series_no, *row) for series_no, row in enumerate(rows, start=1)]


def add_series_numbers(files_df: DataFrame) -> DataFrame:
    """Given one row per file, add ``series_no``, which is null for files outside the series."""
    date_rank = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("snapshot_date")))
    return files_df.withColumn(
        "series_no", F.when(_is_first_file_for_date(), date_rank.cast("long"))
    )


def classify_files(
    listing_df: DataFrame, audit_df: DataFrame, spec: FeedSpec = MOVEMENTS
) -> DataFrame:
    """Add each listed file's current ``outcome``: ignored, already_loaded, duplicate or waiting.

    If a checksum was already loaded, ``load_id`` and ``same_as`` identify its first load and that load's file.
    Among unloaded files with the same checksum, the first by name is waiting and the rest reference it in ``same_as``.
    """
    first_load = F.min(F.struct("load_id", "file_name")).alias("loaded")
    loaded_df = (
        audit_df.filter(F.col("status") == SUCCESS)
        .groupBy("file_checksum")
        .agg(first_load)
    )
    is_snapshot = is_snapshot_file(spec)
    file_name = F.col("file_name")
    min_file_name = F.min(F.when(is_snapshot, file_name)).over(
        Window.partitionBy("file_checksum")
    )
    outcome = (
        F.when(~is_snapshot, IGNORED)
        .when(F.isnotnull("loaded"), ALREADY_LOADED)
        .when(file_name != min_file_name, DUPLICATE)
    )
    return listing_df.join(loaded_df, "file_checksum", "left").select(
        *listing_df.columns,
        outcome.otherwise(WAITING).alias("outcome"),
        F.when(is_snapshot, F.col("loaded.load_id")).alias("load_id"),
        F.when(
            is_snapshot,
            F.coalesce(
                "loaded.file_name", F.when(file_name != min_file_name, min_file_name)
            ),
        ).alias("same_as"),
    )


def find_unloaded_files(
    listing_df: DataFrame, audit_df: DataFrame, spec: FeedSpec = MOVEMENTS
) -> DataFrame:
    """Return listed snapshots whose checksum has no successful load, keeping the first file name per checksum."""
    return (
        classify_files(listing_df, audit_df, spec)
        .filter(F.col("outcome") == WAITING)
        .select(*listing_df.columns)
    )


def load_order() -> list[Column]:
    """Return the sort keys for loading files: ``snapshot_date`` with nulls last, then file name."""
    return [F.asc_nulls_last("snapshot_date"), F.asc("file_name")]


def find_pending_files(
    listing_df: DataFrame,
    audit_df: DataFrame,
    raw_df: DataFrame,
    spec: FeedSpec = MOVEMENTS,
) -> DataFrame:
    """Return the listed snapshots that still need loading, with their ``snapshot_date`` and ``load_order``."""
    pending_df = find_unloaded_files(listing_df, audit_df, spec).join(
        infer_snapshot_dates(raw_df, spec), "file_name", "left"
    )
    position = F.row_number().over(Window.orderBy(*load_order())).cast("long")
    return pending_df.select(
        "file_name", "file_checksum", "snapshot_date", position.alias("load_order")
    )


def compare_declared_dates(
    listing_df: DataFrame, raw_df: DataFrame, spec: FeedSpec = MOVEMENTS
) -> DataFrame:
    """Compare the date in each snapshot's file name with the date inferred from its rows.

    A single future-dated movement shifts the whole snapshot's inferred date; ``future_rows`` counts such rows.
    """
    daily_counts_df = (
        _parse_movement_dates(raw_df, spec).groupBy("file_name", "date").count()
    )
    declared_date = F.col("declared_date")
    inferred_date = F.max("date")
    return (
        listing_df.filter(is_snapshot_file(spec))
        .select(
            "file_name",
            extract_filename_date(F.col("file_name")).alias("declared_date"),
        )
        .join(daily_counts_df, "file_name", "left")
        .groupBy("file_name", "declared_date")
        .agg(
            inferred_date.alias("inferred_date"),
            F.coalesce(declared_date, inferred_date).alias("effective_date"),
            F.sum(
                F.when(F.col("date") > declared_date, F.col("count")).otherwise(0)
            ).alias("future_rows"),
            (declared_date == inferred_date).alias("dates_agree"),
        )
    )


def _is_first_file_for_date() -> Column:
    min_file_name = F.min("file_name").over(Window.partitionBy("snapshot_date"))
    return F.isnotnull("snapshot_date") & (F.col("file_name") == min_file_name)


def _parse_movement_dates(raw_df: DataFrame, spec: FeedSpec) -> DataFrame:
    return raw_df.select("file_name", cleaned_columns(spec)["date"].alias("date"))
