"""Backfill: rebuild the full history from the snapshots, as required after a change to the cleaning rules."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.changes import build_series_table
from snapledger.operators.history import build_history_from_series
from snapledger.operators.identity import staged_by_hash
from snapledger.operators.normalize import normalize
from snapledger.operators.series import (
    SeriesFile,
    infer_snapshot_dates,
    collect_series,
    find_unloaded_files,
)
from snapledger.plans.upkeep import recover_load_metrics
from snapledger.schema import SUCCESS
from snapledger.sources.inbox import Inbox
from snapledger.sources.store import Store, checksum_cache_folder
from snapledger.spec import MOVEMENTS, FeedSpec

log = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    inbox_folder: str,
    store_folder: str,
    spec: FeedSpec = MOVEMENTS,
) -> Store:
    """Rebuild the store from all snapshots in the inbox. The daily ingest resumes from the new store.

    Raises ``DataQualityError`` if an input file is unreadable or is missing a required column.
    """
    inbox = Inbox(spark, inbox_folder, spec)
    raw_df = inbox.rows()
    for input_file in inbox.deliveries():
        inbox.read(input_file)
    listing_df = inbox.listing(checksum_cache_folder(store_folder))
    store = rebuild_store(raw_df, store_folder, spec, listing_df)
    for input_file in inbox.deliveries(
        find_unloaded_files(listing_df, store.audit(), spec)
    ):
        log.warning(
            "%s has no date of its own; it was left out and the ingest will reject it",
            input_file.file_name,
        )
    return store


def rebuild_store(
    raw_df: DataFrame,
    store_folder: str,
    spec: FeedSpec = MOVEMENTS,
    listing_df: DataFrame | None = None,
) -> Store:
    """Build a store from raw rows with a ``file_name`` column: one load per snapshot date, with no quality gate.

    An existing store is replaced only after the new one is complete and reconciled against the last file.
    Audit checksums come from ``listing_df`` and are empty if it is omitted. Each load gets the same counts and
    quality results that the daily ingest would have recorded.
    """
    series = collect_series(infer_snapshot_dates(raw_df, spec))
    clean_df = normalize(raw_df, spec, ["file_name"])
    audit_df = build_series_table(raw_df.sparkSession, series).select(
        F.col("series_no").alias("load_id"),
        "snapshot_date",
        "file_name",
        F.localtimestamp().alias("started_at"),
        F.localtimestamp().alias("finished_at"),
        F.lit(SUCCESS).alias("status"),
        F.col("row_count").alias("rows_read"),
        F.lit(0).cast("long").alias("rows_quarantined"),
    )
    if listing_df is None:
        audit_df = audit_df.withColumn("file_checksum", F.lit(""))
    else:
        audit_df = audit_df.join(
            listing_df.select("file_name", "file_checksum"), "file_name", "left"
        )
    history_df = build_history_from_series(clean_df, series, spec.business_key)
    return recover_load_metrics(
        Store.create(
            store_folder, history_df, audit_df, stage_last_snapshot(clean_df, series)
        ),
        spec,
    )


def stage_last_snapshot(clean_df: DataFrame, series: Sequence[SeriesFile]) -> DataFrame:
    """Return the staged rows of the last file in the series, or an empty DataFrame if the series is empty."""
    snapshot_df = clean_df.filter(
        F.col("file_name").isin([file.file_name for file in series[-1:]])
    )
    return staged_by_hash(
        snapshot_df, max_copies=sum(file.row_count for file in series[-1:])
    )
