"""Streaming queries. Each one processes all available input and returns the final contents of its sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapledger.sources.scratch import new_scratch_path
from snapledger.sources.tables import read_table, stream_table
from snapledger.sources.versions import read_published
from snapledger.streaming.change_feed import read_change_windows, start_change_windows
from snapledger.streaming.deliveries import (
    read_routed,
    start_quality_counters,
    start_routing,
)
from snapledger.streaming.replica import FLOW_COLUMNS, LIVE_COLUMNS, Replica
from snapledger.streaming.snapshots import StreamedStore


def stream_ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshot rows into a store and return its current table."""
    store = StreamedStore(spark, new_scratch_path(spark, "store"))
    return store.run(stream_table(spark, data_dir, "snapshot_rows")).current()


def stream_clean_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned movement with the sink it was routed to: staged or quarantine."""
    output_dir = new_scratch_path(spark, "routed")
    start_routing(
        stream_table(spark, data_dir, "snapshot_rows"), output_dir
    ).awaitTermination()
    return read_routed(spark, output_dir).drop("raw")


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative data quality results for each file and whether the file is blocked."""
    output_dir = new_scratch_path(spark, "counters")
    start_quality_counters(
        stream_table(spark, data_dir, "snapshot_rows"), output_dir
    ).awaitTermination()
    return read_published(spark, output_dir)


def stream_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to a replica and return its current table."""
    return _build_replica(spark, data_dir, LIVE_COLUMNS).current()


def stream_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net flow from the change feed, retracting superseded and deleted rows."""
    return _build_replica(spark, data_dir, FLOW_COLUMNS).daily_flow()


def stream_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct change records per load attempt, ten-minute window and operation."""
    output_dir = new_scratch_path(spark, "windows")
    start_change_windows(
        stream_table(spark, data_dir, "change_log"), output_dir
    ).awaitTermination()
    return read_change_windows(spark, output_dir)


def _build_replica(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Replica:
    replica = Replica(spark, new_scratch_path(spark, "replica"), columns)
    change_feed_df = stream_table(spark, data_dir, "change_log")
    replica.start(
        change_feed_df, lambda: read_table(spark, data_dir, "load_audit")
    ).awaitTermination()
    return replica
