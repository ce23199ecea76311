"""Load jobs, run end to end in a fresh environment initialized from the data directory."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.errors import DataQualityError, ReconciliationError
from snapledger.functions.digests import multiset_digest
from snapledger.operators.frames import labelled
from snapledger.operators.history import get_open_versions
from snapledger.plans.backfill import rebuild_store
from snapledger.plans.close import run_daily_close
from snapledger.plans.health import build_monitoring_sections
from snapledger.plans.ingest import (
    find_pending_snapshots,
    force_load,
    ingest,
    prepare_load,
    build_run_log,
)
from snapledger.plans.sections import unpivot_sections
from snapledger.plans.upkeep import (
    COUNT_COLUMNS,
    compact,
    migrate,
    recover_load_metrics,
    roll_back_store,
)
from snapledger.queries.deliveries import pending_snapshots
from snapledger.queries.inputs import read_raw_rows, read_stored_history
from snapledger.schema import AUDIT_SCHEMA
from snapledger.session import run_concurrently
from snapledger.sources.inbox import Inbox, unpack_bundle
from snapledger.sources.loads import LoadCounts
from snapledger.sources.scratch import new_scratch_path
from snapledger.sources.store import Store
from snapledger.sources.tables import local_table, read_table
from snapledger.spec import MOVEMENTS, FeedSpec

ROLLBACK_TARGET_DATE = date(2024, 2, 28)
LOWERCASE_NAMES_SPEC = replace(
    MOVEMENTS, refinements={"product": F.lower, "commercial_name": F.lower}
)


def ingest_pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending snapshots in order and return the audit records for this daily run."""
    audit_df = _ingest_and_audit(spark, data_dir, quarantine=False)
    count_columns = ["rows_read", *LoadCounts._fields]
    return audit_df.select(
        "load_id",
        "file_name",
        "file_checksum",
        "snapshot_date",
        "status",
        *count_columns,
        "error_message",
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest, quarantining invalid rows instead of rejecting the snapshot, and return its audit."""
    audit_df = _ingest_and_audit(spark, data_dir, quarantine=True)
    count_columns = ["rows_read", "rows_quarantined", *LoadCounts._fields]
    return audit_df.select(
        "load_id", "file_name", "snapshot_date", "status", *count_columns
    )


def ingest_from_empty_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load: create the store, ingest the inbox and return the current table."""
    return _run_ingest(
        _create_inbox(spark, data_dir), new_scratch_path(spark, "store")
    ).loads.current()


def ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest twice to simulate a scheduler rerun and return the quality results of all attempts."""
    inbox, store = _create_inbox_and_store(spark, data_dir)
    _run_ingest(inbox, store.root)
    return _run_ingest(inbox, store.root).quality()


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between a load's write and its commit, rerun the ingest and return the history."""
    inbox, store = _create_inbox_and_store(spark, data_dir)
    committed_folders = store.loads.folders
    if pending := find_pending_snapshots(inbox, store):
        with suppress(DataQualityError):
            prepare_load(store, inbox, pending[0])
    if Store.open(spark, store.root).loads.folders != committed_folders:
        raise ReconciliationError("readers see a load that was never committed")
    return _run_ingest(inbox, store.root).loads.history()


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest and report whether each inbox file was loaded, rejected, deferred or skipped, and why."""
    inbox, initial_store = _create_inbox_and_store(spark, data_dir)
    return build_run_log(inbox, initial_store, _run_ingest(inbox, initial_store.root))


def daily_close_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox, then publish the flows by product, fund and entity for the snapshot date."""
    inbox, store = _create_inbox_and_store(spark, data_dir)
    return run_daily_close(
        spark, inbox.folder, store.root, new_scratch_path(spark, "reports")
    ).report


def load_monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox, then report churn and rule failure trends across existing and new loads."""
    inbox, store = _create_inbox_and_store(spark, data_dir)
    return unpivot_sections(
        build_monitoring_sections(
            _run_ingest(inbox, recover_load_metrics(store).root).tables()
        )
    )


def merge_snapshot_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next pending snapshot, bypassing the quality gate, and return the history."""
    return _force_next_load(
        spark, data_dir, read_stored_history(spark, data_dir)
    ).loads.history()


def upsert_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next pending snapshot, bypassing the quality gate, and return the current table."""
    return _force_next_load(
        spark, data_dir, get_open_versions(read_stored_history(spark, data_dir))
    ).loads.current()


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store from all snapshots and return its history."""
    return rebuild_store(
        read_raw_rows(spark, data_dir), new_scratch_path(spark, "store")
    ).loads.history()


def recover_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute per-load counts and rule results from an imported history and read them back from the store."""
    store = recover_load_metrics(
        _create_store(spark, data_dir, read_stored_history(spark, data_dir))
    )
    counts_df = store.audit().select("load_id", "snapshot_date", *COUNT_COLUMNS)
    return counts_df.join(store.quality().drop("file_name"), "load_id")


def roll_back_loads(
    spark: SparkSession, data_dir: str, target: date = ROLLBACK_TARGET_DATE
) -> DataFrame:
    """Roll back the loads after ``target``, resume ingesting from the inbox and return the history."""
    inbox, store = _create_inbox_and_store(spark, data_dir)
    roll_back_store(spark, store.root, target)
    return _run_ingest(inbox, store.root).loads.history()


def migrate_stored_history(
    spark: SparkSession, data_dir: str, spec: FeedSpec = LOWERCASE_NAMES_SPEC
) -> DataFrame:
    """Migrate the history to the cleaning rules in ``spec``; by default, lowercase product and entity names."""
    store = Store.create(
        new_scratch_path(spark, "store"),
        read_stored_history(spark, data_dir),
        local_table(spark, [], AUDIT_SCHEMA),
    )
    return migrate(spark, store.root, spec).loads.history()


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox, compact the store and compare each table's row count, file count and data before and after."""
    inbox, store = _create_inbox_and_store(spark, data_dir)

    def summarize_tables(store_view: Store, stage: str) -> DataFrame:
        return labelled(
            {
                name: df.select(
                    F.count("*").alias(f"rows_{stage}"),
                    F.lit(len(df.inputFiles())).cast("long").alias(f"files_{stage}"),
                    multiset_digest(df.columns).alias(stage),
                )
                for name, df in store_view.tables().by_name().items()
            }
        )

    before_df = summarize_tables(_run_ingest(inbox, store.root), "before")
    comparison_df = before_df.join(
        summarize_tables(compact(spark, store.root), "after"), "table_name"
    )
    return comparison_df.withColumn(
        "reads_the_same", F.col("before") == F.col("after")
    ).drop("before", "after")


def _create_inbox(spark: SparkSession, data_dir: str) -> Inbox:
    inbox_path = new_scratch_path(spark, "inbox")
    unpack_bundle(
        read_table(spark, data_dir, "snapshot_files"),
        read_raw_rows(spark, data_dir),
        inbox_path,
    )
    return Inbox(spark, inbox_path)


def _create_store(spark: SparkSession, data_dir: str, history: DataFrame) -> Store:
    audit_df = read_table(spark, data_dir, "load_audit")
    return Store.create(new_scratch_path(spark, "store"), history, audit_df)


def _create_inbox_and_store(spark: SparkSession, data_dir: str) -> tuple[Inbox, Store]:
    history = read_stored_history(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: _create_inbox(spark, data_dir),
        lambda: _create_store(spark, data_dir, history),
    )


def _run_ingest(inbox: Inbox, store_path: str, quarantine: bool = False) -> Store:
    """Run the ingest and reopen the store. Data quality errors are suppressed because the audit records them."""
    with suppress(DataQualityError):
        ingest(inbox.spark, inbox.folder, store_path, quarantine=quarantine)
    return Store.open(inbox.spark, store_path)


def _ingest_and_audit(
    spark: SparkSession, data_dir: str, quarantine: bool
) -> DataFrame:
    inbox, initial_store = _create_inbox_and_store(spark, data_dir)
    return (
        _run_ingest(inbox, initial_store.root, quarantine)
        .audit()
        .filter(F.col("load_id") > initial_store.last_load_id)
    )


def _force_next_load(spark: SparkSession, data_dir: str, history: DataFrame) -> Store:
    pending_df = pending_snapshots(spark, data_dir).dropna().orderBy("load_order")
    next_snapshot, store = run_concurrently(
        spark, pending_df.first, lambda: _create_store(spark, data_dir, history)
    )
    if next_snapshot is not None:
        raw_df = read_raw_rows(spark, data_dir).filter(
            F.col("file_name") == next_snapshot.file_name
        )
        force_load(
            store,
            raw_df,
            next_snapshot.file_name,
            next_snapshot.file_checksum,
            next_snapshot.snapshot_date,
        )
    return store
