"""Data quality checks for incoming snapshots and integrity checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators import quality
from snapledger.operators.constraints import (
    AUDIT_CONSTRAINTS,
    HISTORY_CONSTRAINTS,
    check_constraints,
)
from snapledger.operators.frames import labelled
from snapledger.operators.history import (
    build_integrity_report,
    reconcile_files,
    filter_valid_records,
)
from snapledger.operators.series import infer_snapshot_dates
from snapledger.plans.staging import split_blocked_rows
from snapledger.queries.inputs import (
    read_clean_rows,
    read_raw_rows,
    read_stored_history,
)
from snapledger.schema import SUCCESS
from snapledger.sources.scratch import new_scratch_path
from snapledger.sources.tables import read_table
from snapledger.sources.versions import publish_table
from snapledger.spec import MOVEMENTS


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each row-level rule per file and publish them as a quality table."""
    rule_counts_df = quality.aggregate_rule_counts(
        read_clean_rows(spark, data_dir), MOVEMENTS.rules, ["file_name"]
    )
    return publish_table(
        quality.explode_rule_results(rule_counts_df, ["file_name"]),
        new_scratch_path(spark, "quality"),
    )


def snapshot_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quality gate and report which listed snapshots it would reject, and why."""
    successful_loads_df = read_table(spark, data_dir, "load_audit").filter(
        F.col("status") == SUCCESS
    )
    last_loaded_date = F.lit(
        successful_loads_df.agg(F.max("snapshot_date")).first()[0]
    ).cast("date")
    return quality.dry_run_validation(
        read_table(spark, data_dir, "snapshot_files"),
        read_raw_rows(spark, data_dir),
        last_loaded_date,
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that would block a load, with their quarantine reasons."""
    quarantined_df, _ = split_blocked_rows(
        read_raw_rows(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return quarantined_df


def quality_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each rule's failure rate across snapshots and flag spikes for warning-level rules."""
    return quality.detect_failure_rate_drift(
        quality.evaluate_series_rules(read_raw_rows(spark, data_dir))
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, allowed-value and unique key violations in the history, change feed and audit tables."""
    constraints_by_table = {
        "movement_history": HISTORY_CONSTRAINTS,
        "change_log": HISTORY_CONSTRAINTS,
        "load_audit": AUDIT_CONSTRAINTS,
    }
    return labelled(
        {
            name: check_constraints(
                read_table(spark, data_dir, name), constraints_by_table[name]
            )
            for name in constraints_by_table
        }
    )


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the history and change feed for missing or out-of-sequence records, per load date."""
    audit_df = read_table(spark, data_dir, "load_audit")
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("movement_history", "change_log")
    }
    return labelled(
        {
            name: build_integrity_report(filter_valid_records(df, audit_df))
            for name, df in tables.items()
        }
    )


def reconcile_files_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file against the history as of its snapshot date."""
    files_df = infer_snapshot_dates(read_raw_rows(spark, data_dir))
    return reconcile_files(
        read_clean_rows(spark, data_dir), files_df, read_stored_history(spark, data_dir)
    )
