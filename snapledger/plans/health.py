"""Store monitoring: table integrity checks and source drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import explode_structs, make_struct, sum_or_zero
from snapledger.operators import constraints
from snapledger.operators.frames import labelled
from snapledger.operators.history import build_integrity_report, filter_valid_records
from snapledger.operators.quality import detect_failure_rate_drift
from snapledger.plans.sections import Section
from snapledger.reports.churn import with_churn_rates
from snapledger.schema import SUCCESS
from snapledger.sources.store import StoreTables

_CONSTRAINTS_BY_TABLE = {
    "transaction_c": constraints.CURRENT_CONSTRAINTS,
    "transaction_h": constraints.HISTORY_CONSTRAINTS,
    "load_audit": constraints.AUDIT_CONSTRAINTS,
    "dq_result": constraints.QUALITY_CONSTRAINTS,
}


def run_health_checks(tables: StoreTables) -> DataFrame:
    """Run all table constraint and history sequence checks, returning one row per check with its ``violations``."""
    results_by_table = {
        name: constraints.check_constraints(df, _CONSTRAINTS_BY_TABLE[name])
        for name, df in tables.by_name().items()
    }
    sequence_checks = (
        make_struct(
            kind="sequence",
            target=check_name,
            rows_checked=sum_or_zero("records"),
            violations=sum_or_zero(check_name),
        )
        for check_name in ("double_starts", "orphan_deletes", "dangling_updates")
    )
    sequence_df = build_integrity_report(
        filter_valid_records(tables.history, tables.audit)
    ).agg(explode_structs(sequence_checks))
    results_by_table["transaction_h"] = results_by_table["transaction_h"].union(
        sequence_df.withColumn("passed", F.col("violations") == 0)
    )
    return labelled(results_by_table)


def build_monitoring_sections(tables: StoreTables) -> list[Section]:
    """Build the per-load churn and rule failure sections, with alerts. Reads only the audit and quality tables.

    If a snapshot date was loaded more than once, its latest load is used. Missing load counts appear as nulls;
    ``upkeep.recover_load_metrics`` backfills them.
    """
    successful_loads_df = tables.audit.filter(
        (F.col("status") == SUCCESS) & F.isnotnull("snapshot_date")
    )
    is_latest = F.col("load_id") == F.max("load_id").over(
        Window.partitionBy("snapshot_date")
    )
    latest_loads_df = successful_loads_df.withColumn("is_latest", is_latest).filter(
        "is_latest"
    )
    counts_df = latest_loads_df.select(
        F.col("snapshot_date").alias("load_date"),
        (F.col("rows_unchanged") + F.col("rows_updated") + F.col("rows_deleted")).alias(
            "previous_rows"
        ),
        F.col("rows_inserted").alias("inserted"),
        F.col("rows_updated").alias("corrected"),
        F.col("rows_deleted").alias("deleted"),
    )
    results_df = tables.quality.join(
        latest_loads_df.select("load_id", "snapshot_date"), "load_id"
    )
    return [
        Section("load_churn", with_churn_rates(counts_df), ["load_date"]),
        Section(
            "rule_failures",
            detect_failure_rate_drift(results_df),
            ["rule_name", "snapshot_date"],
        ),
    ]
