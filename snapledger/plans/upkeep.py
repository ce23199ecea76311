"""Store maintenance jobs: backfill load metrics, roll back loads, migrate cleaning rules, and compact.

Each job publishes atomically. Readers see the previous state until it publishes, or if it fails.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.errors import ReconciliationError
from snapledger.functions.columns import alias_columns
from snapledger.functions.digests import multiset_digest
from snapledger.operators.changes import get_changed_rows
from snapledger.operators.history import (
    build_history_from_changes,
    operation_counts,
    add_totals_as_of,
)
from snapledger.operators.normalize import apply_refinements
from snapledger.operators.packing import (
    pack_hashes,
    pack_text_columns,
    unpack_hashes,
    unpack_text_columns,
)
from snapledger.operators.quality import (
    build_load_checks,
    build_row_checks,
    with_check_outcomes,
)
from snapledger.operators.timeline import Timeline
from snapledger.schema import DATA_COLUMNS, FAILED, SUCCESS
from snapledger.session import run_concurrently
from snapledger.sources.loads import LoadCounts
from snapledger.sources.scratch import checkpoint_frame
from snapledger.sources.store import Store
from snapledger.spec import MOVEMENTS, FeedSpec

COUNT_COLUMNS = ("rows_read", *LoadCounts._fields)


def recover_load_metrics(store: Store, spec: FeedSpec = MOVEMENTS) -> Store:
    """Backfill row counts and quality results from the history for dated, successful loads that have no counts.

    Each load's snapshot is reconstructed from the history as of its date. Existing quality results are preserved,
    a failed ERROR rule does not change the load's status, and the job is idempotent.
    """
    tables = store.tables()
    successful_loads = tables.audit.filter(
        (F.col("status") == SUCCESS) & F.isnotnull("snapshot_date")
    )
    prior_loads_window = Window.orderBy("load_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    loads_to_backfill = successful_loads.withColumn(
        "last_loaded", F.max("snapshot_date").over(prior_loads_window)
    ).filter(F.isnull("rows_unchanged"))

    failure_flags = {
        f"failing_{i}": F.expr(rule.fails_when).cast("int")
        for i, rule in enumerate(spec.rules)
    }
    operation_totals = tables.history.groupBy("load_id").agg(*operation_counts())
    load_totals = add_totals_as_of(
        tables.history, loads_to_backfill, "snapshot_date", failure_flags
    ).join(operation_totals, "load_id", "left")
    row_count = F.col("row_count")
    inserted = F.col("inserted")
    corrected = F.col("corrected")
    metrics = {
        "rows_read": row_count + F.coalesce("rows_quarantined", F.lit(0)),
        "rows_inserted": inserted,
        "rows_updated": corrected,
        "rows_deleted": F.col("deleted"),
        "rows_unchanged": row_count - inserted - corrected,
        "row_checks": build_row_checks(
            spec.rules, map(F.col, failure_flags), row_count
        ),
    }
    backfilled_loads = checkpoint_frame(
        load_totals.fillna(0, operation_totals.columns).withColumns(metrics)
    )
    if backfilled_loads.isEmpty():
        return store
    unchecked_loads = backfilled_loads.join(tables.quality, "load_id", "left_anti")
    quality_results = unchecked_loads.select(
        "load_id",
        "file_name",
        F.inline(with_check_outcomes(build_load_checks(F.col("last_loaded")))),
    )
    return store.amend_records(backfilled_loads, quality_results)


def roll_back_store(spark: SparkSession, store_folder: str, target_date: date) -> Store:
    """Roll the store back to its state as of ``target_date``, which need not be a load date. No source files are needed.

    Later loads are marked FAILED, so their files become pending again. They keep their IDs and quality results.
    """
    store = Store.open(spark, store_folder)
    tables = store.tables()
    history = tables.history.filter(F.col("valid_from") <= target_date)
    history = history.withColumn(
        "valid_to", F.when(F.col("valid_to") <= target_date, F.col("valid_to"))
    )
    is_rolled_back = (F.col("status") == SUCCESS) & (
        F.col("snapshot_date") > target_date
    )
    audit_updates = {
        "status": FAILED,
        "error_message": f"rolled back to {target_date}",
        "rows_quarantined": None,
    }
    audit = _overwrite_columns_where(
        tables.audit, is_rolled_back, audit_updates | dict.fromkeys(COUNT_COLUMNS)
    )
    return store.succeed(history, audit)


def migrate(spark: SparkSession, store_folder: str, spec: FeedSpec) -> Store:
    """Migrate the store to a spec's ``refinements`` without the source files. Later loads must use the same spec.

    The history is rebuilt as if every snapshot had been loaded under the new rules. It is published only if the row
    count as of each load date is unchanged, and the load metrics are then recomputed.
    """
    store = Store.open(spark, store_folder)
    tables = store.tables()
    timeline = Timeline(
        tables.history.withColumns(
            apply_refinements({name: F.col(name) for name in DATA_COLUMNS}, spec)
        )
    )
    # A distinct row's count only changes at loads where one of its versions starts or ends, so full snapshots are not materialized.
    count_changes = timeline.steps(DATA_COLUMNS).join(
        F.broadcast(timeline.loads), "load_no"
    )
    diff_df = count_changes.select(
        *DATA_COLUMNS,
        *alias_columns(
            snapshot_date=F.col("load_date"),
            copies=F.col("row_count"),
            copies_before=F.col("row_count_before"),
        ),
    )
    load_ids = tables.history.groupBy(F.col("valid_from").alias("snapshot_date")).agg(
        F.max("load_id").alias("load_id")
    )
    history = build_history_from_changes(
        get_changed_rows(diff_df), load_ids, spec.business_key
    )

    def count_rows_by_load_date(df: DataFrame) -> dict[date, int]:
        return dict(
            add_totals_as_of(df, timeline.loads, "load_date")
            .select("load_date", "row_count")
            .collect()
        )

    def reconcile(written_df: DataFrame) -> None:
        before, after = run_concurrently(
            spark,
            lambda: count_rows_by_load_date(tables.history),
            lambda: count_rows_by_load_date(written_df),
        )
        if mismatched_dates := sorted(
            load_date for load_date in before if before[load_date] != after[load_date]
        ):
            raise ReconciliationError(
                f"the migrated history has another number of rows on {mismatched_dates[0]}"
            )

    audit = _overwrite_columns_where(
        tables.audit, F.lit(True), dict.fromkeys(COUNT_COLUMNS)
    )
    return recover_load_metrics(store.succeed(history, audit, verify=reconcile), spec)


def compact(spark: SparkSession, store_folder: str) -> Store:
    """Rewrite the store as a single baseline of a few large files, preserving the contents of all four tables.

    The new version omits superseded copies of the current table and data from failed loads. ``Store.spent_folders``
    then lists the entire old version, for the storage retention job to delete once its readers have finished.
    """
    store = Store.open(spark, store_folder)
    history = store.loads.history()

    def reconcile(written_df: DataFrame) -> None:
        before, after = run_concurrently(
            spark,
            *(
                df.agg(multiset_digest(df.columns)).first
                for df in (history, written_df)
            ),
        )
        if before != after:
            raise ReconciliationError(
                "the compacted history differs from the one that it replaces"
            )

    rebalanced_df = pack_text_columns(pack_hashes(history)).hint(
        "rebalance", "valid_to"
    )
    return store.succeed(
        unpack_hashes(unpack_text_columns(rebalanced_df)),
        store.audit(),
        verify=reconcile,
    )


def _overwrite_columns_where(
    df: DataFrame, condition: Column, updates: dict[str, object]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
