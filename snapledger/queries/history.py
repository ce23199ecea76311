"""Queries that read and rebuild the history and trace record lineage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapledger.matching import key_edits
from snapledger.matching.ambiguous import link_ambiguous
from snapledger.operators import lineage
from snapledger.operators.history import (
    get_state_as_of,
    get_changes_between,
    filter_valid_records,
    add_validity_intervals,
)
from snapledger.plans.staging import restore_current
from snapledger.queries.inputs import read_stored_history
from snapledger.sources.scratch import new_scratch_path
from snapledger.sources.store import StoreTables
from snapledger.sources.tables import read_table
from snapledger.sources.versions import publish_table

REPORTING_DAYS = (date(2024, 2, 25), date(2024, 2, 29))

LOAD_FOOTPRINT = """
WITH written AS (
    SELECT load_id, count(*) AS history_rows FROM transaction_h GROUP BY load_id
), surviving AS (
    SELECT valid_from, count(*) AS current_rows FROM transaction_c GROUP BY valid_from
), assessed AS (
    SELECT load_id, count_if(NOT passed) AS failed_rules FROM dq_result GROUP BY load_id
)
SELECT a.load_id, a.snapshot_date, a.file_name, a.status,
       coalesce(w.history_rows, 0) AS history_rows,
       coalesce(s.current_rows, 0) AS current_rows,
       j.failed_rules
FROM load_audit a
LEFT JOIN written w ON w.load_id = a.load_id
LEFT JOIN surviving s ON s.valid_from = a.snapshot_date AND a.status = 'SUCCESS'
LEFT JOIN assessed j ON j.load_id = a.load_id
"""


def store_ad_hoc_sql(
    spark: SparkSession, data_dir: str, query: str = LOAD_FOOTPRINT
) -> DataFrame:
    """Run a SQL query against the four store tables.

    The default query counts rows written, rows still current and failed rules (null if unknown) per load attempt.
    """
    return StoreTables.from_history(
        read_stored_history(spark, data_dir), read_table(spark, data_dir, "load_audit")
    ).sql(query)


def validity_from_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log as a history table, dropping duplicates and records from failed loads."""
    valid_df = filter_valid_records(
        read_table(spark, data_dir, "change_log"),
        read_table(spark, data_dir, "load_audit"),
    )
    return publish_table(
        add_validity_intervals(valid_df), new_scratch_path(spark, "history")
    )


def current_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current table using only the history."""
    current_df, _ = restore_current(
        read_stored_history(spark, data_dir), new_scratch_path(spark, "current")
    )
    return current_df


def state_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = REPORTING_DAYS
) -> DataFrame:
    """Return the movements reported by the source as of each given date."""
    return get_state_as_of(read_stored_history(spark, data_dir), days)


def state_changes_between(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = REPORTING_DAYS
) -> DataFrame:
    """Return the movements that differ between two as-of dates."""
    return get_changes_between(read_stored_history(spark, data_dir), *days)


def reappeared_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deleted movements that later reappeared, with the number of days they were absent."""
    return lineage.find_reappearances(read_stored_history(spark, data_dir))


def correction_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every version of a movement to its original version."""
    return lineage.build_correction_chains(read_stored_history(spark, data_dir))


def missing_amount_fill_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long the source took to backfill each missing amount."""
    return lineage.compute_amount_fill_delays(read_stored_history(spark, data_dir))


def key_edit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes and inserts that look like one movement with an edited date, product, fund or type."""
    return key_edits.find_key_edit_candidates(read_stored_history(spark, data_dir))


def resolve_ambiguous_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link deletes and inserts that share a business key, based on similarity."""
    return link_ambiguous(read_stored_history(spark, data_dir))
