"""Queries that clean, hash and stage raw movements."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.dates import MONTH_FIRST, YEAR_FIRST
from snapledger.operators.frames import union_by_name
from snapledger.operators.identity import with_row_hash
from snapledger.plans.staging import stage_snapshot
from snapledger.profiling import cleaning
from snapledger.queries.inputs import read_clean_rows
from snapledger.sources.scratch import new_scratch_path
from snapledger.sources.tables import read_table, table_path
from snapledger.spec import MOVEMENTS

# Legacy schema: the fund column is named "fondo", there is no entity column, and slash dates are month-first.
LEGACY_SPEC = replace(
    MOVEMENTS,
    source_columns={
        "client_id": "id_cliente",
        "date": "date",
        "product": "product",
        "type": "type",
        "fund": "fondo",
        "amount": "amount",
        "description": "description",
    },
    date_formats=(YEAR_FIRST, MONTH_FIRST),
)


def normalize_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the formatting of every raw movement without changing its content."""
    return read_clean_rows(spark, data_dir)


def movement_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned movements with a row hash that is unique within a file and stable across files."""
    return with_row_hash(read_clean_rows(spark, data_dir), by=["file_name"]).drop(
        "amount_unfit"
    )


def stage_manual_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the manual extract, which has a different column order and an extra column."""
    return stage_snapshot(
        spark,
        table_path(data_dir, "manual_extract"),
        new_scratch_path(spark, "staging"),
    )


def stage_legacy_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the legacy extract, mapping its schema with ``LEGACY_SPEC``."""
    path = table_path(data_dir, "legacy_extract")
    return stage_snapshot(spark, path, new_scratch_path(spark, "staging"), LEGACY_SPEC)


def spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw spelling in the delivered snapshots and the manual extract to its cleaned value."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("snapshot_rows", "manual_extract")
    )
    return cleaning.build_spelling_map(union_by_name(tables))
