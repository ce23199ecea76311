"""Exact data profiling queries over the raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators.frames import labelled
from snapledger.plans.profile import build_profile_sections
from snapledger.plans.sections import unpivot_sections
from snapledger.profiling import cleaning, key_search, keys, values
from snapledger.queries.inputs import RAW_TABLE_NAMES, read_clean_rows, read_raw_rows
from snapledger.sources.tables import read_table


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiling job and unpivot its nine sections to one row per cell."""
    return unpivot_sections(build_profile_sections(read_raw_rows(spark, data_dir)))


def profile_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct clients and exact duplicates per file."""
    return keys.summarize_rows(read_raw_rows(spark, data_dir))


def profile_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of progressively wider candidate keys over the raw columns."""
    return keys.candidate_keys(read_raw_rows(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value in the categorical columns."""
    return values.value_counts(read_raw_rows(spark, data_dir))


def profile_date_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of the raw date strings."""
    return values.profile_format_patterns(read_raw_rows(spark, data_dir))


def profile_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unparseable dates and the date range covered by the files."""
    return values.date_coverage(read_raw_rows(spark, data_dir))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null amounts, descriptions and entities per file."""
    return values.null_counts(read_raw_rows(spark, data_dir))


def profile_entity_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entity null rate per file and product."""
    return values.entity_null_rate(read_raw_rows(spark, data_dir))


def profile_amount_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, zero, positive and missing amounts per file and type."""
    return values.count_amount_signs(read_raw_rows(spark, data_dir))


def profile_description_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate descriptions by movement type for each file."""
    return values.crosstab_by_type(read_raw_rows(spark, data_dir))


def date_order_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each raw table's slash-separated dates are day-first or month-first."""
    return labelled(
        {
            name: cleaning.infer_date_order(read_table(spark, data_dir, name))
            for name in RAW_TABLE_NAMES
        }
    )


def cardinality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's distinct values before and after cleaning."""
    return cleaning.compute_cardinalities(read_raw_rows(spark, data_dir))


def entity_dependency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether product or client functionally determines the entity, so missing entities could be imputed."""
    return keys.profile_entity_dependency(read_clean_rows(spark, data_dir))


def minimal_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal sets of cleaned columns that form an approximately unique key within each file."""
    return key_search.find_minimal_keys(read_clean_rows(spark, data_dir))
