"""Profiling job: inspect raw snapshots before relying on any rules about them. Does not require a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.frames import union_by_name
from snapledger.plans.sections import Section
from snapledger.profiling import keys, values


def build_profile_sections(raw_df: DataFrame) -> list[Section]:
    """Build all profile sections from raw rows with a ``file_name`` column, such as ``Inbox(spark, folder).rows()``."""
    aggregates = values.preaggregate_for_profiles(raw_df)
    copies = F.col("copies")
    category_counts = union_by_name(
        values.value_counts(aggregates[name], [name], copies)
        for name in values.CATEGORY_COLUMNS
    )
    entity_null_rates = values.entity_null_rate(aggregates["gaps"], copies=copies)
    description_crosstab = values.crosstab_by_type(
        aggregates["description"], copies=copies
    )
    return [
        Section("profile_row_summary", keys.summarize_rows(raw_df), ["file_name"]),
        Section(
            "profile_candidate_keys",
            keys.candidate_keys(raw_df),
            ["file_name", "key_columns"],
        ),
        Section(
            "profile_value_counts",
            category_counts,
            ["column_name", "raw_value"],
            "row_count",
        ),
        Section(
            "profile_date_patterns",
            values.profile_format_patterns(aggregates["date"], copies=copies),
            ["pattern"],
            "row_count",
        ),
        Section(
            "profile_date_coverage", values.date_coverage(aggregates["date"], copies)
        ),
        Section(
            "profile_null_counts",
            values.null_counts(aggregates["gaps"], copies=copies),
            ["file_name"],
        ),
        Section(
            "profile_entity_null_rate",
            entity_null_rates,
            ["file_name", "product"],
            "pct_null",
        ),
        Section(
            "profile_amount_signs",
            values.count_amount_signs(aggregates["type"], copies),
            ["file_name", "type"],
        ),
        Section(
            "profile_description_by_type",
            description_crosstab,
            ["file_name", "description"],
        ),
    ]
