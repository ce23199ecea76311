"""Profiles for validating the cleaning rules. Raw values are aggregated first, so each distinct value is cleaned once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.columns import (
    any_of,
    explode_structs,
    make_struct,
    weighted_count_if,
    sum_or_zero,
)
from snapledger.functions.dates import DAY_FIRST, MONTH_FIRST, YEAR_FIRST, parse_date
from snapledger.operators.frames import group_by_sets
from snapledger.operators.normalize import clean_value, normalize
from snapledger.profiling.values import value_counts
from snapledger.schema import DATA_COLUMNS, RAW_COLUMNS
from snapledger.spec import MOVEMENTS, FeedSpec

STANDARDIZED_COLUMNS = ("date", "product", "type", "fund", "commercial_name")


def build_spelling_map(
    raw_df: DataFrame,
    columns: Sequence[str] = STANDARDIZED_COLUMNS,
    spec: FeedSpec = MOVEMENTS,
) -> DataFrame:
    """Map each distinct raw value to its cleaned value. ``unrecognized`` values need a new synonym or format."""
    raw_col = F.col("raw_value")
    clean_col = F.col("clean_value")
    clean_exprs = (
        F.when(
            F.col("column_name") == name,
            clean_value(name, raw_col, spec).cast("string"),
        )
        for name in columns
    )
    outcome = (
        F.when(raw_col.isNull() | (F.trim(raw_col) == ""), "missing")
        .when(clean_col.isNull(), "unrecognized")
        .when(clean_col == raw_col, "unchanged")
        .otherwise("reformatted")
    )
    mapping_df = value_counts(raw_df, columns).withColumn(
        "clean_value", F.coalesce(*clean_exprs)
    )
    return mapping_df.select(
        "column_name", raw_col, clean_col, outcome.alias("outcome"), "row_count"
    )


def compute_cardinalities(raw_df: DataFrame) -> DataFrame:
    """Return each column's exact distinct count before and after cleaning."""
    has_value = any_of(F.isnotnull(name) for name in RAW_COLUMNS)
    distinct_values = group_by_sets(raw_df, [[name] for name in RAW_COLUMNS]).filter(
        has_value
    )
    # Each row holds one column's value and nulls elsewhere, so it can be normalized like a regular row.
    normalized_counts = (
        normalize(distinct_values, keep=["set_no"])
        .groupBy("set_no", *DATA_COLUMNS)
        .count()
    )
    cardinalities = (
        make_struct(
            column_name=raw_name,
            raw_distinct=sum_or_zero(F.when(F.col("set_no") == set_no, F.col("count"))),
            clean_distinct=F.count(clean_name),
        )
        for set_no, (raw_name, clean_name) in enumerate(zip(RAW_COLUMNS, DATA_COLUMNS))
    )
    return normalized_counts.agg(explode_structs(cardinalities))


def infer_date_order(raw_df: DataFrame, column: str = "date") -> DataFrame:
    """Infer whether slash-separated dates are day-first or month-first.

    Year-first dates are unambiguous and define a reference date range. The format that parses more of the
    slash-separated dates into that range is chosen.
    """
    raw_date = F.col(column)
    year_first_dates = (
        raw_df.select(raw_date)
        .distinct()
        .select(parse_date(raw_date, [YEAR_FIRST]).alias("day"))
    )
    date_range = year_first_dates.agg(
        make_struct(start=F.min("day"), end=F.max("day"))
    ).scalar()
    first_part, second_part = (
        F.regexp_extract(
            F.trim(raw_date), r"\A([0-9]{1,2})/([0-9]{1,2})/[0-9]{4}\z", group_index
        ).try_cast("long")
        for group_index in (1, 2)
    )

    def is_in_range(date_format: str) -> Column:
        return parse_date(raw_date, [date_format]).between(
            F.col("period.start"), F.col("period.end")
        )

    day_first_margin = F.col("day_first_rows") - F.col("month_first_rows")
    return (
        raw_df.groupBy(column)
        .count()
        .withColumn("period", date_range)
        .agg(
            F.min("period.start").alias("range_start"),
            F.max("period.end").alias("range_end"),
            weighted_count_if(first_part.isNotNull(), F.col("count")).alias(
                "slash_rows"
            ),
            F.max(first_part).alias("max_first"),
            F.max(second_part).alias("max_second"),
            weighted_count_if(is_in_range(DAY_FIRST), F.col("count")).alias(
                "day_first_rows"
            ),
            weighted_count_if(is_in_range(MONTH_FIRST), F.col("count")).alias(
                "month_first_rows"
            ),
        )
        .withColumn(
            "verdict",
            F.when(day_first_margin > 0, "day_first")
            .when(day_first_margin < 0, "month_first")
            .otherwise("undecided"),
        )
    )
