"""Profile spellings, formats, nulls and signs in raw data. Values are compared exactly, and null counts as a value.

Every profile also accepts a table from ``preaggregate_for_profiles``, with ``copies`` set to its row count column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.columns import alias_columns, weighted_count_if
from snapledger.functions.money import percent
from snapledger.functions.text import digit_pattern
from snapledger.operators.frames import materialize_grouping_sets
from snapledger.operators.normalize import cleaned_columns
from snapledger.schema import TYPES
from snapledger.spec import MOVEMENTS

CATEGORY_COLUMNS = ("type", "fund", "product", "description", "commercial_name")
OPTIONAL_COLUMNS = {
    "null_amounts": "amount",
    "null_descriptions": "description",
    "null_entities": "commercial_name",
}


def preaggregate_for_profiles(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Pre-aggregate the raw rows in a single scan, returning a small input table for each profiled column.

    Amounts are reduced to their sign, and the ``gaps`` table only records whether a description is null.
    """
    sign = F.when(
        F.isnotnull("amount"),
        F.coalesce(F.signum(_try_cast_double("amount")), F.lit(float("nan"))),
    )
    prepared_df = raw_df.withColumns(
        {"amount": sign, "described": F.when(F.isnotnull("description"), "")}
    )
    grouping_sets = {
        "gaps": ["file_name", "product", "commercial_name", "amount", "described"],
        "description": ["file_name", "type", "description", "amount"],
        "fund": ["fund"],
        "date": ["date"],
    }
    tables = materialize_grouping_sets(prepared_df, grouping_sets)
    gaps_df = tables["gaps"].withColumn("description", F.col("described"))
    return tables | {
        "gaps": gaps_df,
        "product": gaps_df,
        "commercial_name": gaps_df,
        "type": tables["description"],
    }


def value_counts(
    raw_df: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    copies: Column | int = 1,
) -> DataFrame:
    """Return the ``row_count`` of each ``raw_value`` in the given text columns, to reveal spelling variants."""
    unpivoted_df = raw_df.unpivot(
        [F.lit(copies).alias("copies")], list(columns), "column_name", "raw_value"
    )
    return unpivoted_df.groupBy("column_name", "raw_value").agg(
        F.sum("copies").alias("row_count")
    )


def profile_format_patterns(
    raw_df: DataFrame, column: str = "date", copies: Column | int = 1
) -> DataFrame:
    """Return each format pattern in a column with its row count and its minimum value as an example."""
    counts_df = raw_df.groupBy(column).agg(
        weighted_count_if(True, copies).alias("count")
    )
    return counts_df.groupBy(digit_pattern(F.col(column)).alias("pattern")).agg(
        F.sum("count").alias("row_count"), F.min(column).alias("example")
    )


def date_coverage(raw_df: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Return the number of rows whose date matches no known format, and the range of the parsed dates."""
    counts_df = raw_df.groupBy("date").agg(
        weighted_count_if(True, copies).alias("count")
    )
    return counts_df.withColumn("date", cleaned_columns(MOVEMENTS)["date"]).agg(
        weighted_count_if(F.isnull("date"), F.col("count")).alias("unparsed_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def null_counts(
    raw_df: DataFrame,
    columns: Mapping[str, str] = OPTIONAL_COLUMNS,
    copies: Column | int = 1,
) -> DataFrame:
    """Count nulls per file, with ``columns`` mapping aliases to columns. Blank strings and NaN are not counted."""
    null_aggs = {
        alias: weighted_count_if(F.isnull(column), copies)
        for alias, column in columns.items()
    }
    return raw_df.groupBy("file_name").agg(
        *alias_columns(row_count=weighted_count_if(True, copies), **null_aggs)
    )


def entity_null_rate(
    raw_df: DataFrame, by: str = "product", copies: Column | int = 1
) -> DataFrame:
    """Return the null rate of ``commercial_name`` per file and ``by`` value, to show whether nulls cluster."""
    row_count = weighted_count_if(True, copies)
    null_count = weighted_count_if(F.isnull("commercial_name"), copies)
    metrics = alias_columns(
        row_count=row_count,
        null_entities=null_count,
        pct_null=percent(null_count, row_count),
    )
    return raw_df.groupBy("file_name", by).agg(*metrics)


def count_amount_signs(raw_df: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Count unrounded amounts by sign per file and cleaned type, to reveal any sign convention. NaN counts as null."""
    amount = _try_cast_double("amount")
    return (
        _with_clean_type(raw_df)
        .groupBy("file_name", "type")
        .agg(
            weighted_count_if(amount < 0, copies).alias("negative_rows"),
            weighted_count_if(amount == 0, copies).alias("zero_rows"),
            weighted_count_if(amount > 0, copies).alias("positive_rows"),
            weighted_count_if(amount.isNull(), copies).alias("null_rows"),
        )
    )


def crosstab_by_type(
    raw_df: DataFrame, column: str = "description", copies: Column | int = 1
) -> DataFrame:
    """Cross-tabulate a column's raw values against the cleaned type per file, to check that they are consistent."""
    type_counts = {
        movement_type: weighted_count_if(F.col("type") == movement_type, copies)
        for movement_type in TYPES
    }
    typed_df = _with_clean_type(raw_df)
    return typed_df.groupBy("file_name", column).agg(
        *alias_columns(
            **type_counts, unmapped=weighted_count_if(F.isnull("type"), copies)
        )
    )


def _try_cast_double(column: str) -> Column:
    return F.nanvl(F.col(column).try_cast("double"), F.lit(None))


def _with_clean_type(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("type", cleaned_columns(MOVEMENTS)["type"])
