"""Profiles of candidate keys, functional dependencies and duplicate files."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import any_of, explode_structs, make_struct
from snapledger.functions.digests import multiset_digest, sort_prefix_hash
from snapledger.operators.frames import group_by_sets, grouping_set_label
from snapledger.schema import DATA_COLUMNS, RAW_COLUMNS

_RAW_BUSINESS_KEY = ("id_cliente", "date", "product", "fund", "type")
CANDIDATE_KEYS = tuple(_RAW_BUSINESS_KEY[:size] for size in range(2, 6))


def summarize_rows(raw_df: DataFrame) -> DataFrame:
    """Count rows, distinct clients and exact duplicates (excluding first occurrences) per file, before cleaning."""
    row_counts = raw_df.groupBy("file_name", *RAW_COLUMNS).count()
    return row_counts.groupBy("file_name").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("id_cliente").alias("clients"),
        F.sum(F.col("count") - 1).alias("duplicate_rows"),
    )


def candidate_keys(
    df: DataFrame, keys: Sequence[Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Count distinct key values and duplicate rows per file and candidate key. Null counts as a value."""
    if len(keys) > 1 and all(
        set(shorter) < set(longer) for shorter, longer in pairwise([(), *keys])
    ):
        return _profile_nested_keys(df, keys)
    key_counts = group_by_sets(df, keys, F.count("*").alias("rows"), by=["file_name"])
    return key_counts.groupBy(
        "file_name", grouping_set_label(map(",".join, keys)).alias("key_columns")
    ).agg(
        F.count("*").alias("distinct_keys"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
    )


def profile_entity_dependency(
    clean_df: DataFrame, determinants: Sequence[str] = ("product", "client_id")
) -> DataFrame:
    """For each file and determinant column, count groups by their number of distinct entities.

    A missing entity can only be imputed in groups with exactly one distinct entity.
    """
    entity = F.col("commercial_name")
    group_stats = (
        clean_df.unpivot(
            ["file_name", "commercial_name"], list(determinants), "determinant", "value"
        )
        .filter(F.col("value").isNotNull())
        .groupBy("file_name", "determinant", "value")
        .agg(
            F.count_distinct(entity).alias("entity_count"),
            F.count_if(entity.isNull()).alias("gaps"),
        )
    )
    return group_stats.groupBy("file_name", "determinant", "entity_count").agg(
        F.count("*").alias("group_count"), F.sum("gaps").alias("rows_without_entity")
    )


def compute_content_fingerprints(clean_df: DataFrame) -> DataFrame:
    """Fingerprint each file's cleaned rows and flag files that duplicate one whose name sorts earlier.

    Unlike a file checksum, the fingerprint ignores row order, raw formatting and partitioning. No data rows are shuffled.
    """
    fingerprints = clean_df.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        multiset_digest(DATA_COLUMNS).alias("fingerprint"),
    )
    with_first_copy = fingerprints.withColumn(
        "first_copy", F.min("file_name").over(Window.partitionBy("fingerprint"))
    )
    return with_first_copy.withColumn(
        "is_resend", F.col("first_copy") != F.col("file_name")
    )


def _profile_nested_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Compute ``candidate_keys`` when each key extends the previous one, without replicating every row per key.

    Rows are first aggregated by the longest key, which collapses duplicates into one row. They are then partitioned by
    the shortest key and sorted, so a new value of any key starts wherever one of its columns changes.
    """
    sort_columns = [name for name in dict.fromkeys(chain(*keys)) if name not in keys[0]]
    window = Window.partitionBy("lead", "file_name", *keys[0]).orderBy(*sort_columns)
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in sort_columns
    }
    is_first = F.lag("rows").over(window).isNull()
    new_key_flags = {
        f"starts_{i}": any_of(
            [is_first, *(change_flags[name] for name in key if name in change_flags)]
        )
        for i, key in enumerate(keys)
    }
    key_counts = df.groupBy("file_name", *keys[-1]).agg(F.count("*").alias("rows"))
    key_counts = key_counts.withColumn(
        "lead", sort_prefix_hash(["file_name", *keys[0]])
    ).withColumns(new_key_flags)
    file_stats = key_counts.groupBy("file_name").agg(
        F.sum("rows").alias("rows"),
        *(F.count_if(name).alias(name) for name in new_key_flags),
    )
    key_metrics = (
        make_struct(
            key_columns=",".join(key),
            distinct_keys=F.col(name),
            repeated_rows=F.col("rows") - F.col(name),
        )
        for key, name in zip(keys, new_key_flags)
    )
    return file_stats.select("file_name", explode_structs(key_metrics))
