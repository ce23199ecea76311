"""Find minimal approximate candidate keys using exact distinct counts of column subsets.

Grouping by each subset would shuffle the table once per subset. However, rows that differ in a column also differ
in every subset containing it, so after one shuffle on a high-cardinality column, each task can count all of those
subsets within its own bucket. Skewed values of that column are partitioned further by the next column.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.digests import hash64
from snapledger.schema import COUNT, DATA_COLUMNS, TEXT, table
from snapledger.sources.scratch import materialize_as_table
from snapledger.sources.tables import local_table

ROWS_PER_TASK = 250_000

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_minimal_keys(
    clean_df: DataFrame,
    columns: Sequence[str] = DATA_COLUMNS,
    tolerance: Fraction = Fraction(5, 100),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the minimal column sets for which at most ``tolerance`` of the rows are duplicates within their file.

    A set is reported only if none of its proper subsets qualifies. Nulls compare as equal.
    """
    distinct_df = materialize_as_table(clean_df.groupBy("file_name", *columns).count())
    total_rows, *cardinalities = distinct_df.agg(
        F.sum("count"), *(F.approx_count_distinct(name, 0.2) for name in columns)
    ).first()
    remaining_columns = [
        name for _, name in sorted(zip(cardinalities, columns), reverse=True)
    ]

    distinct_counts: Counter[frozenset[str]] = Counter()
    # Stop once the remaining columns together exceed the duplicate tolerance, since all their subsets will too.
    while (
        remaining_columns
        and total_rows
        and total_rows - distinct_df.count() <= tolerance * total_rows
    ):
        split_column, *remaining_columns = remaining_columns
        distinct_counts += _count_distinct_by_subset(
            distinct_df, [split_column], remaining_columns, rows_per_task
        )
        distinct_df = materialize_as_table(
            distinct_df.select("file_name", *remaining_columns).distinct()
        )

    duplicates_by_key = {
        key: total_rows - count
        for key, count in distinct_counts.items()
        if total_rows - count <= tolerance * total_rows
    }
    minimal_keys = (
        {
            "key_columns": ",".join(sorted(key, key=columns.index)),
            "key_size": len(key),
            "repeated_rows": duplicate_count,
        }
        for key, duplicate_count in duplicates_by_key.items()
        if not any(other < key for other in duplicates_by_key)
    )
    return local_table(
        clean_df.sparkSession,
        minimal_keys,
        table(key_columns=TEXT, key_size=COUNT, repeated_rows=COUNT),
    )


def _count_distinct_by_subset(
    df: DataFrame, base_columns: list[str], extra_columns: list[str], rows_per_task: int
) -> Counter[frozenset[str]]:
    """Count distinct values within files for ``base_columns`` plus each subset of ``extra_columns``. ``df`` must be deduplicated."""
    hashed_df = df.select(
        "file_name",
        *base_columns,
        *extra_columns,
        hash64(["file_name", *base_columns]).alias("group"),
    )
    skewed_groups = materialize_as_table(
        hashed_df.groupBy("group").count().filter(F.col("count") > rows_per_task)
    )
    # Keep buckets much smaller than a task's capacity so they are distributed evenly.
    num_buckets = 10 * df.count() // rows_per_task + 1
    if not extra_columns or skewed_groups.isEmpty():
        return _count_duplicates_distributed(
            hashed_df, base_columns, extra_columns, num_buckets
        )

    skewed_df = materialize_as_table(
        hashed_df.join(skewed_groups, "group", "left_semi")
    )
    split_column, *other_columns = extra_columns
    without_split_df = materialize_as_table(
        skewed_df.select("file_name", *base_columns, *other_columns).distinct()
    )
    return (
        _count_duplicates_distributed(
            hashed_df.join(skewed_groups, "group", "left_anti"),
            base_columns,
            extra_columns,
            num_buckets,
        )
        + _count_distinct_by_subset(
            skewed_df, [*base_columns, split_column], other_columns, rows_per_task
        )
        + _count_distinct_by_subset(
            without_split_df, base_columns, other_columns, rows_per_task
        )
    )


def _count_duplicates_distributed(
    hashed_df: DataFrame,
    base_columns: list[str],
    extra_columns: list[str],
    num_buckets: int,
) -> Counter[frozenset[str]]:
    def count_distinct_in_bucket(bucket: pa.Table) -> pa.Table:
        codes = {
            name: bucket[name]
            .dictionary_encode(null_encoding="encode")
            .combine_chunks()
            .indices.to_numpy()
            for name in ["file_name", *base_columns, *extra_columns]
        }
        row_indices = np.arange(len(bucket))
        class_ids = np.zeros(len(bucket), np.int64)
        for name in ["file_name", *base_columns]:
            row_indices, class_ids = _refine_equivalence_classes(
                row_indices, class_ids, codes[name]
            )
        duplicate_counts = list(
            _iter_duplicate_counts(
                base_columns, extra_columns, row_indices, class_ids, codes
            )
        )
        return pa.table(
            {
                "key": [key for key, _ in duplicate_counts],
                "count": [
                    len(bucket) - duplicates for _, duplicates in duplicate_counts
                ],
            }
        )

    bucketed_df = hashed_df.withColumn("share", F.pmod("group", F.lit(num_buckets)))
    bucket_counts = bucketed_df.groupBy("share").applyInArrow(
        count_distinct_in_bucket, "key array<string>, count long"
    )
    return Counter(
        {
            frozenset(key): count
            for key, count in bucket_counts.groupBy("key").sum("count").collect()
        }
    )


def _iter_duplicate_counts(
    key: list[str],
    extra_columns: list[str],
    row_indices: np.ndarray,
    class_ids: np.ndarray,
    codes: dict[str, np.ndarray],
) -> Iterator[tuple[list[str], int]]:
    """Yield the duplicate count for ``key`` and each extension of it, given the key's equivalence classes."""
    yield key, len(row_indices) - np.count_nonzero(np.bincount(class_ids))
    for i, name in enumerate(extra_columns):
        yield from _iter_duplicate_counts(
            [*key, name],
            extra_columns[i + 1 :],
            *_refine_equivalence_classes(row_indices, class_ids, codes[name]),
            codes,
        )


def _refine_equivalence_classes(
    row_indices: np.ndarray, class_ids: np.ndarray, column_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the equivalence classes by one more column and drop singleton classes."""
    _, class_ids, class_sizes = np.unique(
        class_ids * len(column_codes) + column_codes[row_indices],
        return_inverse=True,
        return_counts=True,
    )
    is_duplicate = class_sizes[class_ids] > 1
    return row_indices[is_duplicate], class_ids[is_duplicate]
