"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from snapledger.functions.columns import all_of, sum_or_zero
from snapledger.session import get_parallelism
from snapledger.sources.scratch import checkpoint_frame

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 16 << 20


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def labelled(frames: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Union named DataFrames, adding each row's source name as the first column."""
    return union_by_name(
        df.select(F.lit(name).alias(label), "*") for name, df in frames.items()
    )


def union_and_sum(frames: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Sum the count columns of several DataFrames per group, like an outer join that aggregates before shuffling."""
    counts = union_by_name(frames)
    return counts.groupBy(*by).agg(
        *(sum_or_zero(name).alias(name) for name in counts.columns if name not in by)
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit. Assumes narrow rows.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from the left side."""
    aliases = {name: f"_other_{name}" for name in on}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    member: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed rows to a materialized lookup table with one row per key. The join is null-safe.

    The table is broadcast if it is within the row and byte limits. Otherwise this falls back to ``salted_join``.
    """
    if _fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, member, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    member: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe salted join of possibly skewed ``rows`` to ``lookup``, which has few rows per key.

    The salt is derived from ``member``. Each lookup row is replicated only for the salts that occur with its key.
    """
    salted = with_salt(rows, member)
    replicated = join_null_safe(salted.select(*on, "_salt").distinct(), lookup, on)
    return join_null_safe(salted, replicated, [*on, "_salt"], how).drop("_salt")


def with_salt(rows: DataFrame, member: Column | str) -> DataFrame:
    """Add a ``_salt`` column, hashed from ``member``, that distributes each group's rows across all tasks."""
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(member), F.lit(get_parallelism(rows.sparkSession)))
    )


def group_by_sets(
    rows: DataFrame,
    column_sets: Sequence[Sequence[str]],
    *aggregates: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over several distinct grouping sets, each combined with ``by``, in one scan and one shuffle.

    ``set_no`` is the index of a result row's grouping set; columns outside that set are null.
    """
    columns = list(
        dict.fromkeys(name for names in (by, *column_sets) for name in names)
    )
    grouping_sets = [[*by, *names] for names in column_sets]
    # Spark's grouping ID has one bit per column, set when the column is not in the grouping set.
    grouping_ids = [
        sum(1 << bit for bit, name in enumerate(reversed(columns)) if name not in names)
        for names in grouping_sets
    ]
    set_no = F.array_position(F.lit(grouping_ids), F.grouping_id()).cast("int") - 1
    return rows.groupingSets(grouping_sets, *columns).agg(
        set_no.alias("set_no"), *aggregates
    )


def materialize_grouping_sets(
    rows: DataFrame, column_sets: Mapping[str, Sequence[str]], *aggregates: Column
) -> dict[str, DataFrame]:
    """Checkpoint one ``group_by_sets`` result and return each named set's groups, with row counts in ``copies``."""
    groups = checkpoint_frame(
        group_by_sets(
            rows, list(column_sets.values()), F.count("*").alias("copies"), *aggregates
        )
    )
    return {
        name: groups.filter(F.col("set_no") == set_no)
        for set_no, name in enumerate(column_sets)
    }


def grouping_set_label(labels: Iterable[str]) -> Column:
    """Return the label of the grouping set that a ``group_by_sets`` result row belongs to."""
    return F.lit(list(labels))[F.col("set_no")]


def _fits_broadcast(df: DataFrame) -> bool:
    if df.count() > BROADCAST_ROWS:
        return False
    if all(isinstance(field.dataType, NumericType) for field in df.schema):
        return True
    return (
        df.agg(sum_or_zero(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        <= BROADCAST_BYTES
    )
