"""Movement lineage across loads: correction chains, late-arriving amounts and reappearances after a delete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import prefix_columns, make_struct
from snapledger.functions.dates import days_between
from snapledger.operators.frames import salted_join, union_by_name
from snapledger.operators.history import corrections, is_operation, get_versions
from snapledger.schema import DELETE, MONEY_DIFF
from snapledger.sources.scratch import materialize_as_table


def resolve_chain_roots(edges_df: DataFrame) -> DataFrame:
    """Replace each row's ``target`` with the root of its chain and add the number of hops as ``depth``.

    Each row is an edge from ``source`` to ``target``, which may be the source of another row; the graph must
    be acyclic. Pointer jumping doubles the distance covered in each iteration, so a chain of n edges takes
    about log2(n) iterations. Other columns are preserved.
    """
    pending_df = materialize_as_table(
        edges_df.withColumns({"depth": F.lit(1).cast("long"), "at_end": F.lit(False)})
    )
    resolved_dfs = []
    updates = {
        "target": F.coalesce("next_target", "target"),
        "depth": F.col("depth") + F.coalesce("next_depth", F.lit(0)),
        "at_end": F.coalesce("next_at_end", F.lit(True)),
    }
    while not pending_df.isEmpty():
        next_hop_df = union_by_name([pending_df, *resolved_dfs]).select(
            F.col("source").alias("target"), *prefix_columns("next_", updates)
        )
        joined_df = salted_join(pending_df, next_hop_df, ["target"], "source", "left")
        updated_df = materialize_as_table(
            joined_df.withColumns(updates).select(*pending_df.columns)
        )
        resolved_dfs.append(updated_df.filter("at_end"))
        pending_df = updated_df.filter(~F.col("at_end"))
    return union_by_name([pending_df, *resolved_dfs]).drop("at_end")


def build_correction_chains(history_df: DataFrame) -> DataFrame:
    """Map each version to the first version of its chain, which provides the stable ID the source lacks."""
    origins_df = resolve_chain_roots(_links(corrections(history_df)))
    origin = F.coalesce("target", "source")
    return (
        get_versions(history_df)
        .select(_version_struct().alias("source"), "valid_to")
        .join(origins_df, "source", "left")
        .select(
            "source.row_hash",
            "source.valid_from",
            origin["row_hash"].alias("origin_row_hash"),
            origin["valid_from"].alias("origin_valid_from"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            (F.col("source.amount") - origin["amount"])
            .cast(MONEY_DIFF)
            .alias("amount_drift"),
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def compute_amount_fill_delays(history_df: DataFrame) -> DataFrame:
    """Return each correction that filled a null amount, with the number of days and versions it was null."""
    null_amount_corrections_df = corrections(history_df).filter(
        F.col("old_amount").isNull()
    )
    return (
        resolve_chain_roots(_links(null_amount_corrections_df, "client_id"))
        .filter(F.col("source.amount").isNotNull())
        .select(
            "source.row_hash",
            F.col("source.valid_from").alias("filled_on"),
            "client_id",
            "source.amount",
            F.col("target.valid_from").alias("missing_since"),
            F.col("depth").alias("null_versions"),
            days_between("target.valid_from", "source.valid_from").alias(
                "days_missing"
            ),
        )
    )


def find_reappearances(history_df: DataFrame) -> DataFrame:
    """Return each DELETE whose hash reappeared (a temporary omission, not a cancellation) and its first return."""
    reappearance = make_struct(
        returned_on=F.col("valid_from"), returned_as=F.col("operation")
    )
    later_rows_window = (
        Window.partitionBy("row_hash")
        .orderBy(F.desc("valid_from"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history_df.withColumn(
            "comeback",
            F.min(F.when(~is_operation(DELETE), reappearance)).over(later_rows_window),
        )
        .filter(is_operation(DELETE) & F.col("comeback").isNotNull())
        .select(
            "row_hash",
            F.col("valid_from").alias("deleted_on"),
            "comeback.*",
            days_between("valid_from", "comeback.returned_on").alias("days_absent"),
            "client_id",
            "date",
            "amount",
        )
    )


def _version_struct(prefix: str = "") -> Column:
    return make_struct(
        **{name: F.col(prefix + name) for name in ("row_hash", "valid_from", "amount")}
    )


def _links(corrections_df: DataFrame, *extra_cols: str) -> DataFrame:
    return corrections_df.select(
        _version_struct().alias("source"),
        _version_struct("old_").alias("target"),
        *extra_cols,
    )
