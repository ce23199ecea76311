"""Link deletes and inserts by similarity when their business key has several match candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import none_null, make_struct
from snapledger.functions.money import from_cents, to_cents
from snapledger.matching.nearest import MATCH_FIELDS, UNKNOWN_GAP, match_blocks
from snapledger.matching.thinning import thin_out
from snapledger.matching.unpaired import prefilter_match_candidates
from snapledger.operators.frames import look_up, union_by_name
from snapledger.operators.history import is_operation
from snapledger.schema import BUSINESS_KEY, DELETE
from snapledger.sources.scratch import checkpoint_frame, materialize_as_table

ROWS_PER_TASK = 200_000


def link_ambiguous(history: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Greedily match DELETEs and INSERTs one-to-one within each load and business key, most similar first.

    A pair must agree on at least one of amount, description and entity. Pairs are ranked by most ``equal_fields``,
    then smallest ``amount_gap`` with nulls last, then smallest old and new hash.

    Group sizes are counted first. Groups of up to ``rows_per_task`` rows are matched within a task; larger ones are
    reduced by distributed passes until they fit. The result is exact and does not depend on that limit.
    """
    candidates = prefilter_match_candidates(
        history.filter(none_null(BUSINESS_KEY)), BUSINESS_KEY
    ).select(
        F.to_json(F.struct("valid_from", *BUSINESS_KEY)).alias("group"),
        is_operation(DELETE).alias("is_old"),
        "row_hash",
        to_cents(F.col("amount")).alias("cents"),
        F.md5("description").alias("description"),
        F.md5("commercial_name").alias("entity"),
    )
    rows = checkpoint_frame(candidates)
    small_group_dfs = []
    matched_dfs = []
    while not (
        oversized_groups := _find_oversized_groups(rows, rows_per_task)
    ).isEmpty():
        small_group_dfs.append(
            look_up(rows, oversized_groups, ["group"], "row_hash", "left_anti")
        )
        oversized_rows = look_up(
            rows, oversized_groups, ["group"], "row_hash", "left_semi"
        )
        pairs, rows = thin_out(oversized_rows, rows_per_task, len(matched_dfs))
        matched_dfs.append(pairs)

    group_key = F.from_json("group", "valid_from date, client_id string")
    return union_by_name(
        [_match_groups(union_by_name([*small_group_dfs, rows])), *matched_dfs]
    ).select(
        group_key["valid_from"].alias("load_date"),
        "old_row_hash",
        "new_row_hash",
        group_key["client_id"].alias("client_id"),
        "equal_fields",
        from_cents(F.nullif("gap", F.lit(UNKNOWN_GAP))).alias("amount_gap"),
    )


def _match_groups(rows: DataFrame) -> DataFrame:
    """Match groups that fit in a task. Most have a single row on one side, so a ``min`` finds the best match."""
    group_window = Window.partitionBy("group")
    is_old = F.col("is_old")
    row = F.struct("is_old", "row_hash", *MATCH_FIELDS)
    sides = (is_old, ~is_old)
    single_per_side = (
        F.when(
            F.count_if(side).over(group_window) == 1,
            F.max(F.when(side, row)).over(group_window),
        )
        for side in sides
    )
    annotated = rows.withColumn("single", F.coalesce(*single_per_side))
    single = F.col("single")
    equal_count = sum(
        F.col(name).eqNullSafe(single[name]).cast("long") for name in MATCH_FIELDS
    )
    candidate = make_struct(
        unequal=-equal_count,
        gap=F.coalesce(F.abs(F.col("cents") - single["cents"]), F.lit(UNKNOWN_GAP)),
        old_row_hash=F.when(is_old, F.col("row_hash")).otherwise(single["row_hash"]),
        new_row_hash=F.when(is_old, single["row_hash"]).otherwise(F.col("row_hash")),
        equal_fields=equal_count,
    )
    best_pairs = (
        annotated.filter((is_old != single["is_old"]) & (equal_count > 0))
        .groupBy("group")
        .agg(F.min(candidate).alias("pair"))
    )
    single_block_columns = {
        "block": F.lit(0),
        "min_equal": F.lit(1),
        "reach": F.lit(UNKNOWN_GAP),
    }
    many_to_many = annotated.filter(single.isNull()).withColumns(single_block_columns)
    return union_by_name(
        [
            best_pairs.select("group", "pair.*").drop("unequal"),
            match_blocks(many_to_many),
        ]
    )


def _find_oversized_groups(rows: DataFrame, max_rows: int) -> DataFrame:
    return materialize_as_table(
        rows.groupBy("group").count().filter(F.col("count") > max_rows)
    )
