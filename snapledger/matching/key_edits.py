"""Find corrections that were recorded as a DELETE and an INSERT because a business key column changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.columns import explode_structs, make_struct
from snapledger.matching.unpaired import prefilter_match_candidates
from snapledger.operators.history import is_operation
from snapledger.schema import DELETE, INSERT
from snapledger.sources.scratch import checkpoint_frame

EDITABLE_COLUMNS = ("date", "product", "fund", "type")
_SHARED_COLUMNS = (
    "valid_from",
    "client_id",
    "amount",
    "description",
    "commercial_name",
)


def find_key_edit_candidates(history: DataFrame) -> DataFrame:
    """Return DELETE and INSERT pairs from the same load that differ in exactly one editable column.

    The amount must be non-null and non-zero, and neither row may have another such match. Matches are counted
    rather than enumerated: each row gets one blocking key (``slot``) per editable column, with that column set to
    null, and its matches are the other side's rows in those blocks, excluding rows identical to it.
    """
    records = checkpoint_frame(_aggregate_changed_contents(history))
    keyed_records = records.select(
        "*", explode_structs(map(_edit_blocking_key, EDITABLE_COLUMNS))
    )
    block_stats = checkpoint_frame(
        keyed_records.groupBy("slot")
        .agg(
            *(aggregate for side in ("old", "new") for aggregate in _side_summary(side))
        )
        .filter((F.col("slot_old_rows") > 0) & (F.col("slot_new_rows") > 0))
    )
    candidates = keyed_records.join(block_stats, "slot")
    old_to_new = _find_unique_matches(candidates, "old", "new")
    new_to_old = _find_unique_matches(candidates, "new", "old")
    return old_to_new.join(
        new_to_old, ["load_date", "old_row_hash", "new_row_hash"], "left_semi"
    )


def _aggregate_changed_contents(history: DataFrame) -> DataFrame:
    """Return distinct deleted and inserted records, with each side's row count and minimum row hash.

    The hash identifies the row when a side has only one.
    """
    rows = prefilter_match_candidates(
        history.filter(F.col("amount") != 0), ["client_id", "amount"]
    )
    side_conditions = {"old": is_operation(DELETE), "new": is_operation(INSERT)}
    return rows.groupBy(*_SHARED_COLUMNS, *EDITABLE_COLUMNS).agg(
        *(
            F.count_if(condition).alias(f"{side}_rows")
            for side, condition in side_conditions.items()
        ),
        *(
            F.min(F.when(condition, F.col("row_hash"))).alias(f"{side}_hash")
            for side, condition in side_conditions.items()
        ),
    )


def _edit_blocking_key(edited: str) -> Column:
    masked_columns = [
        F.when(F.lit(name != edited), F.col(name)).alias(name)
        for name in EDITABLE_COLUMNS
    ]
    blocking_key = F.struct(
        F.lit(edited).alias("edited_column"), *_SHARED_COLUMNS, *masked_columns
    )
    return make_struct(slot=blocking_key, value=F.col(edited).cast("string"))


def _side_summary(side: str) -> list[Column]:
    """Return aggregates for one side of a block: row count and min and max record, enough to find a unique match."""
    record = F.when(
        F.col(f"{side}_rows") > 0,
        make_struct(hash=F.col(f"{side}_hash"), value=F.col("value")),
    )
    return [
        F.sum(f"{side}_rows").alias(f"slot_{side}_rows"),
        F.min(record).alias(f"first_{side}"),
        F.max(record).alias(f"last_{side}"),
    ]


def _find_unique_matches(
    candidates: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Return the records on ``side`` that have exactly one match on ``other_side``, along with that match."""
    match_count = F.col(f"slot_{other_side}_rows") - F.col(f"{other_side}_rows")
    first = F.col(f"first_{other_side}")
    last = F.col(f"last_{other_side}")
    matched_record = F.when(
        first["hash"] == F.col(f"{other_side}_hash"), last
    ).otherwise(first)
    match_details = make_struct(
        edited_column=F.col("slot.edited_column"),
        value=F.col("value"),
        partner=matched_record,
    )
    hashes = {side: F.col(f"{side}_hash"), other_side: F.col("found.partner.hash")}
    values = {side: F.col("found.value"), other_side: F.col("found.partner.value")}
    return (
        candidates.filter((F.col(f"{side}_rows") > 0) & (match_count > 0))
        .groupBy("valid_from", f"{side}_hash", "client_id", "amount")
        .agg(F.sum(match_count).alias("partners"), F.max(match_details).alias("found"))
        .filter(F.col("partners") == 1)
        .select(
            F.col("valid_from").alias("load_date"),
            hashes["old"].alias("old_row_hash"),
            hashes["new"].alias("new_row_hash"),
            "client_id",
            "amount",
            "found.edited_column",
            values["old"].alias("old_value"),
            values["new"].alias("new_value"),
        )
    )
