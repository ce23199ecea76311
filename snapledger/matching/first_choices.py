"""Find each distinct record's best match in a group of any size, by sorting instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import explode_structs, alias_columns, make_struct
from snapledger.functions.digests import content_digest
from snapledger.matching.nearest import FIELD_COMBINATIONS, UNKNOWN_GAP
from snapledger.operators.frames import join_null_safe, union_by_name
from snapledger.operators.ranges import assign_range_partitions


def find_best_candidates(records: DataFrame) -> DataFrame:
    """For each ``head`` with a candidate, return the best one's head as ``choice``, with ``equal_fields`` and ``gap``.

    ``unrivalled`` is true if no other distinct record has the same score. Each record is indexed under one blocking
    key (``shelf``) per combination of match fields, and probes the other side's keys for the nearest amounts.
    """
    indexed = _explode_blocking_keys(records, F.col("is_old"))
    probes = _explode_blocking_keys(records, ~F.col("is_old"))
    block_amounts = (
        union_by_name([indexed, probes.drop("head")])
        .groupBy("shelf", "cents")
        .agg(F.min("head").alias("first"), F.max("head").alias("last"))
    )
    equal_count = F.col("equal_fields")
    gap = F.coalesce(F.abs(F.col("cents") - F.col("offer.cents")), F.lit(UNKNOWN_GAP))
    best = F.min(make_struct(unequal=-equal_count, gap=gap, head=F.col("offer.first")))
    last_tied = F.max(
        make_struct(equal=equal_count, nearness=-gap, head=F.col("offer.last"))
    )
    return (
        join_null_safe(
            probes, _find_nearest_candidates(block_amounts), ["shelf", "cents"]
        )
        .withColumn("offer", F.explode("offers"))
        .filter(F.col("offer.first").isNotNull())
        .groupBy("head")
        .agg(
            best["head"].alias("choice"),
            (-best["unequal"]).alias("equal_fields"),
            best["gap"].alias("gap"),
            (best["head"] == last_tied["head"]).alias("unrivalled"),
        )
    )


def _explode_blocking_keys(records: DataFrame, side: Column) -> DataFrame:
    blocking_keys = (
        make_struct(
            equal_fields=F.lit(num_fields).cast("long"),
            shelf=content_digest(["group", "side", *fields]),
        )
        for num_fields, combinations in FIELD_COMBINATIONS.items()
        for fields in combinations
    )
    return records.withColumn("side", side).select(
        "head", "cents", explode_structs(blocking_keys)
    )


def _find_nearest_candidates(block_amounts: DataFrame) -> DataFrame:
    """Return three ``offers`` per blocking key and amount: nearest at or below, nearest at or above, and any amount.

    Each window partition holds only one range of a block, or one summary row per range.
    """
    partitioned = assign_range_partitions(block_amounts, ["shelf", "cents"])
    candidate = F.when(
        F.isnotnull("first") & F.isnotnull("cents"), F.struct("cents", "first", "last")
    )
    block_window = Window.partitionBy("shelf")
    range_window = Window.partitionBy("shelf", "range_no")
    preceding_rows = (Window.unboundedPreceding, -1)
    any_candidate = make_struct(
        cents=F.lit(None).cast("long"),
        first=F.min("first").over(block_window),
        last=F.max("last").over(block_window),
    )
    cross_range_candidates = (
        partitioned.groupBy("shelf", "range_no")
        .agg(
            *alias_columns(
                low=F.min(candidate),
                high=F.max(candidate),
                first=F.min("first"),
                last=F.max("last"),
            )
        )
        .select(
            "shelf",
            "range_no",
            F.max("high")
            .over(block_window.orderBy("range_no").rowsBetween(*preceding_rows))
            .alias("below"),
            F.min("low")
            .over(block_window.orderBy(F.desc("range_no")).rowsBetween(*preceding_rows))
            .alias("above"),
            any_candidate.alias("anywhere"),
        )
    )
    candidates = F.array(
        F.coalesce(F.max(candidate).over(range_window.orderBy("cents")), "below"),
        F.coalesce(
            F.min(candidate).over(range_window.orderBy(F.desc("cents"))), "above"
        ),
        "anywhere",
    )
    return partitioned.join(cross_range_candidates, ["shelf", "range_no"]).select(
        "shelf", "cents", candidates.alias("offers")
    )
