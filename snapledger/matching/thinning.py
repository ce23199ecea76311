"""Greedy best-first matching in distributed passes, for groups too large for a single task.

Each pass emits only pairs that are guaranteed to be in the final result, so removing them does not change the
outcome for other rows. It uses four strategies:

- Mutual best candidates among distinct row contents. This matches any number of duplicates at once and always
  includes the best remaining pair, so every pass makes progress.
- Blocks of adjacent amounts, each matched in one task as far as its boundaries allow. This resolves most rows
  with widely distributed amounts.
- Rows tied for the best score in exactly one bucket. They are interchangeable, so they are matched by rank
  regardless of bucket size.
- The first rows by hash among those tied for the best score, matched in one task. This resolves ties across
  overlapping buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import explode_structs, prefix_columns, make_struct
from snapledger.functions.digests import content_digest
from snapledger.matching.first_choices import find_best_candidates
from snapledger.matching.nearest import (
    FIELD_COMBINATIONS,
    MATCH_FIELDS,
    UNKNOWN_GAP,
    match_blocks,
)
from snapledger.operators.frames import look_up, salted_join, union_by_name
from snapledger.operators.ranges import add_row_numbers
from snapledger.sources.scratch import checkpoint_frame, materialize_as_table

_CONTENT_COLUMNS = ("group", "is_old", *MATCH_FIELDS)


def thin_out(
    rows: DataFrame, block_rows: int, pass_no: int
) -> tuple[DataFrame, DataFrame]:
    """Run one matching pass and return the confirmed pairs and the remaining rows that may still match."""
    # Identify each distinct content by ``head``, built from the hash of its top-ranked duplicate (the smallest).
    content_id = F.concat(F.md5("group"), F.min("row_hash")).alias("head")
    contents = checkpoint_frame(
        rows.groupBy(*_CONTENT_COLUMNS).agg(content_id, F.count("*").alias("copies"))
    )
    candidates = materialize_as_table(
        contents.join(find_best_candidates(contents), "head")
    )
    score = make_struct(unequal=-F.col("equal_fields"), gap=F.col("gap"))
    best_scores = checkpoint_frame(
        candidates.groupBy("group").agg(F.min(score).alias("best"))
    )
    scored = checkpoint_frame(
        salted_join(
            look_up(rows, best_scores, ["group"], "row_hash"),
            candidates,
            _CONTENT_COLUMNS,
            "row_hash",
        )
    )

    # Only rows whose best candidate has the group's highest number of equal fields compete for those pairs.
    top_tier = scored.filter(
        score["unequal"] == F.col("best.unequal")
    ).withColumnRenamed("equal_fields", "min_equal")
    blocks = union_by_name(
        [
            _block_by_amount(top_tier, block_rows, pass_no),
            _build_top_ties_block(top_tier, block_rows),
        ]
    )
    pairs = materialize_as_table(
        union_by_name(
            [
                _pair_mutual_best_contents(scored, candidates),
                _match_isolated_buckets(top_tier),
                match_blocks(blocks),
            ]
        ).distinct()
    )

    matched = pairs.select(
        "group", F.explode(F.array("old_row_hash", "new_row_hash")).alias("row_hash")
    )
    unmatched = materialize_as_table(
        scored.join(matched, ["group", "row_hash"], "left_anti").select(*rows.columns)
    )
    matchable_groups = (
        unmatched.groupBy("group")
        .agg((F.min("is_old") != F.max("is_old")).alias("both"))
        .filter("both")
    )
    return pairs, look_up(
        unmatched,
        checkpoint_frame(matchable_groups),
        ["group"],
        "row_hash",
        "left_semi",
    )


def _pair_mutual_best_contents(scored: DataFrame, candidates: DataFrame) -> DataFrame:
    others = candidates.select(
        prefix_columns("other_", ["head", "choice", "copies", "unrivalled"])
    )
    is_mutual = (F.col("choice") == F.col("other_head")) & (
        F.col("head") == F.col("other_choice")
    )
    # After the first pair, duplicates are matched by rank only if neither content has an equally good alternative.
    max_pairs = F.when(
        F.col("unrivalled") & F.col("other_unrivalled"),
        F.least("copies", "other_copies"),
    ).otherwise(1)
    return (
        add_row_numbers(scored.join(others, is_mutual), by=["head"], order=["row_hash"])
        .filter(F.col("place") <= max_pairs)
        .groupBy("group", F.least("head", "choice"), "place", "equal_fields", "gap")
        .agg(
            F.max_by("row_hash", "is_old").alias("old_row_hash"),
            F.min_by("row_hash", "is_old").alias("new_row_hash"),
        )
        .select("group", "old_row_hash", "new_row_hash", "equal_fields", "gap")
    )


def _block_by_amount(top_tier: DataFrame, block_rows: int, pass_no: int) -> DataFrame:
    """Split rows with a known gap into blocks by amount, limiting each row's ``reach`` to exclude adjacent blocks."""
    ordered = add_row_numbers(
        top_tier.filter(F.col("gap") < UNKNOWN_GAP),
        by=["group"],
        order=["cents", "row_hash"],
    )
    # Shift the boundaries on alternate passes so that rows at the edge of a block move to the middle of one.
    offset = F.when(
        F.col("places") > block_rows, pass_no % 2 * (block_rows // 2)
    ).otherwise(0)
    block_window = Window.partitionBy("group", "block")
    cents = F.col("cents")
    to_lower_bound = F.when(
        F.min("place").over(block_window) > 1, cents - F.min(cents).over(block_window)
    )
    to_upper_bound = F.when(
        F.max("place").over(block_window) < F.col("places"),
        F.max(cents).over(block_window) - cents,
    )
    max_gap = F.coalesce(
        F.least(to_lower_bound, to_upper_bound) - 1, F.lit(UNKNOWN_GAP - 1)
    )
    return ordered.withColumn(
        "block", F.floor((F.col("place") - 1 + offset) / block_rows)
    ).withColumn("reach", max_gap)


def _match_isolated_buckets(top_tier: DataFrame) -> DataFrame:
    """Match best-scoring rows by rank within buckets that share no rows with another matchable bucket.

    A bucket (``shelf``) holds rows that are equal on the same fields and, for a known gap, share a pair of amounts.
    """
    cents = F.col("cents")
    gap = F.col("gap")
    is_old = F.col("is_old")
    candidate_amounts = F.when(
        gap < UNKNOWN_GAP, F.array_distinct(F.array(cents - gap, cents + gap))
    )
    amount_pair = F.when(is_old, F.array(cents, "partner")).otherwise(
        F.array("partner", cents)
    )
    sides = {"old_row_hash": is_old, "new_row_hash": ~is_old}
    bucket_keys = (
        make_struct(size=size, shelf=content_digest(["group", "amounts", *fields]))
        for size, field_sets in FIELD_COMBINATIONS.items()
        for fields in field_sets
    )
    bucketed = (
        top_tier.filter(gap == F.col("best.gap"))
        .withColumn("partner", F.explode_outer(candidate_amounts))
        .withColumn("amounts", F.when(gap < UNKNOWN_GAP, amount_pair))
        .select(
            "group",
            "is_old",
            "row_hash",
            F.col("min_equal").alias("equal_fields"),
            "gap",
            explode_structs(bucket_keys),
        )
        .filter("size = equal_fields")
    )

    def filter_buckets(rows: DataFrame, condition: Column) -> DataFrame:
        selected = materialize_as_table(
            rows.groupBy("shelf").agg(condition.alias("wanted")).filter("wanted")
        )
        return look_up(rows, selected, ["shelf"], "row_hash", "left_semi")

    matchable = filter_buckets(bucketed, F.min(is_old) != F.max(is_old))
    with_bucket_counts = materialize_as_table(
        matchable.withColumn(
            "shelves", F.count("*").over(Window.partitionBy("group", "row_hash"))
        )
    )
    return (
        add_row_numbers(
            filter_buckets(with_bucket_counts, F.max("shelves") == 1),
            by=["shelf", "is_old"],
            order=["row_hash"],
        )
        .groupBy("group", "shelf", "place", "equal_fields", "gap")
        .agg(
            *(
                F.max(F.when(side, F.col("row_hash"))).alias(name)
                for name, side in sides.items()
            )
        )
        .dropna()
        .select("group", *sides, "equal_fields", "gap")
    )


def _build_top_ties_block(top_tier: DataFrame, block_rows: int) -> DataFrame:
    """Build an extra block from each side's first best-scoring rows by hash, which no later row can outrank."""
    tied = add_row_numbers(
        top_tier.filter(F.col("gap") == F.col("best.gap")),
        by=["group", "is_old"],
        order=["row_hash"],
    )
    return tied.filter(F.col("place") <= block_rows // 2).withColumns(
        {"block": F.lit(-1), "reach": F.col("gap")}
    )
