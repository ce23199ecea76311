"""Skew-tolerant group operations, for data where a single group may hold a third of all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.operators.frames import join_null_safe, with_salt
from snapledger.session import get_parallelism

AggregateFn = Callable[[Column | str], Column]

_BLOOM_FILTER_WORDS = 1 << 21


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    member: Column | str,
    **aggregations: tuple[AggregateFn, Column | str],
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without sending a whole group to one task.

    Each aggregation pairs ``F.sum``, ``F.min`` or ``F.max`` with a column. Groups are salted by ``member``, partially
    aggregated, and joined back on the salted key. ``rows`` is read twice, so it should be cheap or materialized.
    """
    salted_df = with_salt(rows, member)
    partials_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partials_df.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return join_null_safe(salted_df, totals_df, [*keys, "_salt"]).drop("_salt")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key may be in ``keys_df``, without shuffling ``rows``. Use it before the exact join.

    The Bloom filter allows false positives and has at most ``_BLOOM_FILTER_WORDS`` 64-bit words, which bounds the
    broadcast size. Beyond a few tens of millions of keys it saturates and lets most rows through.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_WORDS))
    bit_hash = F.xxhash64(key, F.lit(1))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(bit_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def assign_tiles(
    members_df: DataFrame, scope: str, member: str, in_main: Column
) -> DataFrame:
    """Hash each scope's members into blocks, and replicate them to one ``tile`` per pair of blocks to compare.

    Members matching ``in_main`` go to the scope's ``main_blocks``, which are not compared with each other; the rest
    go to its ``other_blocks``. A tile holds one or two blocks, so its size is bounded however large the scope is.
    ``side`` is 0 when a block is paired with itself, otherwise -1 for the lower block and 1 for the higher.
    """
    member_hash = F.xxhash64(member)
    other_blocks = F.col("other_blocks")
    main_blocks = F.col("main_blocks")
    block = F.when(in_main, other_blocks + F.pmod(member_hash, main_blocks)).otherwise(
        F.pmod(member_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), other_blocks - 1 + F.when(in_main, 0).otherwise(main_blocks)
    )
    paired_df = members_df.filter(other_blocks > 0).withColumn(
        "_partner", F.explode(partner_blocks)
    )
    partner_block = F.col("_partner")
    tile = F.xxhash64(
        scope, F.least(block, partner_block), F.greatest(block, partner_block)
    )
    return paired_df.withColumns(
        {"tile": tile, "side": F.signum(block - partner_block).cast("int")}
    ).drop("_partner")


def repartition_and_sort(rows: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, so tasks can read whole groups with ``rebatch_by_key``.

    The partition count is explicit because Spark would estimate the work from data size and coalesce too aggressively.
    """
    return rows.repartition(
        get_parallelism(rows.sparkSession), key
    ).sortWithinPartitions(key, *sort_cols)
