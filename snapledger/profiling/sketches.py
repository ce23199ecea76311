"""Approximate statistics for very large files. Each scans the data once and shuffles only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import (
    explode_structs,
    alias_columns,
    make_struct,
    sum_or_zero,
)
from snapledger.functions.digests import hash64
from snapledger.operators.frames import union_by_name
from snapledger.schema import BUSINESS_KEY, DATA_COLUMNS
from snapledger.session import get_parallelism
from snapledger.sources.scratch import checkpoint_frame

# Sketch sizes and their error bounds.
_HLL_LG_CONFIG_K = 16  # 0.4% standard error on distinct counts
_THETA_LG_NOM_ENTRIES = 13  # 0.006 standard error on Jaccard similarity
_QUANTILE_ACCURACY = 2000  # rank error of at most 0.05%
_MAX_ITEMS_TRACKED = 4000  # count error of at most 0.1% of the rows

TEXT_COLUMNS = (
    "id_cliente",
    "type",
    "fund",
    "product",
    "description",
    "commercial_name",
)


def estimate_cardinalities(clean_df: DataFrame) -> DataFrame:
    """Estimate distinct clients, business keys and rows per file, plus an overall total with a null ``file_name``."""
    sketch_inputs = {
        "clients": F.col("client_id"),
        "business_keys": hash64(BUSINESS_KEY),
        "contents": hash64(DATA_COLUMNS),
    }
    sketch_aggs = {
        name: F.hll_sketch_agg(name, _HLL_LG_CONFIG_K) for name in sketch_inputs
    }
    inputs_df = clean_df.select("file_name", *alias_columns(**sketch_inputs))
    file_sketches = checkpoint_frame(
        inputs_df.groupBy("file_name").agg(
            *alias_columns(row_count=F.count("*"), **sketch_aggs)
        )
    )
    overall_sketches = file_sketches.agg(
        *alias_columns(
            row_count=sum_or_zero("row_count"),
            **{name: F.hll_union_agg(name) for name in sketch_inputs},
        )
    )
    return union_by_name([file_sketches, overall_sketches]).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )


def estimate_quantiles(
    clean_df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate amount quantiles per file and type, to detect distribution drift before loading."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    group_stats = clean_df.groupBy("file_name", "type").agg(
        F.count("amount").alias("amounts"),
        *(
            quantiles[i].alias(f"p{percentile:02d}")
            for i, percentile in enumerate(percentiles)
        ),
    )
    return group_stats.filter(F.col("amounts") > 0)


def estimate_overlap(clean_df: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the distinct rows for every pair of files.

    Rows are never compared directly: each file is reduced to one theta sketch, and only the sketches are compared.
    """
    sketches = checkpoint_frame(
        clean_df.select("file_name", hash64(DATA_COLUMNS).alias("content"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg("content", _THETA_LG_NOM_ENTRIES).alias("sketch"),
        )
    )
    # Only file names pass through the unpartitioned window; the pairs are generated in parallel.
    file_indices = checkpoint_frame(
        sketches.select(
            "file_name", F.row_number().over(Window.orderBy("file_name")).alias("place")
        )
    )
    indexed_sketches = file_indices.join(sketches, "file_name")
    pairs = (
        file_indices.filter("place > 1")
        .repartition(get_parallelism(clean_df.sparkSession))
        .select(
            F.col("place").alias("place_b"),
            F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias("place_a"),
        )
    )
    for side in "ab":
        side_df = indexed_sketches.toDF(
            *(f"{name}_{side}" for name in ("file", "place", "rows", "sketch"))
        )
        pairs = pairs.join(side_df, f"place_{side}")
    intersection = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    only_a = F.theta_sketch_estimate(F.theta_difference("sketch_a", "sketch_b"))
    only_b = F.theta_sketch_estimate(F.theta_difference("sketch_b", "sketch_a"))
    similarity = (intersection / (intersection + only_a + only_b)).alias("similarity")
    return pairs.select("file_a", "file_b", "rows_a", "rows_b", similarity)


def estimate_frequent_values(
    raw_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Find the raw values that occur in at least ``min_share`` of the rows, without counting the long tail.

    The reporting threshold is 75% of ``min_share``, so estimation error does not cause false negatives.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1

    def approx_top_k(name: str) -> Column:
        return F.call_function(
            "approx_top_k",
            F.col(name),
            F.lit(k),
            F.lit(max(_MAX_ITEMS_TRACKED, 30 * k)),
        )

    top_k_df = raw_df.agg(
        explode_structs(
            make_struct(column_name=name, rows=F.count("*"), top=approx_top_k(name))
            for name in columns
        )
    )
    return (
        top_k_df.select(
            "column_name", "rows", F.inline("top").alias("raw_value", "estimated_rows")
        )
        .filter(
            F.col("raw_value").isNotNull()
            & (F.col("estimated_rows") >= threshold * F.col("rows"))
        )
        .drop("rows")
    )
