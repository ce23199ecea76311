"""Range partitioning for ordered operations on groups that may be too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.session import get_parallelism
from snapledger.sources.scratch import checkpoint_frame


def assign_range_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Split rows into evenly sized ranges by ``order`` and add ``range_no`` for use as a window partition key."""
    partitioned_df = df.repartitionByRange(get_parallelism(df.sparkSession), *order)
    # Range boundaries are sampled, so checkpoint the result to keep them the same for every consumer.
    return checkpoint_frame(
        partitioned_df.withColumn("range_no", F.spark_partition_id())
    )


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number within each group as ``place`` and the group size as ``places``."""
    partitioned_df = assign_range_partitions(df, [*by, *order])
    group_window = Window.partitionBy(*by)
    offset = F.sum("count").over(group_window.orderBy("range_no")) - F.col("count")
    counts_df = partitioned_df.groupBy(*by, "range_no").count()
    offsets_df = counts_df.select(
        *by,
        "range_no",
        offset.alias("place"),
        F.sum("count").over(group_window).alias("places"),
    )
    local_row_no = F.row_number().over(
        Window.partitionBy(*by, "range_no").orderBy(*order)
    )
    return (
        partitioned_df.join(offsets_df, [*by, "range_no"])
        .withColumn("place", F.col("place") + local_row_no)
        .drop("range_no")
    )
