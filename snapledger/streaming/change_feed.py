"""Watching loads as they run, on a change feed whose records come late, out of order and more than once.

A repeat may come at any distance, so no watermark could end Spark's state. Instead the keys seen are appended to a
table partitioned by load, and a batch reads only the partitions of the loads that it has records of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapledger.operators.frames import union_and_sum
from snapledger.operators.history import operation_counts
from snapledger.schema import CLOCK, COUNT, OPERATIONS, TEXT, table
from snapledger.sources import filesystem
from snapledger.sources.scratch import checkpoint_frame
from snapledger.sources.tables import read_parquet
from snapledger.sources.versions import VersionedFolder
from snapledger.streaming.sinks import start

_WINDOW_COUNTS_SCHEMA = table(
    window_start=CLOCK,
    load_id=COUNT,
    inserted=COUNT,
    corrected=COUNT,
    deleted=COUNT,
    invalid=COUNT,
)
_SEEN_RECORDS_SCHEMA = table(row_hash=TEXT, load_id=COUNT, batch_id=COUNT)


def start_change_windows(
    feed_df: DataFrame,
    folder: str,
    window_duration: str = "10 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Publish deduplicated record counts by operation for each load attempt and tumbling ``logged_at`` window."""
    spark = feed_df.sparkSession
    versions = VersionedFolder(feed_df.sparkSession, folder)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if (latest := versions.latest()) and filesystem.exists(
            spark, f"{latest}/_BATCH_{batch_id}"
        ):
            return
        window_start = F.window("logged_at", window_duration)["start"].alias(
            "window_start"
        )
        invalid_count = F.count_if(
            ~F.col("operation").isin(*OPERATIONS) | F.isnull("operation")
        ).alias("invalid")
        deduplicated_df = _deduplicate_across_batches(
            batch_df, batch_id, f"{folder}/seen"
        )
        batch_counts_df = deduplicated_df.groupBy(window_start, "load_id").agg(
            *operation_counts(), invalid_count
        )
        totals_df = union_and_sum(
            [read_change_windows(spark, folder), batch_counts_df],
            ["window_start", "load_id"],
        )
        with versions.publishing() as version_folder:
            totals_df.write.parquet(f"{version_folder}/counts")
            filesystem.create_marker(spark, f"{version_folder}/_BATCH_{batch_id}")

    keys_df = feed_df.select("row_hash", "load_id", "operation", "logged_at")
    return start(keys_df.writeStream.foreachBatch(update_counts), folder, every)


def read_change_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the window counts as of the last completed batch."""
    return VersionedFolder(spark, folder).read("counts", _WINDOW_COUNTS_SCHEMA)


def _deduplicate_across_batches(
    batch_df: DataFrame, batch_id: int, seen_folder: str
) -> DataFrame:
    """Return the batch's distinct records not seen in any earlier batch, and record their keys as seen.

    Keys written by an interrupted run of the same batch are ignored, so retries are safe.
    """
    spark = batch_df.sparkSession
    partition_paths = (
        f"{seen_folder}/load={row.load_id}"
        for row in batch_df.select("load_id").distinct().collect()
    )
    seen_df = read_parquet(
        spark,
        *(path for path in partition_paths if filesystem.exists(spark, path)),
        schema=_SEEN_RECORDS_SCHEMA,
    )
    prior_keys_df = seen_df.filter(F.col("batch_id") < batch_id)
    # Avoid an anti join: Spark would push it below the distinct, where heavily duplicated keys are still many rows.
    new_records_df = checkpoint_frame(
        batch_df.distinct()
        .join(prior_keys_df, ["load_id", "row_hash"], "left")
        .filter(F.isnull("batch_id"))
    )
    new_keys_df = new_records_df.select(
        "row_hash", "load_id", F.lit(batch_id).cast("long").alias("batch_id")
    )
    new_keys_df.withColumn("load", F.col("load_id")).write.partitionBy("load").mode(
        "append"
    ).parquet(seen_folder)
    return new_records_df
