"""Helpers for starting streaming queries and publishing their running aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapledger.sources.tables import local_table
from snapledger.sources.versions import VersionedFolder, publish_table


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a streaming query with its checkpoint in the output folder."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_publishing(
    totals_df: DataFrame, folder: str, every: str | None
) -> StreamingQuery:
    """Publish a small streaming aggregate in full after every batch; read it with ``read_published``.

    The totals are held in Spark's checkpointed state, so a replayed batch republishes the same table.
    """
    spark = totals_df.sparkSession
    if VersionedFolder(spark, folder).latest() is None:
        publish_table(local_table(spark, [], totals_df.schema), folder)

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        publish_table(batch_df, folder)

    return start(
        totals_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        folder,
        every,
    )
