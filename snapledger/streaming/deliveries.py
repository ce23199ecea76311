"""Normalize and route a stream of raw movements, and count quality rule violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapledger.operators.normalize import normalize
from snapledger.operators.quality import (
    failed_rule_names,
    explode_rule_results,
    aggregate_rule_counts,
    flag_blocked_rows,
)
from snapledger.schema import DATA_SCHEMA, DATA_COLUMNS, ERROR, RAW_SCHEMA, TEXT, table
from snapledger.sources.tables import read_parquet
from snapledger.spec import MOVEMENTS, FeedSpec
from snapledger.streaming.sinks import start, start_publishing


def start_routing(
    raw_df: DataFrame, folder: str, spec: FeedSpec = MOVEMENTS, every: str | None = None
) -> StreamingQuery:
    """Append valid rows to ``sink=staged`` and blocked rows, with reasons and raw values, to ``sink=quarantine``.

    Both partitions belong to one file sink and share its commit log, so each row is written exactly once.
    """
    sink = F.when(F.col("blocked"), "quarantine").otherwise("staged").alias("sink")
    routed_df = flag_blocked_rows(raw_df, spec, ["file_name"]).select(
        sink, "file_name", *DATA_COLUMNS, "reasons", "raw"
    )
    return start(
        routed_df.writeStream.format("parquet")
        .partitionBy("sink")
        .option("path", folder),
        folder,
        every,
    )


def read_routed(
    spark: SparkSession, folder: str, raw_schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Read the committed rows from both the staged and quarantine partitions."""
    schema = table(
        table(sink=TEXT, file_name=TEXT), DATA_SCHEMA, reasons=TEXT, raw=raw_schema
    )
    return read_parquet(spark, folder, schema=schema).select(*schema.names)


def start_quality_counters(
    raw_df: DataFrame, folder: str, spec: FeedSpec = MOVEMENTS, every: str | None = None
) -> StreamingQuery:
    """Publish running rule results per file, flagging files that already fail an ERROR rule and will be rejected.

    The streaming state holds one row of counters per file.
    """
    rule_counts_df = aggregate_rule_counts(
        normalize(raw_df, spec, ["file_name"]), spec.rules, ["file_name"]
    )
    is_blocked = F.size(failed_rule_names(F.col("row_checks"), ERROR)) > 0
    results_df = explode_rule_results(
        rule_counts_df, ["file_name", is_blocked.alias("blocked")]
    )
    return start_publishing(
        results_df.withColumn("file_blocked", F.col("blocked")).drop("blocked"),
        folder,
        every,
    )
