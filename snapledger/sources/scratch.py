"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from snapledger.sources.filesystem import qualify_path
from snapledger.sources.tables import write_parquet


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="snapledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame as Parquet under the checkpoint directory and read it back.

    Spark then plans with the actual size, whereas a checkpoint inherits an estimate. This matters for the small side
    of a join, and in loops, where joins multiply the size estimates until computing them takes longer than the job.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, "step"))
