"""Read and write Parquet tables in a data folder. Each table is a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.schema import (
    AUDIT_SCHEMA,
    CHANGE_LOG_SCHEMA,
    HISTORY_SCHEMA,
    PAIR_REVIEWS_SCHEMA,
    SNAPSHOT_FILES_SCHEMA,
    SNAPSHOT_ROWS_SCHEMA,
)
from snapledger.session import tune_partitions, with_task_settings
from snapledger.sources.filesystem import (
    get_size_and_file_count,
    literal,
    write_file_atomically,
)

DECLARED_SCHEMAS = {
    "snapshot_rows": SNAPSHOT_ROWS_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "movement_history": HISTORY_SCHEMA,
    "load_audit": AUDIT_SCHEMA,
    "change_log": CHANGE_LOG_SCHEMA,
    "pair_reviews": PAIR_REVIEWS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema, or infer the schema from its files if none is declared."""
    path = table_path(data_dir, name)
    df = read_parquet(spark, path, schema=DECLARED_SCHEMAS.get(name))
    if name in DECLARED_SCHEMAS:
        tune_partitions(
            with_task_settings(spark), *get_size_and_file_count(spark, path)
        )
    return df


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files or folders without glob expansion. Given a schema and no paths, return an empty DataFrame."""
    if not paths:
        return local_table(spark, [], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(literal, paths))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a path that must not already exist, then read it back."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, schema=df.schema)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = 64 << 30,
) -> DataFrame:
    """Read a named table as a file stream with its declared schema, picking up new files as they arrive.

    Each micro-batch is limited to ``files_per_batch`` files if set, otherwise to ``bytes_per_batch`` bytes.
    Remaining files are deferred to later batches.
    """
    reader = with_task_settings(spark).readStream.schema(DECLARED_SCHEMAS[name])
    # By default Spark ignores files over a week older than the newest one, which can skip a copied redelivery.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # Use a glob so the path can match a single file as well as a folder.
    return reader.parquet(table_path(literal(data_dir), "{" + name + "}"))


def local_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of control data. Uses Arrow so Spark knows its size and needs no Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_records(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType, path: str
) -> None:
    """Write a small set of control records to a single new Parquet file.

    Runs on the driver without a Spark job, so a failure can still be recorded after all executors are lost.
    """
    buffer = pa.BufferOutputStream()
    parquet.write_table(_to_arrow_table(rows, schema), buffer)
    write_file_atomically(spark, path, buffer.getvalue().to_pybytes())


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
