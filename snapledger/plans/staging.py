"""Jobs that stage or repair individual tables outside the daily load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.history import get_current_rows, find_duplicate_hashes
from snapledger.operators.identity import with_row_hash
from snapledger.operators.normalize import normalize
from snapledger.operators.quality import flag_blocked_rows, drop_blocked_rows
from snapledger.schema import DATA_COLUMNS, STAGED_SCHEMA
from snapledger.session import tune_partitions, with_task_settings
from snapledger.sources.filesystem import get_size_and_file_count
from snapledger.sources.inbox import require_columns
from snapledger.sources.tables import read_parquet, write_parquet
from snapledger.sources.versions import VersionedFolder, publish_table
from snapledger.spec import MOVEMENTS, FeedSpec

log = logging.getLogger(__name__)


def stage_snapshot(
    spark: SparkSession, path: str, output: str, spec: FeedSpec = MOVEMENTS
) -> DataFrame:
    """Normalize a snapshot, add row hashes and the snapshot date, then publish and return the staging table.

    Columns are resolved by name. Extra columns are ignored; a missing column raises ``DataQualityError``.
    """
    clean_df = normalize(require_columns(read_parquet(spark, path), path, spec), spec)
    tune_partitions(with_task_settings(spark), *get_size_and_file_count(spark, path))
    staged_df = with_row_hash(clean_df).withColumn(
        "snapshot_date", clean_df.agg(F.max("date")).scalar()
    )
    return publish_table(staged_df.to(STAGED_SCHEMA), output)


def split_blocked_rows(
    raw: DataFrame, output: str, spec: FeedSpec = MOVEMENTS
) -> tuple[DataFrame, DataFrame]:
    """Atomically publish and return the ``quarantine`` and ``passed`` tables.

    ``quarantine`` holds the raw rows that would block a load, with their rejection reasons, so they can be
    fixed upstream. ``passed`` holds all other rows, normalized.
    """
    flagged_df = flag_blocked_rows(raw, spec, ["file_name"])
    blocked_df = flagged_df.filter("blocked").select("file_name", "raw.*", "reasons")
    passed_df = drop_blocked_rows(flagged_df).select("file_name", *DATA_COLUMNS)
    with VersionedFolder(raw.sparkSession, output).publishing() as folder:
        return write_parquet(blocked_df, f"{folder}/quarantine"), write_parquet(
            passed_df, f"{folder}/passed"
        )


def restore_current(history: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild the current table from the history alone; publish and return ``current`` and ``repeated``.

    ``repeated`` lists the hashes with more than one current row, which only occur in a corrupted history.
    """
    with VersionedFolder(history.sparkSession, output).publishing() as folder:
        current_df = write_parquet(get_current_rows(history), f"{folder}/current")
        duplicates_df = write_parquet(
            find_duplicate_hashes(current_df), f"{folder}/repeated"
        )
    if duplicate_count := duplicates_df.count():
        log.warning(
            "%d hashes are current more than once; they are listed in %s/repeated",
            duplicate_count,
            folder,
        )
    return current_df, duplicates_df
