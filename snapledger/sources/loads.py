"""The current and history tables, stored as one folder of Parquet files per load.

Parquet files are immutable, so a load never modifies the output of earlier loads. Each load folder has these
``part`` partitions, all with the history schema and subpartitioned by ``valid_to``:

    current_kept      unchanged versions that remain current
    current_added     versions inserted or updated by the load
    history_closed    versions closed by the load
    history_deleted   tombstones added by the load
    history_endings   keys of earlier tombstones closed by the load because their hash reappeared

The current table is the two current partitions of the latest load. The history table adds the history partitions
of all loads. Versions are read without a shuffle, and point-in-time queries prune versions that were already
closed. Only tombstones are joined to their end dates, and only in queries that select them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.errors import ReconciliationError
from snapledger.operators.changes import (
    APPEARED,
    UNCHANGED,
    VANISHED,
    classify_changes,
    compare_with_current,
)
from snapledger.operators.frames import join_null_safe, union_by_name
from snapledger.operators.history import is_operation
from snapledger.operators.packing import pack_hashes, unpack_hashes
from snapledger.schema import (
    BUSINESS_KEY,
    CURRENT_SCHEMA,
    DELETE,
    HISTORY_SCHEMA,
    INSERT,
    TEXT,
    UPDATE,
    table,
)
from snapledger.session import run_concurrently, tune_partitions, with_task_settings
from snapledger.sources import filesystem
from snapledger.sources.tables import local_table, read_parquet

_KEPT, _ADDED = "current_kept", "current_added"
_CLOSED = "history_closed"
_DELETED = "history_deleted"
_ENDINGS = "history_endings"
# New rows before they are classified as inserts or updates; read only by the load that wrote them.
_UNPAIRED_DIR = "unpaired"
# Open versions from an imported history, excluded from the current table by a later open version of the same hash.
_SHADOWED_HISTORY_DIR = "history_shadowed"
_ROW_KEY = ("row_hash", "valid_from", "load_id", "operation")


class LoadCounts(NamedTuple):
    """Row counts by change type for one load, relative to the previous snapshot."""

    rows_inserted: int
    rows_updated: int
    rows_deleted: int
    rows_unchanged: int


class LoadFolders:
    """The initial history folder followed by the folders of later loads, oldest first."""

    def __init__(self, spark: SparkSession, folders: Sequence[str]) -> None:
        self.spark = with_task_settings(spark)
        self.folders = tuple(folders)
        self._names_in = cache(partial(filesystem.names_in, spark))

    @classmethod
    def opening(
        cls, history: DataFrame, folder: str, last_snapshot: DataFrame | None = None
    ) -> LoadFolders:
        """Write a full history as the initial state for later incremental loads.

        The current table is reconciled against the staged ``last_snapshot``. Without one, the history may have
        several open versions per hash, and only the latest becomes current.
        """
        spark = history.sparkSession
        loads, part = cls(spark, [folder]), F.col("part")
        tagged_df = history.withColumn(
            "part",
            F.when(F.isnotnull("valid_to"), _CLOSED)
            .when(is_operation(DELETE), _DELETED)
            .otherwise(_KEPT),
        )
        if last_snapshot is None:
            if _may_have_duplicate_hashes(open_df := tagged_df.filter(part == _KEPT)):
                row_num = F.row_number().over(
                    Window.partitionBy("row_hash").orderBy(F.desc("valid_from"))
                )
                ranked_df = pack_hashes(open_df).withColumn(
                    "part", F.when(row_num == 1, _KEPT).otherwise(_SHADOWED_HISTORY_DIR)
                )
                tagged_df = tagged_df.filter(part != _KEPT).unionByName(
                    unpack_hashes(ranked_df)
                )
            _writer(tagged_df).parquet(folder)
            return loads

        _, expected = run_concurrently(
            spark,
            lambda: _writer(tagged_df).parquet(folder),
            lambda: _count_and_checksum(last_snapshot),
        )
        if (actual := _count_and_checksum(loads.current())) != expected:
            raise ReconciliationError(
                f"current ({actual.rows} rows) is not the last snapshot ({expected.rows} rows)"
            )
        return loads

    def current(self) -> DataFrame:
        """Return the current table, with one row per active ``row_hash``."""
        return self._live().select(*CURRENT_SCHEMA.names)

    def history(self) -> DataFrame:
        """Return every version and tombstone with its validity period."""
        version_paths = [
            *self._paths(self.folders[-1:], [_KEPT, _ADDED]),
            *self._paths(self.folders, [_CLOSED]),
        ]
        if not self._paths(self.folders, [_ENDINGS]):
            return self._scan(
                [
                    *version_paths,
                    *self._paths(self.folders, [_DELETED, _SHADOWED_HISTORY_DIR]),
                ]
            )

        def read_with_end_dates(part: str, condition: Column) -> DataFrame:
            end_dates_df = (
                self._read(self.folders, _ENDINGS)
                .filter(condition)
                .select(*_ROW_KEY, "valid_to")
            )
            return join_null_safe(
                self._read(self.folders, part).drop("valid_to"),
                end_dates_df,
                _ROW_KEY,
                "left",
            )

        # A literal operation lets the optimizer prune the tombstone branch from queries that only read versions.
        tombstones_df = read_with_end_dates(_DELETED, is_operation(DELETE)).withColumn(
            "operation", F.lit(DELETE)
        )
        return union_by_name(
            [
                self._scan(version_paths),
                tombstones_df,
                read_with_end_dates(_SHADOWED_HISTORY_DIR, ~is_operation(DELETE)),
            ]
        )

    def merge(
        self,
        staged_df: DataFrame,
        folder: str,
        *,
        snapshot_date: date,
        load_id: int,
        row_count: int,
        key: Sequence[str] = BUSINESS_KEY,
    ) -> tuple[LoadFolders, LoadCounts]:
        """Merge a staged snapshot of ``row_count`` rows into the tables by writing a new load folder.

        Returns the tables including the new load, and its counts, after reconciling the output against hashes
        computed independently from the snapshot. This object and its files are not modified, so the caller is
        responsible for committing the load.
        """
        write = partial(
            self._write_load,
            staged_df,
            folder,
            F.lit(snapshot_date),
            F.lit(load_id).cast("long"),
            key,
        )
        _, snapshot_totals = run_concurrently(
            self.spark, write, partial(_count_and_checksum, staged_df)
        )
        if snapshot_totals.rows != row_count:
            raise ReconciliationError(
                f"the snapshot had {row_count} rows when it was assessed, now {snapshot_totals.rows}"
            )
        merged = LoadFolders(self.spark, (*self.folders, folder))
        return merged, merged._reconcile(snapshot_totals)

    def spent_folders(self, keep_copies: int = 1) -> list[str]:
        """Return folders that neither table reads, retaining the latest ``keep_copies`` copies of the current table."""
        return self._paths(self.folders[: -max(keep_copies, 1)], [_KEPT]) + self._paths(
            self.folders, [_UNPAIRED_DIR]
        )

    def _write_load(
        self,
        staged_df: DataFrame,
        folder: str,
        day: Column,
        load_id: Column,
        key: Sequence[str],
    ) -> None:
        side = F.col("side")
        diff_df = compare_with_current(staged_df, self._live())
        part = (
            F.when(side == UNCHANGED, _KEPT)
            .when(side == VANISHED, _CLOSED)
            .otherwise(_UNPAIRED_DIR)
        )
        _writer(
            diff_df.withColumns(
                {"part": part, "valid_to": F.when(side == VANISHED, day)}
            )
        ).parquet(folder)

        changed_df = pack_hashes(
            self._read([folder], _UNPAIRED_DIR, _CLOSED)
        ).withColumn(
            "side", F.when(F.col("valid_to").isNull(), APPEARED).otherwise(VANISHED)
        )
        metadata_cols = {
            "part": F.when(side == APPEARED, _ADDED).otherwise(_DELETED),
            "valid_from": day,
            "valid_to": F.lit(None).cast("date"),
            "load_id": load_id,
        }
        classified_df = (
            classify_changes(changed_df, key)
            .filter(F.col("operation").isNotNull())
            .withColumns(metadata_cols)
        )
        end_dates_df = self._dormant(changed_df).withColumns(
            {"part": F.lit(_ENDINGS), "valid_to": day}
        )
        _writer(unpack_hashes(union_by_name([classified_df, end_dates_df]))).mode(
            "append"
        ).parquet(folder)

    def _dormant(self, changed_df: DataFrame) -> DataFrame:
        """Return the keys of open, non-current rows whose hash matches a changed row. Hashes are packed in and out."""
        keys_df = pack_hashes(
            self._read(self.folders, _DELETED, _SHADOWED_HISTORY_DIR, _ENDINGS).select(
                *_ROW_KEY, "valid_to"
            )
        )
        matched_df = keys_df.join(
            changed_df.select("row_hash"), "row_hash", "left_semi"
        )
        return (
            matched_df.groupBy(*_ROW_KEY)
            .agg(F.max("valid_to").alias("valid_to"))
            .filter(F.isnull("valid_to"))
        )

    def _reconcile(self, expected: Row) -> LoadCounts:
        """Verify the latest load: current hashes must match the snapshot, and closed rows the updates plus deletes."""
        written_df = read_parquet(
            self.spark, self.folders[-1], schema=table(HISTORY_SCHEMA, part=TEXT)
        )
        part = F.col("part")
        actual = written_df.agg(
            F.count_if((part == _ADDED) & is_operation(INSERT)).alias("inserted"),
            F.count_if((part == _ADDED) & is_operation(UPDATE)).alias("updated"),
            F.count_if(part == _DELETED).alias("deleted"),
            F.count_if(part == _KEPT).alias("unchanged"),
            F.count_if(part == _CLOSED).alias("closed"),
            _row_hash_checksum(part.isin(_KEPT, _ADDED)),
        ).first()
        if (
            actual.inserted + actual.updated + actual.unchanged,
            actual.hash_sum,
        ) != expected:
            raise ReconciliationError(
                f"current does not hold the snapshot's {expected.rows} rows: {actual}"
            )
        if actual.closed != actual.updated + actual.deleted:
            raise ReconciliationError(
                f"closed versions do not match corrections and deletes: {actual}"
            )
        return LoadCounts(
            actual.inserted, actual.updated, actual.deleted, actual.unchanged
        )

    def _live(self) -> DataFrame:
        return self._read(self.folders[-1:], _KEPT, _ADDED)

    def _read(self, folders: Sequence[str], *parts: str) -> DataFrame:
        return self._scan(self._paths(folders, parts))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return local_table(self.spark, [], HISTORY_SCHEMA)
        # This option allows partition discovery across several base folders in one scan.
        reader = self.spark.read.schema(HISTORY_SCHEMA).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*map(filesystem.literal, paths)).select(
            *HISTORY_SCHEMA.names
        )
        tune_partitions(
            self.spark, *filesystem.get_size_and_file_count(self.spark, *paths)
        )
        return df

    def _paths(self, folders: Sequence[str], parts: Sequence[str]) -> list[str]:
        """Return the existing partition paths. An empty partition has no folder, but every load must have one."""
        paths = []
        for folder in folders:
            names = self._names_in(folder)
            if not names:
                raise FileNotFoundError(
                    f"the files of a completed load are missing: {folder}"
                )
            paths += [
                f"{folder}/part={part}" for part in parts if f"part={part}" in names
            ]
        return paths


def _writer(rows: DataFrame) -> DataFrameWriter:
    # Hashes make up most of a stored row. Zstandard compresses hex digits by half, while Snappy does not shrink them.
    return (
        rows.select(*HISTORY_SCHEMA.names, "part")
        .write.partitionBy("part", "valid_to")
        .option("compression", "zstd")
    )


def _may_have_duplicate_hashes(rows: DataFrame) -> bool:
    """Return False only if all hashes are unique. Shuffles eight bytes per row, whereas ranking shuffles whole rows."""
    return (
        not rows.groupBy(F.xxhash64("row_hash")).count().filter("count > 1").isEmpty()
    )


def _count_and_checksum(rows: DataFrame) -> Row:
    return rows.agg(F.count("*").alias("rows"), _row_hash_checksum()).first()


def _row_hash_checksum(condition: Column | bool = True) -> Column:
    """Aggregate the hashes of rows matching ``condition`` into an order-independent checksum."""
    return F.bit_xor(F.when(F.lit(condition), F.xxhash64("row_hash"))).alias("hash_sum")
