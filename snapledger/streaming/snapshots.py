"""Maintain the current and history tables from a stream of snapshot rows.

The stream has no end-of-file signal, and files can arrive out of order, so each batch only appends its rows. A file
is merged once it stops receiving rows and a later file has started, or when the run ends. This keeps readers from
seeing the false deletes implied by a partial snapshot. If a merged file receives late rows, its load and all later
loads are reprocessed.

    <folder>/rows      all received rows, partitioned by file
             loads     one folder per merge
             state     one small version per batch tracking received and merged files; only the latest is read
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from hashlib import md5
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapledger.operators.frames import look_up
from snapledger.operators.history import build_history_from_series
from snapledger.operators.normalize import normalize
from snapledger.operators.series import SeriesFile, collect_series
from snapledger.plans.backfill import stage_last_snapshot
from snapledger.schema import COUNT, DATA_SCHEMA, DATA_COLUMNS, DAY, FLAG, TEXT, table
from snapledger.sources import filesystem
from snapledger.sources.loads import LoadFolders
from snapledger.sources.tables import read_parquet, write_parquet, write_records
from snapledger.sources.versions import VersionedFolder
from snapledger.spec import MOVEMENTS, FeedSpec
from snapledger.streaming.sinks import start

# Rows are tagged with the state version that wrote them, and are valid only if that version was published.
_SNAPSHOT_ROWS_SCHEMA = table(
    table(file_name=TEXT), DATA_SCHEMA, amount_unfit=FLAG, version=COUNT
)
# Row count and snapshot date received per batch and file.
_RECEIVED_FILES_SCHEMA = table(
    batch_id=COUNT, version=COUNT, file_name=TEXT, row_count=COUNT, snapshot_date=DAY
)
# Metadata of each file at merge time, and the name of its load folder.
_APPLIED_FILES_SCHEMA = table(
    series_no=COUNT, snapshot_date=DAY, file_name=TEXT, row_count=COUNT, load=TEXT
)


class StreamedStore:
    """Current and history tables built from a stream and stored in one output folder."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: FeedSpec = MOVEMENTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._state = VersionedFolder(spark, f"{folder}/state")

    def run(self, raw_df: DataFrame) -> LoadFolders:
        """Process all available data, treat every file as complete, and return the tables."""
        self.start(raw_df).awaitTermination()
        return self.settle()

    def start(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream of raw rows with a ``file_name`` column. Call ``settle`` after the query stops."""
        return start(raw_df.writeStream.foreachBatch(self.absorb), self.folder, every)

    def loads(self) -> LoadFolders:
        """Return the tables built from the files merged so far."""
        return self._loads(self._applied())

    def absorb(self, raw_df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows and merge any files now considered complete. Replayed batches are skipped."""
        prior_received_df = self._state.read("received", _RECEIVED_FILES_SCHEMA)
        if not prior_received_df.filter(F.col("batch_id") == batch_id).isEmpty():
            return
        with self._state.publishing() as state_folder:
            normalized_df = normalize(raw_df, self.spec, ["file_name"]).withColumn(
                "version", F.xxhash64(F.lit(state_folder))
            )
            writer = normalized_df.withColumn(
                "file", F.md5("file_name")
            ).write.partitionBy("file")
            writer.mode("append").parquet(f"{self.folder}/rows")
            batch_stats_df = normalized_df.groupBy("version", "file_name").agg(
                F.lit(batch_id).alias("batch_id"),
                F.count("*").alias("row_count"),
                F.max("date").alias("snapshot_date"),
            )
            received_df = write_parquet(
                prior_received_df.unionByName(batch_stats_df),
                f"{state_folder}/received",
            )
            batch_file_names = (
                received_df.filter(F.col("batch_id") == batch_id)
                .agg(F.collect_set("file_name"))
                .first()[0]
            )
            complete_files = list(
                takewhile(
                    lambda file: file.file_name not in batch_file_names,
                    _build_file_series(received_df)[:-1],
                )
            )
            applied = self._applied()
            if any(file not in applied for file in complete_files):
                applied = self._catch_up(received_df, complete_files, applied)
            self._write_applied(applied, state_folder)

    def settle(self) -> LoadFolders:
        """Merge any pending files so the tables match a backfill of all received data, and return the tables."""
        received_df = self._state.read("received", _RECEIVED_FILES_SCHEMA)
        applied = self._applied()
        if (series := _build_file_series(received_df)) != list(applied):
            with self._state.publishing() as state_folder:
                received_df.write.parquet(f"{state_folder}/received")
                applied = self._catch_up(received_df, series, applied)
                self._write_applied(applied, state_folder)
        return self._loads(applied)

    def spent_folders(self) -> list[str]:
        """List unreferenced folders: old state versions and superseded loads. Valid only while no batch is running."""
        load_folders = {
            f"{self.folder}/loads/{name}"
            for name in filesystem.names_in(self.spark, f"{self.folder}/loads")
        }
        return self._state.superseded() + sorted(
            load_folders - set(self.loads().folders)
        )

    def _catch_up(
        self,
        received_df: DataFrame,
        series: Sequence[SeriesFile],
        previously_applied: dict[SeriesFile, str],
    ) -> dict[SeriesFile, str]:
        """Merge the series starting at its first new or changed file, and return each file's load folder name."""
        applied = {
            file: previously_applied[file]
            for file in takewhile(previously_applied.__contains__, series)
        }
        invalidated_loads = {
            load_name
            for file, load_name in previously_applied.items()
            if file not in applied
        }

        # The baseline files share one folder, so they can only be reprocessed together. A rebuilt baseline
        # excludes the newest file, which is the most likely to receive more rows.
        if not applied or invalidated_loads & set(applied.values()):
            baseline_files, load_name = (
                series[:-1] if previously_applied and len(series) > 1 else series
            ), uuid.uuid4().hex
            normalized_df = self._rows(received_df, baseline_files)
            history_df = build_history_from_series(
                normalized_df, baseline_files, self.spec.business_key
            )
            LoadFolders.opening(
                history_df,
                f"{self.folder}/loads/{load_name}",
                stage_last_snapshot(normalized_df, baseline_files),
            )
            applied = dict.fromkeys(baseline_files, load_name)

        for file in series[len(applied) :]:
            load_name = uuid.uuid4().hex
            self._loads(applied).merge(
                stage_last_snapshot(self._rows(received_df, [file]), [file]),
                f"{self.folder}/loads/{load_name}",
                snapshot_date=file.snapshot_date,
                load_id=file.series_no,
                row_count=file.row_count,
                key=self.spec.business_key,
            )
            applied[file] = load_name
        return applied

    def _rows(self, received_df: DataFrame, files: Sequence[SeriesFile]) -> DataFrame:
        """Read the rows of the given files, excluding uncommitted rows from interrupted batches."""
        paths = (
            f"{self.folder}/rows/file={md5(file.file_name.encode()).hexdigest()}"
            for file in files
        )
        rows_df = read_parquet(self.spark, *paths, schema=_SNAPSHOT_ROWS_SCHEMA)
        published_versions_df = received_df.select("version").distinct()
        return look_up(
            rows_df,
            published_versions_df,
            ["version"],
            F.struct(*DATA_COLUMNS),
            "left_semi",
        )

    def _applied(self) -> dict[SeriesFile, str]:
        rows = sorted(self._state.read("applied", _APPLIED_FILES_SCHEMA).collect())
        return {SeriesFile(*row[:-1]): row.load for row in rows}

    def _write_applied(self, applied: dict[SeriesFile, str], state_folder: str) -> None:
        rows = [
            {**file._asdict(), "load": load_name} for file, load_name in applied.items()
        ]
        write_records(
            self.spark, rows, _APPLIED_FILES_SCHEMA, f"{state_folder}/applied"
        )

    def _loads(self, applied: dict[SeriesFile, str]) -> LoadFolders:
        return LoadFolders(
            self.spark,
            [
                f"{self.folder}/loads/{load_name}"
                for load_name in dict.fromkeys(applied.values())
            ],
        )


def _build_file_series(received_df: DataFrame) -> list[SeriesFile]:
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        F.max("snapshot_date").alias("snapshot_date"),
    ]
    return collect_series(received_df.groupBy("file_name").agg(*agg_exprs))
