"""Storage for the current, history, audit and quality tables, and the commit protocol that makes loads atomic.

    <root>/v000001/opening              baseline history that the store was initialized with
                   records              audit records and quality results for the baseline loads
                   loads/<id>           current and history data written by each load attempt
                   quarantine/<id>      rows quarantined by the attempt
                   quality/<id>         quality rule results for the attempt
                   audit/<id>-<status>  one record when the attempt starts and one when it ends
    <root>/checksums                    checksum cache for inbox files, so each file is hashed only once

Data is written first and the SUCCESS record last, and readers only see loads that have a SUCCESS record. A failed
or killed load leaves orphaned files that are never read, and its load ID is not reused. A backfill, rollback,
migration or compaction creates a new version under the root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.errors import ConcurrentLoadError
from snapledger.operators.frames import union_by_name
from snapledger.operators.history import get_current_rows, get_load_ids_by_status
from snapledger.schema import (
    AUDIT_SCHEMA,
    COUNT,
    FAILED,
    HISTORY_SCHEMA,
    QUALITY_SCHEMA,
    RAW_SCHEMA,
    RUNNING,
    SUCCESS,
    TEXT,
    table,
)
from snapledger.session import run_concurrently
from snapledger.sources import filesystem
from snapledger.sources.loads import LoadFolders
from snapledger.sources.tables import local_table, read_parquet, write_records
from snapledger.sources.versions import VersionedFolder


@dataclass(frozen=True)
class StoreTables:
    """A point-in-time view of the four tables. Loads committed later are not visible in any of them."""

    current: DataFrame
    history: DataFrame
    audit: DataFrame
    quality: DataFrame

    @classmethod
    def from_history(
        cls, history_df: DataFrame, audit_df: DataFrame | None = None
    ) -> StoreTables:
        """Derive the tables from an exported history."""
        spark = history_df.sparkSession
        audit_df = (
            local_table(spark, [], AUDIT_SCHEMA)
            if audit_df is None
            else audit_df.to(AUDIT_SCHEMA)
        )
        return cls(
            get_current_rows(history_df),
            history_df,
            audit_df,
            local_table(spark, [], QUALITY_SCHEMA),
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by SQL view name."""
        return {
            "transaction_c": self.current,
            "transaction_h": self.history,
            "load_audit": self.audit,
            "dq_result": self.quality,
        }

    def sql(self, query: str) -> DataFrame:
        """Register the tables as temporary views and run a query. Any other statement raises ``ParseException``."""
        for name, df in self.by_name().items():
            # Keep the view read-only: Spark rejects inserts into a projection, while a bare scan would be writable.
            df.select(*df.columns).createOrReplaceTempView(name)
        # Parenthesize to reject DDL and DML: in Spark's grammar, only a query can start with a parenthesis.
        return self.current.sparkSession.sql(f"({query.strip().removesuffix(';')}\n)")


@dataclass(frozen=True)
class LoadAttempt:
    """A load that has been recorded as RUNNING."""

    load_id: int
    snapshot_date: date | None
    file_name: str
    file_checksum: str
    started_at: datetime


def checksum_cache_folder(root: str) -> str:
    """Return the folder where the store at ``root`` caches source file checksums."""
    return f"{root}/checksums"


class Store:
    """A store as of the time it was opened, plus loads made through this instance. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, folder: str) -> None:
        self.spark = spark
        self.root = root
        self.folder = folder
        self._audit_names = self._names("audit")
        self._opening_records = VersionedFolder(spark, f"{folder}/records").latest()
        successful_snapshot_date = F.when(
            F.col("status") == SUCCESS, F.col("snapshot_date")
        )
        max_values = (
            self._audit_records()
            .agg(F.max("load_id"), F.max(successful_snapshot_date))
            .first()
        )
        self.last_load_id: int = max_values[0] or 0
        self.last_snapshot_date: date | None = max_values[1]

    @classmethod
    def open(cls, spark: SparkSession, root: str, create: bool = False) -> Store:
        """Open the store at ``root``. If none exists and ``create`` is set, initialize one with empty tables."""
        folder = VersionedFolder(spark, root).latest()
        if folder is not None:
            return cls(spark, root, folder)
        if not create:
            raise FileNotFoundError(f"there is no store in {root}")
        return cls.create(
            root,
            local_table(spark, [], HISTORY_SCHEMA),
            local_table(spark, [], AUDIT_SCHEMA),
        )

    @classmethod
    def create(
        cls,
        root: str,
        history_df: DataFrame,
        audit_df: DataFrame,
        last_snapshot_df: DataFrame | None = None,
    ) -> Store:
        """Create a store from a history and its load audit, replacing any existing store at ``root``.

        If the staged ``last_snapshot_df`` is given and the current table does not match it, the existing store
        remains active.
        """
        spark = history_df.sparkSession
        with VersionedFolder(spark, root).publishing() as folder:
            _write_baseline(folder, history_df, audit_df, None, last_snapshot_df)
        return cls(spark, root, folder)

    def succeed(
        self,
        history_df: DataFrame,
        audit_df: DataFrame,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> Store:
        """Publish a new store version with the given history and audit.

        Quality results and the quarantined rows of successful loads are carried over. ``verify`` is called with
        the written history. If it raises, or another job has written concurrently, this version remains active.
        """
        with VersionedFolder(self.spark, self.root).publishing() as folder:
            baseline = _write_baseline(folder, history_df, audit_df, self.quality())
            if paths := self._quarantine_paths():
                quarantine_df = union_by_name(
                    read_parquet(self.spark, path) for path in paths
                )
                retained_df = quarantine_df.join(
                    get_load_ids_by_status(audit_df, SUCCESS), "load_id", "left_semi"
                )
                retained_df.write.parquet(f"{folder}/quarantine/opening")
            if verify:
                verify(baseline.history())
            self._require_unchanged()
        return Store(self.spark, self.root, folder)

    def amend_records(self, attempts_df: DataFrame, results_df: DataFrame) -> Store:
        """Atomically upsert baseline audit rows by ``load_id`` and append quality results."""
        unchanged_df = self._of_opening("audit", AUDIT_SCHEMA).join(
            attempts_df, "load_id", "left_anti"
        )
        audit_df = union_by_name([unchanged_df, attempts_df])
        quality_df = union_by_name(
            [self._of_opening("quality", QUALITY_SCHEMA), results_df]
        )
        _publish_control_tables(self.folder, audit_df, quality_df)
        return Store(self.spark, self.root, self.folder)

    @property
    def loads(self) -> LoadFolders:
        """The current and history data for the baseline and all committed loads."""
        folders = [self.path("loads", load_id) for load_id in self._completed_ids()]
        return LoadFolders(self.spark, [f"{self.folder}/opening", *folders])

    def tables(self) -> StoreTables:
        """Return all four tables for reading."""
        loads = self.loads
        return StoreTables(
            loads.current(), loads.history(), self.audit(), self.quality()
        )

    def audit(self) -> DataFrame:
        """Return the latest audit record for each attempt. A killed attempt stays RUNNING."""
        final_status_first = Window.partitionBy("load_id").orderBy(
            F.col("status") == RUNNING
        )
        ranked_df = self._audit_records().withColumn(
            "rank", F.row_number().over(final_status_first)
        )
        return ranked_df.filter(F.col("rank") == 1).drop("rank")

    def quality(self) -> DataFrame:
        """Return the quality rule results for all attempts, including rejected ones."""
        paths = [
            f"{self._opening_records}/quality",
            *(f"{self.folder}/quality/{name}" for name in self._names("quality")),
        ]
        return read_parquet(self.spark, *paths, schema=QUALITY_SCHEMA).filter(
            F.col("load_id") <= self.last_load_id
        )

    def quarantine(self, raw_schema: StructType = RAW_SCHEMA) -> DataFrame:
        """Return the raw rows quarantined by committed loads, with ``reasons`` and ``load_id``."""
        schema = table(raw_schema, reasons=TEXT, load_id=COUNT)
        return read_parquet(self.spark, *self._quarantine_paths(), schema=schema)

    def spent_folders(self, keep_copies: int = 1) -> list[str]:
        """List unreferenced folders: superseded versions, stale copies of the current table and uncommitted loads.

        The latest ``keep_copies`` copies of the current table are retained, so a running reader stays valid for
        ``keep_copies - 1`` further loads. An older store version counts as the copy preceding this version's first.
        """
        committed_ids = self._completed_ids()
        written_ids = {
            int(name)
            for name in filesystem.names_in(self.spark, f"{self.folder}/loads")
        }
        orphaned_ids = sorted(
            load_id
            for load_id in written_ids - {*committed_ids}
            if load_id < self.last_load_id
        )
        old_versions = (
            VersionedFolder(self.spark, self.root).superseded()
            if len(committed_ids) + 1 >= keep_copies
            else []
        )
        return (
            old_versions
            + self.loads.spent_folders(keep_copies)
            + [self.path("loads", load_id) for load_id in orphaned_ids]
        )

    def path(self, table_name: str, load_id: int) -> str:
        """Return the output path for a given table and load attempt."""
        return f"{self.folder}/{table_name}/{load_id:06d}"

    def begin(
        self, file_name: str, file_checksum: str, snapshot_date: date | None
    ) -> LoadAttempt:
        """Record a new attempt as RUNNING with the next load ID."""
        attempt = LoadAttempt(
            self.last_load_id + 1,
            snapshot_date,
            file_name,
            file_checksum,
            datetime.now(),
        )
        self._record(attempt, RUNNING)
        self.last_load_id = attempt.load_id
        return attempt

    def record_quality(self, attempt: LoadAttempt, results: Iterable[Mapping]) -> None:
        """Persist an attempt's quality rule results, regardless of its outcome."""
        rows = ({**asdict(attempt), **result} for result in results)
        write_records(
            self.spark,
            rows,
            QUALITY_SCHEMA,
            f"{self.path('quality', attempt.load_id)}.parquet",
        )

    def commit(self, attempt: LoadAttempt, counts: Mapping[str, int]) -> None:
        """Record the attempt as SUCCESS, atomically making all of its writes visible."""
        self._record(attempt, SUCCESS, finished_at=datetime.now(), **counts)
        self.last_snapshot_date = max(
            attempt.snapshot_date, self.last_snapshot_date or date.min
        )

    def fail(self, attempt: LoadAttempt, message: str) -> None:
        """Record the attempt as FAILED."""
        self._record(attempt, FAILED, finished_at=datetime.now(), error_message=message)

    def _record(self, attempt: LoadAttempt, status: str, **details: object) -> None:
        if status != FAILED:
            self._require_unchanged()
        path = f"{self.path('audit', attempt.load_id)}-{status}.parquet"
        write_records(
            self.spark,
            [{**asdict(attempt), "status": status, **details}],
            AUDIT_SCHEMA,
            path,
        )
        self._audit_names.add(path.rpartition("/")[2])

    def _require_unchanged(self) -> None:
        if (
            self._names("audit") != self._audit_names
            or VersionedFolder(self.spark, self.root).latest() != self.folder
        ):
            raise ConcurrentLoadError(
                "another job has written to the store since it was opened"
            )

    def _of_opening(self, table_name: str, schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark, f"{self._opening_records}/{table_name}", schema=schema
        )

    def _quarantine_paths(self) -> list[str]:
        paths = [
            f"{self.folder}/quarantine/opening",
            *(self.path("quarantine", load_id) for load_id in self._completed_ids()),
        ]
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def _completed_ids(self) -> list[int]:
        """Return the IDs of the loads committed since the baseline."""
        suffix = f"-{SUCCESS}.parquet"
        return sorted(
            int(name.removesuffix(suffix))
            for name in self._audit_names
            if name.endswith(suffix)
        )

    def _audit_records(self) -> DataFrame:
        paths = [f"{self.folder}/audit/{name}" for name in self._audit_names]
        return read_parquet(
            self.spark, f"{self._opening_records}/audit", *paths, schema=AUDIT_SCHEMA
        )

    def _names(self, table_name: str) -> set[str]:
        names = filesystem.names_in(self.spark, f"{self.folder}/{table_name}")
        return {name for name in names if name.endswith(".parquet")}


def _write_baseline(
    folder: str,
    history_df: DataFrame,
    audit_df: DataFrame,
    quality_df: DataFrame | None,
    last_snapshot_df: DataFrame | None = None,
) -> LoadFolders:
    conformed_df = history_df.select(HISTORY_SCHEMA.names).to(HISTORY_SCHEMA)
    loads, _ = run_concurrently(
        history_df.sparkSession,
        lambda: LoadFolders.opening(
            conformed_df, f"{folder}/opening", last_snapshot_df
        ),
        lambda: _publish_control_tables(folder, audit_df, quality_df),
    )
    return loads


def _publish_control_tables(
    folder: str, audit_df: DataFrame, quality_df: DataFrame | None
) -> None:
    spark = audit_df.sparkSession
    with VersionedFolder(spark, f"{folder}/records").publishing() as records_folder:
        audit_df.to(AUDIT_SCHEMA).hint("rebalance").write.parquet(
            f"{records_folder}/audit"
        )
        if quality_df is None:
            write_records(spark, [], QUALITY_SCHEMA, f"{records_folder}/quality")
        else:
            quality_df.to(QUALITY_SCHEMA).hint("rebalance").write.parquet(
                f"{records_folder}/quality"
            )
