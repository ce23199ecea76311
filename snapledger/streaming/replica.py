"""Incrementally maintain a replica of the current table and its daily flow report from a change feed.

An INSERT or UPDATE upserts its row hash. A DELETE tombstones its hash, and an UPDATE also tombstones the hash it
supersedes. For each hash, the event with the highest load ID wins, and tombstones win ties. The result does not
depend on ordering or duplicates, so replaying a batch after a restart is idempotent.

Each batch writes only the hashes it affects, including tombstones so that late records cannot restore deleted rows,
and applies the delta to the report. All hashes are periodically compacted into one table, after which earlier
versions are no longer needed. The compacted table is partitioned by hash prefix, and each batch reads only the
partitions that match its own hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapledger.functions.columns import sum_or_zero
from snapledger.functions.money import net_amount
from snapledger.operators.frames import union_by_name
from snapledger.operators.history import (
    superseded_hash,
    get_load_ids_by_status,
    filter_valid_records,
    get_versions,
)
from snapledger.schema import (
    CHANGE_LOG_SCHEMA,
    COUNT,
    CURRENT_SCHEMA,
    DAY,
    FAILED,
    FLAG,
    MONEY_TOTAL,
    SUCCESS,
    TEXT,
    table,
)
from snapledger.sources import filesystem
from snapledger.sources.scratch import checkpoint_frame
from snapledger.sources.tables import read_parquet, write_parquet
from snapledger.sources.versions import VersionedFolder
from snapledger.streaming.sinks import start

LIVE_COLUMNS = (*CURRENT_SCHEMA.names, "load_id")
FLOW_COLUMNS = ("row_hash", "date", "type", "amount", "load_id")

_HASH_STATE_SCHEMA = table(CURRENT_SCHEMA, load_id=COUNT, ended=FLAG)
_DAILY_FLOW_SCHEMA = table(date=DAY, row_count=COUNT, net=MONEY_TOTAL)


class Replica:
    """A replica table and its report in one output folder. Each batch publishes both atomically.

    Set ``columns`` to ``FLOW_COLUMNS`` when only the report is needed. With hexadecimal hashes, a
    ``prefix_length`` of 2 gives 256 partitions; it must never change for an existing folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = LIVE_COLUMNS,
        rewrite_after: int = 30,
        prefix_length: int = 2,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.columns = list(columns)
        self.rewrite_after = rewrite_after
        self._prefix = F.substring("row_hash", 1, prefix_length).alias("prefix")
        self._versions = VersionedFolder(spark, folder)

    def start(
        self,
        feed_df: DataFrame,
        read_audit: Callable[[], DataFrame],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming a change feed. ``read_audit`` is called per batch, since loads commit while the job runs."""
        writer = feed_df.writeStream.foreachBatch(
            lambda batch_df, _: self.merge(batch_df, read_audit())
        )
        return start(writer, self.folder, every)

    def current(self) -> DataFrame:
        """Return the latest record for each active row hash."""
        paths, is_active = self._paths(), ~F.col("ended")
        active_df = self._read(paths[:1]).filter(is_active)
        if paths[1:]:
            active_df = _get_latest_event_per_hash(
                active_df, self._read(paths[1:])
            ).filter(is_active)
        return active_df.select(self.columns)

    def daily_flow(self) -> DataFrame:
        """Return the row count and net flow of active rows per movement date."""
        return self._versions.read("daily_flow", _DAILY_FLOW_SCHEMA)

    def merge(self, batch_df: DataFrame, audit_df: DataFrame) -> None:
        """Apply records from successful loads. Records from loads with no final status are buffered for a later batch."""
        records_df = batch_df.unionByName(
            self._versions.read("waiting", CHANGE_LOG_SCHEMA)
        )
        pending_df = records_df.join(
            get_load_ids_by_status(audit_df, SUCCESS, FAILED), "load_id", "left_anti"
        )
        events_df = checkpoint_frame(
            self._events(filter_valid_records(records_df, audit_df))
        )
        paths = self._paths()
        pruned_state_df = self._read(
            paths, prefixes=events_df.agg(F.collect_set(self._prefix)).first()[0]
        )
        before_df = checkpoint_frame(
            _get_latest_event_per_hash(
                pruned_state_df.join(events_df, "row_hash", "left_semi")
            )
        )

        with self._versions.publishing() as folder:
            pending_df.write.parquet(f"{folder}/waiting")
            after_df = write_parquet(
                _get_latest_event_per_hash(before_df, events_df),
                f"{folder}/touched_hashes",
            )
            _update_daily_flow(self.daily_flow(), before_df, after_df).write.parquet(
                f"{folder}/daily_flow"
            )
            if len(paths) >= self.rewrite_after:
                compacted_df = (
                    _get_latest_event_per_hash(self._read(paths), after_df)
                    .select("*", self._prefix)
                    .hint("rebalance", "prefix")
                )
                compacted_df.write.partitionBy("prefix").parquet(f"{folder}/all_hashes")

    def _events(self, records_df: DataFrame) -> DataFrame:
        """Return deduplicated upserts and tombstones, so each hash has at most two events per load."""
        upserts_df = get_versions(records_df).select(
            *self.columns, F.lit(False).alias("ended")
        )
        tombstones_df = records_df.select(
            superseded_hash().alias("row_hash"), "load_id", F.lit(True).alias("ended")
        ).dropna()
        return union_by_name([upserts_df, tombstones_df]).distinct()

    def _paths(self) -> list[str]:
        """Return the paths of the latest compacted table and all subsequent batch deltas, oldest first."""
        paths = []
        for folder in self._versions.published():
            if filesystem.exists(self.spark, f"{folder}/all_hashes"):
                return [f"{folder}/all_hashes", *paths]
            paths.insert(0, f"{folder}/touched_hashes")
        return paths

    def _read(
        self, paths: Sequence[str], prefixes: Sequence[str] | None = None
    ) -> DataFrame:
        if not paths or not paths[0].endswith("/all_hashes"):
            return read_parquet(self.spark, *paths, schema=_HASH_STATE_SCHEMA)
        compacted_df = read_parquet(
            self.spark, paths[0], schema=table(_HASH_STATE_SCHEMA, prefix=TEXT)
        )
        pruned_df = (
            compacted_df
            if prefixes is None
            else compacted_df.filter(F.col("prefix").isin(prefixes))
        )
        return union_by_name([pruned_df.drop("prefix"), self._read(paths[1:])])


def _get_latest_event_per_hash(*event_dfs: DataFrame) -> DataFrame:
    """Return the event with the highest load ID for each hash, preferring tombstones on ties."""
    rank = F.row_number().over(
        Window.partitionBy("row_hash").orderBy(F.desc("load_id"), F.desc("ended"))
    )
    return (
        union_by_name(event_dfs)
        .withColumn("rank", rank)
        .filter(F.col("rank") == 1)
        .drop("rank")
    )


def _update_daily_flow(
    report_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Update the report by subtracting the active rows in ``before_df`` and adding those in ``after_df``."""
    delta_dfs = (
        df.filter(~F.col("ended")).select(
            "date", F.lit(sign).alias("row_count"), (sign * net_amount()).alias("net")
        )
        for df, sign in ((before_df, -1), (after_df, 1))
    )
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        sum_or_zero("net").cast(MONEY_TOTAL).alias("net"),
    ]
    return (
        union_by_name([report_df, *delta_dfs])
        .groupBy("date")
        .agg(*agg_exprs)
        .filter(F.col("row_count") > 0)
    )
