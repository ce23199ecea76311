"""Daily ingestion job: load all pending snapshots into the store in order.

Each snapshot is scanned once to infer its date and count rule violations. If it passes validation, it is scanned again
to diff it against the current table (the only shuffle of its values), and once more to compute the expected hashes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.errors import DataQualityError
from snapledger.functions.dates import extract_filename_date
from snapledger.operators import quality
from snapledger.operators.identity import staged_by_hash
from snapledger.operators.normalize import normalize
from snapledger.operators.series import (
    ALREADY_LOADED,
    DUPLICATE,
    IGNORED,
    LOADED,
    REJECTED,
    WAITING,
    infer_snapshot_dates,
    classify_files,
    load_order,
)
from snapledger.schema import FAILED, SUCCESS, TEXT, table
from snapledger.sources.inbox import Delivery, Inbox
from snapledger.sources.store import LoadAttempt, Store, checksum_cache_folder
from snapledger.sources.tables import local_table, write_parquet
from snapledger.spec import MOVEMENTS, FeedSpec

log = logging.getLogger(__name__)

_FAILED_RULES_PREFIX = "rules broken: "
_SKIP_REASONS = {
    IGNORED: "its name is not that of a snapshot",
    ALREADY_LOADED: "load {load_id} took the same bytes from {same_as}",
    DUPLICATE: "{same_as} has the same bytes",
}


class PendingSnapshot(NamedTuple):
    """A snapshot that has not been loaded yet. ``snapshot_date`` is None if no row has a parseable date."""

    delivery: Delivery
    snapshot_date: date | None
    tally: DataFrame
    rows_to_quarantine: int


def ingest(
    spark: SparkSession,
    inbox_folder: str,
    store_folder: str,
    spec: FeedSpec = MOVEMENTS,
    *,
    quarantine: bool = False,
    dates_from_names: bool = False,
) -> Store:
    """Load the inbox's pending snapshots into the store, which is created on first use.

    The job is idempotent: files that are already loaded are skipped. Each snapshot is diffed against the
    previous one, so the first failure raises and ends the run, and the next run retries that snapshot. An
    unreadable file could belong anywhere in the load order, so it fails the run before any other file is loaded.

    With ``quarantine``, rows that would fail validation are quarantined and the rest are loaded. With
    ``dates_from_names``, a date in the file name overrides the date inferred from the file's movements.
    """
    inbox = Inbox(spark, inbox_folder, spec)
    store = Store.open(spark, store_folder, create=True)
    pending = find_pending_snapshots(inbox, store, quarantine, dates_from_names)
    log.info(
        "snapshots pending: %s", len(pending) or "none, so there is nothing to load"
    )
    for snapshot in pending:
        attempt, counts = prepare_load(store, inbox, snapshot)
        store.commit(attempt, counts)
        log.info(
            "load %d of %s succeeded: %s", attempt.load_id, attempt.file_name, counts
        )
    return store


def find_pending_snapshots(
    inbox: Inbox, store: Store, quarantine: bool = False, dates_from_names: bool = False
) -> list[PendingSnapshot]:
    """Return the pending snapshots in load order, computing their dates and rule violation counts in one job."""
    spec = inbox.spec
    deliveries = {
        delivery.file_name: delivery
        for delivery in _iter_unloaded_deliveries(inbox, store)
    }
    unreadable = {
        delivery.file_name for delivery in inbox.unreadable(list(deliveries.values()))
    }
    raw = inbox.rows(
        [delivery for name, delivery in deliveries.items() if name not in unreadable]
    )
    rule_counts = quality.aggregate_rule_counts(
        _get_loadable_rows(raw, spec, quarantine, ["file_name"]),
        spec.rules,
        ["file_name"],
    )
    if quarantine:
        # Infer the snapshot date from all rows, including the quarantined ones.
        raw_stats = infer_snapshot_dates(raw, spec).select(
            "file_name", "snapshot_date", F.col("row_count").alias("delivered")
        )
        rule_counts = raw_stats.join(
            rule_counts.drop("snapshot_date"), "file_name", "left"
        )

    file_names = local_table(
        inbox.spark, ({"file_name": name} for name in deliveries), table(file_name=TEXT)
    )
    file_stats = file_names.join(rule_counts, "file_name", "left").fillna(0)
    if dates_from_names:
        file_stats = file_stats.withColumn(
            "snapshot_date",
            F.coalesce(extract_filename_date(file_names.file_name), "snapshot_date"),
        )
    return [
        PendingSnapshot(
            deliveries[row.file_name],
            row.snapshot_date,
            local_table(inbox.spark, [row.asDict(recursive=True)], file_stats.schema),
            row.delivered - row.row_count if quarantine else 0,
        )
        for row in file_stats.orderBy(
            ~F.col("file_name").isin(unreadable), *load_order()
        ).collect()
    ]


def build_run_log(inbox: Inbox, store_before: Store, store_after: Store) -> DataFrame:
    """Return the outcome of each inbox file, and its reason, given the store before and after a run.

    The ``outcome`` is ignored, already_loaded, duplicate, loaded, rejected (with ``errors``), or waiting (blocked by a
    rejected file).
    """
    status = F.col("status")
    was_pending = F.col("outcome") == WAITING
    latest_attempts = (
        store_after.audit()
        .filter(
            (F.col("load_id") > store_before.last_load_id)
            & status.isin(SUCCESS, FAILED)
        )
        .groupBy("file_name")
        .agg(F.max(F.struct("load_id", "status", "error_message")).alias("attempt"))
    )
    classified_files = classify_files(
        inbox.listing(checksum_cache_folder(store_after.root)),
        store_before.audit(),
        inbox.spec,
    )
    attempt = F.when(was_pending, F.col("attempt"))
    attempt_outcome = F.when(attempt["status"] == SUCCESS, LOADED).when(
        attempt["status"] == FAILED, REJECTED
    )
    return classified_files.join(latest_attempts, "file_name", "left").select(
        "file_name",
        F.coalesce(attempt_outcome, "outcome").alias("outcome"),
        F.coalesce(attempt["load_id"], "load_id").alias("load_id"),
        "same_as",
        F.regexp_replace(
            attempt["error_message"], f"^{_FAILED_RULES_PREFIX}", ""
        ).alias("errors"),
    )


def prepare_load(
    store: Store, inbox: Inbox, snapshot: PendingSnapshot
) -> tuple[LoadAttempt, dict[str, int]]:
    """Validate, apply and reconcile one snapshot. The load is not visible to readers until ``Store.commit``."""
    delivery, spec = snapshot.delivery, inbox.spec
    attempt = store.begin(
        delivery.file_name, delivery.file_checksum, snapshot.snapshot_date
    )
    with _record_failure_on_error(store, attempt):
        raw = inbox.read(delivery)
        row_count = _validate_snapshot(store, attempt, snapshot.tally)
        quarantined_count = (
            _write_quarantine(store, attempt, raw, spec)
            if snapshot.rows_to_quarantine
            else 0
        )
        counts = _apply_snapshot(
            store,
            attempt,
            _get_loadable_rows(raw, spec, quarantine=quarantined_count > 0),
            row_count,
            spec,
        )
    return attempt, {
        "rows_read": row_count + quarantined_count,
        "rows_quarantined": quarantined_count,
        **counts,
    }


def force_load(
    store: Store,
    raw: DataFrame,
    file_name: str,
    file_checksum: str,
    snapshot_date: date,
    spec: FeedSpec = MOVEMENTS,
) -> None:
    """Load a trusted snapshot without data quality checks. The load is still audited and reconciled."""
    attempt = store.begin(file_name, file_checksum, snapshot_date)
    with _record_failure_on_error(store, attempt):
        row_count = raw.count()
        counts = _apply_snapshot(store, attempt, normalize(raw, spec), row_count, spec)
    store.commit(attempt, {"rows_read": row_count, "rows_quarantined": 0, **counts})


def _iter_unloaded_deliveries(inbox: Inbox, store: Store) -> Iterator[Delivery]:
    """Yield the pending deliveries and log the skip reason for every other file."""
    classified_files = classify_files(
        inbox.listing(checksum_cache_folder(store.root)), store.audit(), inbox.spec
    )
    for file in sorted(classified_files.collect(), key=lambda file: file.file_name):
        if file.outcome == WAITING:
            yield Delivery(file.file_name, file.file_checksum, file.location)
        else:
            log.info(
                "skipping %s: %s",
                file.file_name,
                _SKIP_REASONS[file.outcome].format(**file.asDict()),
            )


@contextmanager
def _record_failure_on_error(store: Store, attempt: LoadAttempt) -> Iterator[None]:
    log.info(
        "load %d of %s started at %s",
        attempt.load_id,
        attempt.file_name,
        attempt.started_at,
    )
    try:
        yield
    except Exception as error:
        log.error("load %d of %s failed: %s", attempt.load_id, attempt.file_name, error)
        store.fail(attempt, str(error))
        raise


def _get_loadable_rows(
    raw: DataFrame, spec: FeedSpec, quarantine: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the normalized rows to load, excluding blocked rows if ``quarantine`` is set."""
    if quarantine:
        return quality.drop_blocked_rows(quality.flag_blocked_rows(raw, spec, keep))
    return normalize(raw, spec, keep)


def _validate_snapshot(
    store: Store, attempt: LoadAttempt, rule_counts: DataFrame
) -> int:
    """Record a snapshot's quality results and return its row count. Raise ``DataQualityError`` if it is rejected."""
    last_loaded_date = F.lit(store.last_snapshot_date).cast("date")
    check_results = quality.with_check_outcomes(
        quality.build_load_checks(last_loaded_date)
    )
    row_count, checks, reasons = rule_counts.select(
        "row_count", check_results, quality.rejection_reasons(last_loaded_date)
    ).first()
    if reasons != quality.INVALID_AMOUNT_REASON:
        store.record_quality(attempt, (check.asDict() for check in checks))
    for check in checks:
        if not check.passed:
            message = "%(severity)s rule %(rule_name)s fails on %(failed_rows)d of %(total_rows)d"
            log.log(logging.getLevelName(check.severity), message, check.asDict())
    if reasons:
        raise DataQualityError(_FAILED_RULES_PREFIX + reasons)
    if attempt.snapshot_date is None:
        raise DataQualityError(
            "no movement has a readable date, so the snapshot cannot be dated"
        )
    return row_count


def _write_quarantine(
    store: Store, attempt: LoadAttempt, raw: DataFrame, spec: FeedSpec
) -> int:
    load_id = F.lit(attempt.load_id).cast("long").alias("load_id")
    blocked_df = (
        quality.flag_blocked_rows(raw, spec)
        .filter("blocked")
        .select("raw.*", "reasons", load_id)
    )
    return write_parquet(blocked_df, store.path("quarantine", attempt.load_id)).count()


def _apply_snapshot(
    store: Store,
    attempt: LoadAttempt,
    clean_df: DataFrame,
    row_count: int,
    spec: FeedSpec,
) -> dict:
    _, counts = store.loads.merge(
        staged_by_hash(clean_df, max_copies=row_count),
        store.path("loads", attempt.load_id),
        snapshot_date=attempt.snapshot_date,
        load_id=attempt.load_id,
        row_count=row_count,
        key=spec.business_key,
    )
    return counts._asdict()
