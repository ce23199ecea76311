"""Point-in-time queries, construction and validation of the history table.

A history row is a version (INSERT or UPDATE) or a tombstone (DELETE). It is valid from ``valid_from`` (inclusive)
to ``valid_to`` (exclusive) and is uniquely identified by ``row_hash`` and ``valid_from``. Each hash therefore has
at most one row per load, which bounds the size of every window partitioned by ``row_hash``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import (
    any_of,
    explode_structs,
    alias_columns,
    prefix_columns,
    make_struct,
)
from snapledger.functions.dates import date_array
from snapledger.operators.changes import (
    APPEARED,
    FILES_PER_SPAN,
    VANISHED,
    get_changed_rows,
    classify_changes,
    compare_consecutive,
    build_series_table,
)
from snapledger.operators.frames import broadcast_if_small, salted_join, union_by_name
from snapledger.operators.series import SeriesFile
from snapledger.schema import (
    BUSINESS_KEY,
    CURRENT_SCHEMA,
    DATA_COLUMNS,
    DELETE,
    HISTORY_SCHEMA,
    INSERT,
    OPERATIONS,
    SUCCESS,
    UPDATE,
)
from snapledger.sources.scratch import checkpoint_frame


def is_operation(operation: str) -> Column:
    """Return whether a row has the given operation."""
    return F.col("operation") == operation


def operation_counts() -> list[Column]:
    """Return aggregates that count rows per operation as ``inserted``, ``corrected`` and ``deleted``."""
    labels = {"inserted": INSERT, "corrected": UPDATE, "deleted": DELETE}
    return [
        F.count_if(is_operation(operation)).alias(label)
        for label, operation in labels.items()
    ]


def superseded_hash() -> Column:
    """Return the hash a row removes from the current table: its own for a DELETE, the previous one for an UPDATE."""
    return F.when(is_operation(DELETE), F.col("row_hash")).when(
        is_operation(UPDATE), F.col("previous_row_hash")
    )


def valid_on(day: Column) -> Column:
    """Return whether a row's validity interval contains ``day``."""
    return (F.col("valid_from") <= day) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > day)
    )


def get_versions(history: DataFrame) -> DataFrame:
    """Return the history rows, excluding tombstones."""
    return history.filter(~is_operation(DELETE))


def get_open_versions(history: DataFrame) -> DataFrame:
    """Return the versions that no load has closed."""
    return get_versions(history).filter(F.col("valid_to").isNull())


def get_current_rows(history: DataFrame) -> DataFrame:
    """Derive the current table from the history."""
    return get_open_versions(history).select(*CURRENT_SCHEMA.names)


def find_duplicate_hashes(current: DataFrame) -> DataFrame:
    """Hashes that are current more than once, with their ``row_count``. A sound table has none."""
    return (
        current.groupBy("row_hash")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def get_state_as_of(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the movements as reported by the source on each ``as_of_date``, in one scan with no shuffle."""
    as_of_dates = date_array(sorted(set(days)))
    # The min/max bounds can be pushed down to the Parquet scan, unlike the exact per-day predicate.
    return (
        get_versions(history)
        .filter(F.col("valid_from") <= F.array_max(as_of_dates))
        .filter(F.isnull("valid_to") | (F.col("valid_to") > F.array_min(as_of_dates)))
        .withColumn("as_of_date", F.explode(F.filter(as_of_dates, valid_on)))
        .select("as_of_date", *CURRENT_SCHEMA.names)
    )


def add_totals_as_of(
    history: DataFrame,
    requests: DataFrame,
    day: str,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add to each request the ``row_count`` and the sum of each measure as of the date in its ``day`` column.

    Each version contributes a positive delta at ``valid_from`` and a negative one at ``valid_to``. One scan
    therefore covers any number of days, and the running sums process one row per calendar day.
    """
    values = {"row_count": F.lit(1), **(measures or {})}
    endpoints = [
        make_struct(**{day: F.col("valid_from")}, sign=1),
        make_struct(**{day: F.col("valid_to")}, sign=-1),
    ]
    valid_versions = get_versions(history).filter(
        F.isnull("valid_to") | (F.col("valid_to") > F.col("valid_from"))
    )
    intervals = valid_versions.groupBy("valid_from", "valid_to").agg(
        *alias_columns(**{n: F.sum(v) for n, v in values.items()})
    )
    deltas = union_by_name(
        [
            intervals.select(*values, explode_structs(endpoints)).dropna(subset=day),
            requests.select(day),
        ]
    )
    running_totals = {
        name: F.sum(F.sum(F.col("sign") * F.col(name))).over(Window.orderBy(day))
        for name in values
    }
    return requests.join(
        F.broadcast(deltas.groupBy(day).agg(*alias_columns(**running_totals))), day
    ).fillna(0, list(values))


def get_changes_between(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the net changes between two dates, each with its ``side``: appeared or vanished.

    Rows that were added and then removed in between, or removed and then re-added, are excluded.
    """
    valid_at_start = valid_on(F.lit(start_date))
    valid_at_end = valid_on(F.lit(end_date))
    hash_window = Window.partitionBy("row_hash")
    side = F.when(~F.bool_or(valid_at_start).over(hash_window), APPEARED).when(
        ~F.bool_or(valid_at_end).over(hash_window), VANISHED
    )
    return (
        get_versions(history)
        .filter(valid_at_start | valid_at_end)
        .select(side.alias("side"), *CURRENT_SCHEMA.names)
        .dropna(subset="side")
    )


def corrections(history: DataFrame) -> DataFrame:
    """Return one row per UPDATE that has a predecessor, with the predecessor's values as ``old_<column>``.

    Removed rows can reappear, so a hash may have several versions; the predecessor is the latest one
    before the UPDATE.
    """
    old_versions = get_versions(history).select(
        prefix_columns("old_", CURRENT_SCHEMA.names)
    )
    latest_first = Window.partitionBy("row_hash", "valid_from").orderBy(
        F.desc("old_valid_from")
    )
    updates = history.filter(is_operation(UPDATE)).withColumn(
        "old_row_hash", F.col("previous_row_hash")
    )
    return (
        salted_join(updates, old_versions, ["old_row_hash"], "row_hash")
        .filter(F.col("old_valid_from") < F.col("valid_from"))
        .withColumn("recency", F.row_number().over(latest_first))
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def build_history_from_series(
    normalized: DataFrame,
    series: Sequence[SeriesFile],
    key: Sequence[str] = BUSINESS_KEY,
) -> DataFrame:
    """Build the history that loading the files of a series in order would produce.

    A load's changes depend only on its own file and the previous one, so all loads are computed together
    in a fixed number of shuffles. Each row is then closed at the next change to its hash.
    """
    load_ids = build_series_table(normalized.sparkSession, series).select(
        "snapshot_date", F.col("series_no").alias("load_id")
    )
    return build_history_from_changes(
        get_changed_rows(compare_consecutive(normalized, series, with_first=True)),
        load_ids,
        key,
    )


def build_history_from_changes(
    changed: DataFrame, load_ids: DataFrame, key: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Build the history from the changed rows of each ``snapshot_date``, given each date's ``load_id``."""
    next_change_date = F.lead("snapshot_date").over(
        Window.partitionBy("row_hash").orderBy("snapshot_date")
    )
    return (
        classify_changes(checkpoint_frame(changed), key, by=["snapshot_date"])
        .withColumn("valid_to", next_change_date)
        .filter(F.col("operation").isNotNull())
        .join(F.broadcast(load_ids), "snapshot_date")
        .withColumnRenamed("snapshot_date", "valid_from")
        .select(*HISTORY_SCHEMA.names)
    )


def get_load_ids_by_status(audit: DataFrame, *statuses: str) -> DataFrame:
    """Return the ``load_id`` of each load attempt with one of the statuses, with a broadcast hint if there are few."""
    load_ids = audit.filter(F.col("status").isin(*statuses)).select("load_id")
    return broadcast_if_small(load_ids, load_ids.count())


def filter_valid_records(change_feed: DataFrame, audit: DataFrame) -> DataFrame:
    """Keep the batch or streaming change records that have a date, a known operation and a successful load."""
    well_formed = change_feed.filter(
        F.col("valid_from").isNotNull() & F.col("operation").isin(*OPERATIONS)
    )
    return well_formed.join(
        get_load_ids_by_status(audit, SUCCESS), "load_id", "left_semi"
    )


def add_validity_intervals(records: DataFrame) -> DataFrame:
    """Convert change records, which may be out of order or duplicated, into history rows.

    A record is valid until the next record with the same hash or the next UPDATE that supersedes that hash.
    """
    deduplicated = records.select(
        *(name for name in HISTORY_SCHEMA.names if name != "valid_to")
    ).distinct()
    updates = records.filter(
        is_operation(UPDATE) & F.col("previous_row_hash").isNotNull()
    )
    close_events = updates.select(
        F.col("previous_row_hash").alias("row_hash"), "valid_from"
    ).distinct()
    later_days_window = (
        Window.partitionBy("row_hash")
        .orderBy(F.unix_date("valid_from").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([deduplicated, close_events])
        .withColumn("valid_to", F.min("valid_from").over(later_days_window))
        .filter(F.col("operation").isNotNull())
        .select(*HISTORY_SCHEMA.names)
    )


def build_integrity_report(records: DataFrame) -> DataFrame:
    """Count, per ``load_date``, versions opened for already active rows, and deletes and updates of inactive rows.

    Each indicates a missing or out-of-order record. Only the sequence of operations is used, not ``valid_to``.
    """
    deduplicated = records.select(
        "row_hash", "previous_row_hash", "operation", "valid_from", "load_id"
    ).distinct()
    row_event = make_struct(
        hash=F.col("row_hash"),
        role=F.when(is_operation(DELETE), "deletes").otherwise("starts"),
    )
    predecessor_event = make_struct(
        hash=F.col("previous_row_hash"), role=F.when(is_operation(UPDATE), "corrects")
    )
    events = (
        deduplicated.select(
            F.col("valid_from").alias("load_date"),
            explode_structs([row_event, predecessor_event]),
        )
        .filter(F.col("role").isNotNull())
        .groupBy("hash", "load_date")
        .agg(
            *(
                F.count_if(F.col("role") == role).alias(role)
                for role in ("starts", "deletes", "corrects")
            )
        )
    )
    is_active_after_load = F.col("deletes") + F.col("corrects") == 0
    hash_window = Window.partitionBy("hash").orderBy("load_date")
    was_active = F.col("was_live")
    return (
        events.withColumn(
            "was_live", F.lag(is_active_after_load, 1, False).over(hash_window)
        )
        .groupBy("load_date")
        .agg(
            F.sum(F.col("starts") + F.col("deletes")).alias("records"),
            F.sum(F.when(was_active, F.col("starts")).otherwise(0)).alias(
                "double_starts"
            ),
            F.sum(F.when(was_active, 0).otherwise(F.col("deletes"))).alias(
                "orphan_deletes"
            ),
            F.sum(F.when(was_active, 0).otherwise(F.col("corrects"))).alias(
                "dangling_updates"
            ),
        )
    )


def reconcile_files(
    normalized: DataFrame,
    files: DataFrame,
    history: DataFrame,
    span: int = FILES_PER_SPAN,
) -> DataFrame:
    """Reconcile each file, as a multiset of normalized rows, against the history as of its ``snapshot_date``.

    Rows are compared by value because stored hashes are not trusted. ``files`` has one row per ``file_name``.
    Files are split into spans, and each distinct row has counters for every file in a span, so a version is
    shuffled once per span rather than once per file.
    """
    file_index = F.row_number().over(Window.orderBy("snapshot_date", "file_name")) - 1
    files = checkpoint_frame(
        files.dropna(subset="file_name").select(
            "file_name", "snapshot_date", file_index.alias("place")
        )
    )
    file_count = files.count()
    span = max(1, min(span, file_count))
    slots, slot = range(span), F.col("seat")
    file_slots = files.withColumns(
        {"span_no": F.floor(F.col("place") / span), "seat": F.col("place") % span}
    )
    snapshot_dates = F.array(
        *(F.max(F.when(slot == n, F.col("snapshot_date"))) for n in slots)
    )
    spans = broadcast_if_small(
        file_slots.groupBy("span_no").agg(snapshot_dates.alias("days")),
        file_count // span,
    )

    source_rows = normalized.join(
        broadcast_if_small(file_slots, file_count), "file_name"
    )
    valid_at_slot = [valid_on(F.col("days")[n]) for n in slots]
    stored_rows = (
        get_versions(history)
        .join(spans, any_of(valid_at_slot))
        .withColumns({f"held_{n}": valid_at_slot[n] for n in slots})
    )
    counters = (
        make_struct(
            seat=n, file_rows=F.count_if(slot == n), store_rows=F.count_if(f"held_{n}")
        )
        for n in slots
    )
    per_content = (
        union_by_name([source_rows, stored_rows])
        .groupBy("span_no", *DATA_COLUMNS)
        .agg(F.array(*counters).alias("counters"))
    )
    counts = per_content.select("span_no", F.inline("counters")).filter(
        F.greatest("file_rows", "store_rows") > 0
    )
    file_total = F.sum("file_rows")
    store_total = F.sum("store_rows")
    matched_total = F.sum(F.least("file_rows", "store_rows"))
    totals = counts.groupBy("span_no", "seat").agg(
        file_total.alias("file_rows"),
        store_total.alias("store_rows"),
        matched_total.alias("matched_rows"),
        (file_total - matched_total).alias("only_in_file"),
        (store_total - matched_total).alias("only_in_store"),
        ((file_total == matched_total) & (store_total == matched_total)).alias(
            "reconciled"
        ),
    )
    return file_slots.join(totals, ["span_no", "seat"]).drop("span_no", "seat", "place")
