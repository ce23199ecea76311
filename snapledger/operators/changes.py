"""Change data capture between full snapshots: detect added and removed rows, and pair them into corrections.

Snapshots are compared in full because data for any past day can change. Rows are always aggregated before
joining, so a heavily skewed business key or row content is reduced to one row by the time it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import all_of, explode_structs, none_null, make_struct
from snapledger.functions.dates import date_array
from snapledger.functions.digests import pack_hash, sort_prefix_hash
from snapledger.operators.frames import group_by_sets, grouping_set_label, union_by_name
from snapledger.operators.identity import expand_copies
from snapledger.operators.normalize import normalize
from snapledger.operators.packing import (
    pack_hashes,
    pack_text_columns,
    unpack_hashes,
    unpack_text_columns,
)
from snapledger.operators.series import SeriesFile
from snapledger.schema import (
    BUSINESS_KEY,
    COUNT,
    DATA_COLUMNS,
    DAY,
    DELETE,
    INSERT,
    TEXT,
    UPDATE,
    table,
)
from snapledger.sources.tables import local_table
from snapledger.spec import MOVEMENTS, FeedSpec

APPEARED = "appeared"
VANISHED = "vanished"
UNCHANGED = "unchanged"

FILES_PER_SPAN = 16

CANDIDATE_BUSINESS_KEYS = {
    "base": ("client_id", "date", "product"),
    "with_fund": ("client_id", "date", "product", "fund"),
    "business": BUSINESS_KEY,
    "with_description": (*BUSINESS_KEY, "description"),
    "with_entity": (*BUSINESS_KEY, "commercial_name"),
}


def compare_with_current(staged: DataFrame, current: DataFrame) -> DataFrame:
    """Diff a staged snapshot against the current table, returning each row once with its ``side``.

    A single full outer join yields the appeared, vanished and unchanged rows. Existing rows keep their
    stored values; for appeared rows, columns that exist only in ``current`` are null.
    """
    packed_hash = (
        F.col("packed_hash")
        if "packed_hash" in staged.columns
        else pack_hash(F.col("row_hash"))
    )
    incoming = staged.select(
        packed_hash.alias("row_hash"), F.struct(*DATA_COLUMNS).alias("delivered")
    )
    is_new = F.col("stored").isNull()
    side = (
        F.when(is_new, APPEARED)
        .when(F.col("delivered").isNull(), VANISHED)
        .otherwise(UNCHANGED)
    )
    values = {
        name: F.when(is_new, F.col("delivered")[name]).otherwise(F.col(name))
        for name in DATA_COLUMNS
    }
    joined = (
        pack_text_columns(pack_hashes(current))
        .withColumn("stored", F.lit(True))
        .join(incoming, "row_hash", "full")
    )
    return (
        unpack_hashes(unpack_text_columns(joined))
        .withColumns({**values, "side": side})
        .drop("stored", "delivered")
    )


def compare_consecutive(
    rows: DataFrame,
    series: Sequence[SeriesFile],
    columns: Sequence[str] = DATA_COLUMNS,
    with_first: bool = False,
    span: int = FILES_PER_SPAN,
) -> DataFrame:
    """Count each distinct row per ``snapshot_date``: ``copies`` in that file, ``copies_before`` in the previous one.

    All files are compared in one shuffle. The series is split into spans, each prefixed with the last file of the
    previous span, and each distinct row has one counter per file in its span. ``with_first`` also compares the
    first file with an empty snapshot.
    """
    span = max(1, min(span, len(series)))
    slot_records = (
        {"file_name": file.file_name, "span_start": start, "seat": slot}
        for start in range(0, len(series), span)
        for slot, file in enumerate([None, *series][start : start + span + 1])
        if file
    )
    # Safe to broadcast: there are at most two rows per calendar day.
    file_slots = local_table(
        rows.sparkSession,
        slot_records,
        table(file_name=TEXT, span_start=COUNT, seat=COUNT),
    )
    counts = (
        rows.filter(F.col("file_name").isin([file.file_name for file in series]))
        .join(F.broadcast(file_slots), "file_name")
        .groupBy("span_start", *columns)
        .agg(
            *(
                F.count_if(F.col("seat") == slot).alias(f"in_{slot}")
                for slot in range(span + 1)
            )
        )
    )
    steps = (
        make_struct(step=n, copies=F.col(f"in_{n + 1}"), copies_before=F.col(f"in_{n}"))
        for n in range(span)
    )
    file_index = F.col("span_start") + F.col("step")
    snapshot_date = date_array(file.snapshot_date for file in series)[file_index].alias(
        "snapshot_date"
    )
    return (
        counts.select("span_start", *columns, explode_structs(steps))
        .filter(
            (F.greatest("copies", "copies_before") > 0)
            & file_index.between(0 if with_first else 1, len(series) - 1)
        )
        .select(snapshot_date, *columns, "copies", "copies_before")
    )


def get_changed_rows(comparison: DataFrame) -> DataFrame:
    """Expand a comparison into the rows present on only one side, which are the highest-numbered duplicates."""
    copies = F.col("copies")
    copies_before = F.col("copies_before")
    changed = comparison.filter(copies != copies_before)
    return expand_copies(
        changed, F.least(copies, copies_before) + 1, F.greatest(copies, copies_before)
    ).select(
        "snapshot_date",
        F.when(copies > copies_before, APPEARED).otherwise(VANISHED).alias("side"),
        "row_hash",
        *DATA_COLUMNS,
    )


def pair_corrections(
    changed: DataFrame,
    key: Sequence[str] = BUSINESS_KEY,
    by: Sequence[str] = (),
    carry: Sequence[str] = ("row_hash",),
) -> DataFrame:
    """Pair a vanished row with an appeared row when they are the only changed rows for their business key.

    Keys containing a null are never paired. Each ``carry`` column is returned as ``old_<name>`` and ``new_<name>``.
    """
    sides = {"old": F.col("side") == VANISHED, "new": F.col("side") == APPEARED}
    aggregates = [
        F.max(F.when(on_side, F.col(name))).alias(f"{prefix}_{name}")
        for name in carry
        for prefix, on_side in sides.items()
    ]
    is_one_to_one = all_of(
        F.count_if(on_side & none_null(key)) == 1 for on_side in sides.values()
    )
    per_key = changed.groupBy(
        sort_prefix_hash([*by, *key]).alias("lead"), *by, *key
    ).agg(*aggregates, is_one_to_one.alias("paired"))
    return per_key.filter("paired").drop("lead", "paired")


def classify_changes(
    changed: DataFrame, key: Sequence[str] = BUSINESS_KEY, by: Sequence[str] = ()
) -> DataFrame:
    """Set ``operation`` and ``previous_row_hash`` on appeared and vanished rows.

    An appeared row is an UPDATE if paired and an INSERT otherwise. An unpaired vanished row is a DELETE; a
    paired one has a null operation because it is closed without a tombstone. ``changed`` is read twice, so it
    should be materialized.
    """
    old_hash = F.col("old_row_hash")
    new_hash = F.col("new_row_hash")
    pair_links = pair_corrections(changed, key, by).select(
        *by,
        explode_structs(
            [
                make_struct(row_hash=old_hash, partner=new_hash),
                make_struct(row_hash=new_hash, partner=old_hash),
            ]
        ),
    )
    is_added = F.col("side") == APPEARED
    is_paired = F.col("partner").isNotNull()
    operation = (
        F.when(is_added & is_paired, UPDATE)
        .when(is_added, INSERT)
        .when(~is_paired, DELETE)
    )
    # Unlike a join, this leaves rows partitioned only by hash, so windows across snapshots can reuse the partitioning.
    return unpack_text_columns(
        union_by_name([pack_text_columns(changed), pair_links])
        .repartition("row_hash")
        .withColumn(
            "partner", F.max("partner").over(Window.partitionBy("row_hash", *by))
        )
        .filter(F.col("side").isNotNull())
        .withColumns(
            {
                "operation": operation,
                "previous_row_hash": F.when(is_added, F.col("partner")),
            }
        )
        .drop("partner")
    )


def build_series_table(spark: SparkSession, series: Sequence[SeriesFile]) -> DataFrame:
    """Return the series as a DataFrame. It has at most one row per calendar day, so it is safe to broadcast."""
    schema = table(series_no=COUNT, snapshot_date=DAY, file_name=TEXT, row_count=COUNT)
    return local_table(spark, (file._asdict() for file in series), schema)


def compute_change_counts(
    raw: DataFrame, series: Sequence[SeriesFile], spec: FeedSpec = MOVEMENTS
) -> DataFrame:
    """Compute the counts that loading each file in the series would record, without hashing or storing rows.

    ``rows_identical`` counts rows that match the previous file in raw form. ``rows_respelled`` counts rows that
    match only after normalization, that is, the spurious changes that normalization prevents.
    """
    key = spec.business_key
    comparison = compare_consecutive(
        normalize(raw, spec, ["file_name"]), series, with_first=True
    )
    per_key = (
        _compute_count_deltas(comparison)
        .groupBy("snapshot_date", *key)
        .agg(*_side_totals())
    )
    is_pair = none_null(key) & (F.col(APPEARED) == 1) & (F.col(VANISHED) == 1)
    change_counts = per_key.groupBy("snapshot_date").agg(
        *_side_totals(), F.count_if(is_pair).alias("pairs")
    )
    identical_counts = (
        compare_consecutive(raw, series, spec.required_columns)
        .groupBy("snapshot_date")
        .agg(F.sum(F.least("copies", "copies_before")).alias("rows_identical"))
    )
    unchanged_count = F.col("row_count") - F.col(APPEARED)
    return (
        build_series_table(raw.sparkSession, series)
        .join(change_counts, "snapshot_date", "left")
        .join(identical_counts, "snapshot_date", "left")
        .fillna(0)
        .select(
            "file_name",
            "snapshot_date",
            F.col("row_count").alias("rows_read"),
            (F.col(APPEARED) - F.col("pairs")).alias("rows_inserted"),
            F.col("pairs").alias("rows_updated"),
            (F.col(VANISHED) - F.col("pairs")).alias("rows_deleted"),
            unchanged_count.alias("rows_unchanged"),
            "rows_identical",
            (unchanged_count - F.col("rows_identical")).alias("rows_respelled"),
        )
    )


def compute_key_sensitivity(
    normalized: DataFrame,
    series: Sequence[SeriesFile],
    keys: Mapping[str, Sequence[str]] = CANDIDATE_BUSINESS_KEYS,
) -> DataFrame:
    """Count the corrections and ambiguous matches that each candidate business key would produce per snapshot.

    Ambiguous pairs are counted as the product of two counts and are never enumerated.
    """
    changed = _compute_count_deltas(compare_consecutive(normalized, series))
    groups = group_by_sets(
        changed, list(keys.values()), *_side_totals(), by=["snapshot_date"]
    )
    is_key_complete = F.array(*map(none_null, keys.values()))[F.col("set_no")]
    pair_count = F.col(APPEARED) * F.col(VANISHED)
    key_stats = (
        groups.filter(is_key_complete & (pair_count > 0))
        .groupBy("snapshot_date", grouping_set_label(keys).alias("key_name"))
        .agg(
            F.count_if(pair_count == 1).alias("corrections"),
            F.count_if(pair_count > 1).alias("ambiguous_keys"),
            F.sum(F.when(pair_count > 1, pair_count)).alias("ambiguous_pairs"),
        )
    )
    all_combinations = build_series_table(normalized.sparkSession, series[1:]).select(
        "snapshot_date", F.explode(F.lit(list(keys))).alias("key_name")
    )
    return all_combinations.join(
        key_stats, ["snapshot_date", "key_name"], "left"
    ).fillna(0)


def _compute_count_deltas(comparison: DataFrame) -> DataFrame:
    """Return the distinct rows whose count changed, with the number of copies that appeared and vanished."""
    delta = F.col("copies") - F.col("copies_before")
    return comparison.filter(delta != 0).withColumns(
        {APPEARED: F.greatest(delta, F.lit(0)), VANISHED: F.greatest(-delta, F.lit(0))}
    )


def _side_totals() -> list[Column]:
    return [F.sum(side).alias(side) for side in (APPEARED, VANISHED)]
