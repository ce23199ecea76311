"""Test history invariants for any sequence of snapshots, whether merged incrementally or in a single batch."""

from collections import Counter

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from snapledger.operators.history import (
    get_state_as_of,
    get_current_rows,
    build_history_from_series,
    add_validity_intervals,
)
from snapledger.operators.normalize import normalize
from snapledger.operators.series import SeriesFile
from snapledger.plans.backfill import stage_last_snapshot
from snapledger.schema import DATA_COLUMNS, HISTORY_SCHEMA, SNAPSHOT_ROWS_SCHEMA
from snapledger.sources.loads import LoadFolders
from snapledger.sources.scratch import new_scratch_path
from snapledger.sources.tables import local_table
from tests.support import to_multiset, march_date, movement

movement_strategy = st.builds(
    movement,
    client=st.sampled_from(["A", " A", "B", "C"]),
    amount=st.sampled_from([None, 1.0, 1.001, 2.0]),
    fund=st.sampled_from(["semilla", "SEMILLA", None]),
)


def normalize_snapshot_series(spark, snapshots):
    series = [
        SeriesFile(day, march_date(day), str(march_date(day)), len(rows))
        for day, rows in enumerate(snapshots, start=1)
    ]
    rows = [
        row | {"file_name": file.file_name}
        for file, file_rows in zip(series, snapshots)
        for row in file_rows
    ]
    return (
        normalize(local_table(spark, rows, SNAPSHOT_ROWS_SCHEMA), keep=["file_name"]),
        series,
    )


def merge_sequentially(spark, normalized_df, series):
    loads = LoadFolders.opening(
        local_table(spark, [], HISTORY_SCHEMA), new_scratch_path(spark, "load")
    )
    for file in series:
        loads, _ = loads.merge(
            stage_last_snapshot(normalized_df, [file]),
            new_scratch_path(spark, "load"),
            snapshot_date=file.snapshot_date,
            load_id=file.series_no,
            row_count=file.row_count,
        )
    return loads


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.lists(movement_strategy, min_size=6, max_size=12), min_size=4, max_size=4
    )
)
def test_history_reproduces_every_snapshot(spark, snapshots):
    normalized_df, series = normalize_snapshot_series(spark, snapshots)
    loads = merge_sequentially(spark, normalized_df, series)
    history_df = loads.history()
    rows = history_df.collect()

    states_df = get_state_as_of(history_df, [file.snapshot_date for file in series])
    assert to_multiset(
        states_df.selectExpr("string(as_of_date)", *DATA_COLUMNS)
    ) == to_multiset(normalized_df.drop("amount_unfit"))
    assert to_multiset(get_current_rows(history_df)) == to_multiset(loads.current())
    assert set(
        Counter(row.row_hash for row in rows if row.valid_to is None).values()
    ) == {1}
    assert to_multiset(
        build_history_from_series(normalized_df.repartition(5), series)
    ) == to_multiset(rows)
    assert to_multiset(
        add_validity_intervals(history_df.union(history_df).drop("valid_to"))
    ) == to_multiset(rows)


def test_reordered_and_reformatted_snapshot_produces_no_changes(spark):
    rows = [movement("A", 1.0), movement("A", 1.0), movement("B", None, fund=None)]
    reformatted_rows = [
        row | {"type": " IN", "date": "1/3/2024", "description": "x "}
        for row in reversed(rows)
    ]
    history_df = merge_sequentially(
        spark, *normalize_snapshot_series(spark, [rows, reformatted_rows])
    ).history()
    assert to_multiset(
        history_df.select("operation", "valid_from", "valid_to")
    ) == to_multiset([("INSERT", march_date(1), None)] * 3)
