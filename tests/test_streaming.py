"""Tests that streaming results match a single batch run across micro-batches, failures and restarts."""

import shutil
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from snapledger.queries import loading_sql, streams_sql
from snapledger.schema import AUDIT_SCHEMA, CHANGE_LOG_SCHEMA, SNAPSHOT_ROWS_SCHEMA
from snapledger.sources import filesystem
from snapledger.sources.tables import local_table, read_table, stream_table
from snapledger.sources.versions import read_published
from snapledger.streaming.change_feed import read_change_windows, start_change_windows
from snapledger.streaming.deliveries import (
    read_routed,
    start_quality_counters,
    start_routing,
)
from snapledger.streaming.replica import Replica
from snapledger.streaming.snapshots import StreamedStore
from tests.support import (
    to_multiset,
    connect_duckdb,
    march_date,
    movement,
    make_history_row,
    write_rows,
)


def run_stream_with_restart(spark, source_dir, input_dir, table_name, start_query):
    """Copy a table's two part files into the input directory one at a time, restarting the query for each."""
    for part_file in sorted(Path(source_dir, f"{table_name}.parquet").iterdir()):
        (input_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
        shutil.copy(part_file, input_dir / f"{table_name}.parquet")
        start_query(stream_table(spark, str(input_dir), table_name)).awaitTermination()


def query_expected_rows(data_dir, sql):
    return to_multiset(connect_duckdb(data_dir).execute(sql).fetchall())


def inject_failure_after_write(monkeypatch, cls, method_name):
    """Patch a method to fail once, after its next micro-batch is written but before Spark commits the batch."""
    original_method = getattr(cls, method_name)

    def fail_after_write(*args):
        monkeypatch.undo()
        original_method(*args)
        raise OSError("made up for the test")

    monkeypatch.setattr(cls, method_name, fail_after_write)


def test_each_row_is_routed_exactly_once(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    run_stream_with_restart(
        spark,
        awkward_dir,
        tmp_path,
        "snapshot_rows",
        lambda raw_stream: start_routing(raw_stream, output_dir),
    )
    routed_df = read_routed(spark, output_dir)
    assert to_multiset(routed_df.drop("raw")) == query_expected_rows(
        awkward_dir, streams_sql.ROUTED_ROWS
    )
    assert routed_df.filter("sink = 'quarantine' AND raw.date = 's/f'").count() == 1


def test_quality_counters_resume_after_restart(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    run_stream_with_restart(
        spark,
        awkward_dir,
        tmp_path,
        "snapshot_rows",
        lambda raw_stream: start_quality_counters(raw_stream, output_dir),
    )
    assert to_multiset(read_published(spark, output_dir)) == query_expected_rows(
        awkward_dir, streams_sql.QUALITY_COUNTERS
    )


def test_long_running_query_publishes_after_every_batch(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    (tmp_path / "snapshot_rows.parquet").mkdir()
    query = start_quality_counters(
        stream_table(spark, str(tmp_path), "snapshot_rows"),
        output_dir,
        every="200 milliseconds",
    )
    try:
        for row_count, client in enumerate(["A", None], start=1):
            temp_file = write_rows(
                tmp_path / "draft",
                [movement(client, 1) | {"file_name": "a"}],
                SNAPSHOT_ROWS_SCHEMA,
            )
            Path(temp_file).rename(
                tmp_path / "snapshot_rows.parquet" / f"{row_count}.parquet"
            )
            # Call twice: the first call may return based on a directory listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert set(
                to_multiset(
                    read_published(spark, output_dir).select(
                        "total_rows", "file_blocked"
                    )
                )
            ) == {(row_count, not client)}
    finally:
        query.stop()


@pytest.mark.parametrize("published", [True, False])
def test_windows_count_each_record_once_across_batches_and_restart(
    spark, awkward_dir, tmp_path, monkeypatch, published
):
    change_stream = stream_table(spark, awkward_dir, "change_log", files_per_batch=1)
    original_create_marker = filesystem.create_marker

    def fail_on_publish(session, path):
        if not path.endswith("_PUBLISHED"):
            return original_create_marker(session, path)
        monkeypatch.undo()
        if published:
            original_create_marker(session, path)
        raise OSError("made up for the test")

    monkeypatch.setattr(filesystem, "create_marker", fail_on_publish)
    with pytest.raises(StreamingQueryException):
        start_change_windows(change_stream, str(tmp_path)).awaitTermination()
    start_change_windows(change_stream, str(tmp_path)).awaitTermination()
    assert to_multiset(
        read_change_windows(spark, str(tmp_path))
    ) == query_expected_rows(awkward_dir, streams_sql.CHANGE_WINDOWS)


def test_replica_handles_out_of_order_records_and_replayed_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    replica = Replica(spark, str(tmp_path / "out"))
    change_stream = stream_table(spark, awkward_dir, "change_log", files_per_batch=1)

    def read_audit():
        return read_table(spark, awkward_dir, "load_audit")

    inject_failure_after_write(monkeypatch, Replica, "merge")
    with pytest.raises(StreamingQueryException):
        replica.start(change_stream, read_audit).awaitTermination()
    replica.start(change_stream, read_audit).awaitTermination()
    assert to_multiset(replica.current()) == query_expected_rows(
        awkward_dir, streams_sql.REPLICATED_CURRENT
    )
    assert to_multiset(replica.daily_flow()) == query_expected_rows(
        awkward_dir, streams_sql.REPLICATED_DAILY_FLOW
    )


def test_replica_defers_running_loads_and_keeps_tombstones_after_compaction(
    spark, tmp_path
):
    replica = Replica(spark, str(tmp_path), rewrite_after=2)

    def merge_and_get_state(third_load_status, *records):
        statuses = enumerate(["SUCCESS", "SUCCESS", third_load_status], start=1)
        audit_df = local_table(
            spark,
            [{"load_id": load_id, "status": status} for load_id, status in statuses],
            AUDIT_SCHEMA,
        )
        replica.merge(local_table(spark, records, CHANGE_LOG_SCHEMA), audit_df)
        return {row.row_hash for row in replica.current().collect()}, to_multiset(
            replica.daily_flow()
        )

    correction = make_history_row(
        "c", "UPDATE", 3, amount=7, previous_row_hash="b", date=march_date(2)
    )
    only_b = ({"b"}, to_multiset([(march_date(1), 1, 5)]))
    only_c = ({"c"}, to_multiset([(march_date(2), 1, 7)]))
    assert (
        merge_and_get_state(
            "RUNNING",
            make_history_row("a", "DELETE", 2),
            make_history_row("b", "INSERT", 1, amount=5),
        )
        == only_b
    )
    assert merge_and_get_state("RUNNING", correction) == only_b
    assert merge_and_get_state("SUCCESS") == only_c
    assert (
        merge_and_get_state(
            "SUCCESS",
            make_history_row("a", "INSERT", 1),
            make_history_row("b", "INSERT", 1, amount=5),
        )
        == only_c
    )
    assert len(list(tmp_path.glob("*/all_hashes"))) == 1


def test_streamed_store_matches_backfill_after_every_batch(
    spark, tmp_path, monkeypatch
):
    def make_rows(file_name, day, *amounts):
        return [
            {**movement(f"client {amount // 10}", amount, day), "file_name": file_name}
            for amount in amounts
        ]

    batches = {
        "an undated file": [{**movement("A", 1, date="?"), "file_name": "undated"}],
        "two files": make_rows("a", 1, 10, 20, 30, 30)
        + make_rows("b", 1, 10, 21, 30)
        + make_rows("b", 2, 40),
        "the start of a file": make_rows("d", 5, 50),
        "the rest of it": make_rows("d", 1, 10, 20, 30, 30),
        "a file that belongs before it": make_rows("c", 1, 11, 21)
        + make_rows("c", 3, 60),
        "more of an early file": make_rows("b", 1, 30),
    }
    store = StreamedStore(spark, str(tmp_path / "out"))
    for batch_id, (scenario, batch) in enumerate(batches.items()):
        write_rows(
            tmp_path / "snapshot_rows.parquet" / f"{batch_id}.parquet",
            batch,
            SNAPSHOT_ROWS_SCHEMA,
        )
        raw_stream = stream_table(spark, str(tmp_path), "snapshot_rows")
        folders_before = store.loads().folders
        if scenario == "the rest of it":
            inject_failure_after_write(monkeypatch, StreamedStore, "absorb")
            with pytest.raises(StreamingQueryException):
                store.start(raw_stream).awaitTermination()
            assert store.loads().folders == folders_before
        assert to_multiset(store.run(raw_stream).history()) == query_expected_rows(
            tmp_path, loading_sql.REBUILT_HISTORY
        ), scenario


def test_file_split_across_batches_is_merged_once_and_atomically(
    spark, tmp_path, monkeypatch
):
    def make_rows(file_name, day, client_numbers):
        return [
            movement(f"client {number}", number, day) | {"file_name": file_name}
            for number in client_numbers
        ]

    batches = [
        make_rows("a", 1, range(200)),
        *(make_rows("b", 2, range(offset, 200, 20)) for offset in range(20)),
    ]
    store = StreamedStore(spark, str(tmp_path / "out"))
    observed_folders = set()
    for batch_id, batch in enumerate(batches):
        write_rows(
            tmp_path / "snapshot_rows.parquet" / f"{batch_id}.parquet",
            batch,
            SNAPSHOT_ROWS_SCHEMA,
        )
        if batch_id == 5:
            inject_failure_after_write(monkeypatch, StreamedStore, "_write_applied")
            with pytest.raises(OSError):
                store.absorb(local_table(spark, batch, SNAPSHOT_ROWS_SCHEMA), batch_id)
        store.absorb(local_table(spark, batch, SNAPSHOT_ROWS_SCHEMA), batch_id)
        observed_folders.add(store.loads().folders)
    assert sorted(map(len, observed_folders)) == [0, 1]
    assert to_multiset(store.settle().history()) == query_expected_rows(
        tmp_path, loading_sql.REBUILT_HISTORY
    )

    # 200 rows from the initial load, then 200 closed and 200 new rows, plus a change record for each of those 400.
    assert (
        sum(
            parquet.read_metadata(file).num_rows
            for file in tmp_path.glob("out/loads/**/*.parquet")
        )
        == 1000
    )
    obsolete_folders = set(store.spent_folders())
    assert len(obsolete_folders) == 22
    vacuumed_dir = tmp_path / "lean"
    shutil.copytree(
        store.folder,
        vacuumed_dir,
        ignore=lambda parent, names: [
            name for name in names if f"{parent}/{name}" in obsolete_folders
        ],
    )
    assert to_multiset(
        StreamedStore(spark, str(vacuumed_dir)).settle().history()
    ) == to_multiset(store.loads().history())
