"""Tests that scan partitions do not grow with the table, even when the session allows large input splits."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from snapledger.operators import changes
from snapledger.plans import ingest, staging
from snapledger.queries import cleaning
from snapledger.queries.catalog import get_all_queries
from snapledger.schema import (
    AUDIT_SCHEMA,
    HISTORY_SCHEMA,
    RAW_SCHEMA,
    SNAPSHOT_FILES_SCHEMA,
    SNAPSHOT_ROWS_SCHEMA,
    table,
)
from snapledger.sources import inbox
from snapledger.sources.loads import LoadFolders
from snapledger.sources.tables import read_table
from tests.support import to_multiset, movement, make_history_row, write_rows

SPLIT = "spark.sql.files.maxPartitionBytes"
LEAST = "spark.sql.files.minPartitionNum"
CORES = "spark.sql.leafNodeDefaultParallelism"
INITIAL_PARTITION_NUM_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FILE = "movimientos_dia_1.parquet"
# Each part file holds one 4 MB row, and a task may read up to 8 MB (two rows).
PARTS, PART_BYTES, SHARE = 6, 4 << 20, 2
MOVEMENTS = [movement("A", n + 1.0, file_name=FILE) for n in range(PARTS)]
LOADING_QUERIES = [
    "daily_close_report",
    "ingest_pending_snapshots",
    "ingest_rerun",
    "ingest_run_log",
    "load_monitoring_report",
]


def write_padded_part_files(output_dir, rows, schema):
    """Write one Parquet file per row, padded with a column of random bytes that no job reads."""
    padding = random.Random(0).randbytes(PART_BYTES)
    for n, row in enumerate(rows):
        write_rows(
            output_dir / f"{n}.parquet",
            [row | {"padding": padding}],
            table(schema, padding=BinaryType()),
        )
    return str(output_dir)


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def capture_max_partition_rows(monkeypatch, module, func_name):
    """Spy on a function and return a list that records the row count of each call's largest input partition."""
    max_row_counts = []
    original_func = getattr(module, func_name)

    def spy(df, *args, **kwargs):
        max_row_counts.append(get_max_partition_rows(df))
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return max_row_counts


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("padded")
    write_padded_part_files(
        data_dir / "snapshot_rows.parquet", MOVEMENTS, SNAPSHOT_ROWS_SCHEMA
    )
    write_rows(
        data_dir / "snapshot_files.parquet",
        [{"file_name": FILE, "file_checksum": "made up"}],
        SNAPSHOT_FILES_SCHEMA,
    )
    write_rows(data_dir / "movement_history.parquet", [], HISTORY_SCHEMA)
    write_rows(data_dir / "load_audit.parquet", [], AUDIT_SCHEMA)
    return str(data_dir)


@pytest.fixture(scope="module")
def corrected_dir(tmp_path_factory):
    """Write two snapshots in which the amounts of three clients change from 1 to 2."""
    data_dir = tmp_path_factory.mktemp("corrected")
    rows = [
        movement(client, n, file_name=f"day {n}") for n in (1, 2) for client in "ABC"
    ]
    write_padded_part_files(
        data_dir / "snapshot_rows.parquet",
        [*rows, movement("D", 3.0, 2, file_name="day 2")],
        SNAPSHOT_ROWS_SCHEMA,
    )
    return str(data_dir)


@pytest.fixture
def wide(spark):
    """Yield the session with large input splits, simulating scans on a single core."""
    original_split_size = spark.conf.get(SPLIT)
    spark.conf.set(SPLIT, "128m")
    spark.conf.set(CORES, 1)
    yield spark
    spark.conf.set(SPLIT, original_split_size)
    for key in (CORES, LEAST, INITIAL_PARTITION_NUM_CONF):
        spark.conf.unset(key)


def test_preserves_user_configured_min_partition_num(wide, padded_dir):
    wide.conf.set(LEAST, 1)
    assert (
        get_max_partition_rows(read_table(wide, padded_dir, "snapshot_rows")) == PARTS
    )
    assert (wide.conf.get(LEAST), wide.conf.get(SPLIT)) == ("1", "128m")


def test_row_hashing_uses_small_partitions(wide, padded_dir, monkeypatch):
    max_row_counts = capture_max_partition_rows(monkeypatch, cleaning, "with_row_hash")
    assert get_all_queries()["movement_row_hashes"](wide, padded_dir).count() == PARTS
    assert max(max_row_counts) <= SHARE


def test_snapshot_staging_uses_small_partitions(wide, tmp_path, monkeypatch):
    max_row_counts = capture_max_partition_rows(monkeypatch, staging, "with_row_hash")
    path = write_padded_part_files(tmp_path / FILE, MOVEMENTS, RAW_SCHEMA)
    assert staging.stage_snapshot(wide, path, str(tmp_path / "out")).count() == PARTS
    assert max(max_row_counts) <= SHARE


def test_correction_pairs_uses_small_partitions(wide, corrected_dir, monkeypatch):
    max_row_counts = capture_max_partition_rows(
        monkeypatch, changes, "compare_consecutive"
    )
    pairs_df = get_all_queries()["correction_pairs"](wide, corrected_dir)
    assert to_multiset(
        pairs_df.select("client_id", "old_amount", "new_amount")
    ) == to_multiset((client, 1, 2) for client in "ABC")
    assert max(max_row_counts) <= SHARE


def test_snapshot_diff_uses_small_partitions(wide, corrected_dir, monkeypatch):
    max_row_counts = capture_max_partition_rows(
        monkeypatch, changes, "compare_consecutive"
    )
    diff_df = get_all_queries()["snapshot_diff"](wide, corrected_dir)
    expected_corrections = [
        (side, client, n)
        for side, n in [("vanished", 1), ("appeared", 2)]
        for client in "ABC"
    ]
    assert to_multiset(diff_df.select("side", "client_id", "amount")) == to_multiset(
        [*expected_corrections, ("appeared", "D", 3)]
    )
    assert max(max_row_counts) <= SHARE


def test_store_read_uses_small_partitions(wide, tmp_path):
    write_padded_part_files(
        tmp_path / "part=current_kept",
        [make_history_row(str(n), "INSERT", 1) for n in range(PARTS)],
        HISTORY_SCHEMA,
    )
    current_df = LoadFolders(wide, [str(tmp_path)]).current()
    assert current_df.count() == PARTS
    assert get_max_partition_rows(current_df) <= SHARE


def test_ingest_uses_small_partitions(wide, tmp_path, monkeypatch):
    max_row_counts = capture_max_partition_rows(monkeypatch, ingest, "staged_by_hash")
    write_padded_part_files(tmp_path / "inbox" / FILE, MOVEMENTS, RAW_SCHEMA)
    store = ingest.ingest(wide, str(tmp_path / "inbox"), str(tmp_path / "store"))
    assert store.loads.current().count() == PARTS
    assert max(max_row_counts) <= SHARE


@pytest.mark.parametrize("name", LOADING_QUERIES)
def test_inbox_setup_uses_small_partitions(wide, padded_dir, monkeypatch, name):
    max_row_counts = []
    original_by_delivery = inbox._by_delivery

    def spy(listing, rows_df):
        max_row_counts.append(
            get_max_partition_rows(original_by_delivery(listing, rows_df))
        )
        return original_by_delivery(listing, rows_df)

    monkeypatch.setattr(inbox, "_by_delivery", spy)
    assert get_all_queries()[name](wide, padded_dir).collect()
    assert max(max_row_counts) <= SHARE
