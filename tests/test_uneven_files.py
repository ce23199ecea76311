"""Tests that a large file is split into small scan partitions, even alongside many small files."""

import random

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from snapledger.operators import changes
from snapledger.plans import ingest, staging
from snapledger.queries.catalog import get_all_queries
from snapledger.schema import HISTORY_SCHEMA, RAW_SCHEMA, SNAPSHOT_ROWS_SCHEMA
from snapledger.sources.loads import LoadFolders
from tests.support import to_multiset, movement, make_history_row, write_rows
from tests.test_scan_sizes import (
    CORES,
    FILE,
    INITIAL_PARTITION_NUM_CONF,
    LEAST,
    SPLIT,
    get_max_partition_rows,
    capture_max_partition_rows,
)

# Each row group holds one 4 MB row, and a task may read up to 8 MB (two rows).
GROUPS = 6
GROUP_BYTES = 4 << 20
SHARE = 2
SMALL_FILES = 30
MOVEMENTS = [movement("A", n + 1.0, file_name=FILE) for n in range(GROUPS)]


def write_skewed_files(output_dir, rows, schema):
    """Write many empty files and one file with all rows, padded with a column of random bytes that no job reads."""
    for n in range(SMALL_FILES):
        write_rows(output_dir / f"{n}.parquet", [], schema)
    padding = pa.array([random.Random(0).randbytes(GROUP_BYTES)] * len(rows))
    padded_table = pa.Table.from_pylist(rows, to_arrow_schema(schema)).append_column(
        "padding", padding
    )
    parquet.write_table(padded_table, output_dir / "large.parquet", row_group_size=1)
    return str(output_dir)


@pytest.fixture
def wide(spark):
    """Yield the session with large input splits and Spark's default file open cost, simulating scans on a single core."""
    overrides = {SPLIT: "128m", "spark.sql.files.openCostInBytes": "4m"}
    original_conf = {key: spark.conf.get(key) for key in overrides}
    spark.conf.unset(LEAST)
    for key, value in {**overrides, CORES: 1}.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        spark.conf.set(key, value)
    for key in (CORES, LEAST, INITIAL_PARTITION_NUM_CONF):
        spark.conf.unset(key)


def test_snapshot_diff_uses_small_partitions_with_skewed_files(
    wide, tmp_path, monkeypatch
):
    max_row_counts = capture_max_partition_rows(
        monkeypatch, changes, "compare_consecutive"
    )
    rows = [
        movement(client, 1.0, day, file_name=f"day {day}")
        for day in (1, 2)
        for client in "ABC"
    ]
    write_skewed_files(tmp_path / "snapshot_rows.parquet", rows, SNAPSHOT_ROWS_SCHEMA)
    diff_df = get_all_queries()["snapshot_diff"](wide, str(tmp_path)).select(
        "side", "client_id"
    )
    assert to_multiset(diff_df) == to_multiset(
        (side, client) for side in ("vanished", "appeared") for client in "ABC"
    )
    assert max(max_row_counts) <= SHARE


def test_snapshot_staging_uses_small_partitions_with_skewed_files(
    wide, tmp_path, monkeypatch
):
    max_row_counts = capture_max_partition_rows(monkeypatch, staging, "with_row_hash")
    path = write_skewed_files(tmp_path / FILE, MOVEMENTS, RAW_SCHEMA)
    assert staging.stage_snapshot(wide, path, str(tmp_path / "out")).count() == GROUPS
    assert max(max_row_counts) <= SHARE


def test_ingest_uses_small_partitions_with_skewed_files(wide, tmp_path, monkeypatch):
    max_row_counts = capture_max_partition_rows(monkeypatch, ingest, "staged_by_hash")
    write_skewed_files(tmp_path / "inbox" / FILE, MOVEMENTS, RAW_SCHEMA)
    store = ingest.ingest(wide, str(tmp_path / "inbox"), str(tmp_path / "store"))
    assert store.loads.current().count() == GROUPS
    assert max(max_row_counts) <= SHARE


def test_store_read_uses_small_partitions_with_skewed_files(wide, tmp_path):
    write_skewed_files(
        tmp_path / "part=current_kept",
        [make_history_row(str(n), "INSERT", 1) for n in range(GROUPS)],
        HISTORY_SCHEMA,
    )
    current_df = LoadFolders(wide, [str(tmp_path)]).current()
    assert current_df.count() == GROUPS
    assert get_max_partition_rows(current_df) <= SHARE
