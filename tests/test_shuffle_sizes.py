"""Tests that shuffle partition size does not grow with the table, even when the session has few shuffle partitions."""

import random
import re

import pytest

from snapledger.queries.catalog import get_all_queries
from snapledger.schema import (
    AUDIT_SCHEMA,
    HISTORY_SCHEMA,
    SNAPSHOT_FILES_SCHEMA,
    SNAPSHOT_ROWS_SCHEMA,
)
from snapledger.session import BYTES_PER_PARTITION, tune_shuffle_partitions
from snapledger.sources import loads
from snapledger.sources.inbox import Inbox
from tests.support import movement, get_physical_plan, make_history_row, write_rows

FIXED = "spark.sql.shuffle.partitions"
INITIAL = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
FILE = "movimientos_dia_1.parquet"
COMPARISON_QUERIES = [
    "snapshot_change_counts",
    "movement_row_hashes",
    "correction_pairs",
    "snapshot_diff",
]
LOADING_QUERIES = [
    "ingest_restart_after_stop",
    "daily_close_report",
    "ingest_pending_snapshots",
    "ingest_rerun",
    "ingest_run_log",
    "load_monitoring_report",
]


def make_incompressible_texts():
    """Return random, incompressible descriptions that together slightly exceed one partition."""
    rng = random.Random(0)
    return [rng.randbytes(BYTES_PER_PARTITION // 1000).hex() for _ in range(600)]


def get_max_partition_count(df):
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE_REQUIREMENTS",
        get_physical_plan(df),
    )
    return max(map(int, partition_counts))


@pytest.fixture(scope="module")
def heavy_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("heavy")
    rows = [
        movement("A", 1.0, file_name=FILE, description=text)
        for text in make_incompressible_texts()
    ]
    write_rows(
        data_dir / "snapshot_rows.parquet",
        [*rows, movement("A", 1.0, 2, file_name="later")],
        SNAPSHOT_ROWS_SCHEMA,
    )
    write_rows(
        data_dir / "snapshot_files.parquet",
        [{"file_name": FILE, "file_checksum": "made up"}],
        SNAPSHOT_FILES_SCHEMA,
    )
    write_rows(
        data_dir / "movement_history.parquet",
        [make_history_row("a", "INSERT", 1)],
        HISTORY_SCHEMA,
    )
    write_rows(data_dir / "load_audit.parquet", [], AUDIT_SCHEMA)
    return str(data_dir)


@pytest.fixture
def narrow(spark):
    """Yield the session with a single shuffle partition."""
    original_partition_count = spark.conf.get(FIXED)
    spark.conf.set(FIXED, 1)
    spark.conf.unset(INITIAL)
    yield spark
    spark.conf.set(FIXED, original_partition_count)
    spark.conf.unset(INITIAL)


def test_partition_count_grows_with_input_and_never_shrinks(narrow):
    for size_in_partitions, expected in [
        (0, None),
        (10, "11"),
        (100, "101"),
        (10, "101"),
    ]:
        tune_shuffle_partitions(narrow, size_in_partitions * BYTES_PER_PARTITION)
        assert narrow.conf.get(INITIAL, None) == expected


def test_preserves_user_configured_initial_partition_num(narrow):
    narrow.conf.set(INITIAL, 7)
    tune_shuffle_partitions(narrow, 100 * BYTES_PER_PARTITION)
    assert narrow.conf.get(INITIAL) == "7"


@pytest.mark.parametrize("name", COMPARISON_QUERIES)
def test_comparison_queries_scale_shuffle_partitions_to_table_size(
    narrow, heavy_dir, name
):
    assert get_max_partition_count(get_all_queries()[name](narrow, heavy_dir)) == 2


@pytest.mark.parametrize("name", LOADING_QUERIES)
def test_compare_with_current_scales_shuffle_partitions_to_snapshot_size(
    narrow, heavy_dir, monkeypatch, name
):
    partition_counts = []
    original_compare = loads.compare_with_current

    def spy(*args):
        partition_counts.append(get_max_partition_count(original_compare(*args)))
        return original_compare(*args)

    monkeypatch.setattr(loads, "compare_with_current", spy)
    get_all_queries()[name](narrow, heavy_dir)
    assert set(partition_counts) == {2}


def test_store_read_tunes_shuffle_partitions(narrow, tmp_path):
    rows = [
        make_history_row(text[:32], "INSERT", 1, description=text)
        for text in make_incompressible_texts()
    ]
    write_rows(tmp_path / "part=current_kept/0.parquet", rows, HISTORY_SCHEMA)
    assert (
        get_max_partition_count(
            loads.LoadFolders(narrow, [str(tmp_path)]).current().distinct()
        )
        == 2
    )


@pytest.mark.parametrize("whole", [False, True], ids=["one delivery", "all deliveries"])
def test_inbox_read_tunes_shuffle_partitions(narrow, tmp_path, whole):
    write_rows(
        tmp_path / FILE,
        [movement("A", 1.0, description=text) for text in make_incompressible_texts()],
    )
    inbox = Inbox(narrow, str(tmp_path))
    df = inbox.rows() if whole else inbox.read(*inbox.deliveries())
    assert get_max_partition_count(df.distinct()) == 2
