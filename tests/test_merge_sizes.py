"""Tests that shuffle partitions stay small even when the session lets AQE coalesce them into large ones."""

import pytest

from snapledger.queries.catalog import get_all_queries
from snapledger.schema import (
    AUDIT_SCHEMA,
    HISTORY_SCHEMA,
    SNAPSHOT_FILES_SCHEMA,
    SNAPSHOT_ROWS_SCHEMA,
)
from snapledger.sources import loads
from snapledger.sources.tables import read_table
from tests.support import to_multiset, movement, write_rows
from tests.test_scan_sizes import (
    INITIAL_PARTITION_NUM_CONF,
    LEAST,
    get_max_partition_rows,
    capture_max_partition_rows,
    write_padded_part_files,
)

ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MIN_PARTITION_NUM_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
CLIENTS = [f"client {n}" for n in range(300)]
FILES = ["movimientos_dia_1.parquet", "movimientos_dia_2.parquet"]


@pytest.fixture(scope="module")
def corrected_dir(tmp_path_factory):
    """Write two snapshots, padded to 24 MB, in which each client's amount changes from 1 to 2."""
    data_dir = tmp_path_factory.mktemp("merged")
    rows = [
        movement(client, n, file_name=name)
        for n, name in enumerate(FILES, start=1)
        for client in CLIENTS
    ]
    write_rows(
        data_dir / "snapshot_rows.parquet/clients.parquet", rows, SNAPSHOT_ROWS_SCHEMA
    )
    new_rows = [movement("new", n, 2, file_name=FILES[1]) for n in range(1, 7)]
    write_padded_part_files(
        data_dir / "snapshot_rows.parquet", new_rows, SNAPSHOT_ROWS_SCHEMA
    )
    file_listing = [
        {"file_name": name, "file_checksum": f"made up for {name}"} for name in FILES
    ]
    write_rows(data_dir / "snapshot_files.parquet", file_listing, SNAPSHOT_FILES_SCHEMA)
    write_rows(data_dir / "movement_history.parquet", [], HISTORY_SCHEMA)
    write_rows(data_dir / "load_audit.parquet", [], AUDIT_SCHEMA)
    return str(data_dir)


@pytest.fixture
def merging(spark):
    """Yield the session with a large AQE advisory partition size, simulating shuffles on a single core."""
    overrides = {
        ADVISORY_PARTITION_SIZE_CONF: "64m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (
            *overrides,
            MIN_PARTITION_NUM_CONF,
            LEAST,
            INITIAL_PARTITION_NUM_CONF,
        )
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_preserves_user_configured_min_partition_num(merging, corrected_dir):
    merging.conf.set(MIN_PARTITION_NUM_CONF, 2)
    read_table(merging, corrected_dir, "snapshot_rows")
    assert (
        merging.conf.get(MIN_PARTITION_NUM_CONF),
        merging.conf.get(ADVISORY_PARTITION_SIZE_CONF),
    ) == ("2", "64m")


def test_min_partition_num_stays_unset_without_large_advisory_size(
    merging, corrected_dir
):
    merging.conf.unset(ADVISORY_PARTITION_SIZE_CONF)
    read_table(merging, corrected_dir, "snapshot_rows")
    assert merging.conf.get(MIN_PARTITION_NUM_CONF, None) is None


def test_correction_pairs_uses_small_partitions(merging, corrected_dir):
    pairs_df = get_all_queries()["correction_pairs"](merging, corrected_dir)
    assert to_multiset(
        pairs_df.select("client_id", "old_amount", "new_amount")
    ) == to_multiset((client, 1, 2) for client in CLIENTS)
    assert get_max_partition_rows(pairs_df) < len(CLIENTS) / 2


def test_ingest_rerun_writes_small_partitions(merging, corrected_dir, monkeypatch):
    max_row_counts = capture_max_partition_rows(monkeypatch, loads, "_writer")
    result_df = get_all_queries()["ingest_rerun"](merging, corrected_dir)
    assert to_multiset(
        result_df.select("load_id", "file_name").distinct()
    ) == to_multiset(enumerate(FILES, start=1))
    assert max(filter(None, max_row_counts)) < len(CLIENTS) / 2


def test_ingest_run_log_writes_small_partitions(merging, corrected_dir, monkeypatch):
    max_row_counts = capture_max_partition_rows(monkeypatch, loads, "_writer")
    run_log_df = get_all_queries()["ingest_run_log"](merging, corrected_dir)
    assert to_multiset(run_log_df.select("file_name", "outcome")) == to_multiset(
        (name, "loaded") for name in FILES
    )
    assert max(filter(None, max_row_counts)) < len(CLIENTS) / 2


def test_load_monitoring_report_writes_small_partitions(
    merging, corrected_dir, monkeypatch
):
    max_row_counts = capture_max_partition_rows(monkeypatch, loads, "_writer")
    report_df = get_all_queries()["load_monitoring_report"](merging, corrected_dir)
    assert {row.section for row in report_df.collect()} == {
        "load_churn",
        "rule_failures",
    }
    assert max(filter(None, max_row_counts)) < len(CLIENTS) / 2
