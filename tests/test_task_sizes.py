"""Tests that the movements read per task do not grow with the table under Spark's default settings."""

from pathlib import Path

import pytest

from snapledger.queries.catalog import get_all_queries
from snapledger.schema import (
    AUDIT_SCHEMA,
    HISTORY_SCHEMA,
    SNAPSHOT_FILES_SCHEMA,
    SNAPSHOT_ROWS_SCHEMA,
)
from snapledger.sources.tables import read_table, stream_table
from snapledger.streaming.deliveries import read_routed, start_routing
from tests.support import movement, write_rows

SPLIT = "spark.sql.files.maxPartitionBytes"
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
# Spark assumes an open cost of 4 MB per file, so by default it would read these files in three tasks.
PARTS, TASKS = 80, 20
QUERIES = [
    "profile_report",
    "snapshot_change_counts",
    "ingest_restart_after_stop",
    "reconcile_files_with_store",
    "movement_row_hashes",
    "correction_pairs",
    "snapshot_diff",
    "ingest_with_quarantine",
    "daily_close_report",
    "ingest_pending_snapshots",
    "ingest_rerun",
    "ingest_run_log",
    "load_monitoring_report",
]


@pytest.fixture(scope="module")
def many_parts(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many_parts")
    file_name = "movimientos_dia_1.parquet"
    for n in range(PARTS):
        write_rows(
            data_dir / f"snapshot_rows.parquet/{n}.parquet",
            [movement("A", n + 1, file_name=file_name)],
            SNAPSHOT_ROWS_SCHEMA,
        )
    write_rows(
        data_dir / "snapshot_files.parquet",
        [{"file_name": file_name, "file_checksum": "made up"}],
        SNAPSHOT_FILES_SCHEMA,
    )
    write_rows(data_dir / "movement_history.parquet", [], HISTORY_SCHEMA)
    write_rows(data_dir / "load_audit.parquet", [], AUDIT_SCHEMA)
    return str(data_dir)


@pytest.fixture
def plain(spark):
    """Yield the session with Spark's default file settings, simulating scans on a single core."""
    original_conf = {
        key: spark.conf.get(key)
        for key in (SPLIT, WRITERS, "spark.sql.files.openCostInBytes")
    }
    for key in original_conf:
        spark.conf.unset(key)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    yield spark
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_routing_uses_small_partitions_and_one_writer_per_sink(
    plain, many_parts, tmp_path
):
    output_dir = str(tmp_path / "out")
    start_routing(
        stream_table(plain, many_parts, "snapshot_rows"), output_dir
    ).awaitTermination()
    assert len(list(Path(output_dir).glob("sink=staged/*.parquet"))) >= TASKS
    assert int(plain.conf.get(WRITERS)) > 2
    assert read_routed(plain, output_dir).count() == PARTS


def test_preserves_user_configured_max_partition_bytes(plain, many_parts):
    plain.conf.set(SPLIT, "64m")
    read_table(plain, many_parts, "snapshot_rows")
    assert plain.conf.get(SPLIT) == "64m"


@pytest.mark.parametrize("name", QUERIES)
def test_query_reads_movements_in_small_partitions(plain, many_parts, name):
    plain.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    get_all_queries()[name](plain, many_parts).collect()
    tracker = plain.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= TASKS
    )
