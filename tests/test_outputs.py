"""Tests for output publishing, scratch directories and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from snapledger.cli import main
from snapledger.plans.backfill import rebuild_store
from snapledger.plans.staging import restore_current, split_blocked_rows
from snapledger.queries.inputs import read_raw_rows
from snapledger.schema import HISTORY_SCHEMA
from snapledger.sources.scratch import checkpoint_root
from snapledger.sources.store import Store
from snapledger.sources.tables import local_table
from snapledger.sources.versions import VersionedFolder, publish_table, read_published
from tests.support import to_multiset, movement, make_history_row, write_rows


def test_only_complete_version_replaces_published_version(spark, tmp_path):
    root = str(tmp_path)
    first_version_df = publish_table(spark.range(1), root)
    with pytest.raises(OSError), VersionedFolder(
        spark, root
    ).publishing() as version_dir:
        spark.range(2).write.parquet(f"{version_dir}/rows")
        raise OSError("made up for the test")
    assert read_published(spark, root).count() == 1
    publish_table(spark.range(3), root)
    assert (first_version_df.count(), read_published(spark, root).count()) == (1, 3)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    raw_df = read_raw_rows(spark, awkward_dir)
    first_store = rebuild_store(raw_df, str(tmp_path))
    rebuild_store(raw_df.repartition(5), str(tmp_path))
    second_store = Store.open(spark, str(tmp_path))
    assert second_store.folder != first_store.folder
    assert to_multiset(second_store.loads.history()) == to_multiset(
        first_store.loads.history()
    )


def test_every_row_is_either_quarantined_or_valid(spark, awkward_dir, tmp_path):
    raw_df = read_raw_rows(spark, awkward_dir)
    quarantined_df, valid_df = split_blocked_rows(raw_df, str(tmp_path))
    assert quarantined_df.count() + valid_df.count() == raw_df.count()
    assert valid_df.filter(
        "client_id IS NULL OR date IS NULL OR type IS NULL"
    ).isEmpty()


def test_restore_current_reports_duplicate_open_hashes(spark, tmp_path, caplog):
    rows = [
        make_history_row("a", "INSERT", 1),
        make_history_row("a", "UPDATE", 2),
        make_history_row("b", "INSERT", 1),
        make_history_row("b", "DELETE", 2),
    ]
    current_df, duplicates_df = restore_current(
        local_table(spark, rows, HISTORY_SCHEMA), str(tmp_path)
    )
    assert current_df.count() == 3
    assert to_multiset(duplicates_df) == to_multiset([("a", 2)])
    assert "more than once" in caplog.text


def test_cli_daily_workflow(spark, tmp_path, capsys):
    inbox_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "store", "out")
    )
    assert main(["ingest", inbox_dir, store_dir]) == 1
    write_rows(
        tmp_path / "inbox" / "movimientos_dia_T.parquet",
        [movement("A", 1.5), movement(None, 2.0)],
    )
    assert main(["ingest", inbox_dir, store_dir]) == 1
    assert main(["ingest", inbox_dir, store_dir, "--quarantine"]) == 0
    assert main(["check", store_dir]) == 0
    assert main(["report", store_dir, "--output", output_dir]) == 0
    assert (
        read_published(spark, output_dir)
        .filter("section = 'current_overview' AND measure = 'net'")
        .first()
        .value
        == "1.50"
    )

    assert main(["profile", inbox_dir]) == 0
    assert main(["sql", store_dir, "SELECT status, error_message FROM load_audit"]) == 0
    stdout = capsys.readouterr().out
    assert "9999-99-99" in stdout
    assert "rules broken: client_id_not_null" in stdout


def test_cli_migration_to_new_store(spark, tmp_path, caplog, capsys):
    inbox_dir, old_store_dir, new_store_dir, reports_dir = (
        str(tmp_path / name) for name in ("inbox", "old", "new", "reports")
    )
    write_rows(tmp_path / "inbox" / "movimientos_dia_1.parquet", [movement("A", 1.0)])
    write_rows(tmp_path / "inbox" / "movimientos_dia_2.parquet", [movement("A", 2.0)])
    assert main(["backfill", inbox_dir, old_store_dir]) == 0
    assert "movimientos_dia_2.parquet has no date of its own" in caplog.text

    export_dirs = [str(tmp_path / name) for name in ("transaction_h", "load_audit")]
    for export_dir in export_dirs:
        assert (
            main(
                [
                    "sql",
                    old_store_dir,
                    f"SELECT * FROM {Path(export_dir).name}",
                    "--output",
                    export_dir,
                ]
            )
            == 0
        )
    assert (
        main(
            [
                "adopt",
                *(f"{export_dir}/v000001/rows" for export_dir in export_dirs),
                new_store_dir,
            ]
        )
        == 0
    )

    write_rows(
        tmp_path / "inbox" / "movimientos_dia_2.parquet",
        [movement("A", 2.0), movement("B", 5.0, day=2)],
    )
    assert main(["close", inbox_dir, new_store_dir, reports_dir]) == 0
    assert (
        read_published(spark, f"{reports_dir}/2024-03-02")
        .filter("dimension = 'total'")
        .first()
        .net
        == 7
    )
    history_df = Store.open(spark, new_store_dir).loads.history()
    assert to_multiset(history_df.select("load_id", "operation")) == to_multiset(
        [(1, "INSERT"), (2, "UPDATE"), (2, "INSERT")]
    )
    assert main(["spent", new_store_dir]) == 0
    assert "opening/part=current_kept" in capsys.readouterr().out


def test_cli_store_maintenance(spark, tmp_path, capsys):
    inbox_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    for day in (1, 2):
        write_rows(
            tmp_path / "inbox" / f"movimientos_dia_{day}.parquet",
            [movement("A", 1.0), movement("B", 2.0, day)],
        )
    assert main(["ingest", inbox_dir, store_dir]) == 0
    assert main(["rollback", store_dir, "2024-03-01"]) == 0
    assert main(["migrate", store_dir, "--lower-case", "product"]) == 0
    assert main(["ingest", inbox_dir, store_dir, "--lower-case", "product"]) == 0
    assert main(["compact", store_dir]) == 0
    assert main(["recover", store_dir]) == 0
    assert main(["check", store_dir]) == 0
    tables = Store.open(spark, store_dir).tables()
    assert to_multiset(tables.audit.select("load_id", "rows_unchanged")) == to_multiset(
        [(1, 0), (2, None), (3, 1)]
    )
    assert to_multiset(tables.current.select("product")) == to_multiset(
        [("plazo",)] * 2
    )
    assert main(["spent", store_dir]) == 0
    assert [Path(line).name for line in capsys.readouterr().out.splitlines()] == [
        "v000001",
        "v000002",
        "v000003",
    ]


def test_cli_runs_catalog_query(spark, small_dir, capsys):
    assert main(["query", small_dir, "volume_by_entity"]) == 0
    assert "(no informado)" in capsys.readouterr().out
