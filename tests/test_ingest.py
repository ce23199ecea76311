"""Integration tests for the ingestion jobs: a worked example, rejected files, interruptions and restarts."""

import hashlib
import shutil
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import functions as F

from snapledger.errors import ConcurrentLoadError, DataQualityError, ReconciliationError
from snapledger.operators.history import get_current_rows
from snapledger.plans.backfill import backfill
from snapledger.plans.close import run_daily_close
from snapledger.plans.health import run_health_checks, build_monitoring_sections
from snapledger.plans.ingest import (
    find_pending_snapshots,
    ingest,
    prepare_load,
    build_run_log,
)
from snapledger.plans.profile import build_profile_sections
from snapledger.plans.sections import unpivot_sections
from snapledger.plans.staging import stage_snapshot
from snapledger.plans.upkeep import (
    COUNT_COLUMNS,
    compact,
    migrate,
    recover_load_metrics,
    roll_back_store,
)
from snapledger.schema import (
    AUDIT_SCHEMA,
    CURRENT_SCHEMA,
    DAY,
    HISTORY_SCHEMA,
    MONEY,
    QUALITY_SCHEMA,
    RAW_SCHEMA,
    TEXT,
    table,
)
from snapledger.sources import loads
from snapledger.sources.inbox import Inbox
from snapledger.sources.store import Store
from snapledger.sources.tables import read_parquet
from snapledger.sources.versions import read_published
from snapledger.spec import MOVEMENTS, Rule
from tests.support import to_multiset, march_date, movement, write_rows

# Each client's amounts on 1, 2 and 3 March.
AMOUNTS_BY_SCENARIO = {
    "reverted": ([20], [21], [20]),
    "returns": ([30], [], [30]),
    "ambiguous": ([40, 41], [42], [42]),
    "loses a copy": ([50, 50], [50], [50]),
    "has a sibling": ([70, 71], [70, 72], [70, 72]),
    "filled in": ([None], [80], [80]),
}


def make_snapshot_rows(day):
    return [
        *(
            movement(client, amount)
            for client, amounts in AMOUNTS_BY_SCENARIO.items()
            for amount in amounts[day - 1]
        ),
        movement(
            "respelled",
            10,
            **({"type": "IN", "date": "01/03/2024"} if day == 2 else {}),
        ),
        movement("no fund", 60 if day == 1 else 61, fund=None),
        movement("key edited", 90, type="entrada" if day == 1 else "salida"),
        *(movement("new", 100, movement_day) for movement_day in range(2, day + 1)),
    ]


def write_snapshot_file(inbox, name, rows, schema=RAW_SCHEMA):
    return Path(
        write_rows(Path(inbox) / f"movimientos_dia_{name}.parquet", rows, schema)
    )


def raw_schema_without(column):
    return table(
        **{field.name: field.dataType for field in RAW_SCHEMA if field.name != column}
    )


def read_load_statuses(spark, root):
    return [
        row.status
        for row in Store.open(spark, root).audit().orderBy("load_id").collect()
    ]


def read_current_and_history(spark, root):
    tables = Store.open(spark, root).tables()
    return to_multiset(tables.current), to_multiset(tables.history)


def read_audit_and_quality(spark, root):
    tables = Store.open(spark, root).tables()
    counts_df = tables.audit.select(
        "load_id",
        "snapshot_date",
        *(name for name in AUDIT_SCHEMA.names if "rows" in name),
    )
    return to_multiset(counts_df), to_multiset(tables.quality.drop("file_name"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return an inbox whose file names sort in reverse date order, and the store it was ingested into."""
    base_dir = tmp_path_factory.mktemp("loaded") / "envío [1] 100%"
    for day, name in enumerate(["c", "b é", "a"], start=1):
        write_snapshot_file(base_dir / "inbox", name, make_snapshot_rows(day))
    return base_dir / "inbox", ingest(
        spark, str(base_dir / "inbox"), str(base_dir / "store")
    )


@pytest.fixture(scope="module")
def first_day(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first_day")
    write_snapshot_file(base_dir / "inbox", 1, make_snapshot_rows(1))
    ingest(spark, str(base_dir / "inbox"), str(base_dir / "store"))
    return base_dir


@pytest.fixture
def site(first_day, tmp_path):
    """Return per-test inbox and store paths with the 1 March snapshot already ingested."""
    shutil.copytree(first_day, tmp_path / "site")
    return str(tmp_path / "site" / "inbox"), str(tmp_path / "site" / "store")


def test_audit_records_row_counts_per_load(loaded):
    inbox, store = loaded
    audit_rows = store.audit().orderBy("load_id").collect()
    counts = [
        (a.rows_read, a.rows_inserted, a.rows_updated, a.rows_deleted, a.rows_unchanged)
        for a in audit_rows
    ]
    assert counts == [(12, 12, 0, 0, 0), (10, 4, 3, 6, 3), (12, 2, 1, 0, 9)]
    assert [(a.load_id, a.snapshot_date) for a in audit_rows] == [
        (day, march_date(day)) for day in (1, 2, 3)
    ]
    for attempt in audit_rows:
        assert (
            attempt.file_checksum
            == hashlib.sha256((inbox / attempt.file_name).read_bytes()).hexdigest()
        )
        assert attempt.started_at < attempt.finished_at
    assert store.quality().count() == 36


def test_history_tracks_reverted_and_reinserted_rows(loaded):
    tables = loaded[1].tables()
    versions_df = tables.history.filter("client_id IN ('reverted', 'returns')")
    assert to_multiset(
        versions_df.select("amount", "operation", "valid_from", "valid_to")
    ) == to_multiset(
        [
            (20, "INSERT", march_date(1), march_date(2)),
            (21, "UPDATE", march_date(2), march_date(3)),
            (20, "UPDATE", march_date(3), None),
            (30, "INSERT", march_date(1), march_date(2)),
            (30, "DELETE", march_date(2), march_date(3)),
            (30, "INSERT", march_date(3), None),
        ]
    )
    assert tables.history.count() == 28
    assert to_multiset(get_current_rows(tables.history)) == to_multiset(tables.current)


def test_store_has_expected_schemas_and_passes_health_checks(loaded):
    tables = loaded[1].tables()
    for df, schema in zip(
        tables.by_name().values(),
        (CURRENT_SCHEMA, HISTORY_SCHEMA, AUDIT_SCHEMA, QUALITY_SCHEMA),
    ):
        assert df.schema.simpleString() == schema.simpleString()
    assert {check.passed for check in run_health_checks(tables).collect()} == {True}


def test_monitoring_reports_churn_and_rule_failure_rates(loaded):
    churn, rules = (
        section.for_display().collect()
        for section in build_monitoring_sections(loaded[1].tables())
    )
    assert [(load.pct_deleted, load.alert) for load in churn] == [
        (None, False),
        (50, False),
        (0, True),
    ]
    assert [
        rule.failed_pct for rule in rules if rule.rule_name == "amount_not_null"
    ] == [Decimal("8.33"), 0, 0]


@pytest.mark.parametrize(
    "name", ["transaction_c", "transaction_h", "load_audit", "dq_result"]
)
def test_sql_views_are_read_only(spark, first_day, name):
    tables = Store.open(spark, str(first_day / "store")).tables()
    assert tables.sql(f"SELECT * FROM {name}").count() > 0
    with pytest.raises(AnalysisException):
        tables.sql(f"INSERT INTO {name} SELECT * FROM {name}")


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM one",
        "CREATE TABLE copied USING parquet LOCATION '{folder}' AS SELECT 1",
        "DROP VIEW load_audit",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_sql_rejects_non_query_statements(loaded, tmp_path, statement):
    tables = loaded[1].tables()
    with pytest.raises(ParseException):
        tables.sql(statement.format(folder=tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert [
        row.load_id
        for row in tables.sql(
            "SELECT load_id FROM load_audit ORDER BY 1 DESC;"
        ).collect()
    ] == [3, 2, 1]


def test_backfill_followed_by_incremental_load_matches_daily_loads(spark, loaded, site):
    inbox, store = site
    write_snapshot_file(inbox, 2, make_snapshot_rows(2))
    backfill(spark, inbox, store)
    write_snapshot_file(inbox, 3, make_snapshot_rows(3))
    ingest(spark, inbox, store)
    assert read_load_statuses(spark, store) == ["SUCCESS"] * 3
    assert read_current_and_history(spark, store) == read_current_and_history(
        spark, loaded[1].root
    )
    assert read_audit_and_quality(spark, store) == read_audit_and_quality(
        spark, loaded[1].root
    )


def test_checksums_of_loaded_files_are_not_recomputed(spark, loaded, monkeypatch):
    inbox, store = loaded
    monkeypatch.delattr("snapledger.sources.inbox.with_checksums")
    assert find_pending_snapshots(Inbox(spark, str(inbox)), store) == []


def test_backfill_rejects_file_with_missing_column(spark, site):
    write_snapshot_file(site[0], 2, make_snapshot_rows(2), raw_schema_without("fund"))
    with pytest.raises(DataQualityError, match="fund"):
        backfill(spark, *site)
    assert read_load_statuses(spark, site[1]) == ["SUCCESS"]


def test_skips_duplicate_file_with_different_name(spark, site):
    inbox, store = site
    shutil.copy(
        f"{inbox}/movimientos_dia_1.parquet", f"{inbox}/movimientos_dia_1_again.parquet"
    )
    Path(inbox, "aviso.txt").write_text("no snapshot")
    ingest(spark, inbox, store)
    assert read_load_statuses(spark, store) == ["SUCCESS"]


@pytest.mark.parametrize(
    ("rows", "schema", "cause", "recorded_rules"),
    [
        ([movement("A", 1, 2, type="giro")], RAW_SCHEMA, "type_mapped", 12),
        (
            [movement(" ", 1, 2), movement("A", 1, date="?")],
            RAW_SCHEMA,
            "client_id_not_null,date_parsed",
            12,
        ),
        ([movement("A", 1, 1)], RAW_SCHEMA, "snapshot_after_last_load", 12),
        ([movement("A", float("nan"), 2)], RAW_SCHEMA, "amount_unfit", 0),
        ([], RAW_SCHEMA, "file_not_empty", 2),
        (
            make_snapshot_rows(2),
            raw_schema_without("fund"),
            "lacks required columns: fund",
            0,
        ),
        (
            make_snapshot_rows(2),
            raw_schema_without("date"),
            "lacks required columns: date",
            0,
        ),
        (
            make_snapshot_rows(2),
            table(raw_schema_without("type"), Type=TEXT),
            "lacks required columns: type",
            0,
        ),
    ],
)
def test_rejected_file_is_audited_and_leaves_data_unchanged(
    spark, site, rows, schema, cause, recorded_rules
):
    inbox, store = site
    state_before = read_current_and_history(spark, store)
    write_snapshot_file(inbox, "bad", rows, schema)
    with pytest.raises(DataQualityError, match=cause):
        ingest(spark, inbox, store)
    tables = Store.open(spark, store).tables()
    attempt = tables.audit.filter("load_id = 2").first()
    assert (attempt.status, attempt.rows_read) == ("FAILED", None)
    assert cause in attempt.error_message
    assert tables.quality.filter("load_id = 2").count() == recorded_rules
    assert read_current_and_history(spark, store) == state_before


@pytest.mark.parametrize("content", [b"", b"made up, and no Parquet"])
def test_corrupt_file_is_audited_as_failed_load(spark, site, content):
    inbox, store = site
    Path(inbox, "movimientos_dia_2.parquet").write_bytes(content)
    with pytest.raises(DataQualityError, match="cannot be read"):
        ingest(spark, inbox, store)
    assert read_load_statuses(spark, store) == ["SUCCESS", "FAILED"]


def test_transient_read_error_blocks_ingestion_until_retry(
    spark, loaded, tmp_path, monkeypatch
):
    inbox = str(loaded[0])
    store = str(tmp_path / "store")

    def flaky_read_parquet(session, *paths, **options):
        if any(path.endswith("b é.parquet") for path in paths):
            raise PySparkException("made up for the test")
        return read_parquet(session, *paths, **options)

    with monkeypatch.context() as patch:
        patch.setattr("snapledger.sources.inbox.read_parquet", flaky_read_parquet)
        for job in (lambda: ingest(spark, inbox, store), Inbox(spark, inbox).rows):
            with pytest.raises(DataQualityError, match="b é.parquet cannot be read"):
                job()
    assert read_load_statuses(spark, store) == ["FAILED"]
    audit_df = ingest(spark, inbox, store).audit().filter("status = 'SUCCESS'")
    assert to_multiset(audit_df.select("load_id", "snapshot_date")) == to_multiset(
        (day + 1, march_date(day)) for day in (1, 2, 3)
    )


def test_run_log_reports_status_of_every_file(spark, site, caplog):
    inbox, root = site
    store_before = Store.open(spark, root)
    shutil.copy(
        write_snapshot_file(inbox, 2, make_snapshot_rows(2)),
        f"{inbox}/movimientos_dia_2_again.parquet",
    )
    write_snapshot_file(inbox, 3, [movement(None, 1, 3)])
    write_snapshot_file(inbox, 4, [movement("A", 1, 4)])
    Path(inbox, "aviso.txt").write_text("no snapshot")
    with caplog.at_level("INFO", "snapledger"), pytest.raises(DataQualityError):
        ingest(spark, inbox, root)
    assert to_multiset(
        build_run_log(Inbox(spark, inbox), store_before, Store.open(spark, root))
    ) == to_multiset(
        [
            ("aviso.txt", "ignored", None, None, None),
            (
                "movimientos_dia_1.parquet",
                "already_loaded",
                1,
                "movimientos_dia_1.parquet",
                None,
            ),
            ("movimientos_dia_2.parquet", "loaded", 2, None, None),
            (
                "movimientos_dia_2_again.parquet",
                "duplicate",
                None,
                "movimientos_dia_2.parquet",
                None,
            ),
            ("movimientos_dia_3.parquet", "rejected", 3, None, "client_id_not_null"),
            ("movimientos_dia_4.parquet", "waiting", None, None, None),
        ]
    )
    for message in (
        "skipping aviso.txt: its name",
        "skipping movimientos_dia_1.parquet: load 1 took",
        "skipping movimientos_dia_2_again.parquet: movimientos_dia_2.parquet has",
        "load 2 of movimientos_dia_2.parquet started",
        "ERROR rule client_id_not_null fails on 1 of 1",
    ):
        assert message in caplog.text


def test_rejected_file_blocks_later_files_but_not_report(spark, site, tmp_path):
    inbox, store = site
    write_snapshot_file(inbox, 2, [movement(None, 1, 2)])
    write_snapshot_file(inbox, 3, make_snapshot_rows(3))
    close_result = run_daily_close(spark, inbox, store, str(tmp_path / "reports"))
    assert close_result.rejection is not None
    report_df = read_published(spark, str(tmp_path / "reports" / "2024-03-01"))
    assert to_multiset(
        report_df.filter("dimension = 'total'").select(
            "row_count", "missing_amounts", "net"
        )
    ) == to_multiset([(12, 1, 532)])

    write_snapshot_file(inbox, 2, make_snapshot_rows(2))
    ingest(spark, inbox, store)
    assert read_load_statuses(spark, store) == [
        "SUCCESS",
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]


@pytest.mark.parametrize(
    ("stop", "status"), [(OSError, "FAILED"), (SystemExit, "RUNNING")]
)
def test_partial_writes_of_interrupted_load_are_not_visible(
    spark, site, monkeypatch, stop, status
):
    inbox, store = site
    state_before = read_current_and_history(spark, store)
    write_snapshot_file(inbox, 2, [*make_snapshot_rows(2), movement(None, 1)])

    def interrupt_load(*_):
        raise stop("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(stop):
        patch.setattr(loads, "classify_changes", interrupt_load)
        ingest(spark, inbox, store, quarantine=True)
    interrupted_store = Store.open(spark, store)
    assert any(Path(interrupted_store.path("loads", 2)).rglob("*.parquet"))
    assert read_current_and_history(spark, store) == state_before
    assert interrupted_store.quarantine().count() == 0

    recovered_store = ingest(spark, inbox, store, quarantine=True)
    assert read_load_statuses(spark, store) == ["SUCCESS", status, "SUCCESS"]
    assert to_multiset(
        recovered_store.loads.history().groupBy("load_id").count()
    ) == to_multiset([(1, 12), (3, 13)])
    assert to_multiset(
        recovered_store.quarantine().select("amount", "reasons", "load_id")
    ) == to_multiset([(1, "client_id_not_null", 3)])
    assert interrupted_store.path("loads", 2) in recovered_store.spent_folders()


def test_tables_are_readable_without_obsolete_directories(spark, loaded, tmp_path):
    store = loaded[1]
    obsolete_dirs = set(store.spent_folders())
    assert (len(obsolete_dirs), len(store.spent_folders(keep_copies=2))) == (4, 3)
    shutil.copytree(
        store.root,
        tmp_path / "lean",
        ignore=lambda parent, names: [
            n for n in names if f"{parent}/{n}" in obsolete_dirs
        ],
    )
    assert read_current_and_history(
        spark, str(tmp_path / "lean")
    ) == read_current_and_history(spark, store.root)


def test_load_is_rolled_back_on_reconciliation_failure(spark, site, monkeypatch):
    inbox, store = site
    state_before = read_current_and_history(spark, store)
    write_snapshot_file(inbox, 2, make_snapshot_rows(2))
    original_classify = loads.classify_changes
    monkeypatch.setattr(
        loads,
        "classify_changes",
        lambda *args: original_classify(*args).filter("client_id <> 'new'"),
    )
    with pytest.raises(ReconciliationError):
        ingest(spark, inbox, store)
    assert read_current_and_history(spark, store) == state_before


def test_load_is_rolled_back_on_hash_mismatch_with_matching_counts(
    spark, site, monkeypatch
):
    inbox, store = site
    state_before = read_current_and_history(spark, store)
    write_snapshot_file(inbox, 2, make_snapshot_rows(2))
    original_compare = loads.compare_with_current
    corrupted_hash = F.expr("if(client_id = 'respelled', md5(row_hash), row_hash)")
    monkeypatch.setattr(
        loads,
        "compare_with_current",
        lambda *args: original_compare(*args).withColumn("row_hash", corrupted_hash),
    )
    with pytest.raises(ReconciliationError):
        ingest(spark, inbox, store)
    assert read_load_statuses(spark, store) == ["SUCCESS", "FAILED"]
    assert read_current_and_history(spark, store) == state_before


def test_rollback_restores_earlier_state_and_allows_reingestion(
    spark, loaded, first_day, tmp_path
):
    root = str(shutil.copytree(loaded[1].root, tmp_path / "store"))
    stale_store = Store.open(spark, root)
    for _ in range(2):
        store = roll_back_store(spark, root, march_date(1))
        assert read_current_and_history(spark, root) == read_current_and_history(
            spark, str(first_day / "store")
        )
        rolled_back_df = (
            store.audit()
            .filter("load_id > 1")
            .select("status", "rows_read", "error_message")
        )
        assert to_multiset(rolled_back_df) == to_multiset(
            [("FAILED", None, "rolled back to 2024-03-01")] * 2
        )
        assert store.quality().count() == 36
    with pytest.raises(ConcurrentLoadError):
        stale_store.begin("late", "", march_date(4))
    current_df = ingest(spark, str(loaded[0]), root).loads.current()
    assert read_load_statuses(spark, root) == [
        "SUCCESS",
        "FAILED",
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]
    assert to_multiset(current_df) == to_multiset(loaded[1].loads.current())


def test_metric_recovery_is_idempotent_and_matches_daily_loads(spark, loaded, tmp_path):
    tables, root = loaded[1].tables(), str(tmp_path)
    imported_store = Store.create(
        root, tables.history, tables.audit.drop(*COUNT_COLUMNS)
    )
    recover_load_metrics(recover_load_metrics(imported_store))
    assert read_audit_and_quality(spark, root) == read_audit_and_quality(
        spark, loaded[1].root
    )
    assert to_multiset(Store.open(spark, root).audit()) == to_multiset(tables.audit)


def test_case_only_changes_are_ignored_after_lowercase_migration(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "store")
    spec = replace(MOVEMENTS, refinements={"product": F.lower})

    def write_daily_snapshot(day, *products):
        rows = [
            *(movement("A", 1, product=name) for name in products),
            *(movement("B", 1, n + 1) for n in range(day)),
        ]
        write_snapshot_file(inbox, day, rows)

    write_daily_snapshot(1, "Ágil", "ÁGIL")
    write_daily_snapshot(2, "Ágil", "ágil")
    assert ingest(spark, inbox, root).audit().filter("rows_deleted = 1").count() == 1
    migrate(spark, root, spec)
    write_daily_snapshot(3, "ÁGIL", "ÁGIL")
    tables = ingest(spark, inbox, root, spec).tables()
    versions_df = tables.history.filter("client_id = 'A'").select(
        "product", "operation", "valid_from", "valid_to"
    )
    assert to_multiset(versions_df) == to_multiset(
        [("ágil", "INSERT", march_date(1), None)] * 2
    )
    assert to_multiset(tables.audit.select(*COUNT_COLUMNS)) == to_multiset(
        [(3, 3, 0, 0, 0), (4, 1, 0, 0, 3), (5, 1, 0, 0, 4)]
    )


def test_compaction_preserves_data_reduces_files_and_allows_further_loads(
    spark, site, monkeypatch
):
    inbox, root = site
    write_snapshot_file(inbox, 2, [*make_snapshot_rows(2), movement(None, 1)])
    original_store = ingest(spark, inbox, root, quarantine=True)

    def collect_tables(store):
        return [
            to_multiset(df)
            for df in (*store.tables().by_name().values(), store.quarantine())
        ]

    original_opening = loads.LoadFolders.opening
    with monkeypatch.context() as patch, pytest.raises(ReconciliationError):
        patch.setattr(
            loads.LoadFolders,
            "opening",
            lambda history, *args: original_opening(history.limit(5), *args),
        )
        compact(spark, root)
    assert Store.open(spark, root).folder == original_store.folder

    compacted_store = compact(spark, root)
    assert collect_tables(compacted_store) == collect_tables(original_store)
    assert (
        len(list(Path(compacted_store.folder).rglob("*.parquet")))
        < len(list(Path(original_store.folder).rglob("*.parquet"))) / 2
    )
    assert original_store.folder in compacted_store.spent_folders()
    write_snapshot_file(inbox, 3, make_snapshot_rows(3))
    assert ingest(spark, inbox, root).loads.history().count() == 28


def test_only_one_concurrent_load_commits(spark, site):
    inbox = Inbox(
        spark, write_snapshot_file(site[0], 2, make_snapshot_rows(2)).parent.as_posix()
    )
    stale_store = Store.open(spark, site[1])
    tables_before = stale_store.tables()
    attempt, counts = prepare_load(
        stale_store, inbox, find_pending_snapshots(inbox, stale_store)[0]
    )
    ingest(spark, *site)
    with pytest.raises(ConcurrentLoadError):
        stale_store.commit(attempt, counts)
    assert read_load_statuses(spark, site[1]) == ["SUCCESS", "RUNNING", "SUCCESS"]
    assert tables_before.history.count() == 12


def test_ingest_handles_schema_drift_and_multipart_snapshots(spark, loaded, site):
    inbox, store = site
    for part in (0, 1):
        write_rows(
            Path(inbox, "movimientos_dia_2.parquet", f"part-{part}.parquet"),
            make_snapshot_rows(2)[part::2],
        )
    drifted_schema = table(
        branch=TEXT,
        **{field.name: field.dataType for field in RAW_SCHEMA}
        | {"date": DAY, "amount": MONEY},
    )
    rows = [
        row
        | {"date": march_date(int(row["date"][-2:])), "amount": Decimal(row["amount"])}
        for row in make_snapshot_rows(3)
    ]
    write_snapshot_file(inbox, 3, rows, drifted_schema)
    assert (
        unpivot_sections(build_profile_sections(Inbox(spark, inbox).rows()))
        .filter("value = '2024-03-03'")
        .count()
        == 1
    )
    ingest(spark, inbox, store)
    assert read_current_and_history(spark, store) == read_current_and_history(
        spark, loaded[1].root
    )


def test_file_name_date_can_override_date_inferred_from_future_movement(spark, site):
    write_snapshot_file(
        site[0], "2024-03-02", [*make_snapshot_rows(2), movement("A", 1, 30)]
    )
    write_snapshot_file(site[0], "3", make_snapshot_rows(3))
    inbox = Inbox(spark, site[0])
    store = Store.open(spark, site[1])
    assert [
        pending.snapshot_date for pending in find_pending_snapshots(inbox, store)
    ] == [march_date(3), march_date(30)]
    assert [
        pending.snapshot_date
        for pending in find_pending_snapshots(inbox, store, dates_from_names=True)
    ] == [march_date(2), march_date(3)]


def test_custom_quality_rule_rejects_load(spark, site):
    spec = replace(
        MOVEMENTS,
        rules=[*MOVEMENTS.rules, Rule("below_hundred", "ERROR", "amount >= 100")],
    )
    write_snapshot_file(site[0], 2, make_snapshot_rows(2))
    with pytest.raises(DataQualityError, match="below_hundred"):
        ingest(spark, *site, spec)


def test_empty_inbox_produces_empty_tables(spark, tmp_path):
    tables = ingest(spark, str(tmp_path), str(tmp_path / "store")).tables()
    assert [df.count() for df in tables.by_name().values()] == [0, 0, 0, 0]


def test_staging_rejects_snapshot_with_missing_column(spark, tmp_path):
    path = write_snapshot_file(
        tmp_path, 1, make_snapshot_rows(1), raw_schema_without("amount")
    )
    with pytest.raises(DataQualityError, match="amount"):
        stage_snapshot(spark, str(path), str(tmp_path / "staged"))
