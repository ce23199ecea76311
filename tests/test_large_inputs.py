"""Tests for physical plans and for the large-input and skew code paths, which are forced on small data."""

import hashlib
import random
import re
import statistics
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest

from snapledger.learning.gaps import estimate_missing_amounts
from snapledger.operators import frames
from snapledger.operators.changes import compare_consecutive, compare_with_current
from snapledger.operators.history import get_state_as_of, reconcile_files
from snapledger.operators.identity import staged_by_hash
from snapledger.operators.lineage import build_correction_chains
from snapledger.operators.normalize import normalize
from snapledger.operators.quantiles import compute_exact_medians
from snapledger.operators.series import infer_snapshot_dates
from snapledger.profiling.key_search import find_minimal_keys
from snapledger.queries import deliveries, profiles, reports
from snapledger.queries.estimates import learned_revision_risk
from snapledger.queries.inputs import (
    RAW_TABLE_NAMES,
    read_clean_rows,
    read_raw_rows,
    read_snapshot_series,
    read_stored_current,
    read_stored_history,
)
from snapledger.schema import COUNT, HISTORY_SCHEMA, RAW_SCHEMA, TEXT, table
from snapledger.sources.checksums import list_data_files, with_checksums
from snapledger.sources.loads import LoadFolders
from snapledger.sources.tables import local_table
from tests.support import (
    to_multiset,
    march_date,
    movement,
    get_physical_plan,
    make_history_row,
)


@pytest.mark.parametrize("span", [1, 2, 4])
def test_snapshot_comparison_is_independent_of_span(spark, awkward_dir, span):
    clean_df = read_clean_rows(spark, awkward_dir)
    series = read_snapshot_series(spark, awkward_dir)
    assert len(series) > span
    assert to_multiset(compare_consecutive(clean_df, series, span=span)) == to_multiset(
        compare_consecutive(clean_df, series)
    )


@pytest.mark.parametrize("span", [1, 4])
def test_file_reconciliation_is_independent_of_span(spark, awkward_dir, span):
    files_df = infer_snapshot_dates(read_raw_rows(spark, awkward_dir))
    inputs = (
        read_clean_rows(spark, awkward_dir),
        files_df,
        read_stored_history(spark, awkward_dir),
    )
    assert files_df.count() > span
    assert to_multiset(reconcile_files(*inputs, span=span)) == to_multiset(
        reconcile_files(*inputs)
    )


def test_medians_are_exact_with_ties_nulls_and_extreme_values(spark):
    rng = random.Random(0)
    columns = {
        "spread": [rng.randrange(2 * 10**18) for _ in range(200)],
        "tied": [7] * 150 + list(range(50)),
        "split": [0] * 100 + [2 * 10**18 - 1] * 100,
        "odd": [None] + [rng.randrange(40) for _ in range(199)],
    }
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    df = local_table(spark, rows, table(**dict.fromkeys([*columns, "absent"], COUNT)))
    expected = {
        name: statistics.median(Fraction(n) for n in columns[name] if n is not None)
        for name in columns
    }
    assert compute_exact_medians(df, df.columns, buckets=4) == {
        **expected,
        "absent": None,
    }


def test_long_correction_chain_resolves_to_origin(spark):
    chain_rows = [
        make_history_row(
            f"h{n % 2}", "UPDATE", 1, amount=n, previous_row_hash=f"h{1 - n % 2}"
        )
        | {"valid_from": march_date(1) + timedelta(n)}
        for n in range(150)
    ]
    chains_df = build_correction_chains(local_table(spark, chain_rows, HISTORY_SCHEMA))
    assert to_multiset(
        chains_df.select("origin_valid_from", "depth", "amount_drift")
    ) == to_multiset((march_date(1), n, n) for n in range(150))


@pytest.mark.parametrize("rows_per_task", [15, 10_000])
def test_key_search_is_exact_regardless_of_partitioning(spark, rows_per_task):
    rng = random.Random(1)
    domains = {
        "a": [None] * 60 + list(range(120)),
        "b": [0] * 12 + list(range(40)),
        "c": range(30),
        "d": [0, None],
    }
    rows = [
        {"file_name": rng.choice("xy")}
        | {name: rng.choice(domains[name]) for name in domains}
        for _ in range(300)
    ]
    duplicate_counts = {
        key: len(rows)
        - len({tuple(row[name] for name in ("file_name", *key)) for row in rows})
        for size in range(1, 5)
        for key in combinations(domains, size)
    }
    valid_keys = [key for key in duplicate_counts if duplicate_counts[key] <= 30]
    expected = [
        (",".join(key), len(key), duplicate_counts[key])
        for key in valid_keys
        if not any({*k} < {*key} for k in valid_keys)
    ]
    df = local_table(
        spark, rows, table(file_name=TEXT, **dict.fromkeys(domains, COUNT))
    )
    assert len(expected) > 1
    assert to_multiset(
        find_minimal_keys(df, list(domains), Fraction(1, 10), rows_per_task)
    ) == to_multiset(expected)


def test_checksums_match_sha256_of_file_contents(spark, awkward_dir):
    files = [
        (name, path)
        for name in RAW_TABLE_NAMES
        for path in Path(awkward_dir, f"{name}.parquet").iterdir()
    ]
    assert to_multiset(deliveries.file_checksums(spark, awkward_dir)) == to_multiset(
        (
            name,
            path.name,
            path.stat().st_size,
            hashlib.sha256(path.read_bytes()).hexdigest(),
        )
        for name, path in files
    )


def test_checksums_handle_any_size_and_content_via_hadoop_filesystem(spark, tmp_path):
    contents = {
        "empty": b"",
        "small": b"ab",
        "large é %41+": random.Random(0).randbytes(12_000_000),
        "only separators": b"\x15\x15",
        "line ends": b"a\r\n\x15b\n\x15",
        "byte order mark": b"\xef\xbb\xbfab",
        "not really packed.gz": b"abc",
    }
    for name, content in {**contents, "_a=b": b"x", ".hidden": b"x"}.items():
        (tmp_path / name).write_bytes(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.checksums.link./inbox", tmp_path.as_uri()
    )
    for directory in (str(tmp_path), "viewfs://checksums/inbox"):
        files = with_checksums(list_data_files(spark, [directory])).collect()
        assert {
            Path(file.path).name: (file.size_bytes, file.file_checksum)
            for file in files
        } == {
            name: (len(content), hashlib.sha256(content).hexdigest())
            for name, content in contents.items()
        }


def test_file_with_bom_is_hashed_in_chunks(spark, tmp_path):
    contents = [
        b"\xef\xbb\xbf" + payload
        for payload in (b"a\x15b" * 50, b"\x15a" * 50 + b"\x15", b"\xef\xbb\xbf" * 50)
    ]
    for index, content in enumerate(contents):
        (tmp_path / str(index)).write_bytes(content)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 10)
    try:
        files = (
            with_checksums(list_data_files(spark, [str(tmp_path)]))
            .orderBy("path")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert [file.file_checksum for file in files] == [
        hashlib.sha256(content).hexdigest() for content in contents
    ]


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_over_broadcast_limit_uses_equivalent_salted_join(
    spark, monkeypatch, limit, how
):
    skewed_df = spark.range(60).selectExpr(
        "id", "if(id % 2 = 0, 'hot', nullif(string(id % 5), '0')) AS key"
    )
    lookup_df = local_table(
        spark,
        [{"key": key, "note": "x"} for key in ("hot", "1", None)],
        table(key=TEXT, note=TEXT),
    )
    broadcast_rows = to_multiset(
        frames.look_up(skewed_df, lookup_df, ["key"], "id", how)
    )
    monkeypatch.setattr(frames, limit, 2)
    salted_df = frames.look_up(skewed_df, lookup_df, ["key"], "id", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == broadcast_rows


def test_model_over_broadcast_limit_gives_same_estimates(
    spark, awkward_dir, monkeypatch
):
    def collect_estimates():
        estimates_df = estimate_missing_amounts(read_stored_history(spark, awkward_dir))
        return {row[:2]: row.estimate for row in estimates_df.collect()}

    broadcast_estimates = collect_estimates()
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    assert collect_estimates() == pytest.approx(broadcast_estimates)


def test_time_travel_prunes_partitions_without_shuffle(spark, tmp_path):
    staged_df = staged_by_hash(
        normalize(local_table(spark, [movement("B", 2.0)], RAW_SCHEMA))
    )
    tombstone = make_history_row(staged_df.first().row_hash, "DELETE", 1)
    initial_history_df = local_table(
        spark,
        [
            make_history_row("a", "INSERT", 1),
            make_history_row("c", "INSERT", 1, 2),
            tombstone,
        ],
        HISTORY_SCHEMA,
    )
    loads, _ = LoadFolders.opening(initial_history_df, str(tmp_path / "0")).merge(
        staged_df,
        str(tmp_path / "1"),
        snapshot_date=march_date(4),
        load_id=4,
        row_count=1,
    )
    assert "Window" not in get_physical_plan(loads.history())
    assert loads.history().filter(
        "operation = 'DELETE' AND load_id = 1"
    ).first().valid_to == march_date(4)

    # Corrupt the partition that expired before the as-of date, so the query fails unless it is pruned.
    for file in tmp_path.glob("0/*/valid_to=2024-03-02/*.parquet"):
        file.write_bytes(b"made up, and no Parquet")
    state_df = get_state_as_of(loads.history(), [march_date(3)])
    assert "Exchange" not in get_physical_plan(state_df)
    assert (
        "valid_from"
        in re.search(r"PushedFilters: \[.*", get_physical_plan(state_df))[0]
    )
    assert [row.row_hash for row in state_df.collect()] == ["a"]


def test_load_shuffles_full_snapshot_once(spark, small_dir):
    compared_df = compare_with_current(
        staged_by_hash(read_clean_rows(spark, small_dir)),
        read_stored_current(spark, small_dir),
    )
    compared_df.collect()
    final_plan = get_physical_plan(compared_df).partition("Initial Plan")[0]
    # One shuffle each for the snapshot and the current table; duplicate rows use an explicit repartition.
    assert len(re.findall(r"- Exchange .*ENSURE_REQUIREMENTS", final_plan)) == 2
    assert final_plan.count("FileScan") == 2


@pytest.mark.parametrize(
    ("query", "most_scans"),
    [(profiles.profile_report, 2), (reports.insights_report, 7)],
)
def test_report_sections_share_file_scans(spark, small_dir, query, most_scans):
    assert get_physical_plan(query(spark, small_dir)).count("FileScan") <= most_scans


def test_risk_forecast_scans_only_scored_snapshot(spark, small_dir):
    plan = get_physical_plan(learned_revision_risk(spark, small_dir))
    assert "Generate" not in plan
    assert re.search(
        r"Filter .*valid_from#\d+ <= 2024.*valid_to#\d+ > 2024.*\n.*FileScan", plan
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(reports.flow_by_fund(spark, small_dir))
    assert "IsNull(valid_to)" in plan
    assert "description" not in plan
    assert plan.count("Exchange") == 1
