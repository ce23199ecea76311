"""Test profile and report queries on small synthetic datasets against hand-calculated results."""

from decimal import Decimal

import pytest

from snapledger.operators.history import build_history_from_series
from snapledger.profiling.cleaning import infer_date_order
from snapledger.queries import changes, history, profiles, reports
from snapledger.queries.inputs import (
    read_clean_rows,
    read_raw_rows,
    read_snapshot_series,
)
from snapledger.schema import HISTORY_SCHEMA, SNAPSHOT_ROWS_SCHEMA
from tests.support import to_multiset, march_date, make_history_row, write_rows
from tests.test_ingest import make_snapshot_rows

FIRST = march_date(1)
SECOND = march_date(2)
THIRD = march_date(3)

RAW_ROWS = [
    ("a", "A", "2024-03-01", "Plazo", "entrada", "semilla", 10, "x", "y"),
    ("a", "A", "2024-03-01", "Plazo", "entrada", "semilla", 10, "x", "y"),
    ("a", "A", "2024-03-01", "Plazo", "OUT", "semilla", -5, None, None),
    ("a", "A", "13/03/2024", "Vista", "salida", " Semilla", 0, "x", "z"),
    ("b", "B", "2024-03-20", "Plazo", "giro", "semilla", None, "z", "z"),
    ("b", " B", "?", "Plazo", "IN", None, float("nan"), "x", "y"),
    ("b", None, "2024-03-20", "Plazo", "entrada", "semilla", 10.001, None, None),
]
SPELLINGS = {
    "type": {"entrada": 3, "OUT": 1, "salida": 1, "giro": 1, "IN": 1},
    "fund": {"semilla": 5, " Semilla": 1, None: 1},
    "product": {"Plazo": 6, "Vista": 1},
    "description": {"x": 4, None: 2, "z": 1},
    "commercial_name": {"y": 3, None: 2, "z": 2},
}
CANDIDATE_KEYS = [
    "id_cliente,date" + suffix
    for suffix in ("", ",product", ",product,fund", ",product,fund,type")
]
EXPECTED_PROFILES = {
    profiles.profile_row_summary: [("a", 4, 1, 1), ("b", 3, 2, 0)],
    profiles.profile_candidate_keys: [
        *(("a", key, 2, 2) for key in CANDIDATE_KEYS[:3]),
        ("a", CANDIDATE_KEYS[3], 3, 1),
        *(("b", key, 3, 0) for key in CANDIDATE_KEYS),
    ],
    profiles.profile_value_counts: [
        (name, *entry) for name, counts in SPELLINGS.items() for entry in counts.items()
    ],
    profiles.profile_date_patterns: [
        ("9999-99-99", 5, "2024-03-01"),
        ("99/99/9999", 1, "13/03/2024"),
        ("?", 1, "?"),
    ],
    profiles.profile_date_coverage: [(1, FIRST, march_date(20))],
    profiles.profile_null_counts: [("a", 4, 0, 1, 1), ("b", 3, 1, 1, 1)],
    profiles.profile_entity_null_rate: [
        ("a", "Plazo", 3, 1, 33.3),
        ("a", "Vista", 1, 0, 0),
        ("b", "Plazo", 3, 1, 33.3),
    ],
    profiles.profile_amount_signs: [
        ("a", "entrada", 0, 0, 2, 0),
        ("a", "salida", 1, 1, 0, 0),
        ("b", "entrada", 0, 0, 1, 1),
        ("b", None, 0, 0, 0, 1),
    ],
    profiles.profile_description_by_type: [
        ("a", "x", 2, 1, 0),
        ("a", None, 0, 1, 0),
        ("b", "x", 1, 0, 0),
        ("b", "z", 0, 0, 1),
        ("b", None, 1, 0, 0),
    ],
    profiles.cardinality_before_after: [
        ("id_cliente", 3, 2),
        ("date", 4, 3),
        ("product", 2, 2),
        ("type", 5, 2),
        ("fund", 2, 1),
        ("amount", 5, 3),
        ("description", 2, 2),
        ("commercial_name", 2, 2),
    ],
    profiles.entity_dependency_profile: [
        ("a", "product", 1, 2, 1),
        ("a", "client_id", 2, 1, 1),
        ("b", "product", 2, 1, 1),
        ("b", "client_id", 2, 1, 0),
    ],
}

# Four current rows, plus a closed version and a delete record that current-state reports must exclude.
HISTORY_ROWS = [
    make_history_row("1", "INSERT", 1, amount=2_250_000_000),
    make_history_row(
        "2",
        "UPDATE",
        2,
        amount=1_000_000_000,
        type="salida",
        fund="cóndor",
        commercial_name=None,
    ),
    make_history_row(
        "3",
        "INSERT",
        2,
        amount=-500_000_001,
        client_id="B",
        date=SECOND,
        product="Vista",
    ),
    make_history_row(
        "4",
        "INSERT",
        2,
        amount=None,
        client_id="C",
        date=SECOND,
        product=None,
        type="salida",
        fund=None,
    ),
    make_history_row("5", "INSERT", 1, 2, amount=7_000_000_000),
    make_history_row("5", "DELETE", 2, amount=7_000_000_000),
]
EXPECTED_FLOW_REPORTS = {
    reports.current_overview: [(4, 3, FIRST, SECOND, 50, 0.75, 749_999_999)],
    reports.flow_by_product: [
        ("Plazo", 2, 2.3, 1, 1.3, 1_250_000_000),
        ("Vista", 1, -0.5, None, -0.5, -500_000_001),
        (None, 1, None, None, None, None),
    ],
    reports.flow_by_fund: [
        ("semilla", 2, 1.7, 1_749_999_999),
        ("cóndor", 1, -1, -(10**9)),
        (None, 1, None, None),
    ],
    reports.volume_by_entity: [
        ("y", 3, 2.8, 1.7, 2_750_000_001, 1_749_999_999),
        ("(no informado)", 1, 1, -1, 10**9, -(10**9)),
    ],
    reports.client_net_positions: [(1, 1, 1)],
    reports.daily_flow: [
        (FIRST, "Friday", 2, 1.3, 1_250_000_000),
        (SECOND, "Saturday", 2, -0.5, -500_000_001),
    ],
    reports.quality_impact: [(1, -0.5, 0.75, 1.75, 1_750_000_001, 1, 1.3, 25)],
    reports.amount_histogram: [(-505, 1), (1000, 1), (2250, 1)],
}

# Expected results for the three snapshots from the ingest tests, with amounts scaled by 100 million.
UNIT = 10**8
DETECTED_COUNTS_BY_KEY = {
    "base": 5,
    "with_fund": 4,
    "business": 3,
    "with_description": 3,
    "with_entity": 3,
}
EXPECTED_CHANGE_REPORTS = {
    reports.changes_by_movement_date: [
        (SECOND, FIRST, 6, 3, 3),
        (SECOND, SECOND, 0, 0, 1),
        (THIRD, FIRST, 0, 1, 1),
        (THIRD, THIRD, 0, 0, 1),
    ],
    reports.late_arrivals: [(SECOND, 4, 3, 75, 9, 9), (THIRD, 2, 1, 50, 3, 9)],
    reports.change_rates_by_product: [
        (SECOND, "Plazo", 12, 25, 25, 50),
        (THIRD, "Plazo", 10, 90, 10, 0),
    ],
    reports.snapshot_totals: [
        (FIRST, 12, 53.2, None, 53.2, 532 * UNIT),
        (SECOND, 10, 50.6, 9, 41.6, 416 * UNIT),
        (THIRD, 12, 63.5, 9, 54.5, 545 * UNIT),
    ],
    reports.correction_sizes: [(3, UNIT, 100, 2100, 2, 1, 0)],
    reports.corrected_fields: [(4, 4, 0, 0, 0, 1, 0)],
    reports.repeated_key_outcomes: [
        (SECOND, 0, 0, 2, 1, 1),
        (SECOND, 1, 0, 1, 0, 1),
        (SECOND, 1, 1, 0, 0, 1),
        (THIRD, 2, 0, 0, 0, 1),
    ],
    reports.restatement_by_date: [
        (SECOND, FIRST, 12, 9, -3, 532 * UNIT, 316 * UNIT, -216 * UNIT),
        (SECOND, SECOND, 0, 1, 1, 0, 100 * UNIT, 100 * UNIT),
        (THIRD, FIRST, 9, 10, 1, 316 * UNIT, 345 * UNIT, 29 * UNIT),
        (THIRD, SECOND, 1, 1, 0, 100 * UNIT, 100 * UNIT, 0),
        (THIRD, THIRD, 0, 1, 1, 0, 100 * UNIT, 100 * UNIT),
    ],
    changes.business_key_sensitivity: [
        *(
            (SECOND, key, corrections, 1, 2)
            for key, corrections in DETECTED_COUNTS_BY_KEY.items()
        ),
        *((THIRD, key, 1, 0, 0) for key in DETECTED_COUNTS_BY_KEY),
    ],
}


def to_decimal_multiset(rows):
    return to_multiset(
        [Decimal(str(value)) if isinstance(value, float) else value for value in row]
        for row in rows
    )


def name_of(query):
    return query.__name__


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("few_rows")
    write_rows(
        data_dir / "snapshot_rows.parquet",
        (dict(zip(SNAPSHOT_ROWS_SCHEMA.names, r)) for r in RAW_ROWS),
        SNAPSHOT_ROWS_SCHEMA,
    )
    write_rows(data_dir / "movement_history.parquet", HISTORY_ROWS, HISTORY_SCHEMA)
    return str(data_dir)


@pytest.fixture(scope="module")
def three_days(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("three_days")
    rows = (
        row | {"file_name": str(day), "amount": row["amount"] and row["amount"] * UNIT}
        for day in (1, 2, 3)
        for row in make_snapshot_rows(day)
    )
    write_rows(data_dir / "snapshot_rows.parquet", rows, SNAPSHOT_ROWS_SCHEMA)
    history_df = build_history_from_series(
        read_clean_rows(spark, str(data_dir)),
        read_snapshot_series(spark, str(data_dir)),
    )
    history_df.write.parquet(str(data_dir / "movement_history.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "query", EXPECTED_PROFILES | EXPECTED_FLOW_REPORTS, ids=name_of
)
def test_profiles_and_flow_reports_match_expected(spark, few_rows, query):
    assert to_multiset(query(spark, few_rows)) == to_decimal_multiset(
        (EXPECTED_PROFILES | EXPECTED_FLOW_REPORTS)[query]
    )


@pytest.mark.parametrize("query", EXPECTED_CHANGE_REPORTS, ids=name_of)
def test_change_reports_match_expected(spark, three_days, query):
    assert to_multiset(query(spark, three_days)) == to_decimal_multiset(
        EXPECTED_CHANGE_REPORTS[query]
    )


def test_infers_day_first_order_when_first_field_exceeds_12(spark, few_rows):
    assert to_multiset(infer_date_order(read_raw_rows(spark, few_rows))) == to_multiset(
        [(FIRST, march_date(20), 1, 13, 3, 1, 0, "day_first")]
    )


def test_detects_inflow_to_outflow_change_as_key_edit(spark, three_days):
    candidates_df = history.key_edit_candidates(spark, three_days).drop(
        "old_row_hash", "new_row_hash"
    )
    assert to_multiset(candidates_df) == to_multiset(
        [(SECOND, "key edited", 90 * UNIT, "type", "entrada", "salida")]
    )
