"""Tests that compare approximate aggregates and fingerprints with exact results computed in Python."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from snapledger.operators.history import corrections
from snapledger.operators.normalize import normalize
from snapledger.profiling.keys import compute_content_fingerprints
from snapledger.profiling.sketches import TEXT_COLUMNS
from snapledger.queries import deliveries, estimates
from snapledger.queries.inputs import (
    read_clean_rows,
    read_raw_rows,
    read_stored_history,
)
from snapledger.schema import BUSINESS_KEY, DATA_COLUMNS, SNAPSHOT_ROWS_SCHEMA
from snapledger.sources.tables import local_table
from tests.support import movement


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return read_clean_rows(spark, data_dir).toArrow().to_pylist()


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def assert_quantile(estimate, probability, values):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (probability + 0.005) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (probability - 0.005) * len(
        values
    )


def test_cardinalities_are_within_five_percent(spark, data_dir, clean):
    rows_by_file = {**group_rows(clean, "file_name"), (None,): clean}
    for row in estimates.approx_profile_cardinalities(spark, data_dir).collect():
        rows = rows_by_file.pop((row.file_name,))
        client_ids = {record["client_id"] for record in rows} - {None}
        exact_counts = [
            len(client_ids),
            len(group_rows(rows, *BUSINESS_KEY)),
            len(group_rows(rows, *DATA_COLUMNS)),
        ]
        assert row.row_count == len(rows)
        assert [row.clients, row.business_keys, row.contents] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )
    assert not rows_by_file


def test_amount_quantile_rank_error_is_within_half_a_percent(spark, data_dir, clean):
    groups = group_rows(
        (row for row in clean if row["amount"] is not None), "file_name", "type"
    )
    for row in estimates.approx_amount_quantiles(spark, data_dir).collect():
        amounts = [record["amount"] for record in groups.pop((row.file_name, row.type))]
        assert row.amounts == len(amounts)
        for percentile in (1, 25, 50, 75, 99):
            assert_quantile(row[f"p{percentile:02d}"], percentile / 100, amounts)
    assert not groups


def test_correction_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    corrections_df = corrections(read_stored_history(spark, data_dir)).filter(
        "amount <> old_amount"
    )
    groups = group_rows(corrections_df.collect(), "valid_from", "product")
    for row in estimates.approx_correction_medians(spark, data_dir).collect():
        amount_changes = [
            abs(record.amount - record.old_amount)
            for record in groups.pop((row.load_date, row.product))
        ]
        assert row.corrections == len(amount_changes)
        assert_quantile(row.median_change, 0.5, amount_changes)
        assert_quantile(row.p90_change, 0.9, amount_changes)
    assert not groups


def test_overlap_approximates_jaccard_similarity_for_every_file_pair(
    spark, data_dir, clean
):
    rows_by_file = {
        name: rows for (name,), rows in group_rows(clean, "file_name").items()
    }
    distinct_rows = {
        name: set(group_rows(rows, *DATA_COLUMNS))
        for name, rows in rows_by_file.items()
    }
    pairs = sorted(estimates.approx_snapshot_overlap(spark, data_dir).collect())
    assert [pair[:2] for pair in pairs] == list(combinations(sorted(rows_by_file), 2))
    for file_a, file_b, row_count_a, row_count_b, similarity in pairs:
        assert (row_count_a, row_count_b) == (
            len(rows_by_file[file_a]),
            len(rows_by_file[file_b]),
        )
        assert similarity == pytest.approx(
            len(distinct_rows[file_a] & distinct_rows[file_b])
            / len(distinct_rows[file_a] | distinct_rows[file_b]),
            abs=0.05,
        )


def test_finds_all_frequent_values_and_excludes_rare_ones(spark, data_dir):
    raw_rows = read_raw_rows(spark, data_dir).toArrow().to_pylist()
    exact_counts = Counter(
        (column, row[column])
        for row in raw_rows
        for column in TEXT_COLUMNS
        if row[column] is not None
    )
    estimated_counts = {
        row[:2]: row.estimated_rows
        for row in estimates.approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * len(raw_rows)
    } <= set(estimated_counts)
    for value, estimate in estimated_counts.items():
        assert (
            exact_counts[value]
            >= 0.005 * len(raw_rows)
            >= abs(estimate - exact_counts[value])
        )


def test_fingerprints_match_iff_row_multisets_match(spark, data_dir, clean):
    multisets = {
        name: {
            content: len(duplicates)
            for content, duplicates in group_rows(rows, *DATA_COLUMNS).items()
        }
        for (name,), rows in group_rows(clean, "file_name").items()
    }
    fingerprint_rows = deliveries.snapshot_content_fingerprints(
        spark, data_dir
    ).collect()
    expected_first_copies = {
        name: min(other for other in multisets if multisets[other] == multisets[name])
        for name in multisets
    }
    assert {
        row.file_name: row.first_copy for row in fingerprint_rows
    } == expected_first_copies


def test_fingerprint_ignores_order_and_case_but_not_duplicates_or_null_position(spark):
    row_a = movement("A", 1.0, description=None, commercial_name="x")
    row_b = movement("B", 2.0)
    rows_by_file = {
        "1": [row_a, row_a, row_b],
        "2 respelled": [row_b | {"type": "IN"}, row_a, row_a],
        "3 other copies": [row_a, row_b, row_b],
        "4 null moved": [
            row_a,
            row_a | {"description": "x", "commercial_name": None},
            row_b,
        ],
    }
    raw_df = local_table(
        spark,
        [
            row | {"file_name": name}
            for name in rows_by_file
            for row in rows_by_file[name]
        ],
        SNAPSHOT_ROWS_SCHEMA,
    )
    resends_df = compute_content_fingerprints(
        normalize(raw_df, keep=["file_name"])
    ).filter("is_resend")
    assert [(row.file_name, row.first_copy) for row in resends_df.collect()] == [
        ("2 respelled", "1")
    ]
