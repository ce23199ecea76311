"""Tests for linking ambiguous deletes and inserts, using greedy matching over all candidate pairs as the reference."""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.matching import ambiguous
from snapledger.matching.nearest import UNKNOWN_GAP, match_block
from snapledger.queries.history import resolve_ambiguous_corrections
from snapledger.queries.inputs import read_stored_history
from snapledger.schema import BUSINESS_KEY, DETAIL_COLUMNS, HISTORY_SCHEMA
from snapledger.sources.tables import local_table
from tests.support import to_multiset, march_date, make_history_row


def compute_greedy_matches(history):
    groups = {}
    for row in history:
        key = tuple(row[name] for name in ("valid_from", *BUSINESS_KEY))
        if None not in key:
            groups.setdefault(key, {}).setdefault(row["operation"], []).append(row)
    for (snapshot_date, client_id, *_), rows_by_operation in groups.items():
        candidates, matched_hashes = [], set()
        for old, new in product(
            rows_by_operation.get("DELETE", []), rows_by_operation.get("INSERT", [])
        ):
            equal_count = sum(old[name] == new[name] for name in DETAIL_COLUMNS)
            amount_gap = (
                None
                if None in (old["amount"], new["amount"])
                else abs(old["amount"] - new["amount"])
            )
            if equal_count:
                candidates.append(
                    (
                        -equal_count,
                        amount_gap is None,
                        amount_gap,
                        old["row_hash"],
                        new["row_hash"],
                    )
                )
        for negated_equal_count, _, amount_gap, *hashes in sorted(candidates):
            if matched_hashes.isdisjoint(hashes):
                matched_hashes.update(hashes)
                yield snapshot_date, *hashes, client_id, -negated_equal_count, amount_gap


def make_single_key_history(details):
    return [
        make_history_row(
            f"{index * 37 % 1009}",
            operation,
            2,
            amount=amount,
            description=description,
            commercial_name=entity,
        )
        for index, (operation, amount, description, entity) in enumerate(details)
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["DELETE", "INSERT"]),
            st.none() | st.integers(-6, 6),
            st.sampled_from([None, "a", "b", "c"]),
            st.sampled_from([None, "a", "b"]),
        ),
        max_size=30,
    )
)
def test_block_matching_agrees_with_greedy_reference(details):
    history = make_single_key_history(details)
    single_block_fields = {"group": "", "min_equal": 1, "reach": UNKNOWN_GAP}
    rows = [
        {
            **row,
            **single_block_fields,
            "is_old": operation == "DELETE",
            "cents": amount,
            "entity": entity,
        }
        for row, (operation, amount, _, entity) in zip(history, details)
    ]
    assert to_multiset(match_block(rows)) == to_multiset(
        ("", old, new, equal_count, UNKNOWN_GAP if gap is None else gap)
        for _, old, new, _, equal_count, gap in compute_greedy_matches(history)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_query_agrees_with_greedy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_greedy_matches(read_stored_history(spark, data_dir).collect())
    assert to_multiset(resolve_ambiguous_corrections(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("rows_per_task", "largest_group"), [(1, 8), (12, 50)])
def test_groups_exceeding_rows_per_task_agree_with_greedy_reference(
    spark, rows_per_task, largest_group
):
    rng = random.Random(rows_per_task)
    history = []
    # Row hashes repeat across loads, as they do when rows are deleted and reinserted.
    for load_index in range(150):
        amounts = rng.choice(
            [[None, 1, 1, 2, 3, 5, 8], [None, *range(200)], [4, 6], [None, None, 9]]
        )
        domains = (
            ["DELETE", "INSERT"],
            amounts,
            [None, *"abcdef"][: rng.randint(1, 7)],
            [None, "a", "b"],
        )
        details = [
            [rng.choice(domain) for domain in domains]
            for _ in range(rng.randint(2, largest_group))
        ]
        history += [
            row | {"valid_from": march_date(1) + timedelta(load_index)}
            for row in make_single_key_history(details)
        ]
    links_df = ambiguous.link_ambiguous(
        local_table(spark, history, HISTORY_SCHEMA), rows_per_task
    )
    assert to_multiset(links_df) == to_multiset(compute_greedy_matches(history))


@pytest.mark.parametrize(
    ("details", "most_passes"),
    [
        (
            [("DELETE", Decimal("1.50"), "a", "b")] * 500
            + [("INSERT", 2, "a", "b")] * 300,
            1,
        ),
        ([(("DELETE", "INSERT")[n % 2], n**3 % 7919, "a", "b") for n in range(800)], 3),
        (
            [(("DELETE", "INSERT")[n % 2], None, f"text {n}", "b") for n in range(800)],
            1,
        ),
        (
            [
                (("DELETE", "INSERT")[n % 2], 5 + n % 2, f"text {n}", "ab"[n % 4 // 2])
                for n in range(800)
            ],
            1,
        ),
    ],
    ids=["copies", "spread amounts", "ties without amounts", "ties at one gap"],
)
def test_hot_key_is_matched_within_pass_limit(spark, monkeypatch, details, most_passes):
    calls, original_thin_out = [], ambiguous.thin_out
    monkeypatch.setattr(
        ambiguous,
        "thin_out",
        lambda *args: calls.append(args) or original_thin_out(*args),
    )
    history = make_single_key_history(details)
    links_df = ambiguous.link_ambiguous(
        local_table(spark, history, HISTORY_SCHEMA), rows_per_task=100
    )
    assert to_multiset(links_df) == to_multiset(compute_greedy_matches(history))
    assert 1 <= len(calls) <= most_passes
