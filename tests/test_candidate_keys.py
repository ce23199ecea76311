"""Test candidate key profiling against counts computed in plain Python."""

import random

import pytest

from snapledger.profiling.keys import CANDIDATE_KEYS, candidate_keys
from snapledger.schema import SNAPSHOT_ROWS_SCHEMA
from snapledger.sources.tables import local_table
from tests.support import to_multiset, get_physical_plan


@pytest.mark.parametrize(
    "keys",
    [CANDIDATE_KEYS, [("type",), ("fund", "type", "date")], [("fund",), ("type",)]],
)
def test_counts_distinct_keys_per_file_including_nulls(spark, keys):
    rng = random.Random(0)
    rows = [
        {
            "file_name": rng.choice("ab"),
            **{name: rng.choice([None, "", "x"]) for name in CANDIDATE_KEYS[-1]},
        }
        for _ in range(400)
    ]
    values_by_group = {
        (file_name, ",".join(key)): [
            tuple(row[name] for name in key)
            for row in rows
            if row["file_name"] == file_name
        ]
        for file_name in "ab"
        for key in keys
    }
    expected = [
        (*group, len(set(values)), len(values) - len(set(values)))
        for group, values in values_by_group.items()
    ]
    assert to_multiset(
        candidate_keys(local_table(spark, rows, SNAPSHOT_ROWS_SCHEMA), keys)
    ) == to_multiset(expected)


def test_nested_keys_use_single_window_without_expand(spark):
    plan = get_physical_plan(
        candidate_keys(local_table(spark, [{"file_name": "a"}], SNAPSHOT_ROWS_SCHEMA))
    )
    assert "Expand" not in plan
    assert plan.count("Window [") == 1
