"""Test embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from snapledger.llm import embedding_dedup
from snapledger.llm.embedding_dedup import (
    CollisionSearchConfig,
    count_collisions,
    find_embedding_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, add_dirty_rows_and_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def capture_step_inputs(step_name, monkeypatch):
    """Spy on a search step and return a list that records the input DataFrame of each call."""
    captured = []
    original_step = getattr(embedding_dedup, step_name)
    monkeypatch.setattr(
        embedding_dedup,
        step_name,
        lambda *args: captured.append(args[0]) or original_step(*args),
    )
    return captured


@pytest.mark.parametrize("block_size", [8, 1024])
def test_degrees_and_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 16))
    clustered = [
        (centroids[min(n % 20, 11)] + rng.normal(0, 0.13, 16)).tolist()
        for n in range(400)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None] * 16,
        [1.0, math.nan],
        [1.0, math.inf],
        [1e300, 1e300],
        [1e-300] * 2,
        clustered[0],
    ]
    embeddings = [*clustered, *edge_cases * 6]
    rows = [
        (7 * n - 50, vector, None if n % 11 == 0 else n % 2)
        for n, vector in enumerate(embeddings)
    ]
    config = CollisionSearchConfig(recall=0.999999, block_size=block_size)
    result = find_embedding_duplicates(
        add_dirty_rows_and_columns(make_vectors_df(spark, rows), "vec_id"),
        0.98,
        "label",
        config,
    )
    assert collect_by_id(result) == brute_force.find_embedding_duplicate_groups(
        rows, 0.98
    )


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(2200):
        first, orthogonal = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        cosine = 0.980001 if pair_id < 2000 else 0.979999
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, first.tolist(), 0),
            (2 * pair_id + 1, (3 * second).tolist(), 1),
        ]
    result = find_embedding_duplicates(
        make_vectors_df(spark, rows),
        search=CollisionSearchConfig(recall=0.95, block_size=128),
    )
    dropped_ids = [row.vec_id for row in result.filter("NOT kept").collect()]
    assert len(dropped_ids) >= 0.94 * 2000
    assert max(dropped_ids) < 4000


def test_large_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    search_inputs = capture_step_inputs("_suspects", monkeypatch)
    centroid = rng.standard_normal(16)
    rows = [
        (
            n,
            (centroid + rng.normal(0, 0.03 if n % 100 else 0.2, 16)).tolist(),
            n % 3 // 2,
        )
        for n in range(900)
    ]
    result = find_embedding_duplicates(
        make_vectors_df(spark, rows),
        0.98,
        "label",
        CollisionSearchConfig(recall=0.999999, block_size=20),
    )
    assert collect_by_id(result) == brute_force.find_embedding_duplicate_groups(
        rows, 0.98
    )
    assert search_inputs[0].filter("turn = 0").count() < 2 * len(rows)


def test_only_vectors_in_candidate_pairs_are_fetched_for_verification(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    verification_inputs = capture_step_inputs("_verified_links", monkeypatch)
    distinct_vectors = rng.standard_normal((600, 128))
    vectors = np.vstack(
        [distinct_vectors, distinct_vectors[:20] + rng.normal(0, 0.1, (20, 128))]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    result = find_embedding_duplicates(
        make_vectors_df(spark, rows), search=CollisionSearchConfig(block_size=64)
    )
    assert collect_by_id(result.filter("NOT kept"), "component_id") == {
        600 + n: (n,) for n in range(20)
    }
    assert sorted(row.vec_id for row in verification_inputs[0].collect()) == [
        *range(20),
        *range(600, 620),
    ]


def test_collisions_are_counted_in_query_centered_windows():
    rng = np.random.default_rng(2)
    queries = rng.integers(0, 9, (40, 32))
    points = rng.integers(0, 9, (256, 32))
    assert (
        count_collisions(queries, points, 2)
        == (np.abs(queries[:, None] - points) <= 2).sum(axis=2)
    ).all()


def test_empty_table_returns_no_groups(spark):
    assert (
        find_embedding_duplicates(make_vectors_df(spark, []), within="label").collect()
        == []
    )
