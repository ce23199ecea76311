"""Test near-duplicate detection and connected components against brute-force reference implementations."""

import random

import pytest

from snapledger.llm import chosen_path, near_dedup
from snapledger.llm.chosen_path import (
    ChosenPathConfig,
    compute_signatures,
    find_candidate_clusters,
)
from snapledger.llm.components import connected_components
from snapledger.llm.corpus import select_hashed_texts
from snapledger.llm.near_dedup import find_near_duplicates
from snapledger.operators import frames
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    make_edge_case_texts,
    generate_words,
    add_dirty_rows_and_columns,
)
from tests.support import get_physical_plan


def make_near_duplicate_clusters(rng):
    """Return texts by id forming a tight cluster, a cluster with similarities near the threshold, and a long chain."""
    tight_base = generate_words(rng, 150)
    loose_base = generate_words(rng, 150)
    chain = [generate_words(rng, 100)]
    for _ in range(70):
        chain.append(
            replace_random_words(
                rng, chain[-1], rng.choice([1, 2, 2, 2, 2, 2, 2, 2, 3])
            )
        )
    variants = [
        *(replace_random_words(rng, tight_base, 1) for _ in range(40)),
        *(replace_random_words(rng, loose_base, rng.randint(2, 3)) for _ in range(40)),
    ]
    texts = [" ".join(words) for words in (*variants, *chain)]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=1000))


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80), (1, 100)])
def test_duplicate_groups_match_brute_force(spark, words, percent):
    texts = make_edge_case_texts() | make_near_duplicate_clusters(random.Random(words))
    result = find_near_duplicates(
        add_dirty_rows_and_columns(make_documents_df(spark, texts)),
        words,
        percent / 100,
    )
    assert collect_by_id(result) == brute_force.find_near_duplicate_groups(
        texts, words, percent
    )


def test_nodes_and_groups_too_large_for_one_task_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = make_near_duplicate_clusters(random.Random(0))
    config = ChosenPathConfig(recall=0.99999, depth=2, leaf_size=6)
    result = find_near_duplicates(
        make_documents_df(spark, texts), 3, 0.85, config, block_size=3
    )
    assert collect_by_id(result) == brute_force.find_near_duplicate_groups(texts, 3, 85)


def test_matches_pairs_at_the_threshold_but_not_below(spark):
    def make_pair(pair_id, overlap):
        return ([f"{pair_id}-{n}" for n in range(size)] for size in (100, overlap))

    word_lists = [
        words
        for pair_id in range(600)
        for words in make_pair(pair_id, 85 if pair_id < 500 else 84)
    ]
    kept_by_id = collect_by_id(
        find_near_duplicates(
            make_documents_df(spark, dict(enumerate(map(" ".join, word_lists)))),
            1,
            0.85,
        ),
        "kept",
    )
    assert [
        doc_id for doc_id, (is_kept,) in sorted(kept_by_id.items()) if not is_kept
    ] == list(range(1, 1000, 2))


@pytest.mark.parametrize(
    ("edits", "most_sent"),
    [(1, 2100), (3, 4500)],
    ids=["close to each other", "to the original"],
)
def test_large_duplicate_cluster_avoids_pairwise_comparison(
    spark, monkeypatch, edits, most_sent
):
    rng = random.Random(1)
    row_counts = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda tiles, check: row_counts.append(tiles.count())
        or original_links(tiles, check),
    )
    base_words = generate_words(rng, 120)
    docs = make_documents_df(
        spark,
        {
            n: " ".join(replace_random_words(rng, base_words, 0 if n == 777 else edits))
            for n in range(2000)
        },
    )
    result = find_near_duplicates(
        docs, 3, 0.85, ChosenPathConfig(leaf_size=50), block_size=50
    )
    assert set(collect_by_id(result, "component_id").values()) == {(0,)}
    assert sum(row_counts) < most_sent


def test_sets_in_small_nodes_are_assigned_to_leaves_without_a_join(spark):
    rng = random.Random(3)
    texts = {n: " ".join(generate_words(rng, 100)) for n in range(20)}
    signatures_df = compute_signatures(
        select_hashed_texts(make_documents_df(spark, texts | {20: texts[0]})),
        3,
        0.85,
        ChosenPathConfig(),
    )
    candidates_df = find_candidate_clusters(signatures_df, 0.85, ChosenPathConfig())
    assert "Join" not in get_physical_plan(candidates_df)
    assert {(row.doc_id, row.anchor) for row in candidates_df.collect()} == {
        (0, 0),
        (20, 0),
    }


@pytest.mark.parametrize("depth", [1, 4])
def test_identical_paths_are_deduplicated_during_tree_traversal(
    spark, monkeypatch, depth
):
    joined_dfs = []

    def spy_look_up(*args):
        joined_dfs.append(frames.look_up(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(chosen_path, "look_up", spy_look_up)
    # The paths of the last two sets diverge from the others at the deepest level.
    rows = [
        (n, bytes(32), [[7] * (depth - 1) + [7 if n < 100 else 8]]) for n in range(102)
    ]
    signatures_df = spark.createDataFrame(
        rows, "doc_id long, sketch binary, paths array<array<int>>"
    )
    candidates_df = find_candidate_clusters(
        signatures_df, 0.85, ChosenPathConfig(depth=depth, leaf_size=10)
    )
    assert sorted(candidates_df.select("doc_id", "anchor").collect()) == [
        (n, 0 if n < 100 else 100) for n in range(102)
    ]
    assert sum(df.count() for df in joined_dfs) <= 2 * len(rows) + 2 * depth


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicates(make_documents_df(spark, {})).collect() == []


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(2)
    nodes = rng.sample(range(-5000, 5000), 1200)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((9999, node) for node in nodes[400:700]),
    ]
    edges += [(rng.choice(nodes[700:]), rng.choice(nodes[700:])) for _ in range(300)]
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = brute_force.find_connected_components(
        connected_nodes, [edge for edge in edges if edge[0] != edge[1]]
    )
    assert collect_by_id(result) == {node: (root,) for node, root in expected.items()}
