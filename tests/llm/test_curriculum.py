"""Test the source mix against hand-computed targets, and its training order against the schedules."""

from collections import Counter

import pytest

from snapledger.llm.curriculum import (
    restore_stored_order,
    build_training_mix,
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    add_dirty_rows_and_columns,
)
from tests.support import to_multiset, get_physical_plan


def make_schedules_df(spark, **weights_by_source):
    rows = [
        (source, [float(weight) for weight in weights])
        for source, weights in weights_by_source.items()
    ]
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def make_corpus_df(spark, **doc_counts):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents_df(
        spark,
        dict.fromkeys(range(len(sources)), "word " * 10),
        source=sources.__getitem__,
    )


def test_shortfall_of_capped_sources_is_redistributed_iteratively(spark):
    docs = make_corpus_df(spark, tiny=2, small=9, large=59, other=20, unlisted=10)
    plan = plan_curriculum(
        docs,
        make_schedules_df(
            spark, tiny=[5], small=[2], large=[1, 5], other=[1], absent=[9]
        ),
    )
    totals = plan.groupBy("source", "target").sum("taken").collect()
    # "tiny" is capped at 60 words. "small" would then get 313 but is capped at 270; the remaining 670 are split 3:1.
    expected_targets = {
        "tiny": 60,
        "small": 270,
        "large": 502.5,
        "other": 167.5,
        "unlisted": 0,
    }
    assert {source: target for source, target, _ in totals} == pytest.approx(
        expected_targets
    )
    assert all(abs(sampled_words - target) <= 5 for _, target, sampled_words in totals)
    assert plan.filter("taken > 3 * size OR taken != size * size(positions)").isEmpty()


def test_training_order_follows_schedules(spark, tmp_path):
    docs = make_corpus_df(spark, early=600, late=600, middle=600)
    plan = plan_curriculum(
        docs,
        make_schedules_df(spark, early=[2, 0], late=[0, 2], middle=[0, 0, 4, 0, 0]),
    )
    rows = build_training_order(plan).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for progress, middle_share in (
        (0.25, 0),
        (0.375, 1 / 8),
        (0.5, 1 / 2),
        (0.8, 1),
        (1, 1),
    ):
        source_counts = Counter(row.source for row in rows if row.position <= progress)
        expected_shares = {
            "early": 1 - (1 - progress) ** 2,
            "late": progress**2,
            "middle": middle_share,
        }
        assert all(
            abs(source_counts[source] - 600 * share) <= 1
            for source, share in expected_shares.items()
        )
    assert "rangepartitioning(position" in get_physical_plan(build_training_order(plan))
    build_training_mix(docs, plan).write.option("maxRecordsPerFile", 250).parquet(
        str(tmp_path / "mix")
    )
    restored_df = restore_stored_order(
        spark.read.parquet(str(tmp_path / "mix"))
    ).select("sequence", "doc_id")
    assert to_multiset(restored_df) == to_multiset(
        enumerate(row.doc_id for row in rows)
    )


def test_schedules_are_assigned_round_robin_in_code_point_order(spark):
    sources = [
        None,
        "é",
        "b",
        "B",
        "a10",
        "a2",
        "",
        *(f"n{number:03d}" for number in range(200)),
    ]
    docs = make_documents_df(
        spark, dict.fromkeys(range(len(sources)), "x"), source=sources.__getitem__
    )
    expected = {
        source: ([(5, 2, 1)[index % 3]],)
        for index, source in enumerate([*sorted(sources[1:]), None])
    }
    assert (
        collect_by_id(assign_schedules_round_robin(docs, [[5], [2], [1]])) == expected
    )


def test_plan_is_unaffected_by_dirty_rows_and_repartitioning(spark):
    texts = make_edge_case_texts()
    docs = make_documents_df(
        spark,
        texts,
        source=lambda doc_id: (
            [None, "a", "b", "c"][doc_id % 4] if texts[doc_id] else "wordless"
        ),
    )
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs))
    assert collect_by_id(plan, "size") == {
        doc_id: (len(brute_force.words(text)),) for doc_id, text in texts.items()
    }
    assert plan.filter("size = 0 AND size(positions) > 0").isEmpty()
    dirty_df = add_dirty_rows_and_columns(docs).repartition(7)
    assert collect_by_id(
        plan_curriculum(dirty_df, assign_schedules_round_robin(dirty_df))
    ) == collect_by_id(plan)
    mix_df = build_training_mix(dirty_df, plan)
    assert mix_df.columns == dirty_df.columns
    assert to_multiset(mix_df.select("doc_id")) == to_multiset(
        build_training_order(plan).select("doc_id")
    )


def test_empty_corpus_returns_empty_plan_and_negative_weights_raise(spark):
    docs = make_corpus_df(spark, a=1)
    assert (
        plan_curriculum(
            docs.limit(0), assign_schedules_round_robin(docs.limit(0))
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        plan_curriculum(docs, make_schedules_df(spark, a=[2, -1]))
