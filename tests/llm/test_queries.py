"""Test the corpus queries against SQL or plain Python references, and the pipeline stage by stage."""

import pickle
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapledger.llm import queries
from snapledger.llm.toxicity import held_out
from snapledger.sources.scratch import materialize_as_table
from snapledger.sources.tables import read_table, table_path
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    add_dirty_rows_and_columns,
)
from tests.support import to_multiset

QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.piece_ids,
    queries.repeated_bytes,
    queries.page_languages,
]


def copy_tables(spark, source_dir, target_dir, **transforms):
    for name in ("documents", "labels", "pages", "embeddings"):
        transforms.get(name, lambda df: df)(
            read_table(spark, source_dir, name)
        ).write.parquet(table_path(target_dir, name))
    return str(target_dir)


@pytest.fixture(scope="module")
def sample_dir(spark, small_dir, tmp_path_factory):
    """Copy the sample tables, adding nulls, a source too small for its weight, and duplicate embeddings."""
    column_overrides = {
        "text": F.expr("if(doc_id % 23 = 0, NULL, text)"),
        "source": F.expr(
            "CASE WHEN doc_id = 1 THEN 'a' WHEN doc_id % 17 > 0 THEN source END"
        ),
    }
    return copy_tables(
        spark,
        small_dir,
        tmp_path_factory.mktemp("corpus"),
        documents=lambda df: df.withColumns(column_overrides),
        embeddings=lambda df: df.union(
            df.selectExpr(
                "vec_id + 1000",
                "transform(embedding, x -> float(x + vec_id % 5 / 100))",
                "label",
            )
        ),
    )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_data, tmp_path
):
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    large_dir = sample_data / "sf0.1"
    data_dir = copy_tables(
        spark,
        large_dir,
        tmp_path,
        labels=lambda df: df.withColumn("toxic", flipped_label),
    )
    true_labels_df = read_table(spark, large_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(true_labels_df, "doc_id")
    )
    confusion_matrix = to_multiset(scored_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_each_pipeline_stage_transforms_the_previous_stage_output(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = results[name] = materialize_as_table(stage(spark, docs, medium_dir))
    non_toxic, exact_deduped, near_deduped = (
        {
            doc_id: text
            for doc_id, (text,) in collect_by_id(results[name], "text").items()
        }
        for name, _ in corpus_pipeline.STAGES[:3]
    )

    labels = collect_by_id(read_table(spark, medium_dir, "labels"), "toxic")
    outcome_counts = to_multiset(
        (toxic, doc_id in non_toxic) for doc_id, (toxic,) in labels.items()
    )
    assert outcome_counts[1, False] > 5 * outcome_counts[1, True]
    assert outcome_counts[0, True] > 100 * outcome_counts[0, False]
    assert exact_deduped.keys() == {
        doc_id
        for doc_id, row in brute_force.find_exact_duplicate_groups(non_toxic).items()
        if row[2]
    }
    assert near_deduped.keys() == {
        doc_id
        for doc_id, row in brute_force.find_near_duplicate_groups(
            exact_deduped, 5, 80
        ).items()
        if row[2]
    }
    assert len(non_toxic) > len(exact_deduped) > len(near_deduped)
    sample_counts = to_multiset(results["source_mix"].select("doc_id"))
    assert {doc_id for (doc_id,) in sample_counts} < near_deduped.keys()
    assert max(sample_counts.values()) in (2, 3)
    assert (
        to_multiset(
            results["sentencepiece"].filter("parity AND round_trip").select("doc_id")
        )
        == sample_counts
    )


def test_stages_handle_dirty_rows_and_preserve_extra_columns(spark, small_dir):
    docs = materialize_as_table(
        add_dirty_rows_and_columns(
            make_documents_df(
                spark,
                make_edge_case_texts(),
                source=lambda doc_id: None if doc_id % 2 else "a",
            )
        )
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_dir)
        assert result.dtypes == docs.dtypes
        assert set() < set(to_multiset(result)) <= set(to_multiset(docs))
    assert corpus_pipeline.tokenize(spark, docs, small_dir).count() == docs.count()
