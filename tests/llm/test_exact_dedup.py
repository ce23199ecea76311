"""Test exact deduplication against a brute-force grouping by text."""

import random

import pytest

from snapledger.llm.corpus import filter_kept_documents
from snapledger.llm.exact_dedup import ChunkingConfig, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_texts,
    add_dirty_rows_and_columns,
)


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(mean_bytes=16, digest_bits=1)],
    ids=["usual", "colliding"],
)
def test_duplicate_groups_match_brute_force(spark, chunking):
    rng = random.Random(1)
    texts = make_edge_case_texts() | {
        1000 + n: "".join(rng.choices("ab \n", k=rng.randrange(12))) for n in range(600)
    }
    result = find_exact_duplicates(
        add_dirty_rows_and_columns(make_documents_df(spark, texts)), chunking=chunking
    )
    assert collect_by_id(result) == brute_force.find_exact_duplicate_groups(texts)


def test_chunk_boundaries_are_content_defined():
    content = random.Random(2).randbytes(200_000)
    original, shifted, repeated = ChunkingConfig().cut(
        [content, b"inserted" + content, content]
    )
    assert b"".join(original) == content
    assert original == repeated
    assert len(set(original) - set(shifted)) <= 2
    assert all(256 <= len(chunk) <= 8192 for chunk in original[:-1])


def test_filter_keeps_the_evaluated_row_when_ids_are_duplicated(spark):
    docs = make_documents_df(spark, {1: "a", 2: "c"}).union(
        make_documents_df(spark, {1: "b", 2: "d"})
    )
    dedup_df = find_exact_duplicates(docs)
    kept_texts = collect_by_id(
        filter_kept_documents(add_dirty_rows_and_columns(docs), dedup_df), "text"
    )
    assert {
        doc_id: (brute_force.sha256(text),) for doc_id, (text,) in kept_texts.items()
    } == collect_by_id(dedup_df, "text_sha256")


def test_supports_whitespace_sensitive_comparison(spark):
    docs = make_documents_df(spark, {1: "a b", 2: "ab", 3: "a b"})
    assert collect_by_id(find_exact_duplicates(docs, ignored=b""), "keep_id") == {
        1: (1,),
        2: (2,),
        3: (1,),
    }
    assert find_exact_duplicates(docs.limit(0)).collect() == []
