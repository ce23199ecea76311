"""Test the removal of repeated passages and byte strings against a brute-force sliding-window reference."""

import os
import random
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.llm.substring_dedup import extend_seeds, remove_repeated_passages
from snapledger.llm.suffix_dedup import remove_repeated_bytes, repeated_suffixes
from snapledger.llm.suffix_sort import sort_suffixes
from snapledger.llm.winnowing import repeated_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    replace_random_words,
    make_edge_case_texts,
    generate_words,
    add_dirty_rows_and_columns,
)

parametrize_sharding = pytest.mark.parametrize(
    "shape", [{}, {"crowd": 2, "shard_bytes": 30_000}], ids=["usual", "crowded"]
)


def make_overlapping_texts():
    """Return edge-case texts, texts built from shared passages, and two-letter-alphabet texts with many random repeats."""
    rng = random.Random(0)
    passages = [generate_words(rng, length) for length in (8, 15, 19, 20, 21, 45, 120)]

    def make_fragment():
        words = replace_random_words(rng, rng.choice(passages), rng.randrange(2))
        return rng.choice(" \n").join(
            words[rng.randrange(3) :] + generate_words(rng, rng.randrange(3))
        )

    texts = [
        " ".join(make_fragment() for _ in range(rng.randrange(5))) for _ in range(200)
    ]
    texts += [
        " ".join(rng.choices("ab", weights=(9, 1), k=rng.randrange(150)))
        for _ in range(100)
    ]
    return make_edge_case_texts() | dict(enumerate(texts, start=1000))


@parametrize_sharding
@pytest.mark.parametrize("min_words", [1, 20, 50])
def test_removes_previously_seen_passages(spark, min_words, shape):
    texts = make_overlapping_texts()
    words_by_id = {
        doc_id: tuple(brute_force.words(text)) for doc_id, text in texts.items()
    }
    actual = collect_by_id(
        remove_repeated_passages(
            add_dirty_rows_and_columns(make_documents_df(spark, texts)),
            min_words,
            **shape,
        )
    )
    assert actual.keys() == texts.keys()
    for doc_id, repeat_mask in brute_force.flag_repeated_windows(
        words_by_id, min_words
    ).items():
        text, *stats = actual[doc_id]
        assert stats == [
            len(repeat_mask),
            sum(repeat_mask),
            brute_force.find_true_runs(repeat_mask),
        ]
        assert brute_force.words(text) == [
            word
            for word, is_repeat in zip(words_by_id[doc_id], repeat_mask)
            if not is_repeat
        ]
        assert any(repeat_mask) or text == (texts[doc_id] or "")


@parametrize_sharding
@pytest.mark.parametrize("min_bytes", [7, 100])
def test_removes_previously_seen_byte_strings(spark, min_bytes, shape):
    texts = make_overlapping_texts()
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = {
        doc_id: (
            bytes(
                b
                for b, is_repeat in zip(bytes_by_id[doc_id], repeat_mask)
                if not is_repeat
            ),
            len(repeat_mask),
            sum(repeat_mask),
            runs,
        )
        for doc_id, repeat_mask in brute_force.flag_repeated_windows(
            bytes_by_id, min_bytes
        ).items()
        for runs in [brute_force.find_true_runs(repeat_mask)]
    }
    assert (
        collect_by_id(
            remove_repeated_bytes(
                add_dirty_rows_and_columns(make_documents_df(spark, texts)),
                min_bytes,
                **shape,
            )
        )
        == expected
    )


@parametrize_sharding
@pytest.mark.parametrize(
    ("remove", "length"), [(remove_repeated_passages, 20), (remove_repeated_bytes, 100)]
)
def test_result_is_unchanged_when_anchor_groups_span_arrow_batches(
    spark, remove, length, shape
):
    docs = make_documents_df(
        spark, dict(make_overlapping_texts().items() - make_edge_case_texts().items())
    )
    expected = collect_by_id(remove(docs, length, **shape))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        assert collect_by_id(remove(docs, length, **shape)) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(
    "find",
    [
        partial(extend_seeds, min_words=3, reach=2),
        partial(repeated_suffixes, min_bytes=6),
    ],
)
def test_hot_key_is_processed_in_bounded_batches(find):
    # Simulate a hash collision: two different windows share the same key.
    common_fields = {"anchor": 1, "start": 0, "windows": 1, "anchor_offset": 0}
    rows = [
        {**common_fields, "doc_id": n, "content": b"a b c " if n % 750 else b"a b d "}
        for n in range(1, 5001)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(100)
    batch_sizes = []
    spans = repeated_spans(
        batches, lambda segments: batch_sizes.append(len(segments)) or find(segments)
    )
    assert [n for batch in spans for n in batch["doc_id"].to_pylist()] == [
        n for n in range(2, 5001) if n != 750
    ]
    assert max(batch_sizes) == 102


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("texts", [{}, {1: None}, {1: "short", 2: "short"}])
def test_removes_nothing_from_texts_shorter_than_the_window(spark, remove, texts):
    assert collect_by_id(
        remove(make_documents_df(spark, texts)), "n_removed"
    ) == dict.fromkeys(texts, (0,))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\x00ab"), min_size=1, max_size=70).map(bytes),
    st.integers(1, 70),
    st.integers(0, 70),
)
def test_suffix_sort_is_stable_despite_hash_collisions(data, depth, split_index):
    starts = np.arange(len(data))
    bucket_bounds = np.unique([0, min(split_index, len(data)), len(data)])
    lengths = np.minimum(len(data) - starts, depth)
    # With hash base 1, all anagrams collide.
    bases = [1, 0x9E3779B97F4A7C15]
    order, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, lengths, bucket_bounds, bases
    )
    suffixes = [data[start : start + depth] for start in starts]
    for bucket_start, bucket_end in pairwise(bucket_bounds):
        expected_order = sorted(
            range(bucket_start, bucket_end), key=suffixes.__getitem__
        )
        assert order[bucket_start:bucket_end].tolist() == expected_order
        expected_lcp = [
            len(os.path.commonprefix([suffixes[a], suffixes[b]]))
            for a, b in pairwise(expected_order)
        ]
        assert lcp[bucket_start:bucket_end].tolist() == [0, *expected_lcp]


def test_suffix_sort_raises_when_every_hash_base_collides():
    data = np.frombuffer(b"baab", np.uint8)
    starts = np.array([0, 2])
    with pytest.raises(ArithmeticError):
        sort_suffixes(data, starts, np.array([2, 2]), np.array([0, 2]), bases=[1])
