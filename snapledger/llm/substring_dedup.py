"""Deduplicate word passages across the corpus using seed-and-extend matching.

Positions that share a winnowing anchor are grouped as seeds. Each seed is extended left and right while the words
match, and a match that reaches the length threshold is a duplicate. Words are compared directly, so hash collisions
do not affect the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from snapledger.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    byte_view,
    column_to_numpy,
    offsets_to_segment_ids,
    find_run_offsets,
    split_words,
    segment_sums,
)
from snapledger.llm.hashing import hash_words
from snapledger.llm.winnowing import (
    RepeatedSpans,
    UnitSequence,
    WinnowingConfig,
    remove_repeats,
)

_OUTPUT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, crowd: int = 256, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position within the document, and the first is kept. Matches are
    evaluated against the original input. Words are split on ASCII whitespace and compared without normalization.

    Returns one row per ``doc_id`` with ``text`` (without the removed words and their trailing whitespace),
    ``n_words`` (the input word count), ``n_removed`` and ``repeats`` (maximal duplicate spans as end-exclusive word
    offsets). Nothing is removed from null, empty or short texts, and duplicate rows with the same id do not count as
    repeats. ``crowd`` and ``shard_bytes`` are performance settings and do not affect the result.
    """
    anchor_words = max(1, 2 * min_words // 5)
    config = WinnowingConfig(
        _to_word_units, min_words, anchor_words, crowd, shard_bytes
    )
    extend_fn = partial(
        extend_seeds, min_words=min_words, reach=min_words - anchor_words
    )
    return remove_repeats(
        docs, config, extend_fn, _remove_repeated_passages, _OUTPUT_SCHEMA
    )


def extend_seeds(seeds: pa.RecordBatch, min_words: int, reach: int) -> np.ndarray:
    """Return a mask over all seed windows, marking those that match an earlier seed with the same anchor.

    Each iteration extends the earliest active seed of every anchor against the later ones, then drops it. Seeds whose
    windows have all been matched are dropped too, since earlier seeds already cover them. Exact copies of a passage
    therefore take one iteration, and candidate pairs are never enumerated.
    """
    aligned_words = _align_words_on_anchors(seeds, reach, reach + min_words)
    # Windows are indexed by their start column. Every window contains the anchor, which is at column ``reach``.
    columns = np.arange(reach + 1)
    first_column = (reach - column_to_numpy(seeds, "anchor_offset"))[:, None]
    has_window = (columns >= first_column) & (
        columns < first_column + column_to_numpy(seeds, "windows")[:, None]
    )
    unmatched = has_window.copy()
    anchors = column_to_numpy(seeds, "anchor")
    active = np.arange(len(seeds))
    while len(active):
        group_offsets = find_run_offsets(anchors[active])
        earliest = np.repeat(active[group_offsets[:-1]], np.diff(group_offsets))
        later = active[active != earliest]
        earliest = earliest[active != earliest]
        is_match = aligned_words[later] == aligned_words[earliest]
        left_length = np.logical_and.accumulate(
            is_match[:, :reach][:, ::-1], axis=1
        ).sum(axis=1, keepdims=True)
        right_length = np.logical_and.accumulate(is_match[:, reach:], axis=1).sum(
            axis=1, keepdims=True
        )
        unmatched[later] &= (columns < reach - left_length) | (
            columns + min_words > reach + right_length
        )
        active = later[unmatched[later].any(axis=1)]
    return ~unmatched[has_window]


def _to_word_units(column: pa.ChunkedArray) -> UnitSequence:
    words = split_words(column)
    data, byte_offsets = byte_view(pc.binary_join_element_wise(words.values, b"", b" "))
    return UnitSequence(hash_words(words.values), words.bounds, data, byte_offsets)


def _align_words_on_anchors(
    seeds: pa.RecordBatch, anchor_column: int, width: int
) -> np.ndarray:
    """Return one row of word ids per seed, aligned on the anchor. Padding is unique per row, so it never matches."""
    words = split_words(seeds["content"])
    row_ids = offsets_to_segment_ids(words.bounds)
    shifts = anchor_column - column_to_numpy(seeds, "anchor_offset") - words.bounds[:-1]
    aligned = np.repeat(
        -1 - np.arange(len(seeds), dtype=np.int32)[:, None], width, axis=1
    )
    aligned[row_ids, np.arange(len(row_ids)) + shifts[row_ids]] = (
        words.values.dictionary_encode().indices.to_numpy()
    )
    return aligned


def _remove_repeated_passages(documents: pa.Table, repeats: RepeatedSpans) -> pa.Table:
    data, offsets = byte_view(documents["text"])
    words = split_words(documents["text"])
    doc_idx = offsets_to_segment_ids(repeats.bounds)
    word_starts = np.append(words.starts, len(data))
    first_word = words.bounds[doc_idx]
    byte_ends = np.minimum(word_starts[first_word + repeats.end], offsets[doc_idx + 1])
    byte_spans = RepeatedSpans(
        word_starts[first_word + repeats.start] - offsets[doc_idx],
        byte_ends - offsets[doc_idx],
        repeats.bounds,
    )
    output_lengths = np.diff(offsets) - segment_sums(
        byte_spans.end - byte_spans.start, repeats.bounds
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": build_binary_column(
                data[~byte_spans.covered(offsets)], lengths_to_offsets(output_lengths)
            ).view(pa.string()),
            "n_words": np.diff(words.bounds),
            "n_removed": segment_sums(repeats.end - repeats.start, repeats.bounds),
            "repeats": repeats.column(),
        }
    )
