"""Deduplicate byte substrings across the corpus using suffix arrays.

The suffix array is built in independent buckets, keyed by the winnowing anchor of each suffix's leading bytes.
Suffixes with a long common prefix therefore share a bucket, adjacent suffixes are shuffled as one text segment (a
"stretch"), and provably unique suffixes are never sorted. After sorting, equal prefixes are adjacent, earliest first.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapledger.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    byte_view,
    column_to_numpy,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from snapledger.llm.suffix_sort import sort_suffixes
from snapledger.llm.winnowing import (
    RepeatedSpans,
    UnitSequence,
    WinnowingConfig,
    remove_repeats,
)

# Bytes sorted per batch, small enough for their prefix hashes to fit in the CPU cache.
_MAX_BATCH_BYTES = 1 << 18
_OUTPUT_SCHEMA = "doc_id long, content binary, n_bytes long, n_removed long, repeats array<struct<start: long, end: long>>"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 4096, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position within the document, and may overlap. Matches never
    cross document boundaries and are evaluated against the original input.

    Returns one row per ``doc_id`` with the remaining ``content`` (binary, because a removal may split a multi-byte
    character), ``n_bytes`` (the input size), ``n_removed`` and ``repeats`` (maximal duplicate spans as end-exclusive
    byte offsets). Nothing is removed from null, empty or short texts, and duplicate rows with the same id do not
    count as repeats. ``crowd`` and ``shard_bytes`` are performance settings and do not affect the result.
    """
    config = WinnowingConfig(
        _to_byte_units, min_bytes, max(1, 2 * min_bytes // 5), crowd, shard_bytes
    )
    return remove_repeats(
        docs,
        config,
        partial(repeated_suffixes, min_bytes=min_bytes),
        _remove_repeated_bytes,
        _OUTPUT_SCHEMA,
    )


def repeated_suffixes(stretches: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Return a mask over all segment windows, marking those whose ``min_bytes`` bytes match an earlier window."""
    group_offsets = find_run_offsets(column_to_numpy(stretches, "anchor"))
    slices = slice_by_size(
        byte_view(stretches["content"])[1][group_offsets], _MAX_BATCH_BYTES
    )
    return np.concatenate(
        [
            _find_repeated_windows(
                stretches[group_offsets[s.start] : group_offsets[s.stop]], min_bytes
            )
            for s in slices
        ]
    )


def _find_repeated_windows(stretches: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    data, offsets = byte_view(stretches["content"])
    lengths = np.diff(offsets)
    window_counts = column_to_numpy(stretches, "windows")
    group_offsets = find_run_offsets(column_to_numpy(stretches, "anchor"))

    # Pass 1: sort only the longest suffix of each segment. If it fully matches an earlier one, so do the shorter ones.
    order, lcp = sort_suffixes(data, offsets[:-1], lengths, group_offsets)
    is_duplicate = np.zeros(len(stretches), bool)
    is_duplicate[order] = lcp == lengths[order]
    repeated_mask = np.repeat(is_duplicate, window_counts)

    # Pass 2: sort all suffixes of the remaining segments. They can only match if their anchor offsets are equal.
    group_ids = np.repeat(np.arange(len(group_offsets) - 1), np.diff(group_offsets))
    candidates = np.flatnonzero(
        ~is_duplicate & (segment_sums(~is_duplicate, group_offsets) > 1)[group_ids]
    )
    row_idx = np.repeat(candidates, window_counts[candidates])
    window_idx = concat_ranges(np.zeros_like(candidates), window_counts[candidates])
    bucket_keys = (
        group_ids[row_idx] * min_bytes
        + column_to_numpy(stretches, "anchor_offset")[row_idx]
        - window_idx
    )
    bucket_order = np.argsort(bucket_keys, kind="stable")
    row_idx = row_idx[bucket_order]
    window_idx = window_idx[bucket_order]
    order, lcp = sort_suffixes(
        data,
        offsets[row_idx] + window_idx,
        np.full(len(row_idx), min_bytes),
        find_run_offsets(bucket_keys[bucket_order]),
    )
    duplicate_idx = order[lcp == min_bytes]
    repeated_mask[
        lengths_to_offsets(window_counts)[row_idx[duplicate_idx]]
        + window_idx[duplicate_idx]
    ] = True
    return repeated_mask


def _to_byte_units(column: pa.ChunkedArray) -> UnitSequence:
    data, offsets = byte_view(column)
    return UnitSequence(data, offsets, data)


def _remove_repeated_bytes(documents: pa.Table, repeats: RepeatedSpans) -> pa.Table:
    data, offsets = byte_view(documents["text"])
    n_removed = segment_sums(repeats.end - repeats.start, repeats.bounds)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "content": build_binary_column(
                data[~repeats.covered(offsets)],
                lengths_to_offsets(np.diff(offsets) - n_removed),
            ),
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "repeats": repeats.column(),
        }
    )
