"""Helpers for tasks that process Arrow batches as flat NumPy arrays.

Variable-length segments are stored contiguously in one array. As in Arrow, their ``offsets`` hold the start of
each segment, followed by the end of the last one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc


class TokenizedTexts(NamedTuple):
    """Tokenizer output: words (``values``), their byte offsets (``starts``) and per-text word offsets (``bounds``)."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


def memoize_by_word(
    compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
) -> Callable[[pa.Array], pa.Array]:
    """Memoize a function over an array of distinct words, so that it is only evaluated for cache misses.

    The cache stops growing at ``max_bytes``; the frequent words are already cached by then.
    """
    cached_words: list[pa.Array] = []
    cached_values: list[pa.Array] = []

    def memoized(words: pa.Array) -> pa.Array:
        indices = pc.index_in(pa.chunked_array(cached_words, words.type), words)
        hit_indices = indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        new_values = compute(new_words)
        hit_values = pa.chunked_array(cached_values, new_values.type).filter(
            indices.is_valid()
        )
        if (
            sum(
                chunk.nbytes
                for chunk in (*cached_words, *cached_values, new_words, new_values)
            )
            <= max_bytes
        ):
            cached_words.append(new_words)
            cached_values.append(new_values)
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_new)]))
        return pa.concat_arrays([*hit_values.chunks, new_values]).take(order)

    return memoized


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def column_to_numpy(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Convert a column without nulls to a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def byte_view(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary column without nulls."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from raw bytes and offsets. This is the inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(column: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    data, offsets = byte_view(column)
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(data))]
    is_start[boundaries], is_end[boundaries - 1] = (
        in_word[boundaries],
        in_word[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    values = build_binary_column(
        data[in_word], lengths_to_offsets(np.flatnonzero(is_end) + 1 - starts)
    )
    return TokenizedTexts(values, starts, np.searchsorted(starts, offsets))


def slice_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_size`` elements. A larger segment gets its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to limit a task's working memory."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_size(byte_view(batch["text"])[1], max_bytes)
        )
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(column_to_numpy(batch, key))[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
