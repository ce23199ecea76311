"""Sort suffixes with mergesort, comparing them by polynomial prefix hashes.

Precomputed prefix hashes allow any two substrings to be tested for equality in constant time. A binary search then
finds the first mismatch between two suffixes, so each comparison takes logarithmic time however long their longest
common prefix (LCP) is. The final order is verified against the raw bytes, and the sort is retried with a different
hash base if a collision corrupted it.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from snapledger.llm.batches import offsets_to_segment_ids
from snapledger.llm.hashing import mix64

_PAIRS_PER_CHECK = 1 << 13


class HashedSuffixes:
    """Suffixes of a byte array, each truncated to a given length, with hash-based comparison by suffix index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self._data = np.append(data, np.uint8(0))
        self._starts = starts
        self._lengths = lengths
        self._powers = np.cumprod(np.full(len(self._data), base, np.uint64))
        self._prefixes = np.zeros(len(self._data), np.uint64)
        np.cumsum(self._powers[:-1] * data, out=self._prefixes[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, assuming no hash collisions."""
        left_starts = self._starts[left]
        right_starts = self._starts[right]
        # Scale each side by the other's power to align the two polynomials without a division.
        left_scale = self._powers[right_starts]
        right_scale = self._powers[left_starts]
        initial_diff = (
            self._prefixes[left_starts] * left_scale
            - self._prefixes[right_starts] * right_scale
        )
        max_lcp = np.minimum(self._lengths[left], self._lengths[right])
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(int(max_lcp.max(initial=0)).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            is_match = (
                self._prefixes[left_starts + candidate] * left_scale
                - self._prefixes[right_starts + candidate] * right_scale
                == initial_diff
            )
            lcp += is_match * (candidate - lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose left suffix sorts strictly before the right one."""
        lcp = self.common_extension(left, right)
        has_smaller_byte = (
            self._data[self._starts[left] + lcp] < self._data[self._starts[right] + lcp]
        )
        return (lcp < self._lengths[right]) & (
            (lcp == self._lengths[left]) | has_smaller_byte
        )


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bucket_offsets: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each entry against its predecessor), computed per bucket.

    Suffixes are defined by ``starts`` and ``lengths``, and ``bucket_offsets`` delimits the groups sorted together.
    The sort is stable. ``bases`` are the odd hash bases to try, by default an infinite sequence.
    """
    for base in _generate_hash_bases() if bases is None else bases:
        order = _mergesort(HashedSuffixes(data, starts, lengths, base), bucket_offsets)
        lcp = _compute_verified_lcp(data, starts[order], lengths[order], bucket_offsets)
        if lcp is not None:
            return order, lcp
    raise ArithmeticError("the hashes collided under every base")


def _generate_hash_bases() -> Iterable[int]:
    return (int(mix64(np.array([attempt], np.uint64))[0]) | 3 for attempt in count(1))


def _mergesort(suffixes: HashedSuffixes, bucket_offsets: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort on all buckets at once, doubling the run width on each pass."""
    order = np.arange(bucket_offsets[-1])
    bucket_ids = offsets_to_segment_ids(bucket_offsets)
    idx_in_bucket = order - bucket_offsets[bucket_ids]
    for level in range(int(idx_in_bucket.max(initial=0)).bit_length()):
        width = 1 << level
        # For each entry of a right run, binary search the left run to count the entries that sort before it.
        right_idx = np.flatnonzero(idx_in_bucket & width)
        right_suffixes = order[right_idx]
        left_starts = right_idx - (idx_in_bucket[right_idx] & (2 * width - 1))
        ranks = np.zeros(len(right_idx), np.int64)
        for step in [*(1 << bit for bit in reversed(range(level))), 1]:
            ranks += step * ~suffixes.precedes(
                right_suffixes, order[left_starts + ranks + step - 1]
            )
        # Hash collisions can make comparisons inconsistent; the running maximum keeps the result a permutation.
        target_idx = (
            np.maximum.accumulate(left_starts + ranks) + right_idx - left_starts - width
        )
        is_left = np.ones(len(order), bool)
        is_free = np.ones(len(order), bool)
        is_left[right_idx], is_free[target_idx] = False, False
        order[is_free] = order[is_left]
        order[target_idx] = right_suffixes
    return order


def _compute_verified_lcp(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bucket_offsets: np.ndarray,
) -> np.ndarray | None:
    """Compute the LCP array from the raw bytes, or return None if any adjacent suffixes are out of order."""
    width = int(lengths.max(initial=0)) + 1
    windows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    has_prev = np.ones(len(starts) + 1, bool)
    has_prev[bucket_offsets] = False
    indices = np.flatnonzero(has_prev)
    lcp = np.zeros(len(starts), np.int64)
    for batch_start in range(0, len(indices), _PAIRS_PER_CHECK):
        batch_idx = indices[batch_start : batch_start + _PAIRS_PER_CHECK]
        prev_starts = starts[batch_idx - 1]
        curr_starts = starts[batch_idx]
        is_mismatch = windows[prev_starts] != windows[curr_starts]
        is_mismatch[
            np.arange(len(batch_idx)),
            np.minimum(lengths[batch_idx - 1], lengths[batch_idx]),
        ] = True
        batch_lcp = lcp[batch_idx] = is_mismatch.argmax(axis=1)
        is_ascending = (batch_lcp < lengths[batch_idx]) & (
            windows[prev_starts, batch_lcp] < windows[curr_starts, batch_lcp]
        )
        if not np.all(is_ascending | (batch_lcp == lengths[batch_idx - 1])):
            return None
    return lcp
