"""Vectorized 64-bit hashing of words and sliding windows. Hashes depend only on the content."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers: 2**64 divided by the golden ratio, and the first constant of the SplitMix64 finalizer.
_WINDOW_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer (avalanche step) to 64-bit integers."""
    mixed = values ^ (values >> np.uint64(31))
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the hash of every word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[encoded.indices.to_numpy()]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` integers by repeatedly doubling the window size."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    values_u64 = values.astype(np.uint64, copy=False)
    hashes, current_width = values_u64, 1
    for bit in f"{width:b}"[1:]:
        hashes = _concat_hashes(hashes, hashes[current_width:], current_width)
        current_width *= 2
        if bit == "1":
            hashes = _concat_hashes(hashes, values_u64[current_width:], 1)
            current_width += 1
    return mix64(hashes)


def _concat_hashes(
    prefix_hashes: np.ndarray, suffix_hashes: np.ndarray, suffix_length: int
) -> np.ndarray:
    combined = prefix_hashes[: len(suffix_hashes)] * np.uint64(
        pow(_WINDOW_BASE, suffix_length, 1 << 64)
    )
    combined += suffix_hashes
    return combined
