"""Build word shingle sets and compute their MinHash signatures and exact intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from snapledger.llm.batches import offsets_to_segment_ids, find_run_offsets, split_words
from snapledger.llm.hashing import rolling_hashes, hash_words

_SHINGLES_PER_STEP = 512
_CELLS_PER_STEP = 1 << 21


def build_shingle_sets(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(column))
    word_counts = np.diff(words.bounds)
    padding = (shingle_size - 1) * np.arange(len(words.bounds))
    padded_hashes = np.zeros(words.bounds[-1] + padding[-1], np.uint64)
    padded_hashes[
        np.arange(words.bounds[-1]) + padding[offsets_to_segment_ids(words.bounds)]
    ] = hash_words(words.values)
    shingle_hashes = rolling_hashes(padded_hashes, shingle_size)
    shingle_sets = []
    for start, n_words in zip((words.bounds + padding).tolist(), word_counts.tolist()):
        sorted_hashes = np.sort(
            shingle_hashes[
                start : start + min(n_words, max(n_words - shingle_size + 1, 1))
            ]
        )
        shingle_sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
    return shingle_sets


def compute_minhash_tokens(
    shingle_sets: list[np.ndarray], multipliers: np.ndarray
) -> np.ndarray:
    """Return one MinHash signature row per set. Each permutation is defined by an odd 32-bit multiplier."""
    signatures = np.full(
        (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, hashes in zip(signatures, shingle_sets):
        shingles = hashes.astype(np.uint32)[:, None]
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            np.minimum(
                signature,
                (shingles[start : start + _SHINGLES_PER_STEP] * multipliers).min(
                    axis=0
                ),
                out=signature,
            )
    return signatures


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size for every pair of different sets.

    Computed as an incidence matrix product over only the elements that appear in more than one set.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    doc_freqs = np.diff(find_run_offsets(elements[order]))
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    block_width = _CELLS_PER_STEP // len(sets)
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), block_width):
        lo, hi = np.searchsorted(columns, [start, start + block_width])
        incidence = np.zeros(
            (len(sets), min(block_width, len(doc_freqs) - start)), np.float32
        )
        incidence[rows[lo:hi], columns[lo:hi] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
