"""The gap-weighted subsequence kernel of Lodhi et al. (2002), evaluated against a fixed set of landmark words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from snapledger.llm.batches import (
    lengths_to_offsets,
    byte_view,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from snapledger.llm.hashing import mix64

_FEATURE_BITS = 19
_GAP_BITS = 3
# The word index, feature id and gap count are packed into a 32-bit key, which is fastest to sort.
_WORDS_PER_BLOCK = 1 << (32 - _FEATURE_BITS - _GAP_BITS)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters, including start and end markers.

    A subsequence may skip up to ``max_gaps`` characters and is weighted by ``decay`` per skipped character, so a
    word with inserted characters stays similar to the original. The kernel value is the cosine similarity of the
    weight vectors raised to the power ``degree``.
    """

    length: int = 3
    max_gaps: int = 3
    decay: float = 0.85
    degree: int = 4

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized vectors for a block of words in COO format: (word index, subsequence hash, weight)."""
        marked_words = pc.binary_join_element_wise("^", words, "$", "")
        code_points = np.frombuffer(
            byte_view(marked_words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        word_offsets = lengths_to_offsets(pc.utf8_length(marked_words).to_numpy())
        word_ids = offsets_to_segment_ids(word_offsets)
        remaining_chars = word_offsets[word_ids + 1] - np.arange(len(word_ids))
        # A subsequence's hash is the XOR of one pseudorandom code per (character, position) pair.
        codes = [
            (
                mix64(code_points + np.uint64(position << 32))
                >> np.uint64(64 - _FEATURE_BITS)
                << np.uint64(_GAP_BITS)
            )
            for position in range(1, self.length + 1)
        ]
        codes = [code.astype(np.uint32) for code in codes]
        codes[0] |= word_ids.astype(np.uint32) << (_FEATURE_BITS + _GAP_BITS)
        keys = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            n_starts = max(len(word_ids) - offsets[-1], 0)
            key = codes[0][:n_starts] | (offsets[-1] + 1 - self.length)
            for code, offset in zip(codes[1:], offsets):
                key ^= code[offset : offset + n_starts]
            keys.append(key[remaining_chars[:n_starts] > offsets[-1]])
        keys = np.sort(np.concatenate(keys))
        run_starts = find_run_offsets(keys >> _GAP_BITS)[:-1]
        weights = np.add.reduceat(
            (self.decay ** np.arange(1 << _GAP_BITS)).take(keys & (1 << _GAP_BITS) - 1),
            run_starts,
        )
        word_ids, feature_ids = np.divmod(
            (keys[run_starts] >> _GAP_BITS).astype(np.intp), 1 << _FEATURE_BITS
        )
        return (
            word_ids,
            feature_ids,
            weights / np.sqrt(np.bincount(word_ids, weights * weights))[word_ids],
        )


class LandmarkIndex:
    """Inverted index from subsequence to landmark words, so lookups only visit landmarks that share a subsequence."""

    def __init__(self, kernel: SubsequenceKernel, landmarks: list[str]):
        if (
            len(landmarks) > _WORDS_PER_BLOCK
            or kernel.length < 2
            or kernel.max_gaps >= 1 << _GAP_BITS
        ):
            raise ValueError(
                "too many landmarks or gaps, or subsequences of less than two characters"
            )
        self._kernel, self._count = kernel, len(landmarks)
        landmark_ids, feature_ids, weights = kernel.features(
            pa.array(landmarks, pa.string())
        )
        order = np.argsort(feature_ids, kind="stable")
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        self._holders = np.bincount(feature_ids, minlength=1 << _FEATURE_BITS).astype(
            np.int16
        )
        self._firsts = lengths_to_offsets(self._holders).astype(np.int32)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [np.empty((0, self._count)), *self._blocks(words)], dtype=np.float32
        )

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ weights`` block by block, without materializing the full kernel matrix."""
        return np.concatenate(
            [np.empty(0), *(block @ weights for block in self._blocks(words))]
        )

    def _blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        for start in range(0, len(words), _WORDS_PER_BLOCK):
            block = words[start : start + _WORDS_PER_BLOCK]
            word_ids, feature_ids, weights = self._kernel.features(block)
            hits = np.flatnonzero(self._holders[feature_ids])
            posting_counts = self._holders[feature_ids[hits]]
            posting_idx = concat_ranges(self._firsts[feature_ids[hits]], posting_counts)
            query_idx = np.repeat(hits, posting_counts)
            flat_idx = word_ids[query_idx] * self._count + self._landmark[posting_idx]
            products = weights[query_idx] * self._weight[posting_idx]
            cosines = np.bincount(flat_idx, products, len(block) * self._count).reshape(
                len(block), self._count
            )
            yield reduce(np.multiply, [cosines] * self._kernel.degree)
