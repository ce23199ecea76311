"""Split texts into sentences of normalized words, reversing simple word obfuscation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from snapledger.llm.batches import (
    lengths_to_offsets,
    byte_view,
    build_list_column,
    concat_ranges,
    find_run_offsets,
    split_words,
)

# Longer words and sentences are split into chunks of these sizes rather than truncated.
_MAX_WORD_CHARS = 48
_MAX_SENTENCE_WORDS = 32
_MIN_SPACED_LETTERS = 3


class Sentences(NamedTuple):
    """Dictionary-encoded words, with sentence offsets into the words and text offsets into the sentences."""

    vocabulary: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray


def split_sentences(column: pa.Array | pa.ChunkedArray) -> Sentences:
    """Split each text into sentences at periods, question marks, exclamation marks and line breaks.

    Words are lowercased and stripped of non-alphanumeric characters. Spaced-out letters are joined into one word.
    """
    words = split_words(column)
    if (pc.max(pc.binary_length(words.values)).as_py() or 0) > _MAX_WORD_CHARS:
        column = pc.replace_substring_regex(
            column, rf"([^\s\v]{{{_MAX_WORD_CHARS}}})", r"\1 "
        )
        words = split_words(column)
    raw_encoded = words.values.dictionary_encode()
    raw_vocab = raw_encoded.dictionary.cast(pa.string())
    word_ids = raw_encoded.indices.to_numpy()

    is_start = np.zeros(len(word_ids) + 1, bool)
    is_start[1:] = pc.match_substring_regex(raw_vocab, r"[.!?。][^\pL\pN]*$").to_numpy(
        zero_copy_only=False
    )[word_ids]
    is_start[
        np.searchsorted(words.starts, np.flatnonzero(byte_view(column)[0] == ord("\n")))
    ] = True
    is_start[words.bounds] = True
    starts = np.flatnonzero(is_start)
    n_chunks = -(-np.diff(starts) // _MAX_SENTENCE_WORDS)
    offsets = np.repeat(starts[:-1], n_chunks) + _MAX_SENTENCE_WORDS * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    offsets = np.append(offsets, len(word_ids))

    normalized_vocab = pc.replace_substring_regex(
        pc.utf8_lower(raw_vocab), r"[^\pL\pN]+", ""
    )
    normalized_vocab, word_ids = _join_spaced_letters(
        normalized_vocab, word_ids, words.bounds
    )
    encoded = normalized_vocab.dictionary_encode()
    return Sentences(
        encoded.dictionary,
        encoded.indices.to_numpy()[word_ids],
        offsets,
        offsets.searchsorted(words.bounds),
    )


def _join_spaced_letters(
    vocabulary: pa.Array, word_ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first letter of each run of single letters with the word that the run spells."""
    letter_positions = np.flatnonzero(
        (pc.utf8_length(vocabulary).to_numpy() == 1)[word_ids]
    )
    run_offsets = find_run_offsets(
        letter_positions
        - np.arange(len(letter_positions))
        + np.searchsorted(text_offsets, letter_positions, "right")
    )
    is_long_enough = np.diff(run_offsets) >= _MIN_SPACED_LETTERS
    starts = letter_positions[run_offsets[:-1][is_long_enough]]
    lengths = np.minimum(np.diff(run_offsets)[is_long_enough], _MAX_WORD_CHARS)
    joined_words = pc.binary_join(
        build_list_column(
            vocabulary.take(word_ids[concat_ranges(starts, lengths)]),
            lengths_to_offsets(lengths),
        ),
        "",
    )
    word_ids = word_ids.copy()
    word_ids[starts] = len(vocabulary) + np.arange(len(starts))
    return pa.concat_arrays([vocabulary, joined_words]), word_ids
