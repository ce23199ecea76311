"""Naive Bayes language identification model over hashed byte n-grams, trained on a labeled corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.batches import (
    lengths_to_offsets,
    byte_view,
    column_to_numpy,
    offsets_to_segment_ids,
    segment_sums,
    split_batches_by_bytes,
)
from snapledger.llm.corpus import text_or_empty
from snapledger.llm.hashing import rolling_hashes

MAX_LANGUAGES = 256
MAX_BATCH_BYTES = 1 << 18

_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 16
# Fraction of each language's probability mass spread uniformly, so that unseen n-grams never have zero probability.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Language codes and a log-probability matrix with one row per language and one column per n-gram bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of log-likelihoods and the n-gram count of each text.

        Overlapping n-grams count each byte several times, so the sums are divided by that factor.
        """
        log_prob_sums = np.zeros((len(texts), len(self.languages)))
        ngram_counts = np.zeros(len(texts), np.int64)
        for text_indices, buckets in _extract_ngrams(texts):
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
            for language_index, log_probs in enumerate(self.log_probabilities):
                log_prob_sums[:, language_index] += np.bincount(
                    text_indices, log_probs[buckets], len(texts)
                )
        return log_prob_sums / sum(_NGRAM_ORDERS), ngram_counts


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams per ``lang`` over each full ``text``. Rows with a null language are ignored.

    The model has a fixed size per language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    training_df = docs.select(
        F.lower("lang").alias("lang"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    training_df = training_df.filter("lang is not null")
    languages = sorted(
        row.lang
        for row in training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
        for batch in split_batches_by_bytes(batches, MAX_BATCH_BYTES):
            language_offsets = (
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
                << _BUCKET_BITS
            )
            for text_indices, buckets in _extract_ngrams(batch["text"]):
                np.add.at(counts, language_offsets[text_indices] + buckets, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    sparse_counts = (
        training_df.mapInArrow(count_ngrams, "cell long, uses long")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS))
    count_matrix.flat[column_to_numpy(sparse_counts, "cell")] = column_to_numpy(
        sparse_counts, "uses"
    )
    discounted_probs = (
        (1 - _SMOOTHING)
        * count_matrix
        / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    )
    return LanguageModel(
        tuple(languages),
        np.log(discounted_probs + _SMOOTHING / (1 << _BUCKET_BITS)).astype(np.float32),
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the text index and bucket of every n-gram. Runs of non-letter ASCII become one space."""
    lowercased = pc.utf8_lower(texts).cast(pa.string())
    data, offsets = byte_view(pc.binary_join_element_wise(" ", lowercased, " ", ""))
    is_letter = (data > 127) | (data - np.uint8(ord("a")) < 26)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    data = np.where(is_letter, data, ord(" "))[keep_mask]
    text_indices = offsets_to_segment_ids(
        lengths_to_offsets(segment_sums(keep_mask, offsets))
    )
    for order in _NGRAM_ORDERS:
        buckets = (rolling_hashes(data, order) >> np.uint64(64 - _BUCKET_BITS)).view(
            np.int64
        )
        in_same_text = text_indices[: len(buckets)] == text_indices[order - 1 :]
        yield text_indices[: len(buckets)][in_same_text], buckets[in_same_text]
