"""Encode texts as SentencePiece ids and decode them, with the ``tokenizers`` library as the backend.

A batch of texts is cut into words wherever the vocabulary proves that no piece can cross. Each distinct word is
encoded once per task, on several threads, and the result is checked against the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from snapledger.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    byte_view,
    build_list_column,
    slice_by_size,
    memoize_by_word,
    segment_sums,
    split_batches_by_bytes,
)
from snapledger.llm.corpus import select_texts
from snapledger.llm.piece_model import (
    CONTROL,
    SPACE_MARKER,
    PieceModel,
    disable_normalizer,
)
from snapledger.schema import COUNT, FLAG, table

_MAX_BATCH_BYTES = 2 << 20
_WORDS_PER_CALL = 8192
_IDS_PER_DECODE = 1 << 18
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class PieceCodec:
    """Encodes and decodes Arrow columns with one model, inside a task."""

    def __init__(self, content: bytes, threads: int = 1):
        # The backend sizes its thread pool on first use, once per process.
        os.environ.update(
            RAYON_NUM_THREADS=str(threads),
            TOKENIZERS_PARALLELISM=str(threads > 1).lower(),
        )
        self._content, self._threads = content, threads
        self._model = PieceModel.parse(content)
        self._normalizer = self._model.normalizer()
        self._splits_at_spaces = self._model.splits_at_spaces()
        self._surfaces = pa.array(self._model.surfaces(), pa.binary())
        self._marked = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in self._model.pieces]
        )
        self._silent = np.array([piece.kind == CONTROL for piece in self._model.pieces])

    def encode(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The ids of each text, and whether the ``sentencepiece`` library gives the same."""
        prepared, same_text = self._prepare(column)
        data, bounds = byte_view(prepared)
        cuts = np.zeros(len(data) + 1, bool)
        if self._splits_at_spaces:
            cuts[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        cuts[bounds] = True
        word_starts = np.flatnonzero(cuts)
        words = build_binary_column(data, word_starts).dictionary_encode()
        spelled, differs = (
            self._encode_words(words.dictionary.cast(pa.string()))
            .take(words.indices)
            .flatten()
        )
        text_bounds = np.searchsorted(word_starts, bounds)
        ids = build_list_column(spelled.values, spelled.offsets.to_numpy()[text_bounds])
        return ids, same_text & (
            segment_sums(differs.to_numpy(zero_copy_only=False), text_bounds) == 0
        )

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; null for a null list and for one with an id outside the vocabulary."""
        bounds = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
        parts = [
            self._decode_some(lists[part])
            for part in slice_by_size(bounds, _IDS_PER_DECODE)
        ]
        return pa.chunked_array(parts, pa.string()).combine_chunks()

    @cached_property
    def _encode_words(self) -> Callable[[pa.Array], pa.Array]:
        original = SentencePieceProcessor(model_proto=disable_normalizer(self._content))
        return memoize_by_word(
            partial(
                _encode_and_verify, self._model.tokenizer(), original, self._threads
            )
        )

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def _prepare(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalised texts with their dummy prefix, and whether the original normaliser agrees."""
        prepared, agrees = column, np.ones(len(column), bool)
        if self._normalizer is not None:
            prepared = pa.array(
                [self._normalizer.normalize_str(text) for text in column.to_pylist()],
                pa.string(),
            )
        if self._model.dummy_prefix:
            prefix = pc.if_else(pc.equal(prepared, ""), "", " ").cast(prepared.type)
            prepared = pc.binary_join_element_wise(
                prefix, prepared, pa.scalar("", prepared.type)
            )
        prepared = pc.replace_substring(prepared, SPACE_MARKER, " ")
        if self._normalizer is not None:
            expected = (
                self._original.normalize(text).replace(SPACE_MARKER, " ")
                for text in column.to_pylist()
            )
            agrees = np.array(
                [
                    ours == theirs
                    for ours, theirs in zip(prepared.to_pylist(), expected)
                ],
                bool,
            )
        return prepared, agrees

    def _decode_some(self, lists: pa.Array) -> pa.Array:
        bounds = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
        ids = lists.flatten().fill_null(-1).to_numpy()
        unknown = (ids < 0) | (ids >= len(self._surfaces))
        ids = np.where(unknown, 0, ids)
        usable = lists.is_valid().to_numpy(zero_copy_only=False) & (
            segment_sums(unknown, bounds) == 0
        )
        data, byte_bounds = byte_view(self._surfaces.take(ids))
        starts, ends = byte_bounds[bounds[:-1]], byte_bounds[bounds[1:]]
        if self._model.dummy_prefix or self._model.squeeze_spaces:
            spoken = np.append(np.flatnonzero(~self._silent[ids]), len(ids))
            starts += np.append(self._marked[ids], False)[
                spoken[np.searchsorted(spoken, bounds[:-1])]
            ]
        decoded = [
            _decode_utf8_lossy(data[start:end].tobytes())
            for start, end in zip(starts, ends)
        ]
        return pa.array(decoded, pa.string(), mask=~usable)


def encode_pieces(
    docs: DataFrame, model: bytes, threads: int = 2, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode whole texts with the bytes of a model file, on ``threads`` threads per task and without a shuffle.

    One row per input row: ``doc_id``, ``token_ids`` without start or end ids, ``n_tokens``, ``parity`` (the
    ``sentencepiece`` library normalises the text and encodes every word of it alike) and ``round_trip`` (the ids
    decode to the very text). Null and empty texts have no ids. Names of control pieces in a text are ordinary
    text, and bytes that are not UTF-8 count as replacement characters. The ``keep`` columns follow unchanged.
    """
    PieceModel.parse(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model, threads)
        for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES):
            ids, parity = codec.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": ids,
                    "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                    "parity": parity,
                    "round_trip": pc.equal(codec.decode(ids), batch["text"]),
                    **{name: batch[name] for name in keep},
                }
            )

    rows = select_texts(docs, *keep).withColumn("text", F.make_valid_utf8("text"))
    encoded = table(
        doc_id=COUNT,
        token_ids=ArrayType(IntegerType()),
        n_tokens=COUNT,
        parity=FLAG,
        round_trip=FLAG,
    )
    return rows.mapInArrow(encode, table(encoded, rows.select(*keep).schema))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """One row per row of ``doc_id`` and ``token_ids``: the id and its ``text``.

    Control ids decode to nothing, and each byte piece outside valid UTF-8 to a replacement character. The text is
    null if the list is null or holds a null or an id outside the vocabulary.
    """
    PieceModel.parse(model)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["token_ids"])}
            )

    rows = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return rows.mapInArrow(decode, "doc_id long, text string")


def _encode_and_verify(
    backend: Tokenizer, original: SentencePieceProcessor, threads: int, words: pa.Array
) -> pa.Array:
    """Per word, a struct of the backend's ``ids`` and whether the original library ``differs``."""
    encoded, differs = [], np.zeros(len(words), bool)
    for start in range(0, len(words), _WORDS_PER_CALL):
        some = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ours = [
            encoding.ids
            for encoding in backend.encode_batch_fast(some, add_special_tokens=False)
        ]
        theirs = original.encode(some, num_threads=threads)
        if ours != theirs:
            differs[start : start + len(some)] = [
                left != right for left, right in zip(ours, theirs)
            ]
        ids = np.fromiter(chain.from_iterable(ours), np.int32)
        encoded.append(
            build_list_column(
                ids, lengths_to_offsets(np.fromiter(map(len, ours), np.int64))
            )
        )
    ids = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
    return pa.StructArray.from_arrays([ids, differs], ["ids", "differs"])


def _decode_utf8_lossy(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _SURROGATE_REPLACEMENTS
        )
