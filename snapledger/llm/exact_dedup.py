"""Exact deduplication using content-defined chunking.

Texts are split at boundaries chosen by a rolling hash, and each chunk gets a short digest. A document's manifest
(the ``recipe`` column) lists its digests in order, and documents are duplicates when their manifests match. Distinct
chunks are shuffled once to detect digest collisions. All other steps shuffle manifests, about 1% of the text size.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.batches import (
    lengths_to_offsets,
    build_list_column,
    column_to_numpy,
    offsets_to_segment_ids,
    split_batches_by_bytes,
)
from snapledger.llm.corpus import WHITE_SPACE, deduplicate_by_id, select_hashed_texts
from snapledger.llm.groups import with_group_totals
from snapledger.llm.hashing import rolling_hashes
from snapledger.operators.frames import broadcast_if_small
from snapledger.sources.scratch import materialize_as_table

_WINDOW_BYTES = 8
_BLOCK_BYTES = 1 << 15
_MAX_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking settings. They affect the cost of deduplication but never its result."""

    mean_bytes: int = 1024
    digest_bits: int = 64

    def cut(self, contents: list[bytes]) -> list[list[bytes]]:
        """Split each byte string into chunks. All but its last chunk are 0.25 to 8 times the mean size."""
        data = b"".join(contents)
        min_size = max(self.mean_bytes // 4, _WINDOW_BYTES)
        max_size = max(8 * self.mean_bytes, min_size)
        boundaries = [*self._marks(np.frombuffer(data, np.uint8)), len(data) + min_size]
        chunks_per_doc, start = [], 0
        for content in contents:
            chunks, end = [], start + len(content)
            while start < end:
                stop = min(
                    boundaries[bisect_left(boundaries, start + min_size)],
                    start + max_size,
                    end,
                )
                chunks.append(data[start:stop])
                start = stop
            chunks_per_doc.append(chunks)
        return chunks_per_doc

    def digests(self, chunks: Iterable[bytes]) -> np.ndarray:
        """Hash each chunk to a ``digest_bits``-bit integer. Collisions are rare but possible."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64)
        return (hashes >> np.uint64(64 - self.digest_bits)).view(np.int64)

    def _marks(self, data: np.ndarray) -> Iterator[int]:
        hash_threshold = np.uint64(((1 << 64) - 1) // self.mean_bytes)
        for start in range(0, len(data), _BLOCK_BYTES):
            hashes = rolling_hashes(
                data[start : start + _BLOCK_BYTES + _WINDOW_BYTES - 1], _WINDOW_BYTES
            )
            yield from (
                np.flatnonzero(hashes <= hash_threshold) + start + _WINDOW_BYTES
            ).tolist()


def find_exact_duplicates(
    docs: DataFrame,
    ignored: bytes = WHITE_SPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Group documents whose texts are identical after removing the ASCII characters in ``ignored``.

    Returns one row per id: ``doc_id``; ``keep_id``, the document in the group with the most code points, with ties
    broken by smallest id; ``group_size``; ``kept``; and ``text_sha256`` of the compared text. Null, empty and blank
    texts form one group. Rows with the same id are counted once.
    """
    texts_df = select_hashed_texts(docs)
    manifests_df = deduplicate_by_id(
        _build_chunk_manifests(texts_df, ignored, chunking), "text_hash"
    )
    manifests_df = materialize_as_table(
        _resolve_digest_collisions(
            manifests_df, _split_into_chunks(texts_df, ignored, chunking)
        )
    )
    sort_key = F.struct((-F.col("code_points")).alias("shortness"), "doc_id")
    grouped_df = with_group_totals(
        manifests_df,
        ["recipe", "variants"],
        "doc_id",
        best=(F.min, sort_key),
        group_size=(F.sum, F.lit(1)),
    )
    keep_id = F.col("best.doc_id")
    return grouped_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _strip_ignored_chars(batch: pa.RecordBatch, ignored: bytes) -> list[bytes]:
    return [
        text.translate(None, ignored)
        for text in batch["text"].cast(pa.binary()).to_pylist()
    ]


def _build_chunk_manifests(
    texts_df: DataFrame, ignored: bytes, chunking: ChunkingConfig
) -> DataFrame:
    def build_manifests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES):
            contents = _strip_ignored_chars(batch, ignored)
            chunks_per_doc = chunking.cut(contents)
            digests = chunking.digests(chain.from_iterable(chunks_per_doc))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "code_points": pc.utf8_length(batch["text"]).cast(pa.int64()),
                    "text_sha256": [
                        hashlib.sha256(content).hexdigest() for content in contents
                    ],
                    "recipe": build_list_column(
                        digests,
                        lengths_to_offsets([len(chunks) for chunks in chunks_per_doc]),
                    ),
                }
            )

    schema = "doc_id long, text_hash long, code_points long, text_sha256 string, recipe array<long>"
    return texts_df.mapInArrow(build_manifests, schema)


def _split_into_chunks(
    texts_df: DataFrame, ignored: bytes, chunking: ChunkingConfig
) -> DataFrame:
    def explode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES):
            chunks_per_doc = chunking.cut(_strip_ignored_chars(batch, ignored))
            offsets = lengths_to_offsets([len(chunks) for chunks in chunks_per_doc])
            row_indices, chunks = offsets_to_segment_ids(offsets), list(
                chain.from_iterable(chunks_per_doc)
            )
            yield pa.record_batch(
                {
                    "doc_id": column_to_numpy(batch, "doc_id")[row_indices],
                    "text_hash": column_to_numpy(batch, "text_hash")[row_indices],
                    "position": np.arange(len(row_indices)) - offsets[row_indices],
                    "digest": chunking.digests(chunks),
                    "chunk": pa.array(chunks, pa.binary()),
                }
            )

    return texts_df.mapInArrow(
        explode_chunks,
        "doc_id long, text_hash long, position long, digest long, chunk binary",
    )


def _resolve_digest_collisions(
    manifests_df: DataFrame, chunks_df: DataFrame
) -> DataFrame:
    """Compare chunk bytes to detect digest collisions, and add a ``variants`` column that disambiguates them."""
    digest_counts_df = (
        chunks_df.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    collisions_df = materialize_as_table(
        digest_counts_df.filter("count > 1").select("digest")
    )
    num_collisions = collisions_df.count()
    if not num_collisions:
        return manifests_df.withColumn("variants", F.lit(None).cast("array<int>"))
    colliding_chunks_df = materialize_as_table(
        chunks_df.join(
            broadcast_if_small(collisions_df, num_collisions), "digest", "left_semi"
        )
    )
    # The location of a chunk's first occurrence is a collision-free id for its content.
    first_occurrence = (F.min, F.struct("doc_id", "text_hash", "position"))
    labeled_chunks_df = with_group_totals(
        colliding_chunks_df, ["chunk"], "doc_id", variant=first_occurrence
    )
    sorted_variants = F.sort_array(F.collect_list(F.struct("position", "variant")))
    variants_df = labeled_chunks_df.groupBy("doc_id", "text_hash").agg(
        sorted_variants.alias("variants")
    )
    return manifests_df.join(variants_df, ["doc_id", "text_hash"], "left")
