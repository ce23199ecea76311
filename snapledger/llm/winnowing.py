"""Use winnowing to co-locate candidate duplicate spans of a corpus without shuffling every window.

A window is a fixed number of units (words or bytes). Its anchor is its minimizer: the n-gram within it that has the
smallest hash. Equal windows have the same anchor at the same offset, and adjacent windows usually share one, so a
text splits into window runs: consecutive windows with the same anchor. A run whose anchor occurs nowhere else cannot
contain a duplicate and is never shuffled. This filter has no false negatives; a hash collision only adds candidates.

Documents are compressed and shuffled once, into shards of a few megabytes, which are then read three times: to count
anchors, to emit window runs, and to remove the duplicate spans.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from snapledger.llm.batches import (
    build_binary_column,
    lengths_to_offsets,
    build_list_column,
    column_to_numpy,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    split_batches_by_bytes,
)
from snapledger.llm.corpus import select_hashed_texts
from snapledger.llm.groups import repartition_and_sort
from snapledger.llm.hashing import rolling_hashes
from snapledger.session import get_parallelism

_BLOCK_UNITS = 1 << 15
_MAX_BATCH_BYTES = 1 << 19
_MAX_CACHED_WINDOW_RUNS = 1 << 19
_SPANS_SCHEMA = "doc_id long, start int, end int"
# A row with null ``content`` marks windows already known to be duplicates. A row with ``singles`` is exploded into
# just the listed windows, each given by its index in the run and its byte range.
_WINDOW_RUNS_SCHEMA = (
    "anchor long, doc_id long, start int, windows int, anchor_offset int, content binary, "
    "singles array<struct<step: int, first: int, size: int>>"
)
_SINGLE_WINDOWS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["step", "first", "size"], pa.int32()))
)


class UnitSequence(NamedTuple):
    """Texts concatenated into one sequence of units. Units are equal if and only if their bytes in ``data`` are."""

    values: np.ndarray
    text_bounds: np.ndarray
    data: np.ndarray
    byte_bounds: np.ndarray | None = None

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Convert unit positions to byte offsets in ``data``. Without ``byte_bounds`` every unit is one byte."""
        return positions if self.byte_bounds is None else self.byte_bounds[positions]


class WindowRuns(NamedTuple):
    """Runs of consecutive windows: the anchor hash, first window, window count and anchor position of each."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor_at: np.ndarray

    def take(self, selector: np.ndarray | slice) -> WindowRuns:
        """Return the runs selected by a mask, index array or slice."""
        return WindowRuns(*(column[selector] for column in self))


class RepeatedSpans(NamedTuple):
    """A shard's maximal repeated spans, as document-relative unit positions, with per-document list offsets."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def covered(self, text_bounds: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the shard's units that lie in a repeated span."""
        offsets = np.repeat(text_bounds[:-1], np.diff(self.bounds))
        edges = np.concatenate(
            (
                [0],
                np.stack([self.start + offsets, self.end + offsets], 1).ravel(),
                text_bounds[-1:],
            )
        )
        return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))

    def column(self) -> pa.Array:
        """Return the spans as a list of structs per document."""
        return build_list_column(
            pa.StructArray.from_arrays([self.start, self.end], ["start", "end"]),
            self.bounds,
        )


@dataclass(frozen=True)
class WinnowingConfig:
    """The tokenizer, the window and anchor lengths, and the limits that bound a task's memory use.

    An anchor that occurs more than ``crowd`` times is a hot key. To avoid skew, its windows are deduplicated within
    each shard and then keyed by their full content, which spreads them over one key per distinct window.
    """

    units: Callable[[pa.ChunkedArray], UnitSequence]
    window: int
    anchor: int
    crowd: int
    shard_bytes: int

    def __post_init__(self) -> None:
        if not 0 < self.anchor <= self.window:
            raise ValueError(
                "an anchor must be at least one unit long, and no longer than a window"
            )

    def stretches(self, units: UnitSequence) -> WindowRuns:
        """Group all windows that do not cross a text boundary into runs by anchor, in order."""
        run_starts = [np.empty(0, np.int64)]
        anchor_positions = [np.empty(0, np.int64)]
        anchor_hashes = [np.empty(0, np.uint64)]
        for block_start in range(0, len(units.values) - self.window + 1, _BLOCK_UNITS):
            ngram_hashes = rolling_hashes(
                units.values[
                    block_start : block_start + _BLOCK_UNITS + self.window - 1
                ],
                self.anchor,
            )
            min_positions = _sliding_argmin(ngram_hashes, self.window - self.anchor + 1)
            run_offsets = find_run_offsets(min_positions)[:-1]
            run_starts.append(run_offsets + block_start)
            anchor_positions.append(min_positions[run_offsets] + block_start)
            anchor_hashes.append(ngram_hashes[min_positions[run_offsets]])
        anchor_positions = np.concatenate(anchor_positions)
        run_offsets = find_run_offsets(anchor_positions)[:-1]
        run_starts = np.concatenate(run_starts)[run_offsets]
        anchor_positions = anchor_positions[run_offsets]
        anchor_hashes = np.concatenate(anchor_hashes)[run_offsets]

        text_starts = units.text_bounds[:-1]
        window_ends = np.maximum(text_starts, units.text_bounds[1:] - self.window + 1)
        boundaries = np.sort(np.concatenate((run_starts, text_starts, window_ends)))
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        in_text = (counts > 0) & (
            starts < window_ends[np.searchsorted(text_starts, starts, "right") - 1]
        )
        run_idx = np.searchsorted(run_starts, starts[in_text], "right") - 1
        return WindowRuns(
            anchor_hashes[run_idx].view(np.int64),
            starts[in_text],
            counts[in_text],
            anchor_positions[run_idx],
        )


def remove_repeats(
    docs: DataFrame,
    config: WinnowingConfig,
    find: Callable[[pa.RecordBatch], np.ndarray],
    rewrite: Callable[[pa.Table, RepeatedSpans], pa.Table],
    schema: str,
) -> DataFrame:
    """Rewrite every document, given its spans covered by windows that also occur earlier in the corpus.

    ``find`` receives a batch of window runs, sorted by anchor and then by corpus position, and flags each window that
    equals an earlier one in the batch. ``rewrite`` receives a shard's documents and repeated spans, and returns a
    table matching ``schema``.
    """
    hashed_docs = select_hashed_texts(docs)
    # Add a fixed overhead per row so that many empty texts cannot produce an oversized shard.
    total_bytes = hashed_docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    num_shards = max(
        get_parallelism(docs.sparkSession), math.ceil(total_bytes / config.shard_bytes)
    )
    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
    compressed_docs = hashed_docs.mapInArrow(
        _compress_shards, "doc_id long, text binary, text_hash long"
    )
    shards = compressed_docs.withColumn("shard", shard_id).repartition(
        get_parallelism(docs.sparkSession), "shard"
    )

    def cogroup_with_shards(other_df: DataFrame) -> PandasCogroupedOps:
        # Both sides derive from the shards, so assign new column ids to avoid ambiguous references.
        aliased_shards = shards.toDF(*shards.columns)
        return aliased_shards.groupBy("shard").cogroup(
            other_df.toDF(*other_df.columns).groupBy("shard")
        )

    def emit_window_runs(documents: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        return _build_window_run_rows(
            _decompress_shard(documents), repeated_anchors, config
        )

    def rewrite_shard(documents: pa.Table, spans: pa.Table) -> pa.Table:
        documents = _decompress_shard(documents)
        return rewrite(
            documents,
            _merge_spans(spans, column_to_numpy(documents, "doc_id"), config.window),
        )

    runs = _explode_single_windows(
        cogroup_with_shards(_find_repeated_anchors(shards, config)).applyInArrow(
            emit_window_runs, _WINDOW_RUNS_SCHEMA
        )
    )
    spans = repartition_and_sort(runs, "anchor", "doc_id", "start").mapInArrow(
        partial(repeated_spans, find=find), _SPANS_SCHEMA
    )
    return cogroup_with_shards(spans.withColumn("shard", shard_id)).applyInArrow(
        rewrite_shard, schema
    )


def repeated_spans(
    batches: Iterable[pa.RecordBatch], find: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated windows in sorted window runs, one batch at a time however many share an anchor.

    Only the runs of a batch's last anchor that contain a first occurrence are carried over to the next batch. There
    are at most ``crowd`` of these, or just one for a window that occurs throughout the corpus.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        known_duplicates = batch.filter(batch["content"].is_null())
        candidates = batch.filter(batch["content"].is_valid())
        yield _extract_repeated_spans(
            known_duplicates,
            np.ones(column_to_numpy(known_duplicates, "windows").sum(), bool),
        )
        if len(candidates):
            combined = pa.concat_batches([*carryover, candidates])
            is_repeated = find(combined)
            offsets = lengths_to_offsets(column_to_numpy(combined, "windows"))
            anchors = column_to_numpy(combined, "anchor")
            yield _extract_repeated_spans(
                candidates, is_repeated[offsets[len(combined) - len(candidates)] :]
            )
            carryover = [
                combined.filter(
                    (anchors == anchors[-1]) & (segment_sums(~is_repeated, offsets) > 0)
                )
            ]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum of every ``width`` consecutive hashes.

    The low bits of each hash are replaced with its index, so only the high bits are compared.
    """
    index_mask = np.uint64((1 << (_BLOCK_UNITS + width).bit_length()) - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def _compress_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts with zstd. Spark's default shuffle codec has no entropy coding and leaves prose ~50% larger."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        yield batch.set_column(1, "text", pa.array(map(compress, texts), pa.binary()))


def _decompress_shard(shard: pa.Table) -> pa.Table:
    """Return a shard's decompressed documents, deduplicated and sorted by id."""
    doc_ids = column_to_numpy(shard, "doc_id")
    order = np.lexsort((column_to_numpy(shard, "text_hash"), doc_ids))
    deduplicated = shard.take(order[find_run_offsets(doc_ids[order])[:-1]])
    texts = map(
        zstandard.ZstdDecompressor().decompress, deduplicated["text"].to_pylist()
    )
    return pa.table(
        {"doc_id": deduplicated["doc_id"], "text": pa.array(texts, pa.binary())}
    )


def _find_repeated_anchors(shards: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Per shard, its anchors that occur more than once in the corpus. An anchor has one row per shard at most."""

    def count_anchors(documents: pa.Table) -> pa.Table:
        runs = config.stretches(config.units(_decompress_shard(documents)["text"]))
        anchors, counts = np.unique(runs.anchor, return_counts=True)
        return pa.table(
            {
                "anchor": anchors,
                "uses": counts,
                "shard": pa.repeat(documents["shard"][0], len(anchors)),
            }
        )

    shard_counts = shards.groupBy("shard").applyInArrow(
        count_anchors, "anchor long, uses long, shard int"
    )
    corpus_counts = shard_counts.withColumn(
        "uses", F.sum("uses").over(Window.partitionBy("anchor"))
    )
    return corpus_counts.filter("uses > 1").select(
        "shard", "anchor", (F.col("uses") > config.crowd).alias("crowded")
    )


def _build_window_run_rows(
    documents: pa.Table, repeated_anchors: pa.Table, config: WinnowingConfig
) -> pa.Table:
    """Return a shard's window runs that have a repeated anchor, as rows of ``_WINDOW_RUNS_SCHEMA``."""
    units = config.units(documents["text"])
    runs = config.stretches(units)
    doc_ids = column_to_numpy(documents, "doc_id")
    anchor_idx = pc.index_in(runs.anchor, repeated_anchors["anchor"].combine_chunks())
    hot_flags = (
        repeated_anchors["crowded"]
        .take(anchor_idx)
        .cast(pa.int8())
        .fill_null(-1)
        .to_numpy()
    )
    duplicate_runs, new_runs, new_windows = _deduplicate_hot_anchor_runs(
        runs.take(hot_flags == 1), units, config.window
    )

    def build_rows(
        subset: WindowRuns, content: pa.Array, single_windows: pa.Array
    ) -> pa.Table:
        text_idx = np.searchsorted(units.text_bounds, subset.start, "right") - 1
        return pa.table(
            {
                "anchor": subset.anchor,
                "doc_id": doc_ids[text_idx],
                "start": (subset.start - units.text_bounds[text_idx]).astype(np.int32),
                "windows": subset.windows.astype(np.int32),
                "anchor_offset": (subset.anchor_at - subset.start).astype(np.int32),
                "content": content,
                "singles": single_windows,
            }
        )

    tables = [
        build_rows(
            duplicate_runs,
            pa.nulls(len(duplicate_runs.start), pa.binary()),
            pa.nulls(len(duplicate_runs.start), _SINGLE_WINDOWS_TYPE),
        )
    ]
    regular_runs = runs.take(hot_flags == 0)
    for subset, single_windows in (
        (regular_runs, pa.nulls(len(regular_runs.start), _SINGLE_WINDOWS_TYPE)),
        (new_runs, new_windows),
    ):
        byte_starts = units.byte_offsets(subset.start)
        sizes = (
            units.byte_offsets(subset.start + subset.windows + config.window - 1)
            - byte_starts
        )
        for chunk in slice_by_size(lengths_to_offsets(sizes), _MAX_BATCH_BYTES):
            content = build_binary_column(
                units.data[concat_ranges(byte_starts[chunk], sizes[chunk])],
                lengths_to_offsets(sizes[chunk]),
            )
            tables.append(
                build_rows(subset.take(chunk), content, single_windows[chunk])
            )
    return pa.concat_tables(tables)


def _deduplicate_hot_anchor_runs(
    hot_runs: WindowRuns, units: UnitSequence, window_size: int
) -> tuple[WindowRuns, WindowRuns, pa.Array]:
    """Deduplicate hot-anchor runs within a shard. Return duplicate runs, runs with new windows, and those windows."""
    data, seen = units.data.tobytes(), set()
    # Flat buffers, with four fields per duplicate run and three per single window.
    duplicates = array("q")
    single_windows = array("i")
    new_window_counts = np.zeros(len(hot_runs.start), np.int64)

    def record_if_duplicate(content: bytes, start: int, num_windows: int) -> bool:
        if content not in seen:
            seen.add(content)
            return False
        # One-unit windows are also adjacent across text boundaries, so they must not be merged.
        if duplicates and duplicates[-3] + duplicates[-2] == start and window_size > 1:
            duplicates[-2] += num_windows
        else:
            duplicates.extend((0, start, num_windows, start))
        return True

    byte_starts = units.byte_offsets(hot_runs.start).tolist()
    byte_ends = units.byte_offsets(
        hot_runs.start + hot_runs.windows + window_size - 1
    ).tolist()
    for run_idx, (start, num_windows) in enumerate(
        zip(hot_runs.start.tolist(), hot_runs.windows.tolist())
    ):
        if len(seen) > _MAX_CACHED_WINDOW_RUNS:
            seen.clear()
        if num_windows > 1 and record_if_duplicate(
            data[byte_starts[run_idx] : byte_ends[run_idx]], start, num_windows
        ):
            continue
        offsets = units.byte_offsets(
            np.arange(start, start + num_windows + window_size)
        ).tolist()
        previous_len = len(single_windows)
        for step in range(num_windows):
            content = data[offsets[step] : offsets[step + window_size]]
            if not record_if_duplicate(content, start + step, 1):
                single_windows.extend((step, offsets[step] - offsets[0], len(content)))
        new_window_counts[run_idx] = (len(single_windows) - previous_len) // 3
    window_structs = pa.StructArray.from_arrays(
        list(np.array(single_windows).reshape(-1, 3).T),
        fields=list(_SINGLE_WINDOWS_TYPE.value_type),
    )
    window_lists = build_list_column(
        window_structs, lengths_to_offsets(new_window_counts[new_window_counts > 0])
    )
    return (
        WindowRuns(*np.array(duplicates).reshape(-1, 4).T),
        hot_runs.take(new_window_counts > 0),
        window_lists,
    )


def _explode_single_windows(runs: DataFrame) -> DataFrame:
    """Explode ``singles`` into one row per window, keyed by the window's own hash.

    Known duplicates need no further comparison, so they are keyed by document id.
    """
    step = F.coalesce("step", F.lit(0))
    window_content = F.substring("content", F.col("first") + 1, F.col("size"))
    partition_key = F.when(F.isnull("content"), F.col("doc_id")).when(
        window_content.isNotNull(), F.xxhash64(window_content)
    )
    return runs.select("*", F.inline_outer("singles")).select(
        partition_key.otherwise(F.col("anchor")).alias("anchor"),
        "doc_id",
        (F.col("start") + step).alias("start"),
        F.when(window_content.isNotNull(), 1)
        .otherwise(F.col("windows"))
        .alias("windows"),
        (F.col("anchor_offset") - step).alias("anchor_offset"),
        F.coalesce(window_content, "content").alias("content"),
    )


def _extract_repeated_spans(
    runs: pa.RecordBatch, is_repeated: np.ndarray
) -> pa.RecordBatch:
    """Return the spans of repeated windows within each run, as half-open ranges of window positions."""
    offsets = lengths_to_offsets(column_to_numpy(runs, "windows"))
    boundaries = np.union1d(find_run_offsets(is_repeated), offsets)
    starts = boundaries[:-1][is_repeated[boundaries[:-1]]]
    ends = boundaries[1:][is_repeated[boundaries[:-1]]]
    run_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = column_to_numpy(runs, "start")[run_idx] - offsets[run_idx]
    columns = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    return pa.record_batch(
        {"doc_id": column_to_numpy(runs, "doc_id")[run_idx], **columns}
    )


def _merge_spans(
    spans: pa.Table, doc_ids: np.ndarray, window_size: int
) -> RepeatedSpans:
    """Expand spans of windows to the units they cover, and merge overlapping or adjacent spans."""
    doc_prefix = np.searchsorted(doc_ids, column_to_numpy(spans, "doc_id")) << 32
    starts = np.sort(doc_prefix + column_to_numpy(spans, "start"))
    ends = np.sort(doc_prefix + column_to_numpy(spans, "end") + window_size - 1)
    has_gap = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][has_gap])
    ends = np.append(ends[:-1][has_gap], ends[-1:])
    return RepeatedSpans(
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
        np.searchsorted(starts, np.arange(len(doc_ids) + 1) << 32),
    )
