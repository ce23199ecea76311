"""Near-duplicate detection for embeddings by counting collisions in sorted one-dimensional projections.

Each unit vector is projected onto many random directions. The vectors are sorted along each direction, and those
inside a narrow window centred on a query collide with it. Similar vectors collide in nearly all projections and
dissimilar ones in few, so cosine similarity is only computed for pairs that reach a calibrated collision count
(based on Huang et al., "Query-aware locality-sensitive hashing", 2015).

A window contains a fixed fraction of all vectors, so counting over a whole table would be quadratic. Collisions are
therefore counted within random-hyperplane cells (LSH buckets), over enough rounds for a similar pair to share a cell
with the required probability. Only the projections, one byte each, are shuffled to every cell; a full vector is sent
only where one of its pairs needs verification. Duplicates are not compared pairwise: identical vectors are collapsed
into one, and members of a very large cluster that lie within half the threshold angle of its centre (its "core")
are linked to each other by the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snapledger.llm.batches import (
    build_binary_column,
    byte_view,
    build_list_column,
    column_to_numpy,
    find_run_offsets,
    rebatch_by_key,
)
from snapledger.llm.calibration import successes_lower_bound, min_trials_required
from snapledger.llm.components import connected_components, label_local_components
from snapledger.llm.corpus import deduplicate_by_id
from snapledger.llm.groups import (
    assign_tiles,
    bloom_prefilter,
    repartition_and_sort,
    with_group_totals,
)
from snapledger.operators.frames import look_up
from snapledger.sources.scratch import materialize_as_table

# Window half-width, in standard deviations of the difference between the projections of a pair at the threshold.
_WINDOW_STDDEVS = 2.0
# Projections are quantized with this step size, so that one byte covers four standard deviations on each side.
_QUANTIZATION_STEP = 1 / 32
# Number of vectors sampled to detect very large clusters. Missing a cluster only slows down the search.
_SAMPLE_SIZE = 1000
_MIN_SAMPLE_HITS = 4


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Search parameters. A pair exactly at the threshold is found with probability at least ``recall``."""

    recall: float = 0.9999
    projections: int = 32
    block_size: int = 1024
    seed: int = 0

    def half_window(self, threshold: float) -> int:
        """Return the collision window's half-width in quantization steps, rounded up so that no collision is lost."""
        return math.ceil(
            _WINDOW_STDDEVS * math.sqrt(2 - 2 * threshold) / _QUANTIZATION_STEP
        )

    def min_collisions(self) -> int:
        """Return the collision count required of a candidate pair, using 10% of the false-negative budget."""
        collision_prob = math.erf(_WINDOW_STDDEVS / math.sqrt(2))
        return successes_lower_bound(
            self.projections, collision_prob, 0.1 * (1 - self.recall)
        )

    def cell_layout(self, threshold: float, num_vectors: int) -> tuple[int, int]:
        """Return the number of partitioning rounds and hyperplanes per round, for cells of about half a block."""
        num_planes = max(
            0, math.ceil(math.log2(max(2 * num_vectors / self.block_size, 1)))
        )
        return (
            min_trials_required(
                (1 - math.acos(threshold) / math.pi) ** num_planes,
                0.9 * (1 - self.recall),
            ),
            num_planes,
        )

    def directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        """Return random Gaussian column vectors, seeded so that every task generates the same ones."""
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )

    def project(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return each vector's quantized projections as bytes. Clipping can only move projections closer together."""
        quantized = np.floor(
            unit_vectors
            @ self.directions(1, unit_vectors.shape[1], self.projections)
            / _QUANTIZATION_STEP
        ).clip(-128, 127)
        return build_binary_column(
            quantized.astype(np.int8).ravel(),
            np.arange(len(unit_vectors) + 1) * self.projections,
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Link ``vec_id``, ``embedding`` rows whose double-precision cosine similarity is at least ``threshold``.

    If ``within`` is set, only rows with the same non-null value in that column are compared. Returns one row per
    id: ``vec_id``, ``n_links`` to other vectors, ``component_id`` (the minimum id in its connected component) and
    ``kept`` (whether the row has that id). Vectors that are null, empty or all zero, or contain a null or non-finite
    value, are never linked, nor are vectors of different dimensions. Identical vectors are searched once, but every
    copy is counted.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    rows = vectors.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        "embedding",
        (F.col(within) if within else F.lit(0)).alias("domain"),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("domain").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    rows = deduplicate_by_id(
        rows.withColumn("usable", is_valid.eqNullSafe(True)),
        F.xxhash64("*"),
        key="vec_id",
    )
    rows = materialize_as_table(
        rows.withColumn("fingerprint", F.unhex(F.sha2(F.to_json("embedding"), 256)))
    )
    collapsed = _collapse_identical_vectors(rows)

    distinct_vectors = collapsed.filter("usable and vec_id = member").select(
        "vec_id", "domain", "copies"
    )
    indexed_vectors = _assign_cells(
        distinct_vectors, rows.select("vec_id", "embedding"), threshold, search
    )
    candidates = _suspects(
        _assign_cell_tiles(indexed_vectors, search), threshold, search
    )
    links = materialize_as_table(
        _verified_links(candidates, indexed_vectors, threshold, search).unionByName(
            _summarize_core_links(indexed_vectors)
        )
    )
    neighbour_counts = links.groupBy(F.col("vec_id").alias("member")).agg(
        F.sum("neighbours").alias("neighbours")
    )
    linked_vectors = materialize_as_table(
        neighbour_counts.join(
            connected_components(links.select("vec_id", "anchor")), "member"
        )
    )
    num_exact_duplicates = F.when(F.col("usable"), F.col("copies") - 1).otherwise(0)
    component = F.coalesce("component", "member")
    return look_up(collapsed, linked_vectors, ["member"], "vec_id", "left").select(
        "vec_id",
        (num_exact_duplicates + F.coalesce("neighbours", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """For each query and point, given as rows of projections, count the query's windows that contain the point."""
    counts = np.zeros((len(queries), len(points)), np.min_scalar_type(points.shape[1]))
    rank = np.empty(len(points), np.min_scalar_type(len(points)))
    for centers, projection in zip(queries.T, points.T):
        order = np.argsort(projection)
        rank[order] = np.arange(len(points))
        start = np.searchsorted(
            projection[order], centers - half_window, "left"
        ).astype(rank.dtype)
        stop = np.searchsorted(
            projection[order], centers + half_window, "right"
        ).astype(rank.dtype)
        counts += (rank >= start[:, None]) & (rank < stop[:, None])
    return counts


def _column_to_matrix(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].flatten().to_numpy().reshape(len(rows), -1)


def _l2_normalize(raw: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision. Rows are rescaled first so that squaring cannot overflow or underflow."""
    scaled = raw.astype(np.float64) / np.abs(raw).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _collapse_identical_vectors(rows: DataFrame) -> DataFrame:
    """For each id, return the number of ``copies`` of its vector in its domain and their representative ``member``."""
    aggregations = {"first": (F.min, "vec_id"), "copies": (F.sum, F.lit(1))}
    with_counts = with_group_totals(
        rows.drop("embedding"), ["domain", "fingerprint"], "vec_id", **aggregations
    )
    representative = F.when(F.col("usable"), F.col("first")).otherwise(F.col("vec_id"))
    return materialize_as_table(
        with_counts.select(
            "vec_id", "domain", "usable", "copies", representative.alias("member")
        )
    )


def _find_dense_centers(
    sample: list[Row], total_count: int, threshold: float, search: CollisionSearchConfig
) -> list[np.ndarray]:
    """Return the centres of the clusters that are estimated from the sample to be larger than one block."""
    min_hits = max(
        _MIN_SAMPLE_HITS, search.block_size * len(sample) / max(total_count, 1)
    )
    centers = []
    for _, same_dim_vectors in groupby(
        sorted((row.embedding for row in sample), key=len), len
    ):
        unit_vectors = _l2_normalize(np.array(list(same_dim_vectors)))
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        while (
            members := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= min_hits:
            centers.append(
                _l2_normalize(unit_vectors[members].sum(axis=0, keepdims=True))[0]
            )
            is_similar[:, members] = False
    return centers


def _assign_cells(
    distinct_vectors: DataFrame,
    embeddings: DataFrame,
    threshold: float,
    search: CollisionSearchConfig,
) -> DataFrame:
    """Add each distinct vector's ``cells`` (one per round), ``core`` (nearby centre, or -1) and ``lines`` (projections)."""
    max_domain_size, total_count = (
        distinct_vectors.groupBy("domain")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .fillna(0)
        .first()
    )
    sample_ids = (
        distinct_vectors.select("vec_id")
        .orderBy(F.xxhash64("vec_id"))
        .limit(_SAMPLE_SIZE)
    )
    sample = sorted(embeddings.join(F.broadcast(sample_ids), "vec_id").collect())
    (num_rounds, num_planes), centers = search.cell_layout(
        threshold, max_domain_size
    ), _find_dense_centers(sample, total_count, threshold, search)
    # The epsilon prevents rounding errors from linking a pair that is just below the threshold.
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + 1e-12

    def index_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for dimensions in np.unique(lengths):
                same_dim_batch = batch.filter(lengths == dimensions)
                unit_vectors = _l2_normalize(
                    _column_to_matrix(same_dim_batch, "embedding")
                )
                core = np.full(len(same_dim_batch), -1)
                for core_id, center in enumerate(centers):
                    if len(center) == dimensions:
                        core[
                            (core < 0) & (unit_vectors @ center >= half_angle_cosine)
                        ] = core_id
                sign_bits = (
                    unit_vectors
                    @ search.directions(0, dimensions, num_rounds * num_planes)
                    > 0
                )
                codes = sign_bits.reshape(
                    len(same_dim_batch), num_rounds, num_planes
                ) @ (1 << np.arange(num_planes))
                cells = build_list_column(
                    codes.ravel(), np.arange(len(same_dim_batch) + 1) * num_rounds
                )
                with_cells = same_dim_batch.append_column("cells", cells).append_column(
                    "core", pa.array(core)
                )
                yield with_cells.append_column("lines", search.project(unit_vectors))

    rows = distinct_vectors.join(embeddings, "vec_id")
    return materialize_as_table(
        rows.mapInArrow(
            index_vectors,
            f"{rows.schema.toDDL()}, cells array<long>, core long, lines binary",
        )
    )


def _summarize_core_links(indexed_vectors: DataFrame) -> DataFrame:
    """Count the links within each core without enumerating pairs. The schema matches ``_verified_links``."""
    members = indexed_vectors.filter("core >= 0").select(
        "vec_id", "domain", "core", "copies"
    )
    cores = with_group_totals(
        members,
        ["domain", "core"],
        "vec_id",
        anchor=(F.min, "vec_id"),
        size=(F.sum, "copies"),
    )
    return cores.select(
        "vec_id", "anchor", (F.col("size") - F.col("copies")).alias("neighbours")
    )


def _assign_cell_tiles(
    indexed_vectors: DataFrame, search: CollisionSearchConfig
) -> DataFrame:
    """Explode each vector to one cell per round (``turn``), and split cells larger than one block into tiles."""
    exploded = indexed_vectors.select("*", F.posexplode("cells").alias("turn", "code"))
    exploded = exploded.withColumn(
        "cell",
        F.struct("domain", F.size("embedding").alias("dimensions"), "turn", "code"),
    )
    largest_core = F.max(F.when(F.col("core") >= 0, F.struct("count", "core")))
    largest_core_size = F.coalesce(largest_core["count"], F.lit(0))
    layouts = (
        exploded.groupBy("cell", "core")
        .count()
        .groupBy("cell")
        .agg(
            largest_core["core"].alias("main"),
            F.ceil(largest_core_size / search.block_size).alias("main_blocks"),
            F.ceil((F.sum("count") - largest_core_size) / search.block_size).alias(
                "other_blocks"
            ),
        )
    )
    non_default_layouts = materialize_as_table(
        layouts.filter("main_blocks > 0 or other_blocks > 1")
    )
    with_layout = look_up(
        exploded, non_default_layouts, ["cell"], "vec_id", "left"
    ).fillna({"main_blocks": 0, "other_blocks": 1})
    return assign_tiles(with_layout, "cell", "vec_id", F.col("core") == F.col("main"))


def _suspects(
    tiles: DataFrame, threshold: float, search: CollisionSearchConfig
) -> DataFrame:
    """Return each tile's candidates: rows in a pair with enough collisions. The embeddings are not shuffled."""

    def filter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            is_candidate = np.zeros(len(batch), bool)
            for offset, tile in _iter_multi_row_tiles(batch):
                queries, points, _ = _find_colliding_pairs(tile, threshold, search)
                is_candidate[offset + np.append(queries, points)] = True
            yield batch.filter(is_candidate)

    earlier_cells = F.slice("cells", 1, F.col("turn")).alias("earlier_cells")
    rows = tiles.select("tile", "side", "vec_id", "core", earlier_cells, "lines")
    return materialize_as_table(
        repartition_and_sort(rows, "tile", "vec_id").mapInArrow(
            filter_candidates, rows.schema
        )
    )


def _verified_links(
    candidates: DataFrame,
    indexed_vectors: DataFrame,
    threshold: float,
    search: CollisionSearchConfig,
) -> DataFrame:
    """Return, per tile and linked vector, its ``neighbours`` count (including copies) and an ``anchor`` in its component."""

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            neighbour_counts = np.zeros(len(batch), np.int64)
            root = np.arange(len(batch))
            for offset, tile in _iter_multi_row_tiles(batch):
                left, right = _find_similar_pairs(tile, threshold, search)
                src = np.concatenate([left, right])
                dst = np.concatenate([right, left])
                np.add.at(
                    neighbour_counts, offset + src, column_to_numpy(tile, "copies")[dst]
                )
                root[offset : offset + len(tile)] = offset + label_local_components(
                    left, right, len(tile)
                )
            columns = {
                "vec_id": batch["vec_id"],
                "anchor": batch["vec_id"].take(root),
                "neighbours": neighbour_counts,
            }
            yield pa.record_batch(columns).filter(neighbour_counts > 0)

    rows = bloom_prefilter(
        indexed_vectors.select("vec_id", "copies", "embedding"), candidates, "vec_id"
    ).join(candidates, "vec_id")
    return repartition_and_sort(rows, "tile", "vec_id").mapInArrow(
        verify_candidates, "vec_id long, anchor long, neighbours long"
    )


def _iter_multi_row_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the row offset and rows of each tile that has more than one row."""
    offsets = find_run_offsets(column_to_numpy(batch, "tile")).tolist()
    return (
        (start, batch[start:stop])
        for start, stop in pairwise(offsets)
        if stop - start > 1
    )


def _find_colliding_pairs(
    tile: pa.RecordBatch, threshold: float, search: CollisionSearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, point indices and boolean pair mask of a tile's pairs with enough collisions.

    A pair is only reported in the first round in which it shares a cell. Pairs within the same core are excluded.
    """
    projections = (
        byte_view(tile["lines"])[0]
        .view(np.int8)
        .reshape(len(tile), -1)
        .astype(np.int16)
    )
    side = column_to_numpy(tile, "side")
    core = column_to_numpy(tile, "core")
    queries = np.flatnonzero(side <= 0)
    points = np.flatnonzero(side >= 0)
    pair_mask = (
        count_collisions(
            projections[queries], projections[points], search.half_window(threshold)
        )
        >= search.min_collisions()
    )
    queries, points, pair_mask = _filter_matched_vectors(
        queries, points, np.triu(pair_mask, 1) if side[0] == 0 else pair_mask
    )
    for earlier_cells in _column_to_matrix(tile, "earlier_cells").T:
        pair_mask &= earlier_cells[queries, None] != earlier_cells[points]
    pair_mask &= (core[queries, None] != core[points]) | (core[points] < 0)
    return _filter_matched_vectors(queries, points, pair_mask)


def _filter_matched_vectors(
    queries: np.ndarray, points: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query_mask = pair_mask.any(axis=1)
    point_mask = pair_mask.any(axis=0)
    return queries[query_mask], points[point_mask], pair_mask[query_mask][:, point_mask]


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float, search: CollisionSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the colliding pairs in a tile whose cosine similarity is at least ``threshold``."""
    queries, points, pair_mask = _find_colliding_pairs(tile, threshold, search)
    unit_vectors = _l2_normalize(_column_to_matrix(tile, "embedding"))
    left, right = np.nonzero(
        pair_mask & (unit_vectors[queries] @ unit_vectors[points].T >= threshold)
    )
    return queries[left], points[right]
