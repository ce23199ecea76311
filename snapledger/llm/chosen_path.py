"""Candidate generation for set similarity joins using Chosen Path trees (Christiani, Pagh and Sivertsen, 2018).

All sets start at the root of a tree. An oversized node picks its own MinHash function and splits its sets by
their token under that hash, so two sets reach the same child with probability equal to their Jaccard similarity.
Small nodes are compared pairwise using 1-bit MinHash sketches. Independent trees are added to reach the target recall.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.batches import (
    build_binary_column,
    byte_view,
    build_list_column,
    column_to_numpy,
    split_batches_by_bytes,
    rebatch_by_key,
)
from snapledger.llm.calibration import successes_lower_bound, min_trials_required
from snapledger.llm.components import label_local_components
from snapledger.llm.groups import repartition_and_sort
from snapledger.llm.hashing import mix64
from snapledger.llm.shingles import compute_minhash_tokens, build_shingle_sets
from snapledger.operators.frames import look_up, union_by_name
from snapledger.sources.scratch import materialize_as_table

_NUM_MINHASH_TOKENS = 256
_MAX_BATCH_BYTES = 4 << 20
_SIGNATURES_SCHEMA = "doc_id long, text_hash long, n_shingles long, fingerprint binary, sketch binary, paths array<array<int>>"


@dataclass(frozen=True)
class ChosenPathConfig:
    """Parameters of the Chosen Path search.

    A pair exactly at the threshold is found with probability ``recall`` even if it has to descend all ``depth``
    levels of every tree. Most nodes become leaves after one or two levels, where a miss is far less likely. A
    greater depth requires more trees but better separates documents that share boilerplate.
    """

    recall: float = 0.999
    depth: int = 6
    leaf_size: int = 512
    seed: int = 0

    def trees(self, threshold: float) -> int:
        """Return the number of trees to build. Trees get 90% of the false-negative budget and sketches get 1%."""
        return min_trials_required(threshold**self.depth, 0.9 * (1 - self.recall))

    def sketch_distance(self, threshold: float) -> int:
        """Return the maximum Hamming distance allowed between the sketches of a similar pair."""
        return _NUM_MINHASH_TOKENS - successes_lower_bound(
            _NUM_MINHASH_TOKENS, (1 + threshold) / 2, 0.01 * (1 - self.recall)
        )


def compute_signatures(
    rows: DataFrame, shingle_words: int, threshold: float, config: ChosenPathConfig
) -> DataFrame:
    """Compute the shingle set's size, SHA-256, sketch and per-tree token paths for each ``select_hashed_texts`` row."""
    num_trees = config.trees(threshold)
    rng = np.random.default_rng(config.seed)
    multipliers = rng.integers(1 << 32, size=_NUM_MINHASH_TOKENS, dtype=np.uint32) | 1
    roots = rng.integers(1 << 64, size=num_trees, dtype=np.uint64)

    def compute_partition_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], shingle_words)
            tokens = compute_minhash_tokens(sets, multipliers)
            paths = np.empty((len(sets), num_trees, config.depth), np.uint32)
            nodes = np.tile(roots, (len(sets), 1))
            for level in range(config.depth):
                paths[:, :, level] = np.take_along_axis(
                    tokens, (nodes % _NUM_MINHASH_TOKENS).astype(np.intp), axis=1
                )
                nodes = mix64(nodes + paths[:, :, level])
            path_lists = build_list_column(
                paths.view(np.int32).ravel(),
                np.arange(len(sets) * num_trees + 1) * config.depth,
            )
            sketch_bits = np.packbits(
                mix64(tokens.astype(np.uint64)) >> np.uint64(63) == 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.array(
                        [len(shingles) for shingles in sets], np.int64
                    ),
                    "fingerprint": pa.array(
                        [hashlib.sha256(shingles).digest() for shingles in sets],
                        pa.binary(),
                    ),
                    "sketch": build_binary_column(
                        sketch_bits,
                        np.arange(len(sets) + 1) * (_NUM_MINHASH_TOKENS // 8),
                    ),
                    "paths": build_list_column(
                        path_lists, np.arange(len(sets) + 1) * num_trees
                    ),
                }
            )

    return rows.mapInArrow(compute_partition_signatures, _SIGNATURES_SCHEMA)


def find_candidate_clusters(
    signatures: DataFrame, threshold: float, config: ChosenPathConfig
) -> DataFrame:
    """Return the sets that need exact comparison: ``doc_id``, ``cluster`` and ``anchor`` (the cluster's minimum id).

    A cluster is either a connected component of similar sketches within one leaf, or an entire node that is still
    oversized at the last level. The output lists cluster members, never pairs.
    """
    nodes = signatures.select(
        "doc_id", "sketch", F.posexplode("paths").alias("node", "path")
    ).withColumn("node", _child_node_hash(0))
    route_aggs = [F.count("*").alias("size"), F.min("doc_id").alias("first")]
    large_nodes = materialize_as_table(
        nodes.groupBy("node")
        .count()
        .filter(F.col("count") > config.leaf_size)
        .select("node")
    )
    leaf_dfs, oversized_dfs = [nodes], []
    if not large_nodes.isEmpty():
        route = F.xxhash64("node", "path")
        large_node_rows = materialize_as_table(
            look_up(nodes, large_nodes, ["node"], "doc_id", "left_semi").withColumn(
                "route", route
            )
        )
        terminal_nodes = _find_terminal_nodes(
            materialize_as_table(
                large_node_rows.groupBy("route", "node", "path").agg(*route_aggs)
            ),
            config,
        )
        assigned = materialize_as_table(
            look_up(
                large_node_rows.select("doc_id", "sketch", "route"),
                terminal_nodes,
                ["route"],
                "doc_id",
            )
        )
        leaf_dfs = [
            look_up(nodes, large_nodes, ["node"], "doc_id", "left_anti"),
            assigned.filter("anchor is null"),
        ]
        oversized_dfs = [assigned.filter("anchor is not null")]
    leaf_rows = union_by_name(leaf_dfs).select("node", "doc_id", "sketch")
    clusters = union_by_name(
        [_compare_leaves(leaf_rows, config.sketch_distance(threshold)), *oversized_dfs]
    )
    return clusters.select(
        "doc_id", F.xxhash64("node", "anchor").alias("cluster"), "anchor"
    )


def _child_node_hash(level: int) -> Column:
    return F.xxhash64("node", F.col("path")[level])


def _find_terminal_nodes(routes: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Find the terminal ``node`` of each route from an oversized first-level node, with an ``anchor`` if still oversized.

    A route aggregates the ``size`` sets that share a full path in one tree. Near-duplicates usually do, so they
    traverse the tree as a single row, without their sketches.
    """
    # In a tree of depth 1, each route is an entire node.
    terminal_dfs = []
    routes = routes.withColumn("anchor", F.col("first"))
    for level in range(1, config.depth):
        routes = routes.drop("anchor").withColumn("node", _child_node_hash(level))
        node_sizes = routes.groupBy("node").agg(
            F.sum("size").alias("size"), F.min("first").alias("anchor")
        )
        large_nodes = materialize_as_table(
            node_sizes.filter(F.col("size") > config.leaf_size).select("node", "anchor")
        )
        if large_nodes.isEmpty():
            routes = routes.withColumn("anchor", F.lit(None).cast("long"))
            break
        flagged_routes = materialize_as_table(
            look_up(routes, large_nodes, ["node"], "route", "left")
        )
        terminal_dfs.append(flagged_routes.filter("anchor is null"))
        routes = flagged_routes.filter("anchor is not null")
    return materialize_as_table(
        union_by_name([*terminal_dfs, routes]).select("route", "node", "anchor")
    )


def _compare_leaves(leaves: DataFrame, max_distance: int) -> DataFrame:
    def compare_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "node"):
            node_ids = column_to_numpy(batch, "node")
            doc_ids = column_to_numpy(batch, "doc_id")
            sketch_words = (
                byte_view(batch["sketch"])[0]
                .view(np.uint64)
                .reshape(len(batch), -1)
                .T.copy()
            )
            indices, lefts, rights = np.arange(len(batch)), [], []
            # Enumerate all pairs within a leaf by comparing each row with the row at offset 1, then 2, and so on.
            while len(indices):
                offset = len(lefts) + 1
                indices = indices[indices + offset < len(batch)]
                indices = indices[node_ids[indices] == node_ids[indices + offset]]
                bit_diffs = (
                    np.bitwise_count(word[indices] ^ word[indices + offset]).astype(
                        np.int16
                    )
                    for word in sketch_words
                )
                lefts.append(indices[sum(bit_diffs) <= max_distance])
                rights.append(lefts[-1] + offset)
            root = label_local_components(
                np.concatenate(lefts), np.concatenate(rights), len(batch)
            )
            has_match = np.bincount(root)[root] > 1
            yield pa.record_batch(
                {"node": node_ids, "doc_id": doc_ids, "anchor": doc_ids[root]}
            ).filter(has_match)

    return repartition_and_sort(leaves, "node", "doc_id").mapInArrow(
        compare_sketches, "node long, doc_id long, anchor long"
    )
