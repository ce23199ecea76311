"""Distributed connected components for graphs too large for a single task.

Vertices are hash-partitioned. In each iteration, every partition finds the components of its incident edges, then
links each vertex to the component's minimum vertex in that vertex's partition, and only those local minima to the
overall minimum. The edges of a huge component are therefore never concentrated in one task. This is the
partition-aware star contraction of Kim, Han and Park, "UniCon" (2022).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.batches import column_to_numpy
from snapledger.sources.scratch import materialize_as_table

_STATE_SCHEMA = "member long, parent long, component long, own boolean, moved boolean"


def connected_components(links: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each non-isolated vertex as ``member``, with the minimum id reachable from it as ``component``.

    ``links`` is an edge list with two id columns. Edge order, direction, duplicates and self-loops have no effect.
    """
    edges = materialize_as_table(
        links.toDF("member", "parent").filter("member != parent").distinct()
    )
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / edges_per_task),
    )

    def run_iteration(current_state: DataFrame, *partition_cols: str) -> DataFrame:
        endpoints = current_state.filter("member != parent").select("member", "parent")
        endpoints = endpoints.withColumns(
            {
                f"{name}_part": F.pmod(F.xxhash64(name), F.lit(num_partitions))
                for name in endpoints.columns
            }
        )
        partitioned = endpoints.withColumn(
            "part", F.explode(F.array_distinct(F.array(*partition_cols)))
        )
        return partitioned.groupBy("part").applyInArrow(_update_parents, _STATE_SCHEMA)

    # These two steps reduce skew from high-degree vertices before edges are first shuffled to both endpoints.
    state = run_iteration(
        edges.mapInArrow(_contract_to_stars, edges.schema), "member_part"
    )
    while True:
        state = materialize_as_table(run_iteration(state, "member_part", "parent_part"))
        if not state.agg(F.bool_or("moved")).first()[0]:
            return state.filter("own").select("member", "component")


def label_local_components(
    left: np.ndarray, right: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Label each vertex in ``range(num_vertices)`` with the minimum vertex reachable over the given edges."""
    root = np.arange(num_vertices)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root


def _index_edges(
    links: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct vertex ids, and both endpoints of each edge as indices into them."""
    ids, indices = np.unique(
        np.concatenate(
            [column_to_numpy(links, "member"), column_to_numpy(links, "parent")]
        ),
        return_inverse=True,
    )
    return ids, indices[: len(links)], indices[len(links) :]


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, member, parent = _index_edges(batch)
        yield pa.record_batch(
            {
                "member": ids,
                "parent": ids[label_local_components(member, parent, len(ids))],
            }
        )


def _update_parents(links: pa.Table) -> pa.Table:
    ids, member, parent = _index_edges(links)
    partition = np.empty(len(ids), np.int64)
    partition[member], partition[parent] = column_to_numpy(
        links, "member_part"
    ), column_to_numpy(links, "parent_part")
    root = label_local_components(member, parent, len(ids))
    _, local_minima, group_ids = np.unique(
        root * (partition.max() + 1) + partition, return_index=True, return_inverse=True
    )
    new_parent = np.where(
        local_minima[group_ids] == np.arange(len(ids)), root, local_minima[group_ids]
    )
    parent_changed = np.zeros(len(ids), bool)
    parent_changed[member[new_parent[member] != parent]] = True
    is_local = partition == links["part"][0].as_py()
    return pa.table(
        {
            "member": ids,
            "parent": ids[new_parent],
            "component": ids[root],
            "own": is_local,
            "moved": parent_changed,
        }
    )
