"""Near-duplicate detection by Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. Chosen Path trees then generate candidate clusters, and candidate pairs
are verified on their full sets. Tasks emit only enough edges to connect the components they find, and documents that
are already connected are not compared again, so the cost of a near-duplicate group is linear rather than quadratic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.batches import (
    column_to_numpy,
    find_run_offsets,
    split_batches_by_bytes,
    rebatch_by_key,
)
from snapledger.llm.chosen_path import (
    ChosenPathConfig,
    compute_signatures,
    find_candidate_clusters,
)
from snapledger.llm.components import connected_components, label_local_components
from snapledger.llm.corpus import deduplicate_by_id, select_hashed_texts
from snapledger.llm.groups import (
    assign_tiles,
    bloom_prefilter,
    repartition_and_sort,
    with_group_totals,
)
from snapledger.llm.shingles import pairwise_intersection_sizes, build_shingle_sets
from snapledger.operators.frames import look_up, union_by_name
from snapledger.sources.scratch import materialize_as_table

_MAX_BATCH_BYTES = 4 << 20
# A text occupies one slot in a block per this many bytes, rounded up.
_BYTES_PER_SLOT = 8192


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    path_config: ChosenPathConfig = ChosenPathConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    group) and ``kept`` (whether this document has that id). Null, empty and blank texts have no shingles and match
    nothing. There are no false positives; ``path_config`` bounds the probability of missing a match. A task compares
    two blocks of about ``block_size`` documents at a time, or fewer if the documents are long.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    texts_df = select_hashed_texts(docs)
    signatures_df = materialize_as_table(
        deduplicate_by_id(
            compute_signatures(texts_df, shingle_words, threshold, path_config),
            "text_hash",
        )
    )
    fingerprints_df = signatures_df.select("doc_id", "n_shingles", "fingerprint")
    fingerprints_df = with_group_totals(
        fingerprints_df, ["fingerprint"], "doc_id", first=(F.min, "doc_id")
    )
    representative_id = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(
        F.col("doc_id")
    )
    doc_mapping_df = materialize_as_table(
        fingerprints_df.select(
            "doc_id", "n_shingles", representative_id.alias("member")
        )
    )

    distinct_sets_df = signatures_df.join(
        doc_mapping_df.filter("doc_id = member and n_shingles > 0"),
        "doc_id",
        "left_semi",
    )
    candidates_df = materialize_as_table(
        find_candidate_clusters(
            materialize_as_table(distinct_sets_df.select("doc_id", "sketch", "paths")),
            threshold,
            path_config,
        )
    )
    verification_config = _VerificationConfig(
        shingle_words, Fraction(threshold).limit_denominator(10**6), block_size
    )
    grouped_df = look_up(
        doc_mapping_df,
        _verify_candidate_clusters(candidates_df, texts_df, verification_config),
        ["member"],
        "doc_id",
        "left",
    )
    component_id = F.coalesce("component", "member")
    return grouped_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


class _VerificationConfig(NamedTuple):
    """Settings for exact Jaccard verification."""

    shingle_words: int
    threshold: Fraction
    block_size: int

    def blocks(self, places: Column) -> Column:
        return F.ceil(places / self.block_size)


def _slot_count() -> Column:
    return F.ceil(F.octet_length("text") / _BYTES_PER_SLOT)


def _verify_candidate_clusters(
    candidates_df: DataFrame, rows: DataFrame, check: _VerificationConfig
) -> DataFrame:
    """Verify candidates on their full texts and return the connected components.

    Overlapping clusters are merged into a group, so each text is sent once. Most groups fit one tile and need one pass.
    """
    groups_df = connected_components(candidates_df.select("doc_id", "anchor")).toDF(
        "doc_id", "group"
    )
    candidate_texts_df = bloom_prefilter(rows, groups_df, "doc_id").join(
        groups_df, "doc_id"
    )
    members_df = materialize_as_table(
        deduplicate_by_id(candidate_texts_df, "text_hash").select(
            "doc_id", "group", "text"
        )
    )
    edges_df, large_group_members_df = _link_within_blocks(members_df, check)
    components_df = connected_components(edges_df)
    if large_group_members_df is None:
        return components_df
    labeled_df = large_group_members_df.join(
        components_df.toDF("doc_id", "component"), "doc_id", "left"
    )
    labeled_df = labeled_df.withColumns(
        {"component": F.coalesce("component", "doc_id"), "places": _slot_count()}
    )
    tiles_df = _build_unresolved_tiles(
        materialize_as_table(labeled_df), candidates_df, check
    )
    if tiles_df is None:
        return components_df
    return connected_components(
        components_df.union(_links(tiles_df, check).select("doc_id", "anchor"))
    )


def _link_within_blocks(
    members_df: DataFrame, check: _VerificationConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges that can be found in linear time, and the members of multi-block groups (``None`` if none).

    The highest-degree member of each component in a block represents it in the next round. In round two, unmatched
    members take part once more, and the group's highest-degree representative, the likely original, is replicated to
    every block. Each later round at least halves the number of representatives.
    """
    edge_dfs = []
    representatives_df = members_df
    large_group_members_df = None
    for round_no in count(1):
        block_counts_df = representatives_df.groupBy("group").agg(
            check.blocks(F.sum(_slot_count())).alias("blocks")
        )
        large_groups_df = materialize_as_table(block_counts_df.filter("blocks > 1"))
        block = F.pmod(F.xxhash64("doc_id", F.lit(round_no)), F.col("blocks"))
        assigned_df = look_up(
            representatives_df, large_groups_df, ["group"], "doc_id", "left"
        ).withColumn("block", block)
        if round_no == 2:
            hubs_df = representatives_df.groupBy("group").agg(
                F.max(F.struct("degree", "doc_id", "text")).alias("best")
            )
            all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
                "block"
            )
            assigned_df = union_by_name(
                [
                    assigned_df,
                    hubs_df.join(large_groups_df, "group").select(
                        "group", "best.*", all_blocks
                    ),
                ]
            )
        round_edges_df = _links(
            assigned_df.withColumns(
                {"tile": F.xxhash64("group", "block"), "split": F.isnotnull("block")}
            ),
            check,
        )
        edge_dfs.append(round_edges_df.select("doc_id", "anchor"))
        if large_groups_df.isEmpty():
            return union_by_name(edge_dfs), large_group_members_df
        representatives_df = round_edges_df.filter("text is not null")
        if round_no == 1:
            large_group_members_df = assigned_df.filter("block is not null").select(
                "doc_id", "group", "text"
            )
        else:
            representatives_df = (
                representatives_df.filter("degree > 0")
                .select("doc_id", "group", "text")
                .distinct()
            )


def _build_unresolved_tiles(
    labeled_df: DataFrame, candidates_df: DataFrame, check: _VerificationConfig
) -> DataFrame | None:
    """Build tiles covering all candidate pairs that are still in different components, or return ``None`` if none are.

    Within a scope, members of the largest component need not be compared with each other. A group is scoped either by
    cluster, which suits long chains, or as a whole, which suits dense groups, whichever shuffles less text.
    """
    group_scoped_df = labeled_df.withColumns(
        {"scope": F.xxhash64("group"), "whole": F.lit(True)}
    )
    cluster_scoped_df = labeled_df.join(
        candidates_df.select("doc_id", F.col("cluster").alias("scope")), "doc_id"
    )
    scoped_df = group_scoped_df.unionByName(
        cluster_scoped_df.withColumn("whole", F.lit(False))
    )

    component_sizes_df = scoped_df.groupBy("group", "whole", "scope", "component").agg(
        F.sum("places").alias("places")
    )
    scope_stats_df = component_sizes_df.groupBy("group", "whole", "scope").agg(
        F.max(F.struct("places", "component")).component.alias("main"),
        check.blocks(F.max("places")).alias("main_blocks"),
        check.blocks(F.sum("places") - F.max("places")).alias("other_blocks"),
        F.sum("places").alias("places"),
    )
    unresolved_df = materialize_as_table(scope_stats_df.filter("other_blocks > 0"))
    if unresolved_df.isEmpty():
        return None
    shuffle_cost = F.col("places") * F.col("other_blocks")
    saving_agg = (F.sum, F.when(F.col("whole"), -shuffle_cost).otherwise(shuffle_cost))
    selected_scopes_df = with_group_totals(
        unresolved_df, ["group"], "scope", saving=saving_agg
    ).filter("whole = (saving >= 0)")
    layout_df = materialize_as_table(
        selected_scopes_df.select("scope", "main", "main_blocks", "other_blocks")
    )
    members_df = look_up(scoped_df, layout_df, ["scope"], "doc_id").withColumn(
        "split", F.lit(False)
    )
    return assign_tiles(
        members_df, "scope", "doc_id", F.col("component") == F.col("main")
    )


def _links(tiles: DataFrame, check: _VerificationConfig) -> DataFrame:
    """Return an edge from each document to its ``anchor``, the first document of its component within the ``tile``.

    If a group is ``split`` across tiles, the member with the highest ``degree`` in each component keeps its text.
    """

    def compare_within_tiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            sub_batches = split_batches_by_bytes([batch], _MAX_BATCH_BYTES)
            shingle_sets = (
                shingles
                for sub_batch in sub_batches
                for shingles in build_shingle_sets(
                    sub_batch["text"], check.shingle_words
                )
            )
            root = np.empty(len(batch), np.int64)
            degree = np.empty(len(batch), np.int64)
            for start, end in pairwise(
                find_run_offsets(column_to_numpy(batch, "tile")).tolist()
            ):
                adjacency = _jaccard_adjacency(
                    list(islice(shingle_sets, end - start)), check.threshold
                )
                root[start:end] = start + label_local_components(
                    *np.nonzero(adjacency), end - start
                )
                degree[start:end] = adjacency.sum(axis=1)
            degree_order = np.lexsort((-degree, root))
            is_hub = np.zeros(len(batch), bool)
            is_hub[degree_order[find_run_offsets(root[degree_order])[:-1]]] = True
            text = pc.if_else(
                is_hub & column_to_numpy(batch, "split"), batch["text"], None
            )
            columns = {
                "anchor": batch["doc_id"].take(root),
                "degree": degree,
                "group": batch["group"],
                "text": text,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    sorted_df = repartition_and_sort(
        tiles.select("tile", "doc_id", "group", "split", "text"), "tile", "doc_id"
    )
    return materialize_as_table(
        sorted_df.mapInArrow(
            compare_within_tiles,
            "doc_id long, anchor long, degree long, group long, text string",
        )
    )


def _jaccard_adjacency(
    shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    intersections = pairwise_intersection_sizes(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    np.fill_diagonal(adjacency, False)
    return adjacency
