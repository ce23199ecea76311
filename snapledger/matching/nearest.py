"""Greedy best-first matching within blocks of rows that fit in a single task.

A deleted row and an inserted row that are each other's best candidate are always matched, regardless of the
other rows. Following the nearest-neighbour chain leads to such a pair. Best candidates are found by binary search
in buckets of rows that share field values, so candidate pairs are never enumerated.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# The fields to compare, and their combinations of size three, two and one.
MATCH_FIELDS = ("cents", "description", "entity")
FIELD_COMBINATIONS = {
    size: list(combinations(MATCH_FIELDS, size)) for size in (3, 2, 1)
}
# Sentinel gap for pairs with a missing amount; it sorts after every real gap.
UNKNOWN_GAP = 2**63 - 1

_PAIRS_SCHEMA = pa.schema(
    {
        "group": "string",
        "old_row_hash": "string",
        "new_row_hash": "string",
        "equal_fields": "int64",
        "gap": "int64",
    }
)
# (amount in cents, row hash)
SortKey = tuple[int, str]

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_blocks(rows: DataFrame) -> DataFrame:
    """Return the matched pairs within each ``block`` of each ``group``. A task holds one block in memory at a time.

    A block that covers only part of its group emits only pairs that no row outside it could outrank: those with
    at least ``min_equal`` equal fields and a gap within the ``reach`` of both rows.
    """
    projected = rows.select(
        "group", "block", "min_equal", "reach", "is_old", "row_hash", *MATCH_FIELDS
    )
    blocks = projected.repartition("group", "block").sortWithinPartitions(
        "group", "block"
    )
    return blocks.mapInArrow(_match_partition, from_arrow_schema(_PAIRS_SCHEMA))


def _match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("group", "block"),
    )
    pairs = (pair for _, rows in blocks for pair in match_block(list(rows)))
    for chunk in batched(pairs, 10_000):
        yield pa.record_batch(list(zip(*chunk)), schema=_PAIRS_SCHEMA)


def match_block(rows: Sequence[dict]) -> Iterator[tuple]:
    """Yield the matched pairs of one block, preferring more equal fields, then known gaps over unknown ones."""
    unmatched = {row["row_hash"]: row for row in rows}
    for equal_fields, field_sets in FIELD_COMBINATIONS.items():
        for by_amount in (True, False):
            eligible = {
                (row["cents"] if by_amount else 0, row_hash): row
                for row_hash, row in unmatched.items()
                if row["min_equal"] <= equal_fields
                and (
                    row["cents"] is not None
                    if by_amount
                    else row["reach"] == UNKNOWN_GAP
                )
            }
            for old, new, gap in _find_mutual_best_matches(eligible, field_sets):
                del unmatched[old["row_hash"]], unmatched[new["row_hash"]]
                yield old["group"], old["row_hash"], new["row_hash"], equal_fields, (
                    gap if by_amount else UNKNOWN_GAP
                )


def _find_mutual_best_matches(
    rows: dict[SortKey, dict], field_sets: Sequence[tuple]
) -> Iterator[tuple[dict, dict, int]]:
    """Yield (old row, new row, distance) for each mutual best match, ranking candidates by distance, then hash."""
    if len({row["is_old"] for row in rows.values()}) < 2:
        return
    index = _CandidateIndex(rows, field_sets)
    visited = set()
    for start in rows:
        chain = [] if start in visited else [start]
        while chain:
            key = chain[-1]
            visited.add(key)
            nearest = index.first_choice(key)
            if nearest is not None and nearest not in visited:
                chain.append(nearest)
            elif chain[-2:-1] == [nearest] and _distance(key, nearest) <= min(
                rows[k]["reach"] for k in chain[-2:]
            ):
                new, old = sorted(
                    (index.take(chain.pop()), index.take(chain.pop())),
                    key=itemgetter("is_old"),
                )
                yield old, new, _distance(key, nearest)
            else:
                # No candidate remains, or the match (and so the whole chain) depends on rows outside the block.
                break


class _CandidateIndex:
    """Index of unmatched rows, with one sorted bucket of keys per side, field combination and field values."""

    def __init__(self, rows: dict[SortKey, dict], field_sets: Sequence[tuple]) -> None:
        self.rows, self.own, self.facing = rows, {}, {}
        buckets = defaultdict(list)
        for key in sorted(rows):
            row = rows[key]
            bucket_keys = [(fields, itemgetter(*fields)(row)) for fields in field_sets]
            self.own[key] = [
                buckets[row["is_old"], bucket_key] for bucket_key in bucket_keys
            ]
            self.facing[key] = [
                buckets[not row["is_old"], bucket_key] for bucket_key in bucket_keys
            ]
            for bucket in self.own[key]:
                bucket.append(key)

    def first_choice(self, key: SortKey) -> SortKey | None:
        candidates = []
        for bucket in filter(None, self.facing[key]):
            position = bisect_left(bucket, key[:1])
            candidates += bucket[position : position + 1]
            if position:
                candidates.append(bucket[bisect_left(bucket, bucket[position - 1][:1])])
        return min(
            candidates,
            key=lambda candidate: (_distance(key, candidate), candidate[1]),
            default=None,
        )

    def take(self, key: SortKey) -> dict:
        for bucket in self.own[key]:
            del bucket[bisect_left(bucket, key)]
        return self.rows[key]


def _distance(left: SortKey, right: SortKey) -> int:
    return abs(left[0] - right[0])
