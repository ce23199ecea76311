"""Prefiltering of unpaired deletes and inserts to find match candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.frames import look_up
from snapledger.operators.history import is_operation
from snapledger.schema import DELETE, INSERT
from snapledger.sources.scratch import materialize_as_table


def prefilter_match_candidates(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the DELETEs and INSERTs whose load contains both operations for the same values of ``columns``.

    This discards most rows cheaply. Keys are compared by 64-bit hash, so collisions may cause a few false positives.
    """
    unpaired = history.filter(F.col("operation").isin(INSERT, DELETE))
    unpaired = unpaired.withColumn("lead", F.xxhash64("valid_from", *columns))
    has_both_operations = F.bool_or(is_operation(DELETE)) & F.bool_or(
        is_operation(INSERT)
    )
    candidate_keys = materialize_as_table(
        unpaired.groupBy("lead")
        .agg(has_both_operations.alias("both"))
        .filter("both")
        .select("lead")
    )
    return look_up(unpaired, candidate_keys, ["lead"], "row_hash", "left_semi").drop(
        "lead"
    )
