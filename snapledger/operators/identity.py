"""Surrogate keys for rows without an ID, derived from a content hash and a sequence number among duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.digests import content_digest, copy_digest, unpack_hash
from snapledger.operators.frames import union_by_name
from snapledger.operators.packing import pack_text_columns, unpack_text_columns
from snapledger.schema import DATA_COLUMNS
from snapledger.session import get_parallelism

MAX_LOCAL_COPIES = 50_000


def with_row_hash(
    clean_df: DataFrame, by: Sequence[str] = (), max_copies: int | None = None
) -> DataFrame:
    """Add ``content_hash``, ``copy_no`` and a ``row_hash`` that is unique within ``by`` to each cleaned row.

    Duplicates are counted and then exploded instead of being ranked in a window, so any number of copies
    is shuffled as one row per input partition. Copies with an invalid amount are numbered last.
    ``max_copies`` is a known upper bound on the number of copies, such as the total row count.
    """
    counts_df = clean_df.groupBy(*by, *DATA_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_if(~F.col("amount_unfit")).alias("fit_copies"),
    )
    return expand_copies(counts_df, F.lit(1), F.col("copies"), max_copies).select(
        *by,
        *DATA_COLUMNS,
        (F.col("copy_no") > F.col("fit_copies")).alias("amount_unfit"),
        "content_hash",
        "copy_no",
        "row_hash",
    )


def staged_by_hash(clean_df: DataFrame, max_copies: int | None = None) -> DataFrame:
    """Return a snapshot's data columns and ``row_hash`` (see ``with_row_hash``), partitioned by ``packed_hash``.

    The first copy's row hash equals its content hash, so the shuffle that counts duplicates already partitions it
    for a join on the hash. Only the additional copies are shuffled again.
    """
    packed_df = pack_text_columns(
        clean_df.select(
            F.unhex(content_digest(DATA_COLUMNS)).alias("packed_hash"), *DATA_COLUMNS
        )
    )
    hashed_df = packed_df.select(
        "packed_hash", F.struct(*packed_df.columns[1:]).alias("values")
    )
    counts_df = hashed_df.groupBy("packed_hash").agg(
        F.count("*").alias("copies"), F.any_value("values").alias("values")
    )
    hash_cols = dict.fromkeys(
        ["row_hash", "content_hash"], unpack_hash(F.col("packed_hash"))
    )
    counts_df = unpack_text_columns(
        counts_df.select("packed_hash", "copies", "values.*")
    ).withColumns(hash_cols)
    duplicates_df = expand_copies(
        counts_df.filter("copies > 1"),
        F.lit(2),
        F.col("copies"),
        max_copies,
        spread_all=True,
    )
    duplicates_df = duplicates_df.withColumn("packed_hash", F.unhex("row_hash"))
    # Both branches reference the count so that their shuffles are identical and Spark reuses the exchange.
    branches = (
        counts_df.filter("copies > 0"),
        duplicates_df.repartition("packed_hash"),
    )
    return union_by_name(
        df.select("row_hash", *DATA_COLUMNS, "packed_hash") for df in branches
    )


def expand_copies(
    df: DataFrame,
    first_copy_no: Column,
    last_copy_no: Column,
    max_copies: int | None = None,
    in_place: int = MAX_LOCAL_COPIES,
    spread_all: bool = False,
) -> DataFrame:
    """Explode each row into copies numbered ``first_copy_no`` to ``last_copy_no``, each with its own ``row_hash``.

    To avoid skew, ranges longer than ``in_place`` are first split into blocks and repartitioned, unless
    ``max_copies`` rules such ranges out. This scans ``df`` twice. If ``df`` is small but expensive to compute,
    set ``spread_all`` to repartition the short ranges as well and scan it only once.
    """
    ranges_df = df.withColumns({"start": first_copy_no, "end": last_copy_no})
    if "content_hash" not in ranges_df.columns:
        ranges_df = ranges_df.withColumn("content_hash", content_digest(DATA_COLUMNS))
    if max_copies is None or max_copies > in_place:
        is_local = (
            F.lit(False) if spread_all else last_copy_no - first_copy_no < in_place
        )
        block_size = max(in_place // 10, 1)
        blocks_df = (
            ranges_df.filter(~is_local)
            .withColumn(
                "start",
                F.explode(F.sequence(first_copy_no, last_copy_no, F.lit(block_size))),
            )
            .withColumn("end", F.least(F.col("start") + block_size - 1, last_copy_no))
            .repartition(get_parallelism(df.sparkSession))
        )
        ranges_df = ranges_df.filter(is_local).unionByName(blocks_df)
    return (
        ranges_df.withColumn("copy_no", F.explode(F.sequence("start", "end")))
        .withColumn("row_hash", copy_digest(F.col("content_hash"), F.col("copy_no")))
        .drop("start", "end")
    )
