"""Row hashing functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(columns: Sequence[str]) -> Column:
    """Return the MD5 of the columns serialized as JSON, which keeps nulls and field boundaries unambiguous."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def copy_digest(content_hash: Column, occurrence_no: Column) -> Column:
    """Return a distinct hash for each occurrence of a duplicate row. The first keeps the content hash."""
    occurrence_hash = F.md5(
        F.concat(content_hash, F.lit("#"), occurrence_no.cast("string"))
    )
    return F.when(occurrence_no == 1, content_hash).otherwise(occurrence_hash)


def pack_hash(row_hash: Column) -> Column:
    """Pack an MD5 row hash into 16 bytes. Imported non-MD5 hashes keep their text after a 17-byte marker prefix."""
    fallback = F.concat(F.lit(bytes(17)), row_hash.cast("binary"))
    return F.when(row_hash.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(row_hash)).otherwise(
        fallback
    )


def unpack_hash(packed: Column) -> Column:
    """Restore the original hash string from the output of ``pack_hash``."""
    return F.when(F.length(packed) == 16, F.lower(F.hex(packed))).otherwise(
        F.substr(packed, F.lit(18)).cast("string")
    )


def hash64(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a fast 64-bit hash for sketches and checksums. Not a unique key: large tables have collisions."""
    # xxhash64 skips nulls, so without the null flags (null, x) would collide with (x, null).
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))


def sort_prefix_hash(columns: Sequence[str]) -> Column:
    """Compute a hash to prepend to the grouping key of a sort-based aggregation.

    Spark sorts are fast only when the first eight bytes of the leading column differ, which is rare for IDs.
    """
    return F.xxhash64(*columns)


def multiset_digest(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent fingerprint that is sensitive to duplicate counts."""
    hash_sums = [F.sum(hash64(columns, seed).cast("decimal(28,0)")) for seed in (1, 2)]
    return F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256)
