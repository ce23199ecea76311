"""Lossless row encodings that reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.digests import pack_hash, unpack_hash
from snapledger.schema import DATA_SCHEMA, TEXT

_HASH_COLUMNS = ("row_hash", "previous_row_hash")
_TEXT_COLUMNS = tuple(field.name for field in DATA_SCHEMA if field.dataType == TEXT)
_BETWEEN, _MISSING = "\x1f", "\x1e"


def pack_hashes(df: DataFrame) -> DataFrame:
    """Convert the hash columns to binary, since shuffle compression cannot shrink hex strings."""
    return df.withColumns(
        {name: pack_hash(F.col(name)) for name in _HASH_COLUMNS if name in df.columns}
    )


def unpack_hashes(df: DataFrame) -> DataFrame:
    """Convert the hash columns packed by ``pack_hashes`` back to hex strings."""
    return df.withColumns(
        {name: unpack_hash(F.col(name)) for name in _HASH_COLUMNS if name in df.columns}
    )


def pack_text_columns(df: DataFrame) -> DataFrame:
    """Concatenate the text columns into ``texts``, saving the offset and padding of each column.

    Rows that contain the delimiter or null marker (both control characters) use the ``odd_texts`` struct instead.
    """
    all_text = F.concat_ws("", *_TEXT_COLUMNS)
    delimited = F.concat_ws(
        _BETWEEN, *(F.coalesce(name, F.lit(_MISSING)) for name in _TEXT_COLUMNS)
    )
    packed_df = df.withColumn(
        "texts",
        F.when(~all_text.contains(_BETWEEN) & ~all_text.contains(_MISSING), delimited),
    )
    return packed_df.withColumn(
        "odd_texts", F.when(F.isnull("texts"), F.struct(*_TEXT_COLUMNS))
    ).drop(*_TEXT_COLUMNS)


def unpack_text_columns(df: DataFrame) -> DataFrame:
    """Restore the text columns packed by ``pack_text_columns``, appending them after the other columns."""
    prefixes = {
        name: F.substring_index("texts", _BETWEEN, position)
        for position, name in enumerate(_TEXT_COLUMNS, start=1)
    }
    tokens = {
        name: F.substring_index(prefix, _BETWEEN, -1)
        for name, prefix in prefixes.items()
    }
    decoded = {
        name: F.when(F.col(name) != _MISSING, F.col(name)).otherwise(
            F.col("odd_texts")[name]
        )
        for name in _TEXT_COLUMNS
    }
    return df.withColumns(tokens).withColumns(decoded).drop("texts", "odd_texts")
