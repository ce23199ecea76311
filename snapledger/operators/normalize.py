"""Normalization of raw movements. Formats are standardized; content is never imputed, corrected or dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.columns import alias_columns
from snapledger.functions.dates import parse_date
from snapledger.functions.money import to_money
from snapledger.functions.text import (
    normalize_category,
    map_synonyms,
    normalize_whitespace,
)
from snapledger.schema import DATA_COLUMNS
from snapledger.spec import MOVEMENTS, FeedSpec


def clean_value(col_name: str, raw_value: Column, spec: FeedSpec = MOVEMENTS) -> Column:
    """Return the expression that normalizes a raw value of the given data column."""
    if col_name == "amount":
        return to_money(raw_value)
    text = raw_value.cast("string")
    if col_name == "date":
        return parse_date(text, spec.date_formats)
    if col_name == "type":
        return map_synonyms(text, spec.type_synonyms)
    if col_name == "fund":
        return normalize_category(text)
    return normalize_whitespace(text)


def apply_refinements(
    clean_cols: Mapping[str, Column], spec: FeedSpec
) -> dict[str, Column]:
    """Apply the spec's refinements to cleaned expressions keyed by data column name."""
    return {
        **clean_cols,
        **{name: refine(clean_cols[name]) for name, refine in spec.refinements.items()},
    }


@lru_cache(maxsize=16)
def cleaned_columns(spec: FeedSpec) -> Mapping[str, Column]:
    """Build the expressions that derive the data columns and ``amount_unfit`` from a raw file, cached per spec."""
    source_names = spec.source_columns
    raw_cols = {
        name: F.col(source_names[name]) if name in source_names else F.lit(None)
        for name in DATA_COLUMNS
    }
    clean_cols = {
        name: clean_value(name, value, spec) for name, value in raw_cols.items()
    }
    return {
        **apply_refinements(clean_cols, spec),
        "amount_unfit": raw_cols["amount"].isNotNull() & clean_cols["amount"].isNull(),
    }


def normalize(
    raw_df: DataFrame, spec: FeedSpec = MOVEMENTS, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one cleaned row per raw row, with the ``keep`` columns, the eight data columns and ``amount_unfit``.

    Blank strings, unparseable dates and unknown types become null, as do amounts that are NaN, infinite or
    overflow the money type. ``amount_unfit`` distinguishes these invalid amounts from missing ones.
    """
    return raw_df.select(*keep, *alias_columns(**cleaned_columns(spec)))
