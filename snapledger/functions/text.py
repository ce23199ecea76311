"""Text normalization for whitespace, case and synonyms. Accents and Unicode forms are significant and preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapledger.functions.columns import any_of

_CONTROL_WHITESPACE = "\t\r\n\f"


def normalize_whitespace(text: Column) -> Column:
    """Trim spaces, collapse each run of whitespace to a single space, and convert empty strings to null.

    Only plain spaces are trimmed, so a leading or trailing tab becomes one space.
    """
    trimmed = F.trim(text)
    # Nearly all values are already normalized, and substring checks cost a third as much as the regex.
    needs_collapse = any_of(
        text.contains(substring) for substring in ("  ", *_CONTROL_WHITESPACE)
    )
    collapsed = F.regexp_replace(trimmed, f"[ {_CONTROL_WHITESPACE}]+", " ")
    return F.when(trimmed != "", F.when(needs_collapse, collapsed).otherwise(trimmed))


def normalize_category(text: Column) -> Column:
    """Normalize whitespace in a category name and lowercase it."""
    return F.lower(normalize_whitespace(text))


def map_synonyms(text: Column, synonyms: Mapping[str, str]) -> Column:
    """Map text to its canonical value, ignoring case. Values not in ``synonyms`` become null."""
    lookup_keys = F.lit([word.lower() for word in synonyms])
    return F.try_element_at(
        F.map_from_arrays(lookup_keys, F.lit(list(synonyms.values()))),
        normalize_category(text),
    )


def digit_pattern(text: Column) -> Column:
    """Build a format mask by replacing every ASCII digit with 9."""
    return F.translate(text, "012345678", "9" * 9)
