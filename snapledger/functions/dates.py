"""Lenient parsing of numeric date formats."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_FIRST = "yyyy-M-d"
DAY_FIRST = "d/M/yyyy"
MONTH_FIRST = "M/d/yyyy"

_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
}


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse the entire string with the first format that yields a valid date, or return null.

    A format consists of ``yyyy``, ``M`` or ``MM``, ``d`` or ``dd``, and separators. A regex match followed by a
    cast is over twice as fast as ``try_to_date``, which throws internally on every failed parse, and does not
    depend on the session's parser policy.
    """
    return F.coalesce(*(_read(F.trim(text), date_format) for date_format in formats))


def extract_filename_date(filename: Column) -> Column:
    """Parse the first yyyy-mm-dd substring of a filename, returning null if it is missing or invalid."""
    return parse_date(
        F.regexp_extract(filename, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0), [YEAR_FIRST]
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal."""
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return F.datediff(end, start).cast("long")


def _read(text: Column, date_format: str) -> Column:
    tokens = re.findall("yyyy|MM?|dd?|.", date_format)
    if (
        sorted(token[0] for token in tokens if token.isalpha()) != ["M", "d", "y"]
        or "y" in tokens
    ):
        raise ValueError(
            f"date format {date_format!r} needs one each of yyyy, M or MM, and d or dd"
        )
    pattern = (
        r"\A"
        + "".join(
            _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
        )
        + r"\z"
    )
    iso_text = (
        text
        if date_format == YEAR_FIRST
        else F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    )
    return F.when(text.rlike(pattern), iso_text.try_cast("date"))
