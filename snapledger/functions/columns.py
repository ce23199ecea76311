"""Helpers for combining, aliasing and aggregating columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def none_null(names: Iterable[str]) -> Column:
    """Return a condition that is true when all named columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in names)


def prefix_columns(prefix: str, names: Iterable[str]) -> list[Column]:
    """Alias the named columns with a prefix."""
    return [F.col(name).alias(prefix + name) for name in names]


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with their fields as columns. Use inside a ``select``."""
    return F.inline(F.array(*structs))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def weighted_count_if(condition: Column | bool, weight: Column | int) -> Column:
    """Count the rows that match ``condition``, weighting each by ``weight``."""
    return sum_or_zero(F.when(F.lit(condition), weight))
