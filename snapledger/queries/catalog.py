"""Registry of all built-in queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from snapledger.queries import (
    changes,
    cleaning,
    deliveries,
    estimates,
    history,
    loading,
    profiles,
    quality,
    reports,
    streams,
)

_QUERY_MODULES = (
    loading,
    deliveries,
    cleaning,
    quality,
    changes,
    history,
    profiles,
    reports,
    streams,
    estimates,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
