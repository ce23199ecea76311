"""Exceptions that abort a load."""


class LoadError(Exception):
    """A snapshot failed to load. Readers see no change to the current and history tables."""


class DataQualityError(LoadError):
    """The snapshot is unreadable, is missing a column or violates an ERROR-severity rule."""


class ReconciliationError(LoadError):
    """The written data does not reconcile with the source snapshot."""


class ConcurrentLoadError(LoadError):
    """Another job wrote to the store while this one was loading."""
