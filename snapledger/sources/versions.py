"""Atomically replace an output by publishing a new version instead of overwriting it.

Each run writes a new numbered folder and adds a commit marker last. Readers use the latest marked folder, so they
never see partial output, and a failed or killed run leaves the previous version active. This module never
deletes data: older versions are left to the storage retention policy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.sources import filesystem
from snapledger.sources.tables import read_parquet, write_parquet

_CLAIMED, _PUBLISHED = "_CLAIMED", "_PUBLISHED"


class VersionedFolder:
    """Manages the numbered versions of an output folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def published(self) -> Iterator[str]:
        """Yield the folders of all published versions, newest first."""
        for version in sorted(self._numbers(), reverse=True):
            if filesystem.exists(self.spark, f"{self._folder(version)}/{_PUBLISHED}"):
                yield self._folder(version)

    def latest(self) -> str | None:
        """Return the folder of the latest published version, or None if there is none."""
        return next(self.published(), None)

    def superseded(self) -> list[str]:
        """List all version folders, published or not, that are older than the latest published version."""
        latest = self.latest() or ""
        return [
            folder
            for folder in map(self._folder, sorted(self._numbers()))
            if folder < latest
        ]

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new version folder to write to, and publish it if the block exits without an exception."""
        version = max(self._numbers(), default=0) + 1
        while not filesystem.create_marker(
            self.spark, f"{self._folder(version)}/{_CLAIMED}"
        ):
            version += 1
        yield self._folder(version)
        filesystem.create_marker(self.spark, f"{self._folder(version)}/{_PUBLISHED}")

    def read(self, name: str, schema: StructType | None) -> DataFrame:
        """Read a table from the latest published version.

        If nothing has been published and a schema is given, return an empty DataFrame.
        """
        folder = self.latest()
        if folder is None and schema is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return read_parquet(
            self.spark, *([f"{folder}/{name}"] if folder else []), schema=schema
        )

    def _numbers(self) -> list[int]:
        names = filesystem.names_in(self.spark, self.root)
        return [int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name)]

    def _folder(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Publish a DataFrame as the next version of the table at ``root``, then read it back."""
    with VersionedFolder(df.sparkSession, root).publishing() as folder:
        return write_parquet(df, f"{folder}/rows")


def read_published(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest version of a table written by ``publish_table``.

    If nothing has been published and a schema is given, return an empty DataFrame.
    """
    return VersionedFolder(spark, root).read("rows", schema)
