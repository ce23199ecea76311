"""The inbox: a landing folder for source snapshots, each a Parquet file or a folder of part files.

Deliveries are discovered by name and identified by the SHA-256 of their bytes. A sender that computes its own
checksums can add ``manifest.parquet`` with ``file_name``, ``file_checksum`` and optionally ``location``, the
delivery's name in the folder. The manifest is then used as the listing, and no files need to be hashed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cache, partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.errors import DataQualityError
from snapledger.functions.digests import multiset_digest
from snapledger.operators.frames import broadcast_if_small, union_by_name
from snapledger.operators.quality import find_missing_columns
from snapledger.operators.series import is_snapshot_file
from snapledger.schema import TEXT, table
from snapledger.session import run_concurrently, tune_partitions, with_task_settings
from snapledger.sources import filesystem
from snapledger.sources.checksums import (
    EMPTY_CHECKSUM,
    combined_checksum,
    list_data_files,
    with_checksums,
)
from snapledger.sources.tables import local_table, read_parquet
from snapledger.sources.versions import publish_table, read_published
from snapledger.spec import MOVEMENTS, FeedSpec

MANIFEST_FILE_NAME = "manifest.parquet"
_LISTING_SCHEMA = table(file_name=TEXT, file_checksum=TEXT, location=TEXT)
_CHECKSUM_CACHE_SCHEMA = table(location=TEXT, stamp=TEXT, file_checksum=TEXT)


class Delivery(NamedTuple):
    """A delivered snapshot and its location within the inbox folder."""

    file_name: str
    file_checksum: str
    location: str


class Inbox:
    """Lists and reads the snapshots in a folder. Only the listing is ever collected to the driver."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: FeedSpec = MOVEMENTS
    ) -> None:
        if not filesystem.exists(spark, folder):
            raise FileNotFoundError(f"there is no inbox at {folder}")
        self.spark = with_task_settings(spark)
        self.folder = filesystem.qualify_path(spark, folder)
        self.spec = spec
        self._names = filesystem.names_in(spark, folder)
        self._open = cache(self._try_open)

    def listing(self, cache_folder: str) -> DataFrame:
        """Return the ``file_name``, ``file_checksum`` and ``location`` of every entry. Only snapshots are hashed.

        Computed checksums are cached in ``cache_folder``, so a delivery is only rehashed when the names, sizes
        or modification times of its files change.
        """
        entries_df = self._entries()
        if MANIFEST_FILE_NAME in self._names or not self.deliveries():
            return entries_df
        hashed_df = entries_df.drop("file_checksum").join(
            self._checksums(cache_folder), "location", "left"
        )
        checksum = F.when(
            is_snapshot_file(self.spec),
            F.coalesce("file_checksum", F.lit(EMPTY_CHECKSUM)),
        )
        return hashed_df.withColumn("file_checksum", checksum).select(
            *_LISTING_SCHEMA.names
        )

    def deliveries(self, listing: DataFrame | None = None) -> list[Delivery]:
        """Return the snapshots in ``listing`` or, by default, all of them (with checksums only from a manifest)."""
        entries_df = self._entries() if listing is None else listing
        return [
            Delivery(*entry)
            for entry in entries_df.filter(is_snapshot_file(self.spec)).collect()
        ]

    def unreadable(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        """Return the deliveries that currently cannot be opened, for any reason."""
        results = run_concurrently(
            self.spark,
            *(partial(self._open, self._path(delivery)) for delivery in deliveries),
        )
        return [
            delivery
            for delivery, result in zip(deliveries, results)
            if isinstance(result, Exception)
        ]

    def read(self, delivery: Delivery) -> DataFrame:
        """Read one snapshot with its own schema. Raises ``DataQualityError`` if a required column is missing."""
        raw_df = require_columns(self._opened(delivery), delivery.file_name, self.spec)
        self._size_tasks([delivery])
        return raw_df

    def rows(self, deliveries: Sequence[Delivery] | None = None) -> DataFrame:
        """Read the raw rows of the given snapshots (default: all) with ``file_name``, using one scan per schema.

        Intended for inspecting deliveries, so missing columns are filled with nulls. No delivery is ever skipped:
        one that cannot be opened raises ``DataQualityError``.
        """
        deliveries = self.deliveries() if deliveries is None else deliveries
        raw_dfs = run_concurrently(
            self.spark, *(partial(self._opened, delivery) for delivery in deliveries)
        )
        self._size_tasks(deliveries)
        by_schema = defaultdict(list)
        for delivery, raw_df in zip(deliveries, raw_dfs):
            by_schema[raw_df.schema].append(delivery)
        if not by_schema:
            columns = dict.fromkeys(["file_name", *self.spec.required_columns], TEXT)
            return local_table(self.spark, [], table(**columns))
        return union_by_name(
            self._scan(group, schema, len(by_schema) > 1)
            for schema, group in by_schema.items()
        )

    def _scan(
        self, deliveries: Sequence[Delivery], schema: StructType, mixed_schemas: bool
    ) -> DataFrame:
        """Read deliveries that share a schema as strings. Amounts keep their type unless ``mixed_schemas`` is set."""
        prefix_len = len(filesystem.as_uri(self.spark, self.folder)) + 1
        entries = (
            {
                "entry": filesystem.as_uri(self.spark, self._path(delivery))[
                    prefix_len:
                ],
                "file_name": delivery.file_name,
            }
            for delivery in deliveries
        )
        file_names_df = local_table(
            self.spark, entries, table(entry=TEXT, file_name=TEXT)
        )

        def cast_column(name: str) -> Column:
            if name not in schema.names:
                return F.lit(None).cast(TEXT).alias(name)
            return (
                F.col(name).cast(TEXT)
                if mixed_schemas or name != self.spec.source_columns.get("amount")
                else F.col(name)
            )

        entry = F.substring_index(
            F.substr("_metadata.file_path", F.lit(prefix_len + 1)), "/", 1
        ).alias("entry")
        return (
            read_parquet(self.spark, *set(map(self._path, deliveries)), schema=schema)
            .select(entry, *map(cast_column, self.spec.required_columns))
            .join(broadcast_if_small(file_names_df, len(deliveries)), "entry")
            .select("file_name", *self.spec.required_columns)
        )

    def _checksums(self, cache_folder: str) -> DataFrame:
        location = F.substring_index(
            F.substr("path", F.lit(len(self.folder) + 2)), "/", 1
        ).alias("location")
        fingerprint = multiset_digest(["path", "size_bytes", "modified_at"]).alias(
            "stamp"
        )
        cached_df = (
            list_data_files(
                self.spark, [self._path(delivery) for delivery in self.deliveries()]
            )
            .groupBy(location)
            .agg(fingerprint)
            .join(
                read_published(self.spark, cache_folder, _CHECKSUM_CACHE_SCHEMA),
                ["location", "stamp"],
                "left",
            )
        )
        uncached_paths = [
            self._path(entry)
            for entry in cached_df.filter(F.isnull("file_checksum")).collect()
        ]
        if not uncached_paths:
            return cached_df
        files_df = with_checksums(list_data_files(self.spark, uncached_paths))
        new_df = files_df.groupBy(location).agg(
            fingerprint,
            combined_checksum(files_df.file_checksum).alias("file_checksum"),
        )
        return publish_table(cached_df.dropna().unionByName(new_df), cache_folder)

    def _entries(self) -> DataFrame:
        if MANIFEST_FILE_NAME in self._names:
            entries_df = read_parquet(
                self.spark,
                f"{self.folder}/{MANIFEST_FILE_NAME}",
                schema=_LISTING_SCHEMA,
            )
        else:
            entries_df = local_table(
                self.spark,
                ({"file_name": name} for name in self._names),
                _LISTING_SCHEMA,
            )
        return entries_df.withColumn("location", F.coalesce("location", "file_name"))

    def _path(self, delivery: Delivery) -> str:
        return f"{self.folder}/{delivery.location}"

    def _size_tasks(self, deliveries: Sequence[Delivery]) -> None:
        tune_partitions(
            self.spark,
            *filesystem.get_size_and_file_count(
                self.spark, *map(self._path, deliveries)
            ),
        )

    def _opened(self, delivery: Delivery) -> DataFrame:
        result = self._open(self._path(delivery))
        if isinstance(result, Exception):
            raise DataQualityError(
                f"{delivery.file_name} cannot be read as Parquet"
            ) from result
        return result

    def _try_open(self, path: str) -> DataFrame | Exception:
        """Return the DataFrame or the error, which is cached so a delivery fails the same way at listing and load."""
        try:
            return read_parquet(self.spark, path)
        except (PySparkException, Py4JJavaError) as error:
            return error


def require_columns(raw: DataFrame, name: str, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Return the snapshot unchanged, or raise ``DataQualityError`` listing its missing required columns."""
    missing = find_missing_columns(raw.columns, spec)
    if missing:
        raise DataQualityError(f"{name} lacks required columns: {', '.join(missing)}")
    return raw


def unpack_bundle(listing: DataFrame, rows: DataFrame, folder: str) -> None:
    """Create an inbox from a bundle: one table of many snapshots identified by ``file_name``, plus their listing.

    Each listed file becomes a separate Parquet delivery, which is empty if the file has no rows.
    """
    spark = with_task_settings(rows.sparkSession)
    writer = _by_delivery(listing, rows).write.partitionBy("delivery")
    # Cap row groups: each is cleaned by one task, and these rows compress so well that a default one holds millions.
    writer.option("parquet.block.row.count.limit", 50_000).parquet(
        folder, compression="zstd"
    )
    rows.drop("file_name").limit(0).write.parquet(f"{folder}/delivery=empty")
    location = F.concat(F.lit("delivery="), F.md5("file_name"))
    partition_exists = location.isin(filesystem.names_in(spark, folder))
    manifest_df = listing.withColumn(
        "location", F.when(partition_exists, location).otherwise("delivery=empty")
    )
    manifest_df.select(*_LISTING_SCHEMA.names).write.parquet(
        f"{folder}/{MANIFEST_FILE_NAME}"
    )


def _by_delivery(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows of the listed files, replacing ``file_name`` with the ``delivery`` partition column."""
    # Partition by a hash, since a file name may contain characters that are invalid in a path.
    partitions_df = listing.select(
        "file_name", F.md5("file_name").alias("delivery")
    ).distinct()
    return rows.join(
        broadcast_if_small(partitions_df, listing.count()), "file_name"
    ).drop("file_name")
