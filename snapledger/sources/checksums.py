"""SHA-256 file checksums, used to detect duplicate deliveries regardless of file name.

Files are read through Spark, using the session's file systems and credentials. The binary reader loads a whole
file into one value, so the text reader is used instead: it streams the bytes in chunks, which one task per file
hashes in constant memory.
"""

from __future__ import annotations

import hashlib
from codecs import BOM_UTF8
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyarrow import compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from snapledger.schema import TEXT, table
from snapledger.sources.filesystem import literal
from snapledger.sources.tables import local_table

EMPTY_CHECKSUM = hashlib.sha256(b"").hexdigest()

# Every Parquet page starts with this byte, so no chunk is longer than a page.
_SEPARATOR = b"\x15"
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
# The text reader decompresses files with these extensions.
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``modified_at`` of files at or under the paths, without opening them.

    Names starting with a dot or an underscore are skipped. Empty files are included, with a null ``modified_at``.
    """
    scan_df = _binary_reader(spark).load([literal(path) for path in paths])
    # The scan returns no row for an empty file, but inputFiles() lists every file.
    uris_df = local_table(
        spark, ({"uri": uri} for uri in scan_df.inputFiles()), table(uri=TEXT)
    )
    stats_df = scan_df.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    files_df = uris_df.select(_decode_uri("uri").alias("path")).filter(
        ~F.col("path").rlike(r"/[._][^/]*\z")
    )
    return files_df.join(stats_df, "path", "left").fillna(0, ["size_bytes"])


def with_checksums(files_df: DataFrame) -> DataFrame:
    """Add ``file_checksum`` to the output of ``list_data_files``, computed on the executors for files of any size.

    The exception is files with a compression extension, which the text reader would decompress. Those are read as
    a single value, which Spark limits to 2 GB.
    """
    spark = files_df.sparkSession
    sizes = dict(
        files_df.filter("size_bytes > 0").select("path", "size_bytes").collect()
    )
    uncompressed, checksums = [
        path for path in sizes if not path.lower().endswith(_COMPRESSED_EXTENSIONS)
    ], {}
    # The reader silently drops a byte order mark or trailing separator, so pick the variant matching the file size.
    for prefix in (b"", BOM_UTF8):
        candidates = _compute_streaming_checksums(
            spark, [path for path in uncompressed if path not in checksums], prefix
        )
        checksums |= {
            path: checksum for path, size, checksum in candidates if size == sizes[path]
        }
    if fallback_paths := [literal(path) for path in sizes if path not in checksums]:
        checksums.update(
            _binary_reader(spark)
            .load(fallback_paths)
            .select("path", F.sha2("content", 256))
            .collect()
        )
    rows = (
        {"path": path, "file_checksum": checksum}
        for path, checksum in checksums.items()
    )
    checksums_df = local_table(spark, rows, table(path=TEXT, file_checksum=TEXT))
    return files_df.join(checksums_df, "path", "left").fillna(
        EMPTY_CHECKSUM, ["file_checksum"]
    )


def combined_checksum(checksum: Column) -> Column:
    """Aggregate part file checksums into one, independent of names and order. A single part keeps its checksum."""
    segments = (
        F.conv(F.substring(checksum, start, 16), 16, 10).cast("decimal(28,0)")
        for start in (1, 17, 33, 49)
    )
    combined = F.sha2(F.concat_ws(":", *map(F.sum, segments)), 256)
    return F.when(F.count("*") == 1, F.max(checksum)).otherwise(combined)


def _binary_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True)


def _decode_uri(uri_col: str) -> Column:
    """Convert a file URI to the path format used by the binary reader."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))),
        "^([^:/]+):///",
        "$1:/",
    )


def _compute_streaming_checksums(
    spark: SparkSession, paths: Sequence[str], prefix: bytes
) -> list[tuple[str, int, str]]:
    """Return (path, size, checksum) per file with ``prefix`` prepended, both without and with a trailing separator."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = defaultdict(hashlib.sha256)
        sizes = Counter()
        for batch in batches:
            uri_runs = pc.run_end_encode(batch["uri"])
            chunks = pa.ListArray.from_arrays(
                [0, *uri_runs.run_ends.to_pylist()], batch["piece"]
            )
            for uri, joined in zip(
                uri_runs.values.to_pylist(),
                pc.binary_join(chunks, _SEPARATOR).to_pylist(),
            ):
                content = (_SEPARATOR if uri in hashers else prefix) + joined
                hashers[uri].update(content)
                sizes[uri] += len(content)
        for uri, hasher in hashers.items():
            for suffix in (b"", _SEPARATOR):
                hasher.update(suffix)
                yield pa.record_batch(
                    {
                        "uri": [uri],
                        "size": [sizes[uri] + len(suffix)],
                        "sha": [hasher.hexdigest()],
                    }
                )

    if not paths:
        return []
    # Use a separate session to disable file splitting without affecting the caller's reads.
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _ONE_TASK_PER_FILE
    ).items() - session.conf.getAll.items():
        # Application-wide settings cannot be set on a session, and already apply to it.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    text_df = session.read.text(
        [literal(path) for path in paths],
        lineSep=_SEPARATOR.decode(),
        recursiveFileLookup=True,
    )
    chunks_df = text_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("value").cast("binary").alias("piece"),
    )
    checksums_df = chunks_df.mapInArrow(
        hash_batches, "uri string, size long, sha string"
    )
    return checksums_df.select(_decode_uri("uri"), "size", "sha").collect()
