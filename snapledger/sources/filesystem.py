"""Helpers for folder listings and small control files on any Hadoop file system available to the session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_and_file_count(spark: SparkSession, *paths: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files at or under the paths."""
    resolved = (_resolve_hadoop_path(spark, path) for path in paths)
    summaries = [fs.getContentSummary(hadoop_path) for fs, hadoop_path in resolved]
    return sum(summary.getLength() for summary in summaries), sum(
        summary.getFileCount() for summary in summaries
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the format Spark uses for file paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Percent-encode a fully qualified path to match the ``_metadata.file_path`` of a scan."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toString()


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"cannot create {path}")


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file and its parent folders. Return False if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
