"""Helpers for listings and small marker files on any filesystem the session's Hadoop configuration can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a base path, which may be a URI."""
    return "/".join((base_path.rstrip("/"), *parts))


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def require_path(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches the path or glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"Input not found: {pattern}")


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file, returning an empty dict if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent directory if needed."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move_into(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move a file or directory into ``target_dir``, keeping its name."""
    fs, source = _resolve(spark, path)
    _, target = _resolve(spark, join_path(target_dir, source.getName()))
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} into {target_dir}")


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs."""
    return join_path(parent, f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it when the context exits."""
    path = make_unique_path(parent, prefix)
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
