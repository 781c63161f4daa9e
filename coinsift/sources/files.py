"""Utilities for small files and directories on any Hadoop file system.

This is the only module that deletes files, and it deletes only paths created by this process.
Files left by earlier runs remain in storage until their owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Files written and directory paths generated by this run.
_created: set[str] = set()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_children(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in `folder` that start with `prefix`, or [] if it does not exist."""
    return [
        status.getPath().getName() for status in _glob(spark, f"{folder}/{prefix}*")
    ]


def paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob `pattern`."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under `folder`."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def file_count(spark: SparkSession, folder: str) -> int:
    """Count the files under `folder` without fetching their names."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def row_group_count(spark: SparkSession, path: str) -> int:
    """Return a Parquet file's row group count, which limits its read parallelism."""
    fs, hadoop_path = _resolve_path(spark, path)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(fs.getConf(), hadoop_path)) as reader:
        return reader.getRowGroups().size()


def has_rows(spark: SparkSession, folder: str) -> bool:
    """Return whether any Parquet file in `folder` has rows, reading footers until one does."""
    parquet_paths = (
        status.getPath().toString() for status in _glob(spark, f"{folder}/*.parquet")
    )
    return any(row_group_count(spark, path) for path in parquet_paths)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read the JSON document that `write_json` wrote to `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically write `document` to a new JSON file at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(json.dumps(document).encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")
    _created.add(path)


def unique_path(prefix: str) -> str:
    """Return `prefix` with a random suffix. The path is new, so this run owns its contents."""
    path = f"{prefix}{uuid.uuid4().hex}"
    _created.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Delete `path` if this run made it or the folder that holds it, and say whether it did."""
    if not path.startswith(tuple(_created)):
        return False
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
    _created.discard(path)
    return True


class VersionedDocument:
    """A small JSON document, such as job progress, updated atomically by a single writer.

    Each update writes a new numbered file in `folder`. The highest number is the current revision.
    """

    # Number of revisions retained for concurrent readers that have just listed the directory.
    _KEPT = 10

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _path(self, revision: int) -> str:
        return f"{self._folder}/{revision:010d}.json"

    def revision(self) -> int:
        """Return the latest revision number, or 0 if the document has never been written."""
        statuses = _glob(self._spark, f"{self._folder}/*.json")
        return (
            int(statuses[-1].getPath().getName().removesuffix(".json"))
            if statuses
            else 0
        )

    def read(self) -> dict:
        """Return the current document, or an empty dict if none exists."""
        return self._document(self.revision())

    def write(self, document: dict) -> None:
        """Write `document` as the next revision."""
        self._succeed(self.revision(), document)

    def update(self, transform: Callable[[dict], dict]) -> None:
        """Apply `transform` to the document and commit the result. Fails on a concurrent write."""
        base_revision = self.revision()
        self._succeed(base_revision, transform(self._document(base_revision)))

    def _document(self, revision: int) -> dict:
        return read_json(self._spark, self._path(revision)) if revision else {}

    def _succeed(self, base_revision: int, document: dict) -> None:
        write_json(self._spark, self._path(base_revision + 1), document)
        discard(self._spark, self._path(base_revision + 1 - self._KEPT))
