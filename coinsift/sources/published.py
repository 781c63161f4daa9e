"""Atomic publishing of full-refresh outputs: reports, exports, feature tables and models.

Overwriting in place would leave readers without data during the job, or permanently if it fails.
Instead, each run writes a new version and points `_current` to it once the write completes.
A version is a plain directory containing only that run's files, so any tool can read it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from coinsift.runtime import map_concurrently
from coinsift.sources import files

log = logging.getLogger(__name__)

# Limits file size. Multiline CSV is not splittable, so this also limits the size of a read task.
MAX_ROWS_PER_FILE = 5_000_000

_TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Reader and writer options for a lossless round trip in each format.
FORMATS = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {"compression": "zstd"},
}


def create_writer(df: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Create a writer configured for one of `FORMATS`."""
    # The default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    # The type can only be set on the session; there is no writer option for it.
    if df.sparkSession.conf.get(_TIMESTAMP_SETTING, None) is None:
        df.sparkSession.conf.set(_TIMESTAMP_SETTING, "TIMESTAMP_MICROS")
    options = {**FORMATS[file_format], "maxRecordsPerFile": MAX_ROWS_PER_FILE}
    return df.write.format(file_format).options(**options)


@contextmanager
def new_edition(spark: SparkSession, path: str, **details: object) -> Iterator[str]:
    """Yield an output directory and, on success, commit it as the current version of `path`."""
    manifest = files.VersionedDocument(spark, f"{path}/_current")
    previous_version = manifest.read()
    version_dir = files.unique_path(f"{path}/edition-")
    yield version_dir
    manifest.write({"folder": basename(version_dir), **details})
    log.info("Published %s", version_dir)
    if previous_version:
        files.discard(spark, f"{path}/{previous_version['folder']}")


def _read_current_version(spark: SparkSession, path: str) -> dict:
    version = files.VersionedDocument(spark, f"{path}/_current").read()
    if not version:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return version


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a committed version."""
    return bool(files.VersionedDocument(spark, f"{path}/_current").revision())


def current_version_dir(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest version published at `path`."""
    return f"{path}/{_read_current_version(spark, path)['folder']}"


def list_versions(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map each version directory in `folder`, up to two levels down, to whether it is current."""
    versions = {}
    for depth in range(3):
        for version_dir in files.paths(spark, f"{folder}/{'*/' * depth}edition-*"):
            manifest = files.VersionedDocument(
                spark, f"{dirname(version_dir)}/_current"
            )
            versions[version_dir] = manifest.read().get("folder") == basename(
                version_dir
            )
    return versions


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Publish `df` at `path` and return a DataFrame backed by the published files."""
    spark = df.sparkSession
    with new_edition(
        spark, path, format=file_format, schema=df.schema.jsonValue()
    ) as version_dir:
        create_writer(df, file_format).save(version_dir)
    return read_published(spark, path)


def publish_all(folder: str, **results: DataFrame) -> list[DataFrame]:
    """Publish several results concurrently, each to `<folder>/<name>`."""
    spark = next(iter(results.values())).sparkSession
    return map_concurrently(
        spark, lambda name: publish(results[name], f"{folder}/{name}"), results
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published at `path`, using its stored schema."""
    version = _read_current_version(spark, path)
    reader = spark.read.format(version["format"]).options(**FORMATS[version["format"]])
    if version["format"] == "csv":
        # With a unique sentinel, only unquoted empty fields are null and "" stays an empty string.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.schema(StructType.fromJson(version["schema"])).load(
        f"{path}/{version['folder']}"
    )
