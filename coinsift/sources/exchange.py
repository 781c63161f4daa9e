"""Readers for the exchange's snapshots and change feeds in a source directory.

Each dataset is stored at `<folder>/<name>.parquet`, as a single file or a directory, and is read
with its declared schema. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coinsift.frames import conform_to_schema, from_rows
from coinsift.model import ENTITIES, REPLICATED_ENTITIES, Entity
from coinsift.operators.versions import as_earliest_version
from coinsift.runtime import map_concurrently
from coinsift.sources import files
from coinsift.sources.published import create_writer

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns from its declared schema."""


def require_columns(df: DataFrame, schema: StructType, name: str) -> None:
    """Raise `MissingColumnsError` if `df` is missing any column in `schema`."""
    actual_columns = {column.lower() for column in df.columns}
    missing = [column for column in schema.names if column not in actual_columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}")


class Source:
    """A directory of snapshots and change feeds.

    Spark reads missing Parquet columns as null. Replication jobs pass `strict=True` to fail
    instead, at the cost of one footer read.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False) -> None:
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._strict = strict
        self._checked: set[str] = set()

    def create(self) -> None:
        """Create any missing snapshots and feeds as empty datasets."""
        schemas = {entity.snapshot: entity.schema for entity in ENTITIES.values()}
        schemas |= {entity.feed: entity.feed_schema for entity in REPLICATED_ENTITIES}

        def create_dataset(name: str) -> None:
            create_writer(from_rows(self.spark, [], schemas[name])).mode("ignore").save(
                self._path(name)
            )

        map_concurrently(self.spark, create_dataset, schemas)

    def insert(self, entity: Entity, df: DataFrame) -> None:
        """Append `df` to a snapshot, matching columns by name."""
        create_writer(conform_to_schema(df, entity.schema)).mode("append").save(
            self._path(entity.snapshot)
        )

    def snapshot(self, entity: Entity) -> DataFrame:
        """Read a table's full snapshot, which has one row per key."""
        return self._read(entity.snapshot, entity.schema)

    def snapshots(self, *entities: Entity) -> list[DataFrame]:
        """Read the snapshots of several tables, in the order given."""
        return [self.snapshot(entity) for entity in entities]

    def feed(self, entity: Entity) -> DataFrame:
        """Read a table's change feed: every delivered row version with its arrival time."""
        return self._read(entity.feed, entity.feed_schema)

    def history(self, entity: Entity) -> DataFrame:
        """Return the union of the snapshot and the change feed."""
        return as_earliest_version(self.snapshot(entity)).unionByName(self.feed(entity))

    def feed_stream(self, entity: Entity, max_files: int | None = None) -> DataFrame:
        """Stream the change feed, oldest file first, with at most `max_files` per micro-batch."""
        return self._stream(entity.feed, entity.feed_schema, max_files)

    def insert_stream(self, entity: Entity, max_files: int | None = None) -> DataFrame:
        """Stream the snapshot files of an append-only table as inserts."""
        return self._stream(entity.snapshot, entity.schema, max_files)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _locate(self, name: str, schema: StructType) -> str:
        path = self._path(name)
        if self._strict and name not in self._checked:
            try:
                require_columns(self.spark.read.parquet(path), schema, name)
                self._checked.add(name)
            except AnalysisException as error:
                if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
                    raise
        return path

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._locate(name, schema))

    def _stream(
        self, name: str, schema: StructType, max_files: int | None
    ) -> DataFrame:
        path = self._locate(name, schema)
        if files.is_file(self.spark, path):
            # The streaming file source needs a directory or glob, so match the file with a glob.
            path = f"{self._folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path)
