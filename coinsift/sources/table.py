"""Parquet tables with atomic appends and month partition overwrites.

Every write goes to a new directory, `<table>/load=<id>/[ym=<month>/]`. The manifest in `_current`
lists the table's active directories and is updated last, so a failed job leaves the table unchanged
and readers never see a partial write. A rewrite removes only the directories it read, preserving
concurrent appends, and fails if another writer has already removed them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, struct
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from coinsift.frames import to_struct_type, conform_to_schema, from_rows
from coinsift.functions.times import month_key, month_key_from_date
from coinsift.sizes import reads_little
from coinsift.sources import files
from coinsift.sources.pruning import prune_to_batch_ranges
from coinsift.sources.published import create_writer
from coinsift.sources.scratch import ScratchSpace

MONTH_COLUMN = "ym"
_LOAD_COLUMN = "load"

# The manifest records completed writes, so `_SUCCESS` markers are unnecessary.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

TARGET_FILE_BYTES = 128 * 2**20

# Number of commits between small-file compactions for tables with streaming appends.
TIDY_EVERY = 60

# Metadata that a writer can commit atomically with its rows.
CommitMarker = int | list[int] | None


def _last_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _parse_partition_month(folder: str) -> int:
    return int(_last_partition_value(folder)) if f"/{MONTH_COLUMN}=" in folder else 0


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already replaced the data being rewritten."""


class TableState(NamedTuple):
    """A table's active directories and the marker committed with them."""

    folders: list[str]
    mark: CommitMarker

    def months(self) -> list[int]:
        """Return the non-empty month partitions, oldest first."""
        return sorted(set(map(_parse_partition_month, self.folders)))

    def of_months(self, months: Collection[int] | None) -> list[str]:
        """Return the directories for `months`, or all if None. Unpartitioned tables use month 0."""
        return [
            folder
            for folder in self.folders
            if months is None or _parse_partition_month(folder) in months
        ]


class Table:
    """A Parquet table with a fixed schema.

    Args:
        sort_by: Columns to sort by within each file, so filters on them can skip most data.
        month_of: A timestamp or date column. Rows are partitioned by its UTC month, which `scan`
            exposes as the `ym` column. Null values go to month 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sort_by: Sequence[str] = (),
        month_of: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.month_of = month_of
        self._partition = [MONTH_COLUMN] if month_of else []
        self._sort_by = list(sort_by)
        partition_fields = (
            StructField(name, IntegerType()) for name in self._partition
        )
        self._scanned = StructType([*self.schema, *partition_fields])
        self._record = files.VersionedDocument(spark, f"{path}/_current")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.revision():
            self._swap([], [])

    def state(self) -> TableState:
        """Return a consistent snapshot of the active directories and commit marker."""
        manifest = self._record.read()
        return TableState(manifest.get("folders", []), manifest.get("mark"))

    def folders(self, months: Collection[int] | None = None) -> list[str]:
        """Return active directories relative to the table path, optionally limited to `months`."""
        return self.state().of_months(months)

    def months(self) -> list[int]:
        """Return the non-empty month partitions, oldest first."""
        return self.state().months()

    def size_in_bytes(self, months: Collection[int] | None = None) -> int:
        """Return the table's size in storage, optionally limited to `months`."""
        return sum(map(self._size, self.folders(months)))

    def file_count(self, months: Collection[int] | None = None) -> int:
        """Count the table's data files, optionally limited to `months`."""
        paths = (f"{self.path}/{folder}" for folder in self.folders(months))
        return sum(files.file_count(self.spark, path) for path in paths)

    def revision(self) -> int:
        """Return the revision number, which increases with every commit."""
        return self._record.revision()

    def mark(self) -> CommitMarker:
        """Return the commit marker from the last `append` that set one."""
        return self.state().mark

    def month(self) -> Column:
        """Return the month partition expression, or a literal 0 for an unpartitioned table."""
        if not self.month_of:
            return lit(0)
        is_date = self.schema[self.month_of].dataType == DateType()
        return (
            month_key_from_date(self.month_of) if is_date else month_key(self.month_of)
        )

    def scan(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the rows with their month column. Filtering on `ym` enables partition pruning."""
        return self.scan_folders(self.folders(months))

    def scan_folders(self, folders: Collection[str]) -> DataFrame:
        """Like `scan`, but read specific directories from the current or an earlier revision."""
        if not folders:
            return from_rows(self.spark, [], self._scanned)
        schema = StructType([*self._scanned, StructField(_LOAD_COLUMN, StringType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop(
            _LOAD_COLUMN
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the table without its partition column, optionally limited to `months`."""
        return self.scan(months).drop(*self._partition)

    def append(
        self, df: DataFrame, mark: CommitMarker = None, batch: Column | None = None
    ) -> None:
        """Append `df`, matching columns by name. Empty input adds no files.

        Args:
            mark: A commit marker, such as an input offset. It is committed atomically with the
                rows, so the two stay consistent after a failure.
            batch: An expression, such as a date. Each distinct value gets its own files.
        """
        added_folders = self._write(self._shaped(df), batch)
        if added_folders:
            self._swap([], added_folders, mark)

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the distinct rows of `df` whose `key` is not already in the table.

        The lookup is pruned by ranges of the first key column, so put an ID or timestamp first.
        """
        incoming_df = df.select(self.schema.names).distinct()
        if not self.folders():
            self.append(incoming_df)
            return
        with ScratchSpace(self.spark) as scratch:
            # With a known size, Spark can broadcast a small batch instead of shuffling stored keys.
            incoming_df = (
                incoming_df if reads_little(incoming_df) else scratch.hold(incoming_df)
            )
            target_df = prune_to_batch_ranges(self.read(), incoming_df, key[0])
            # Wrap the key in a struct to make the join null-safe.
            join_key = struct(*key).alias("_key")
            existing_keys_df = target_df.select(join_key).join(
                incoming_df.select(join_key), "_key", "left_semi"
            )
            self.append(
                incoming_df.select("*", join_key).join(
                    existing_keys_df, "_key", "left_anti"
                )
            )
        if self.is_due_for_tidying():
            self.tidy()

    def is_due_for_tidying(self) -> bool:
        """Return whether compaction is due, which happens every `TIDY_EVERY` commits."""
        return self.revision() % TIDY_EVERY == 0

    def tidy(self) -> None:
        """Compact directories smaller than `TARGET_FILE_BYTES` into a single load.

        Replaced files are kept until the next compaction so that active readers can finish.
        """
        self.purge()
        small_folders = [
            folder
            for folder in self.folders()
            if self._size(folder) < TARGET_FILE_BYTES
        ]
        if len(small_folders) > 1:
            rebalance_cols = self._partition or self.schema.names[:1]
            self._swap(
                small_folders,
                self._write(
                    self.scan_folders(small_folders).hint("rebalance", *rebalance_cols)
                ),
            )

    def replace(self, df: DataFrame, folders: Collection[str] | None = None) -> None:
        """Atomically replace the whole table, or only the `folders` that were read, with `df`.

        There is no shuffle: as in `append`, each task sorts and writes its own partition.
        """
        self._swap(
            self.folders() if folders is None else folders,
            self._write(self._shaped(df)),
        )

    def replace_clustered(
        self,
        df: DataFrame,
        folders: Collection[str] | None = None,
        num_partitions: int | None = None,
    ) -> None:
        """Like `replace`, but first range-partition the rows by month and sort columns.

        File ranges do not overlap, so a filter on the leading sort column skips nearly all files.
        A skewed month or user is still split across many tasks.
        """
        sort_cols = [*self._partition, *self._sort_by]
        clustered_df = self._shaped(df).repartitionByRange(
            *([num_partitions] if num_partitions else []), *sort_cols
        )
        self._swap(
            self.folders() if folders is None else folders, self._write(clustered_df)
        )

    def drop(self, folders: Collection[str]) -> None:
        """Remove `folders` from the manifest only. Clear the commit marker if none remain."""
        self._swap(folders, [])

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories left by replaced data or incomplete writes."""
        active_folders = set(self.folders())
        unused = []
        for load_dir in files.list_children(self.spark, self.path, f"{_LOAD_COLUMN}="):
            folders = set(self._leaves(load_dir))
            unused += (
                sorted(folders - active_folders)
                if folders & active_folders
                else [load_dir]
            )
        return [f"{self.path}/{folder}" for folder in unused]

    def purge(self) -> list[str]:
        """Delete unreferenced directories from this run and return those left by earlier runs."""
        return [
            path
            for path in self.unused_folders()
            if not files.discard(self.spark, path)
        ]

    def _shaped(self, df: DataFrame) -> DataFrame:
        conformed_df = conform_to_schema(df, self.schema)
        return (
            conformed_df.withColumn(MONTH_COLUMN, self.month())
            if self.month_of
            else conformed_df
        )

    def _write(self, df: DataFrame, batch: Column | None = None) -> list[str]:
        """Write `df` to new directories and return the non-empty ones."""
        load_path = files.unique_path(f"{self.path}/{_LOAD_COLUMN}=")
        output_path = load_path
        partition_cols = self._partition
        # Add the load column only when `batch` is set: a constant leading sort column would make
        # Spark drop the sort.
        if batch is not None:
            df = df.withColumn(
                _LOAD_COLUMN,
                concat_ws("", lit(f"{_last_partition_value(load_path)}-"), batch),
            )
            output_path = self.path
            partition_cols = [_LOAD_COLUMN, *partition_cols]
        sort_cols = [*partition_cols, *self._sort_by]
        sorted_df = df.sortWithinPartitions(sort_cols) if sort_cols else df
        create_writer(sorted_df).options(**_NO_SUCCESS_MARKER_OPTIONS).mode(
            "append"
        ).partitionBy(partition_cols).save(output_path)
        load_dirs = files.list_children(self.spark, self.path, basename(load_path))
        folders = [
            folder for load_dir in load_dirs for folder in self._leaves(load_dir)
        ]
        if folders and (partition_cols or files.has_rows(self.spark, load_path)):
            return folders
        files.discard(self.spark, load_path)
        return []

    def _size(self, folder: str) -> int:
        return files.size_in_bytes(self.spark, f"{self.path}/{folder}")

    def _leaves(self, load_dir: str) -> list[str]:
        if not self.month_of:
            return [load_dir]
        month_dirs = files.list_children(
            self.spark, f"{self.path}/{load_dir}", f"{MONTH_COLUMN}="
        )
        return [f"{load_dir}/{month_dir}" for month_dir in month_dirs]

    def _swap(
        self,
        removed_folders: Collection[str],
        added_folders: list[str],
        mark: CommitMarker = None,
    ) -> None:
        def update_manifest(manifest: dict) -> dict:
            active_folders = manifest.get("folders", [])
            if not set(removed_folders) <= set(active_folders):
                raise ConcurrentWriteError(f"{self.path} was rewritten by another job")
            folders = [
                folder for folder in active_folders if folder not in removed_folders
            ] + added_folders
            commit_marker = manifest.get("mark") if mark is None and folders else mark
            return {
                "schema": self.schema.simpleString(),
                "folders": folders,
                "mark": commit_marker,
            }

        self._record.update(update_manifest)
