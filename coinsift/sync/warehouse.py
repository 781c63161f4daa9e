"""The five analytic tables, their quarantine tables and sync progress, and the rollups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from coinsift.functions.cleaning import clean_columns
from coinsift.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    timestamp_or_now,
)
from coinsift.model import RECEIVED_AT, REPLICATED_ENTITIES, TEXT, TIME, Entity
from coinsift.operators import monitoring
from coinsift.operators.extraction import Cursor, get_next_cursor
from coinsift.operators.quality import (
    REASONS_COLUMN,
    split_valid_and_rejected,
    is_rejected,
)
from coinsift.operators.rollups import HOURLY, USER_DAILY
from coinsift.operators.versions import as_earliest_version, row_hash
from coinsift.runtime import map_concurrently, run_concurrently
from coinsift.sources.exchange import Source
from coinsift.sources.files import VersionedDocument
from coinsift.sources.keyed_table import ChangeCallback, KeyedTable
from coinsift.sources.pruning import prune_to_batch_ranges
from coinsift.sources.table import Table
from coinsift.sources.views import run_sql
from coinsift.sync import maintenance
from coinsift.sync.rollups import Rollups

# Transaction rollups maintained by the warehouse.
ROLLUPS = (HOURLY, USER_DAILY)

_MAX_ID = 2**63 - 1

_STORED_HASH_COLUMN = "stored_digest"


@dataclass(frozen=True)
class SyncProgress:
    """The sync state of a table. Timestamps are in epoch microseconds.

    Attributes:
        loaded: Whether the initial snapshot has been loaded.
        cycles: The number of completed sync cycles.
        keys: The table's key count after the last load or cycle.
        received_through: The arrival time of the last batch ingested from the feed.
        cursor_at: The maximum change timestamp read so far, including rejected rows.
        cursor_id: The maximum id at that timestamp.
        page_end: The timestamp and id ending the last completed page of an unfinished poll.
    """

    loaded: bool = False
    cycles: int = 0
    keys: int = 0
    received_through: int | None = None
    cursor_at: int | None = None
    cursor_id: int | None = None
    page_end: Sequence[int] | None = None

    @property
    def cursor(self) -> Cursor | None:
        if self.cursor_at is None:
            return None
        return Cursor(from_epoch_micros(self.cursor_at), self.cursor_id)

    def poll_from(self, lookback: timedelta) -> Cursor | None:
        """Return the exclusive start cursor for the next poll, or None if a full read is needed.

        It is capped at the last poll time, so a future-dated row cannot cause others to be skipped.
        """
        if self.page_end:
            return Cursor.of(self.page_end)
        if self.cursor_at is None:
            return None
        high_water_mark = min(self.cursor_at, self.received_through or self.cursor_at)
        return Cursor(from_epoch_micros(high_water_mark - 1) - lookback, _MAX_ID)

    def reaching(self, cursor: Cursor | None) -> SyncProgress:
        """Return this progress advanced to `cursor`. The cursor never moves backwards."""
        if cursor is None or (self.cursor and self.cursor >= cursor):
            return self
        return replace(self, cursor_at=to_epoch_micros(cursor.at), cursor_id=cursor.id)


class Replica:
    """The analytic copy of one source table.

    All ingestion methods are idempotent, clean their input and quarantine invalid rows. Once the
    table's rollups are built, every method that adds or deletes rows keeps them up to date.
    """

    def __init__(self, spark: SparkSession, root: str, entity: Entity) -> None:
        self.spark = spark
        self.entity = entity
        self.table = KeyedTable(
            spark,
            f"{root}/{entity.name}",
            entity.analytic_schema.add(RECEIVED_AT, TIME),
            key=[entity.key],
            order=entity.version_order,
            sort_by=entity.sort_by,
            month_of=entity.month_of,
        )
        self.quarantine = Table(
            spark,
            f"{root}/{entity.name}/quarantine",
            entity.feed_schema.add(REASONS_COLUMN, TEXT),
        )
        self._progress = VersionedDocument(spark, f"{root}/{entity.name}/progress")
        self._root = root
        self._defers_rollups = False

    @cached_property
    def rollups(self) -> Rollups:
        """The materialized rollups, which are only built for the transactions table."""
        return Rollups(f"{self._root}/{self.entity.name}", self.table, ROLLUPS)

    @cached_property
    def last_arrivals(self) -> Table:
        """The ingested feed keys whose arrival time equals the saved `received_through`."""
        schema = StructType().add(self.entity.key, "long").add(RECEIVED_AT, TIME)
        return Table(
            self.spark, f"{self._root}/{self.entity.name}/last_arrivals", schema
        )

    def scan(self) -> DataFrame:
        """Like `read`, but include the month partition column if the table has one."""
        return self.table.scan().drop(RECEIVED_AT)

    def read(self) -> DataFrame:
        """Return the latest version of every row, in the analytic schema."""
        return self.table.read().drop(RECEIVED_AT)

    def unknown_keys(self, source_df: DataFrame) -> DataFrame:
        """Return the keys of source rows with no matching hash in the table or the quarantine."""
        entity, key = self.entity, self.entity.key
        raw_hash = row_hash(entity.columns)
        clean_hash = row_hash(clean_columns(entity=entity))
        hash_expr = when(is_rejected(entity), raw_hash).otherwise(clean_hash)
        source_hashes = source_df.select(key, hash_expr.alias("digest"))
        quarantine_hashes = self.quarantine.read().select(
            key, raw_hash.alias("digest"), lit(1).alias("refused")
        )
        # Avoid an anti join: Spark would push it below the hash projection and shuffle full rows.
        return (
            source_hashes.join(
                prune_to_batch_ranges(self._digests(), source_df, key), key, "left"
            )
            .filter(~col("digest").eqNullSafe(col(_STORED_HASH_COLUMN)))
            .join(
                prune_to_batch_ranges(quarantine_hashes, source_df, key),
                [key, "digest"],
                "left",
            )
            .filter(col("refused").isNull())
            .select(key)
        )

    def reconcile(self, source_df: DataFrame) -> DataFrame:
        """Count the keys that differ between this table and the valid rows of `source_df`."""
        valid_df, _ = split_valid_and_rejected(source_df, self.entity)
        return monitoring.reconcile(
            valid_df, self._digests(), self.entity, _STORED_HASH_COLUMN
        )

    def parts(self) -> list[Table]:
        """Return all physical tables backing this replica."""
        tables = [
            self.table.settled,
            self.table.recent,
            self.quarantine,
            self.last_arrivals,
        ]
        return tables + self.rollups.parts() if self.rollups.are_built() else tables

    def progress(self) -> SyncProgress:
        """Read the saved sync progress."""
        return SyncProgress(**self._progress.read())

    def record(self, progress: SyncProgress) -> None:
        """Save `progress`. Call this only after the rows it covers have been written."""
        self._progress.write(asdict(progress))

    def load(self, snapshot: DataFrame) -> None:
        """Load the initial snapshot and then save its cursor, unless already loaded."""
        progress = self.progress()
        if progress.loaded:
            return
        _, cursor = run_concurrently(
            self.spark,
            lambda: self._take(as_earliest_version(snapshot), self.table.load),
            lambda: get_next_cursor(snapshot, self.entity),
        )
        self.record(
            replace(progress.reaching(cursor), loaded=True, keys=self.table.count())
        )

    def merge(self, versions: DataFrame) -> None:
        """Merge feed rows into the table's files immediately; best for a large backlog."""
        self._take(versions, self.table.merge)
        maintenance.vacuum_table(self.table.settled)

    def append(self, versions: DataFrame) -> None:
        """Append feed rows without rewriting existing files; best for frequent small batches."""
        self._take(versions, self.table.add)

    @contextmanager
    def deferring_rollups(self) -> Iterator[None]:
        """Refresh the rollups once at the end of the block instead of after every batch.

        Until they are refreshed, even after a failure, readers get rollups computed from the table.
        """
        self._defers_rollups = True
        try:
            yield
        finally:
            self._defers_rollups = False
        self.rollups.catch_up()

    def compact(self) -> None:
        """Merge the appended versions and compact the table into a few large, clustered files."""
        self.table.settle()
        maintenance.compact(self.table.settled)
        if self.rollups.are_built():
            for rollup in ROLLUPS:
                self.rollups.stored(rollup).table.settle()

    def expire(self, keep: timedelta, now: datetime) -> None:
        """Delete rows older than `now - keep` from a month-partitioned table."""
        self.table.settle()
        if self.rollups.are_built():
            self.rollups.note(
                self.read().filter(
                    col(self.entity.month_of) < timestamp_or_now(now - keep)
                )
            )
        maintenance.expire(self.table.settled, keep, now)
        self.rollups.catch_up()
        self.record(replace(self.progress(), keys=self.table.count()))

    def _digests(self) -> DataFrame:
        return self.table.read_as(
            _STORED_HASH_COLUMN, row_hash(self.entity.analytic_schema.names)
        )

    def _take(
        self,
        versions: DataFrame,
        write_rows: Callable[[DataFrame, ChangeCallback | None], None],
    ) -> None:
        valid_df, rejected_df = split_valid_and_rejected(versions, self.entity)
        on_change = self.rollups.note if self.rollups.are_built() else None
        run_concurrently(
            versions.sparkSession,
            lambda: write_rows(valid_df, on_change),
            lambda: self.quarantine.append_missing(
                rejected_df, [RECEIVED_AT, self.entity.key]
            ),
        )
        if on_change and not self._defers_rollups:
            self.rollups.catch_up()


class Warehouse:
    """All replicas under one folder, keyed by table name: `warehouse["transactions"].read()`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.replicas = {
            entity.name: Replica(spark, root, entity) for entity in REPLICATED_ENTITIES
        }

    def __getitem__(self, name: str) -> Replica:
        return self.replicas[name]

    def __iter__(self) -> Iterator[Replica]:
        """Iterate over the replicas in dependency order, parent tables first."""
        return iter(self.replicas.values())

    @property
    def rollups(self) -> Rollups:
        """The hourly and per-user daily transaction rollups."""
        return self["transactions"].rollups

    def exists(self) -> bool:
        """Return whether the root folder contains a warehouse."""
        return bool(self["transactions"].table.settled.revision())

    def create(self) -> None:
        """Create the tables that do not exist yet."""
        for replica in self:
            replica.table.create()

    def load(self, source: Source) -> None:
        """Create the tables and load the initial snapshot of any that are not yet loaded."""
        self.create()
        map_concurrently(
            self.spark,
            lambda replica: replica.load(source.snapshot(replica.entity)),
            self,
        )

    def sql(self, query: str, period: Sequence[datetime] | None = None) -> DataFrame:
        """Run a SQL query over the five tables and two rollups; see `run_sql` for `period`."""
        tables = {replica.entity.name: replica.scan() for replica in self}
        tables |= {rollup.name: self.rollups.scan(rollup) for rollup in ROLLUPS}
        return run_sql(self.spark, query, tables, period)
