"""Routine warehouse operations: syncing, querying and maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coinsift.frames import from_rows, union_all
from coinsift.functions.draws import DEFAULT_SEED
from coinsift.functions.times import HOUR
from coinsift.model import ENTITIES, Entity
from coinsift.runtime import map_concurrently
from coinsift.sources.database import Database
from coinsift.sources.exchange import Source
from coinsift.sources.published import list_versions
from coinsift.streaming.control import DEFAULT_INTERVAL, wait_for
from coinsift.streaming.replication import MAX_FILES, start_polling, start_sync_service
from coinsift.sync.cycle import (
    POLL_LOOKBACK,
    POLL_PAGE_SIZE,
    SYNC_RESULT_SCHEMA,
    run_feed_cycle,
    run_poll_cycle,
)
from coinsift.sync.seeded import SeededDatabase
from coinsift.sync.warehouse import Replica, Warehouse

_STATUS_SCHEMA = "table_name string, stored_rows bigint, rejected_rows bigint, cycles int, cursor_at timestamp"


def generate(
    spark: SparkSession,
    source_dir: str,
    *,
    users: int = 100,
    seed: int = DEFAULT_SEED,
    now: datetime | None = None,
) -> DataFrame:
    """Create a source directory with a synthetic, labelled dataset for experimentation."""
    database = SeededDatabase(spark, source_dir)
    database.fill(users, now or datetime.now(UTC), seed)
    return database.audit()


def cycle(
    spark: SparkSession,
    warehouse_dir: str,
    source_dir: str,
    *,
    until: datetime | None = None,
    count_keys: bool = True,
) -> DataFrame:
    """Run one sync cycle over the change feeds, resuming from the warehouse's saved progress."""
    source = Source(spark, source_dir, strict=True)
    sync_results = run_feed_cycle(
        Warehouse(spark, warehouse_dir), source.feed, until, count_keys
    )
    return from_rows(spark, sync_results, SYNC_RESULT_SCHEMA)


def follow(
    spark: SparkSession,
    warehouse_dir: str,
    source_dir: str,
    *,
    interval: timedelta = DEFAULT_INTERVAL,
    max_files: int = MAX_FILES,
) -> None:
    """Stream the change feeds into the warehouse until stopped."""
    source = Source(spark, source_dir, strict=True)
    wait_for(
        *start_sync_service(
            source, Warehouse(spark, warehouse_dir), interval, max_files
        )
    )


def poll(
    spark: SparkSession,
    warehouse_dir: str,
    database: Database,
    *,
    lookback: timedelta = POLL_LOOKBACK,
    page_size: int = POLL_PAGE_SIZE,
    verify: bool = True,
    count_keys: bool = True,
) -> DataFrame:
    """Load changes from the live database since the last poll; the first poll is a full load.

    Without `verify`, only rows near or after the cursor are read. Other changes are picked up by
    the next poll that has verification enabled.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def read_table(entity: Entity) -> DataFrame:
        start = warehouse[entity.name].progress().poll_from(lookback)
        return database.read(spark, entity, start.at if start and not verify else None)

    sync_results = run_poll_cycle(
        warehouse, read_table, lookback, page_size, verify, count_keys=count_keys
    )
    return from_rows(spark, sync_results, SYNC_RESULT_SCHEMA)


def keep_polling(
    spark: SparkSession,
    warehouse_dir: str,
    database: Database,
    *,
    interval: timedelta = DEFAULT_INTERVAL,
    lookback: timedelta = POLL_LOOKBACK,
    verify_every: timedelta = HOUR,
) -> None:
    """Poll the live database at a fixed interval until stopped, with periodic verification."""
    next_verify_at = datetime.now(UTC)

    def poll_once() -> None:
        nonlocal next_verify_at
        should_verify = datetime.now(UTC) >= next_verify_at
        poll(
            spark,
            warehouse_dir,
            database,
            lookback=lookback,
            verify=should_verify,
            count_keys=False,
        )
        if should_verify:
            next_verify_at = datetime.now(UTC) + verify_every

    wait_for(start_polling(spark, poll_once, f"{warehouse_dir}/polling", interval))


def reconcile(spark: SparkSession, warehouse_dir: str, database: Database) -> DataFrame:
    """Count the keys that differ between the warehouse and the live database's valid rows.

    Deletes are not replicated to the warehouse, so they are reported as extra keys.
    """
    replicas = Warehouse(spark, warehouse_dir)
    return union_all(
        replica.reconcile(database.read(spark, replica.entity)) for replica in replicas
    )


def extract(
    spark: SparkSession, database: Database, table: str, out_dir: str
) -> DataFrame:
    """Extract a full table from the live database to Parquet using parallel reads."""
    return database.extract(spark, ENTITIES[table], out_dir)


def sql(
    spark: SparkSession,
    warehouse_dir: str,
    statement: str,
    *,
    period: Sequence[datetime] | None = None,
) -> DataFrame:
    """Run SQL over the tables and rollups. `period` (start, end) prunes month partitions."""
    return Warehouse(spark, warehouse_dir).sql(statement, period)


def status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report each table's stored and rejected row counts and its sync progress."""

    def get_status_row(replica: Replica) -> tuple:
        progress = replica.progress()
        counts = replica.table.count(), replica.quarantine.read().count()
        cursor_at = progress.cursor.at if progress.cursor else None
        return replica.entity.name, *counts, progress.cycles, cursor_at

    status_rows = map_concurrently(
        spark, get_status_row, Warehouse(spark, warehouse_dir)
    )
    return from_rows(spark, status_rows, _STATUS_SCHEMA)


def compact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact all tables into large files with one version per key, and list unused directories."""
    map_concurrently(spark, Replica.compact, Warehouse(spark, warehouse_dir))
    return leftovers(spark, warehouse_dir)


def expire(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    keep: timedelta,
    now: datetime | None = None,
) -> DataFrame:
    """Remove transactions older than the retention period `keep`, and list unused directories."""
    Warehouse(spark, warehouse_dir)["transactions"].expire(
        keep, now or datetime.now(UTC)
    )
    return leftovers(spark, warehouse_dir)


def exports(spark: SparkSession, folder: str) -> DataFrame:
    """List the current data directory of each result published in `folder`, for external tools."""
    current_rows = (
        (path,)
        for path, is_current in list_versions(spark, folder).items()
        if is_current
    )
    return from_rows(spark, current_rows, "folder string")


def leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """List superseded table and result directories, safe to delete when no writer is active."""
    tables = (
        table for replica in Warehouse(spark, folder) for table in replica.parts()
    )
    unused_paths = [path for table in tables for path in table.unused_folders()]
    unused_paths += (
        path
        for path, is_current in list_versions(spark, folder).items()
        if not is_current
    )
    return from_rows(spark, ((path,) for path in unused_paths), "unused_folder string")
