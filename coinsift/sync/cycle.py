"""Incremental sync cycles that resume from the warehouse's saved progress.

Parent tables are synced first, and a table's progress advances only after its rows are written. If
a table fails, earlier tables keep their changes, later tables are skipped, and the next cycle
resumes each table from its own progress.

The same cycle refreshes the hourly and daily transaction rollups. Counting a table's keys reads
its file footers; with `count_keys=False` a cycle's cost depends only on the volume of changes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from coinsift.functions.measures import row_count
from coinsift.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    timestamp_or_now,
)
from coinsift.model import RECEIVED_AT, Entity
from coinsift.operators import extraction
from coinsift.operators.extraction import Cursor
from coinsift.operators.quality import is_rejected
from coinsift.sizes import reads_little
from coinsift.sources.scratch import ScratchSpace
from coinsift.sync.warehouse import SyncProgress, Replica, Warehouse

log = logging.getLogger(__name__)

# Window re-read before the cursor on each poll, to catch most late commits without verification.
POLL_LOOKBACK = timedelta(minutes=10)

# Rows fetched and written per page when polling. A failure loses at most one page of work.
POLL_PAGE_SIZE = 50_000_000


class SyncResult(NamedTuple):
    """Per-table metrics for a cycle. Duplicate rows count once; key counts are None if disabled."""

    cycle_no: int
    table_name: str
    fetched_rows: int
    rejected_rows: int
    new_keys: int | None
    target_keys: int | None
    cursor_at: datetime | None


SYNC_RESULT_SCHEMA = (
    "cycle_no int, table_name string, fetched_rows bigint, rejected_rows bigint, "
    "new_keys bigint, target_keys bigint, cursor_at timestamp"
)


class SyncCycleError(RuntimeError):
    """Raised when table `failed` aborts a cycle; `synced` came before it and `skipped` after."""

    def __init__(
        self, failed: str, synced: list[SyncResult], skipped: list[str]
    ) -> None:
        super().__init__(
            f"Syncing {failed} failed; skipped: {', '.join(skipped) or 'nothing'}"
        )
        self.failed = failed
        self.synced = synced
        self.skipped = skipped


class _BatchStats(NamedTuple):
    """A batch's total and rejected row counts, latest arrival (epoch microseconds) and cursor."""

    rows: int
    rejected: int
    arrival: int | None
    cursor: Cursor | None


def _take(replica: Replica, batch: DataFrame) -> _BatchStats:
    entity = replica.entity
    dedup_cols = [entity.key, RECEIVED_AT, *filter(None, [entity.cursor])]
    summary = (
        batch.select(*dedup_cols, is_rejected(entity).alias("rejected"))
        .distinct()
        .agg(
            row_count(),
            count_if("rejected"),
            F.max(unix_micros(RECEIVED_AT)),
            extraction.high_water_mark(entity),
        )
    )
    num_rows, num_rejected, last_arrival, high_water_mark = summary.first()
    if num_rows:
        replica.append(batch)
    return _BatchStats(num_rows, num_rejected, last_arrival, Cursor.of(high_water_mark))


def _complete_cycle(
    replica: Replica,
    progress: SyncProgress,
    batch_stats: list[_BatchStats],
    count_keys: bool,
) -> SyncResult:
    """Refresh the rollups, then save the cycle's progress and return its metrics."""
    replica.rollups.catch_up()
    num_keys = replica.table.count() if count_keys else None
    new_progress = replace(
        progress,
        cycles=progress.cycles + 1,
        keys=num_keys if count_keys else progress.keys,
    )
    replica.record(new_progress)
    return SyncResult(
        cycle_no=new_progress.cycles,
        table_name=replica.entity.name,
        fetched_rows=sum(stats.rows for stats in batch_stats),
        rejected_rows=sum(stats.rejected for stats in batch_stats),
        new_keys=num_keys - progress.keys if count_keys else None,
        target_keys=num_keys,
        cursor_at=new_progress.cursor.at if new_progress.cursor else None,
    )


def sync_feed(
    replica: Replica,
    feed: DataFrame,
    until: datetime | None = None,
    count_keys: bool = True,
) -> SyncResult:
    """Sync a single table from its change feed; see `run_feed_cycle`."""
    progress = replica.progress()
    boundary_keys = replica.last_arrivals
    if until:
        feed = feed.filter(col(RECEIVED_AT) < timestamp_or_now(until))
    since = progress.received_through
    key = replica.entity.key
    stats = _take(
        replica, extraction.get_arrivals_since(feed, since, boundary_keys.read(), key)
    )
    if not stats.rows:
        return _complete_cycle(replica, progress, [], count_keys)
    new_progress = replace(
        progress.reaching(stats.cursor), received_through=stats.arrival
    )
    result = _complete_cycle(replica, new_progress, [stats], count_keys)
    # Write these keys only after saving progress: missing keys just cause a harmless re-fetch.
    boundary_keys.replace(
        feed.filter(
            col(RECEIVED_AT) == timestamp_or_now(from_epoch_micros(stats.arrival))
        )
    )
    boundary_keys.purge()
    return result


def _poll_table(
    replica: Replica,
    source_df: DataFrame,
    now: datetime,
    lookback: timedelta,
    page_size: int,
    verify: bool,
    count_keys: bool,
) -> SyncResult:
    entity = replica.entity
    progress = replica.progress()
    batch_stats = []

    def ingest_changes(df: DataFrame, is_materialized: bool) -> None:
        # Compress keys less than rows, or large key sets would look small enough to broadcast.
        with ScratchSpace(replica.spark) as key_scratch, ScratchSpace(
            replica.spark, "zstd"
        ) as row_scratch:
            key = entity.key
            changed_keys = key_scratch.hold(replica.unknown_keys(df))
            if changed_keys.isEmpty():
                return
            unchanged_keys = (
                key_scratch.hold(df.select(key).join(changed_keys, key, "left_anti"))
                if is_materialized
                else None
            )
            if is_materialized and reads_little(unchanged_keys):
                # A page is mostly changes. Anti-joining the rest avoids a shuffle and a second copy.
                changed_df = df.dropna(subset=key).join(
                    unchanged_keys, key, "left_anti"
                )
            else:
                changed_df = row_scratch.hold(df.join(changed_keys, key, "left_semi"))
            batch_stats.append(
                _take(
                    replica, changed_df.withColumn(RECEIVED_AT, timestamp_or_now(now))
                )
            )

    def ingest_page(df: DataFrame) -> Cursor | None:
        # The source can change between reads, so take rows and cursor from one materialized copy.
        with ScratchSpace(replica.spark, "zstd") as scratch:
            page = scratch.hold(df)
            ingest_changes(page, is_materialized=True)
            return extraction.get_next_cursor(page, entity)

    start_cursor = page_start = progress.poll_from(lookback)
    pending_df = extraction.get_changes_after(source_df, entity, start_cursor)
    for page_end in (
        extraction.get_page_boundaries(pending_df, entity, page_size)
        if entity.cursor
        else ()
    ):
        in_page = ~extraction.is_after(entity, page_end) | col(entity.cursor).isNull()
        ingest_page(
            extraction.get_changes_after(source_df, entity, page_start).filter(in_page)
        )
        progress = replace(
            progress.reaching(page_end),
            page_end=(to_epoch_micros(page_end.at), page_end.id),
        )
        replica.record(progress)
        page_start = page_end
    progress = progress.reaching(
        ingest_page(extraction.get_changes_after(source_df, entity, page_start))
    )
    if verify and start_cursor:
        ingest_changes(source_df, is_materialized=False)
    new_progress = replace(
        progress, received_through=to_epoch_micros(now), page_end=None
    )
    return _complete_cycle(replica, new_progress, batch_stats, count_keys)


def _sync_tables_in_order(
    warehouse: Warehouse, sync_table: Callable[[Replica], SyncResult]
) -> list[SyncResult]:
    warehouse.create()
    warehouse.rollups.build()
    table_names = list(warehouse.replicas)
    results = []
    for index, name in enumerate(table_names):
        try:
            results.append(sync_table(warehouse[name]))
        except Exception as error:
            raise SyncCycleError(name, results, table_names[index + 1 :]) from error
        log.info("%s", results[-1])
    return results


def run_feed_cycle(
    warehouse: Warehouse,
    read_feed: Callable[[Entity], DataFrame],
    until: datetime | None = None,
    count_keys: bool = True,
) -> list[SyncResult]:
    """Ingest the feed batches that arrived since the last cycle, and before `until` if given.

    Batches are selected by arrival time, so late rows behind the cursor are still loaded.
    """

    def sync_table(replica: Replica) -> SyncResult:
        return sync_feed(replica, read_feed(replica.entity), until, count_keys)

    return _sync_tables_in_order(warehouse, sync_table)


def run_poll_cycle(
    warehouse: Warehouse,
    read_table: Callable[[Entity], DataFrame],
    lookback: timedelta = POLL_LOOKBACK,
    page_size: int = POLL_PAGE_SIZE,
    verify: bool = True,
    now: datetime | None = None,
    count_keys: bool = True,
) -> list[SyncResult]:
    """Poll live source tables, such as those of a `Database`, for changes since the last cycle.

    Each table is read in pages from `lookback` before its cursor, or in full if it has no cursor.
    An interrupted poll resumes after its last completed page. Rows that are unchanged or already
    quarantined are neither written nor counted.

    Args:
        verify: After polling, compare row hashes and fetch the rows that differ. This is the only
            way to catch commits older than the lookback window and updates that leave the change
            timestamp untouched, as all alert updates do. Requires a full scan of each source table.
    """
    poll_args = now or datetime.now(UTC), lookback, page_size, verify, count_keys

    def sync_table(replica: Replica) -> SyncResult:
        with replica.deferring_rollups():
            return _poll_table(replica, read_table(replica.entity), *poll_args)

    return _sync_tables_in_order(warehouse, sync_table)
