"""Jobs that load and sync the analytic tables. `out_dir` is the warehouse directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    row_number,
)

from coinsift.frames import from_rows, labelled, union_all
from coinsift.functions import measures as M
from coinsift.functions.times import week_start
from coinsift.inputs import read_transactions
from coinsift.model import (
    ALERTS,
    MERCHANTS,
    RECEIVED_AT,
    REPLICATED_ENTITIES,
    TRANSACTIONS,
    USERS,
    WALLETS,
    Entity,
)
from coinsift.operators import extraction
from coinsift.operators.reports import overall_summary
from coinsift.operators.rollups import daily_overview
from coinsift.operators.versions import as_earliest_version
from coinsift.runtime import map_concurrently, output_dir
from coinsift.sizes import spread
from coinsift.sources.exchange import Source
from coinsift.sources.published import is_published, publish, read_published
from coinsift.sources.table import Table
from coinsift.streaming.control import wait_for
from coinsift.streaming.replication import MAX_FILES, RawReplica, start_sync_service
from coinsift.sync.cycle import SYNC_RESULT_SCHEMA, run_feed_cycle, sync_feed
from coinsift.sync.history import HistoryTable
from coinsift.sync.warehouse import ROLLUPS, Replica, Warehouse

CUTOFFS = (datetime(2025, 4, 1, tzinfo=UTC),)

_LOAD_SUMMARY_SCHEMA = (
    "table_name string, source_rows bigint, loaded_rows bigint, rejected_rows bigint, "
    "cursor_at timestamp, cursor_id bigint"
)


def initial_load(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Initialize a warehouse from the five source snapshots.

    Returns each table's source, loaded and quarantined row counts, and the cursor that incremental
    sync resumes from. Tables that are already loaded are skipped.
    """
    source = Source(spark, source_dir, strict=True)
    warehouse = Warehouse(spark, output_dir(spark, out_dir))
    warehouse.load(source)

    def summarize_load(replica: Replica) -> tuple:
        source_count = Source(spark, source_dir).snapshot(replica.entity).count()
        target_counts = replica.table.count(), replica.quarantine.read().count()
        return (
            replica.entity.name,
            source_count,
            *target_counts,
            *(replica.progress().cursor or (None, None)),
        )

    return from_rows(
        spark, map_concurrently(spark, summarize_load, warehouse), _LOAD_SUMMARY_SCHEMA
    )


def sync_cycle(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Sync a warehouse from the change feeds, with one cycle per cutoff and a final catch-up cycle.

    Tables that were never loaded are first initialized from their snapshots. Returns the fetched,
    rejected and added row counts per cycle and table.
    """
    source = Source(spark, source_dir, strict=True)
    warehouse = Warehouse(spark, output_dir(spark, out_dir))
    warehouse.load(source)
    cycles = [
        run_feed_cycle(warehouse, source.feed, cutoff) for cutoff in (*cutoffs, None)
    ]
    return from_rows(
        spark, (result for cycle in cycles for result in cycle), SYNC_RESULT_SCHEMA
    )


def sync_service(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    interval: timedelta | None = None,
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Stream the five change feeds into a warehouse, with one streaming query per table.

    After the queries terminate, returns each table's current row counts by level, type or status
    as a sanity check on the ingested data.
    """
    warehouse = Warehouse(spark, output_dir(spark, out_dir))
    source = Source(spark, source_dir, strict=True)
    wait_for(*start_sync_service(source, warehouse, interval, max_files))
    state_columns = {
        "users": "kyc_level",
        "wallets": "wallet_type",
        "merchants": "risk_level",
        "transactions": "status",
        "alerts": "status",
    }
    states_df = union_all(
        labelled(
            warehouse[name].read().select(col(column).alias("state")), table_name=name
        )
        for name, column in state_columns.items()
    )
    return states_df.groupBy("table_name", "state").agg(
        M.row_count().alias("row_count")
    )


def _sync_entity(
    spark: SparkSession, source_dir: str, out_dir: str | None, entity: Entity
) -> DataFrame:
    source = Source(spark, source_dir, strict=True)
    replica = Replica(spark, output_dir(spark, out_dir), entity)
    replica.load(source.snapshot(entity))
    replica.merge(source.feed(entity))
    return replica.read()


def sync_users(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load and upsert users, and return the latest cleaned row per user."""
    return _sync_entity(spark, source_dir, out_dir, USERS)


def sync_wallets(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load and upsert wallets, keeping one row per wallet even if its owner changes."""
    return _sync_entity(spark, source_dir, out_dir, WALLETS)


def sync_merchants(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load and upsert merchants, whose feed consists of full table snapshots.

    Merchants have no update timestamp, so versions are ordered by arrival time. A merchant missing
    from a later snapshot is not deleted.
    """
    return _sync_entity(spark, source_dir, out_dir, MERCHANTS)


def sync_transactions(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load and upsert transactions, and return the latest cleaned row per transaction.

    An update that changes the creation time moves the row to the matching month partition.
    """
    return _sync_entity(spark, source_dir, out_dir, TRANSACTIONS)


def sync_alerts(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load and upsert alerts, keeping the most recently received version of each."""
    return _sync_entity(spark, source_dir, out_dir, ALERTS)


def sync_and_summarize(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Sync transactions and return the table's summary totals before and after the sync.

    Both summaries are computed from the stored table, so they exclude quarantined rows. Reruns on
    the same directory reuse the initial summary from the first run.
    """
    source = Source(spark, source_dir, strict=True)
    root = output_dir(spark, out_dir)
    replica = Replica(spark, root, TRANSACTIONS)

    def publish_summary(stage: str) -> DataFrame:
        summary_df = labelled(overall_summary(replica.read()), stage=stage)
        return publish(summary_df, f"{root}/{stage}_summary")

    replica.load(source.snapshot(TRANSACTIONS))
    if not is_published(spark, f"{root}/initial_summary"):
        publish_summary("initial")
    replica.merge(source.feed(TRANSACTIONS))
    return read_published(spark, f"{root}/initial_summary").unionByName(
        publish_summary("current")
    )


def sync_with_rollups(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Sync transactions and both rollups, publishing a daily overview from the rollups each cycle.

    Cycle 0 is the snapshot load. The change feed is then applied in one cycle per cutoff and a
    final catch-up cycle.
    """
    source = Source(spark, source_dir, strict=True)
    root = output_dir(spark, out_dir)
    replica = Replica(spark, root, TRANSACTIONS)

    def publish_overview(cycle_no: int) -> DataFrame:
        daily_df = daily_overview(
            *(replica.rollups.stored(rollup).read() for rollup in ROLLUPS)
        )
        return publish(
            labelled(daily_df, cycle_no=cycle_no), f"{root}/daily_overview/{cycle_no}"
        )

    replica.load(source.snapshot(TRANSACTIONS))
    replica.rollups.build()
    replica.rollups.catch_up()
    reports = [publish_overview(replica.progress().cycles)]
    for cutoff in (*cutoffs, None):
        reports.append(
            publish_overview(
                sync_feed(replica, source.feed(TRANSACTIONS), cutoff).cycle_no
            )
        )
    return union_all(reports)


def sync_resume_after_failure(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the transaction history with a simulated failure, then resume and return weekly totals.

    The first loader writes one batch and stops before recording its progress. A second loader must
    recover from persisted state alone and leave every feed row stored exactly once.
    """
    feed_df = Source(spark, source_dir, strict=True).feed(TRANSACTIONS)
    root = f"{output_dir(spark, out_dir)}/transaction_history"
    interrupted_history = HistoryTable(spark, root, TRANSACTIONS)
    for batch in interrupted_history.pending(feed_df)[:1]:
        interrupted_history.write(feed_df, batch)
    history = HistoryTable(spark, root, TRANSACTIONS)
    history.load(feed_df)
    stored_df = history.versions.read().select(
        RECEIVED_AT, "transaction_id", "usd_amount"
    )
    rejected_df = history.quarantine.read().select(RECEIVED_AT)
    return (
        stored_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(week_start(RECEIVED_AT).alias("week_start"))
        .agg(
            count("transaction_id").alias("stored_rows"),
            count_distinct("transaction_id").alias("stored_keys"),
            M.total("usd_amount").alias("stored_usd"),
            count_if(isnull("transaction_id")).alias("rejected_rows"),
        )
    )


def wallet_upsert_stream(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    interval: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Upsert a stream of wallet updates into a raw replica, preserving source values and nulls.

    A late or duplicate version never overwrites a newer one. Returns one row per wallet.
    """
    source = Source(spark, source_dir, strict=True)
    replica = RawReplica(spark, f"{output_dir(spark, out_dir)}/wallet_mirror", WALLETS)
    replica.load(source.snapshot(WALLETS))
    wait_for(replica.follow(source.feed_stream(WALLETS, max_files), interval))
    return replica.read().drop("wallet_address", "wallet_type", "created_at")


def extract_first_page(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    batch_size: int = extraction.PAGE_SIZE,
) -> DataFrame:
    """Write the first page of each polled table: its oldest rows, with all columns.

    Returns the ids and row numbers in each page. Rows with a null `created_at` sort last.
    """
    source = Source(spark, source_dir, strict=True)
    root = output_dir(spark, out_dir)

    def publish_page(entity: Entity) -> DataFrame:
        page_df = extraction.get_first_page(source.snapshot(entity), entity, batch_size)
        page_df = publish(page_df, f"{root}/first_pages/{entity.name}")
        keys_df = page_df.select(col(entity.key).alias("row_id"), "created_at")
        return labelled(keys_df, table_name=entity.name)

    pages_df = union_all(
        map_concurrently(
            spark,
            publish_page,
            [entity for entity in REPLICATED_ENTITIES if entity.cursor],
        )
    )
    page_window = Window.partitionBy("table_name").orderBy(
        asc_nulls_last("created_at"), "row_id"
    )
    row_no = row_number().over(page_window).alias("row_no")
    return pages_df.select("table_name", "row_id", row_no, "created_at")


def extract_changes_paged(
    spark: SparkSession,
    source_dir: str,
    *,
    cursor_at: datetime = datetime(2025, 2, 10, 3, tzinfo=UTC),
    cursor_id: int = 200,
    page_size: int = extraction.PAGE_SIZE,
) -> DataFrame:
    """Paginate the transactions that changed after a cursor into fixed-size pages.

    A page boundary may fall between rows with the same update timestamp. The last row of each page
    is marked as the cursor for the next page.
    """
    positions_df = read_transactions(spark, source_dir).select(
        "transaction_id", "updated_at"
    )
    cursor = extraction.Cursor(cursor_at, cursor_id)
    changes_df = extraction.get_changes_after(positions_df, TRANSACTIONS, cursor)
    return extraction.paginate(changes_df, TRANSACTIONS, page_size)


def recover_late_rows(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    lookback: timedelta = extraction.LOOKBACK,
) -> DataFrame:
    """Scan a lookback window before the cursor for late-committed versions that polling missed.

    Appends them to a stored copy of the transactions and returns them, so a rerun finds none.
    """
    source = Source(spark, source_dir, strict=True)
    root = output_dir(spark, out_dir)
    target = Table(spark, f"{root}/transaction_versions", TRANSACTIONS.feed_schema)
    if not target.folders():
        target.append(as_earliest_version(spread(source.snapshot(TRANSACTIONS))))
    feed_df = source.feed(TRANSACTIONS)
    late_df = extraction.find_late_versions(
        feed_df, target.read(), TRANSACTIONS, lookback
    )
    recovered_df = publish(late_df, f"{root}/recovered_versions")
    target.append(recovered_df)
    return recovered_df.select(
        "transaction_id", "updated_at", "kind", "status", "usd_amount", RECEIVED_AT
    )
