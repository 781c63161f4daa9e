"""Partitioning, compaction and retention jobs for stored tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, unix_micros, when

from coinsift.frames import from_rows, labelled, union_all
from coinsift.functions import measures as M
from coinsift.functions.times import from_epoch_micros, to_utc_date
from coinsift.inputs import read_transactions
from coinsift.model import RECEIVED_AT, TRANSACTIONS, WALLETS, Entity
from coinsift.operators.versions import as_earliest_version, current_versions
from coinsift.runtime import map_concurrently, output_dir
from coinsift.sizes import spread
from coinsift.sources.exchange import Source
from coinsift.sources.published import publish
from coinsift.sources.table import MONTH_COLUMN, Table
from coinsift.sync.maintenance import compact, expire, store_by_month


def write_monthly_transactions(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write transactions partitioned by month and clustered by user and time.

    This layout speeds up queries by period and by user. Rows with a null `created_at` are written
    separately. Returns each partition's row count, user count, volume and time range.
    """
    tx_df = read_transactions(spark, source_dir)
    root = output_dir(spark, out_dir)
    is_undated = col("created_at").isNull()
    publish(tx_df.filter(is_undated), f"{root}/undated_transactions")
    table = store_by_month(
        tx_df.filter(~is_undated), f"{root}/monthly_transactions", cluster_users=True
    )
    return (
        table.scan()
        .groupBy(MONTH_COLUMN)
        .agg(
            M.row_count().alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            M.total("usd_amount").alias("total_volume"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def compact_tables(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the wallet and transaction change logs in daily batches, then compact them.

    Wallets represent current state, so they are deduplicated to their latest versions. Transactions
    keep every row. A log that already exists in `out_dir` is compacted without reloading. Returns
    statistics from before and after compaction.
    """
    source = Source(spark, source_dir, strict=True)
    root = output_dir(spark, out_dir)
    amount_columns = {WALLETS: "balance", TRANSACTIONS: "usd_amount"}

    def ingest_and_compact(entity: Entity) -> DataFrame:
        path = f"{root}/{entity.name}_log"
        log_table = Table(
            spark, path, entity.feed_schema, entity.sort_by, entity.month_of
        )
        if not log_table.folders():
            snapshot_df = as_earliest_version(spread(source.snapshot(entity)))
            log_table.append(
                snapshot_df.unionByName(source.feed(entity)),
                batch=to_utc_date(RECEIVED_AT),
            )
        rows_before = log_table.read().count()
        files_before = log_table.file_count()
        compact(
            log_table,
            partial(current_versions, entity=entity) if entity is WALLETS else None,
        )
        report_df = log_table.read().agg(
            lit(rows_before).cast("bigint").alias("rows_before"),
            M.row_count().alias("rows_after"),
            count_distinct(entity.key).alias("keys_after"),
            M.total(amount_columns[entity]).cast("decimal(38,8)").alias("total_after"),
            lit(files_before).cast("bigint").alias("files_before"),
            lit(log_table.file_count()).cast("bigint").alias("files_after"),
        )
        return labelled(report_df, table_name=entity.name)

    return union_all(map_concurrently(spark, ingest_and_compact, amount_columns))


def apply_retention(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    keep: timedelta = timedelta(days=45),
    now: datetime | None = None,
) -> DataFrame:
    """Write transactions partitioned by month, then delete rows past the retention period `keep`.

    By default, age is measured from the latest transaction. Returns each partition's row counts
    before and after, and whether it was dropped, trimmed or kept.
    """
    path = f"{output_dir(spark, out_dir)}/retained_transactions"
    table = store_by_month(read_transactions(spark, source_dir), path)
    max_created_micros = F.max(unix_micros("created_at"))
    partition_stats = (
        table.scan()
        .groupBy(MONTH_COLUMN)
        .agg(M.row_count(), max_created_micros)
        .collect()
    )
    max_timestamps = [
        from_epoch_micros(micros)
        for _, _, micros in partition_stats
        if micros is not None
    ]
    if max_timestamps:
        expire(table, keep, now or max(max_timestamps))
    before_df = from_rows(
        spark,
        (row[:2] for row in partition_stats),
        f"{MONTH_COLUMN} int, rows_before bigint",
    )
    retained_by_month = table.scan().groupBy(MONTH_COLUMN)
    after_df = retained_by_month.agg(
        M.row_count().alias("rows"), F.sum("usd_amount").alias("usd")
    )
    retained_count = coalesce("rows", lit(0))
    outcome = when(retained_count == 0, "dropped").when(
        retained_count == col("rows_before"), "kept"
    )
    return before_df.join(after_df, MONTH_COLUMN, "left").select(
        MONTH_COLUMN,
        "rows_before",
        retained_count.alias("rows_kept"),
        coalesce("usd", lit(0)).alias("volume_kept"),
        outcome.otherwise("trimmed").alias("outcome"),
    )
