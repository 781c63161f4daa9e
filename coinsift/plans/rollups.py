"""Materialized time rollups: full builds, incremental refreshes and streaming updates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coinsift.inputs import read_transactions
from coinsift.model import TRANSACTIONS
from coinsift.operators.rollups import HOURLY, USER_DAILY
from coinsift.runtime import output_dir, with_shuffle_partitions
from coinsift.sources.exchange import Source
from coinsift.sources.published import publish
from coinsift.streaming.control import wait_for
from coinsift.streaming.rollups import (
    start_cdc_rollup_stream,
    start_hourly_rollup_stream,
)
from coinsift.sync.rollups import StandaloneRollup, RollupTable

# Streaming creates one state store per shuffle partition. A few are enough for one row per hour.
HOURLY_STATE_PARTITIONS = 4


def hourly_metrics(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the transaction count, volume, flagged count and mean risk score per UTC hour."""
    hourly_df = HOURLY.of(read_transactions(spark, source_dir))
    return publish(hourly_df, f"{output_dir(spark, out_dir)}/hourly_metrics")


def user_daily_stats(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the amount statistics, flagged count and mean risk score per user and UTC day."""
    daily_df = USER_DAILY.of(read_transactions(spark, source_dir)).sortWithinPartitions(
        USER_DAILY.key
    )
    return publish(daily_df, f"{output_dir(spark, out_dir)}/user_daily_stats")


def hourly_metrics_refresh(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored hourly rollup from the change feed, recomputing only affected hours.

    The rollup is first built from the snapshot if it does not exist. Hours with no remaining
    transactions are deleted.
    """
    source = Source(spark, source_dir, strict=True)
    rollup = StandaloneRollup(
        spark, f"{output_dir(spark, out_dir)}/hourly_metrics_refresh", HOURLY
    )
    rollup.build(source.snapshot(TRANSACTIONS))
    rollup.refresh(source.feed(TRANSACTIONS))
    return rollup.read()


def hourly_metrics_stream(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    interval: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream new transaction files into the hourly rollup as they arrive.

    Late-arriving rows are counted in their event-time hour, with no limit on lateness.
    """
    root = f"{output_dir(spark, out_dir)}/hourly_metrics_stream"
    session = with_shuffle_partitions(spark, HOURLY_STATE_PARTITIONS)
    inserts_df = Source(session, source_dir, strict=True).insert_stream(
        TRANSACTIONS, max_files
    )
    hourly_table = RollupTable(spark, root, HOURLY)
    wait_for(
        start_hourly_rollup_stream(
            inserts_df, hourly_table, f"{root}/checkpoint", interval
        )
    )
    return hourly_table.read()


def user_daily_stats_stream(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    interval: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update the per-user daily rollup from the change feed in micro-batches.

    Only the latest version of each transaction is counted, even if its user or date has changed.
    """
    root = f"{output_dir(spark, out_dir)}/user_daily_stats_stream"
    feed_df = Source(spark, source_dir, strict=True).feed_stream(
        TRANSACTIONS, max_files
    )
    rollup = StandaloneRollup(spark, root, USER_DAILY)
    wait_for(start_cdc_rollup_stream(feed_df, rollup, f"{root}/checkpoint", interval))
    return rollup.read()
