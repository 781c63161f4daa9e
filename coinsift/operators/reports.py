"""Standard risk reports. Each is a single scan with a partial aggregate or a per-task top-k."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    unix_micros,
)

from coinsift.frames import labelled, union_all
from coinsift.functions import measures as M
from coinsift.functions.cleaning import exceeds_threshold, clean_columns, clean_column
from coinsift.functions.times import (
    DAY,
    HOUR,
    truncate_to_millis,
    floor_to_interval,
    from_epoch_micros,
    timestamp_or_now,
    seconds_between,
    add_duration,
)
from coinsift.operators.rollups import HOURLY
from coinsift.sizes import reads_little

DEFAULT_TOP_N = 10
HIGH_RISK_THRESHOLD = 70
MEDIUM_RISK_THRESHOLD = 30
LARGE_AMOUNT_THRESHOLD = 1_000_000
VELOCITY_MIN_COUNT = 5


def newest_time(tx: DataFrame) -> datetime | None:
    """Return the latest transaction timestamp, used as the reference time for a data snapshot.

    It is computed eagerly so that filters on it are pushed down to the scan and skip older files.
    """
    micros = tx.agg(unix_micros(F.max("created_at"))).first()[0]
    return None if micros is None else from_epoch_micros(micros)


def overall_summary(tx: DataFrame) -> DataFrame:
    """Return one row of totals. All null user ids count as a single user."""
    return tx.agg(
        M.row_count().alias("total_tx"),
        count_distinct(clean_column("user_id")).alias("unique_users"),
        M.total("usd_amount").alias("total_volume"),
        M.rounded_mean("usd_amount").alias("avg_amount"),
        M.flagged_count().alias("flagged_tx"),
        M.rounded_mean(clean_column("risk_score")).alias("avg_risk"),
    )


def _top_transactions(
    tx: DataFrame, metric_col: str, threshold: float, top: int, *extra_cols: str
) -> DataFrame:
    columns = (
        "transaction_id",
        "user_id",
        "currency",
        "usd_amount",
        *extra_cols,
        "created_at",
    )
    filtered_df = tx.filter(exceeds_threshold(metric_col, threshold)).select(
        clean_columns(*columns)
    )
    return filtered_df.orderBy(desc(metric_col), "transaction_id").limit(top)


def high_risk_transactions(
    tx: DataFrame, threshold: float = HIGH_RISK_THRESHOLD, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the highest-risk transactions scoring above `threshold`, flagged or not."""
    return _top_transactions(
        tx, "risk_score", threshold, top, "risk_score", "flag_reason"
    )


def large_transactions(
    tx: DataFrame, threshold: float = LARGE_AMOUNT_THRESHOLD, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the largest transactions with a USD amount above `threshold`."""
    return _top_transactions(tx, "usd_amount", threshold, top, "transaction_type")


def busiest_users(tx: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return rounded amount and risk statistics for the top users by transaction count.

    For a large table, the top users are first identified from `user_id` alone, so the expensive
    aggregates run only on their rows.
    """
    if not reads_little(tx):
        counts = tx.groupBy(clean_columns("user_id")).count()
        top_ids = [
            row.user_id for row in counts.orderBy(desc("count"), "user_id").take(top)
        ]
        is_top_user = col("user_id").isin(top_ids)
        tx = tx.filter(
            is_top_user | col("user_id").isNull() if 0 in top_ids else is_top_user
        )
    user_stats = tx.groupBy(clean_columns("user_id")).agg(
        M.row_count().alias("total_tx"),
        M.rounded_mean("usd_amount").alias("avg_amount"),
        bround(M.amount_stddev(), 2).alias("std_amount"),
        M.max_amount().alias("max_amount"),
        M.flagged_count().alias("flagged_count"),
        M.rounded_mean(clean_column("risk_score")).alias("avg_risk_score"),
    )
    return user_stats.orderBy(desc("total_tx"), "user_id").limit(top)


def country_volumes(tx: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top sending countries by USD volume."""
    country_stats = tx.groupBy(clean_columns("country_code")).agg(
        M.row_count().alias("tx_count"),
        M.total("usd_amount").alias("total_volume"),
        M.rounded_mean(clean_column("risk_score")).alias("avg_risk"),
        M.flagged_count().alias("flagged_count"),
    )
    return country_stats.orderBy(desc("total_volume"), "country_code").limit(top)


def user_baseline(tx: DataFrame) -> DataFrame:
    """Return unrounded baseline amount and risk statistics for each user."""
    return tx.groupBy(clean_columns("user_id")).agg(
        M.row_count().alias("transaction_count"),
        M.mean("usd_amount").alias("avg_amount"),
        M.amount_stddev().alias("std_amount"),
        M.max_amount().alias("max_amount"),
        M.mean("risk_score").alias("avg_risk"),
    )


def filter_to_day(
    df: DataFrame, time_col: str, now: datetime | None = None
) -> DataFrame:
    """Return the rows whose `time_col` falls on the same UTC day as `now`."""
    day_start = floor_to_interval(timestamp_or_now(now), DAY)
    return df.filter(
        (col(time_col) >= day_start) & (col(time_col) < add_duration(day_start, DAY))
    )


def hourly_today(tx: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return hourly metrics for the UTC day of `now`, latest hour first."""
    return HOURLY.of(filter_to_day(tx, "created_at", now)).orderBy(desc("hour"))


def recent_velocity(
    tx: DataFrame,
    now: datetime | None = None,
    window: timedelta = HOUR,
    min_count: int = VELOCITY_MIN_COUNT,
) -> DataFrame:
    """Return users with at least `min_count` transactions in the `window` ending at `now`.

    Both bounds are inclusive at millisecond precision. `time_span` is the number of seconds between
    a user's first and last transaction in the window.
    """
    window_end = truncate_to_millis(timestamp_or_now(now))
    created_at = col("created_at")
    end_exclusive = add_duration(window_end, timedelta(milliseconds=1))
    in_window = (created_at >= add_duration(window_end, -window)) & (
        created_at < end_exclusive
    )
    user_stats = (
        tx.filter(in_window)
        .groupBy(clean_columns("user_id"))
        .agg(
            M.row_count().alias("tx_count"),
            seconds_between(F.min(created_at), F.max(created_at)).alias("time_span"),
        )
    )
    return user_stats.filter(col("tx_count") >= min_count).orderBy(
        desc("tx_count"), "user_id"
    )


def risk_distribution(
    tx: DataFrame,
    medium_threshold: float = MEDIUM_RISK_THRESHOLD,
    high_threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Return the count and percentage of transactions in each non-empty risk band."""
    score = coalesce("risk_score", lit(0))
    counts = tx.agg(
        M.row_count().alias("all"),
        count_if(score <= medium_threshold).alias("normal"),
        count_if((score > medium_threshold) & (score <= high_threshold)).alias(
            "medium"
        ),
        count_if(score > high_threshold).alias("high"),
    )
    bands = counts.unpivot("all", None, "band", "tx_count").filter(col("tx_count") > 0)
    return bands.select(
        "band", "tx_count", (col("tx_count") * 100.0 / col("all")).alias("pct")
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, sorted by capitalised table name."""
    counts = (
        labelled(table.agg(M.row_count().alias("count")), table_name=name.capitalize())
        for name, table in tables.items()
    )
    return union_all(counts).orderBy("table_name")
