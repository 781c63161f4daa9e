"""Per-user time series metrics, computed without putting a hot user's full history in one task.

Windows are partitioned by block, which takes one shuffle. A typical user's history is one block.
A hot user has one block per day. If such a day is itself a hot key, it is pre-aggregated to one row
per millisecond and partitioned by minute. This bounds the work per task regardless of a user's
share of the rows, or how many of them have the same timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lag,
    lit,
    sequence,
    unix_millis,
    when,
)

from coinsift.functions import measures as M
from coinsift.functions.times import (
    DAY,
    HOUR,
    truncate_to_millis,
    to_millis,
    seconds_between,
    add_duration,
    slot,
)
from coinsift.operators.skew import HotKeys, hot_keys_by, join_dimension

BURST_GAP = timedelta(minutes=5)
BURST_MIN_COUNT = 5

VELOCITY_COLUMNS = ("tx_per_day", "tx_in_window", "seconds_since_last")

_BLOCK_KEY = ["user_id", "_block"]
_MILLISECOND_KEY = [*_BLOCK_KEY, "created_at"]
_MINUTE_MILLIS = 60_000


def _has_user_and_time() -> Column:
    return (col("user_id") != 0) & col("created_at").isNotNull()


def filter_with_user_and_time(tx: DataFrame) -> DataFrame:
    """Return transactions that have both a sender and a timestamp. User 0 means no sender."""
    return tx.filter(_has_user_and_time())


def _get_previous_block_ends(df: DataFrame) -> DataFrame:
    """Return the time of the user's last transaction before each block, as `_earlier_end`."""
    previous_end = lag(F.max("created_at")).over(
        Window.partitionBy("user_id").orderBy("_block")
    )
    return df.groupBy(_BLOCK_KEY).agg(previous_end.alias("_earlier_end"))


def _compute_velocity(
    df: DataFrame, previous_ends: DataFrame, window: timedelta
) -> DataFrame:
    """Add `VELOCITY_COLUMNS` and drop the rows replicated from earlier days.

    Each row represents `_weight` transactions. The trailing count is the difference of two running
    sums, because Spark would recompute a sliding frame for every row.
    """
    block_window = Window.partitionBy(_BLOCK_KEY)
    day_window = Window.partitionBy(*_BLOCK_KEY, slot("created_at", DAY))
    previous_time = lag("created_at").over(
        block_window.orderBy("_millis", "transaction_id")
    )

    def running_count(end_offset: int) -> Column:
        frame = block_window.orderBy("_millis").rangeBetween(
            Window.unboundedPreceding, end_offset
        )
        return F.sum("_weight").over(frame)

    count_before_window = coalesce(running_count(-to_millis(window) - 1), lit(0))
    gap_seconds = seconds_between(coalesce("_previous", "_earlier_end"), "created_at")
    return (
        df.withColumn("_millis", unix_millis("created_at"))
        .withColumn("_previous", previous_time)
        .withColumn("tx_in_window", running_count(0) - count_before_window)
        .withColumn("tx_per_day", F.sum("_weight").over(day_window))
        .filter(col("_days_ahead") == 0)
        .join(previous_ends, _BLOCK_KEY, "left")
        .withColumn("seconds_since_last", gap_seconds)
    )


def _compute_velocity_with_minute_windows(
    millis_counts: DataFrame, previous_ends: DataFrame, window: timedelta
) -> DataFrame:
    """Compute velocity for each millisecond's `_first` transaction, partitioning by minute.

    Each input row produces two boundary rows: one at its own timestamp and one just before its
    trailing window. The running count at a boundary is the running count within its minute plus
    the totals of all preceding minutes.
    """
    millis_expr = "unix_millis(created_at)"
    minute_key = [*_BLOCK_KEY, "_minute"]
    stack_expr = f"stack(2, 1, {millis_expr}, _weight, -1, {millis_expr} - {to_millis(window) + 1}, 0L)"
    boundaries = millis_counts.selectExpr(
        *_MILLISECOND_KEY, "_first", f"{stack_expr} AS (_sign, _millis, _weight)"
    )
    boundaries = boundaries.withColumn(
        "_minute", floor(col("_millis") / _MINUTE_MILLIS)
    )
    event_time = when(col("_sign") > 0, col("created_at"))
    same_day_weight = when(slot("created_at", DAY) == col("_block"), col("_weight"))
    block_window = Window.partitionBy(_BLOCK_KEY)
    start = Window.unboundedPreceding
    preceding_minutes = block_window.orderBy("_minute").rowsBetween(start, -1)
    minute_stats = boundaries.groupBy(minute_key).agg(
        coalesce(F.sum(F.sum("_weight")).over(preceding_minutes), lit(0)).alias(
            "_before"
        ),
        F.max(F.max(event_time)).over(preceding_minutes).alias("_last_seen"),
        F.sum(F.sum(same_day_weight)).over(block_window).alias("tx_per_day"),
    )
    minute_window = Window.partitionBy(minute_key).orderBy("_millis")
    running_count = col("_before") + F.sum("_weight").over(
        minute_window.rangeBetween(start, 0)
    )
    previous_time = F.max(event_time).over(minute_window.rangeBetween(start, -1))
    gap_seconds = seconds_between(
        coalesce(previous_time, "_last_seen", "_earlier_end"), event_time
    )
    return (
        boundaries.join(
            minute_stats.join(previous_ends, _BLOCK_KEY, "left"), minute_key
        )
        .withColumns({"_running": running_count, "_waited": gap_seconds})
        .groupBy(*_MILLISECOND_KEY, "_first", "tx_per_day")
        .agg(
            F.sum(col("_sign") * col("_running")).alias("tx_in_window"),
            F.max("_waited").alias("seconds_since_last"),
        )
    )


def _compute_velocity_by_millisecond(
    df: DataFrame, previous_ends: DataFrame, window: timedelta, hot_instants: HotKeys
) -> DataFrame:
    """Compute the same metrics as `_compute_velocity`, pre-aggregating to one row per millisecond.

    `seconds_since_last` is 0 for all but the first transaction in each millisecond.
    """
    millis_counts = df.groupBy(_MILLISECOND_KEY).agg(
        F.min("transaction_id").alias("_first"), F.sum("_weight").alias("_weight")
    )
    velocity_df = _compute_velocity_with_minute_windows(
        millis_counts, previous_ends, window
    )
    velocity_df = velocity_df.filter(slot("created_at", DAY) == col("_block")).drop(
        "_block"
    )
    original_df = df.filter(col("_days_ahead") == 0)
    joined_df = join_dimension(
        original_df,
        velocity_df,
        hot_instants.key,
        ["transaction_id"],
        probe=hot_instants,
    )
    gap_seconds = when(
        col("transaction_id") == col("_first"), col("seconds_since_last")
    )
    return joined_df.withColumn("seconds_since_last", gap_seconds.otherwise(0))


class TimelineSkew(NamedTuple):
    """Hot keys too large for one task, at user, user-day and user-millisecond granularity."""

    users: HotKeys
    days: HotKeys
    instants: HotKeys


def detect_timeline_skew(
    tx: DataFrame, *extra_keys: Sequence[str]
) -> tuple[TimelineSkew, list[HotKeys]]:
    """Detect timeline skew in `tx` and the hot values of any `extra_keys` in the same pass."""
    time_columns = {
        "_block": slot("created_at", DAY),
        "created_at": truncate_to_millis("created_at"),
    }
    timeline_keys = ["user_id"], _BLOCK_KEY, ["user_id", "created_at"]
    # Rows missing a sender or timestamp belong to no window, so key them by id instead of by day.
    time_columns["_block"] = when(
        _has_user_and_time(), time_columns["_block"]
    ).otherwise(col("transaction_id"))
    users, days, instants, *extra_hot_keys = hot_keys_by(
        tx.withColumns(time_columns), *timeline_keys, *extra_keys
    )
    return TimelineSkew(users, days, instants), extra_hot_keys


def with_velocity(
    tx: DataFrame, window: timedelta = HOUR, skew: TimelineSkew | None = None
) -> DataFrame:
    """Truncate `created_at` to milliseconds and add `VELOCITY_COLUMNS`.

    `tx_per_day` counts the user's transactions on that UTC day, and `tx_in_window` counts those in
    the trailing `window`, including both bounds and ties. `seconds_since_last` is the time since
    the previous transaction, ordered by time and then id. All three are null for rows missing a
    sender or timestamp. Spark computes only the ones that the caller selects.
    """
    day = slot("created_at", DAY)
    skew = skew or detect_timeline_skew(tx)[0]
    is_hot_user = _has_user_and_time() & skew.users.matches()
    # Give each row missing a sender or timestamp its own block, so these rows cannot cause skew.
    block = (
        when(is_hot_user, day)
        .when(_has_user_and_time(), 0)
        .otherwise(col("transaction_id"))
    )
    keyed_df = tx.withColumn(
        "created_at", truncate_to_millis("created_at")
    ).withColumns({"_block": block, "_weight": when(_has_user_and_time(), 1)})
    previous_ends = _get_previous_block_ends(keyed_df.filter(is_hot_user))
    # Replicate each row into the later daily blocks whose trailing windows can include it.
    overlap_days = when(
        is_hot_user, slot(add_duration("created_at", window), DAY) - day
    ).otherwise(0)
    exploded_df = keyed_df.withColumn(
        "_days_ahead", explode(sequence(lit(0), overlap_days))
    )
    exploded_df = exploded_df.withColumn("_block", col("_block") + col("_days_ahead"))
    columns = [*tx.columns, *VELOCITY_COLUMNS]
    is_hot_day = (is_hot_user & skew.days.matches()).eqNullSafe(True)
    regular_df = _compute_velocity(
        exploded_df.filter(~is_hot_day), previous_ends, window
    ).select(columns)
    if not skew.days:
        return regular_df
    hot_day_df = _compute_velocity_by_millisecond(
        exploded_df.filter(is_hot_day), previous_ends, window, skew.instants
    )
    return regular_df.union(hot_day_df.select(columns))


def find_bursts(
    tx: DataFrame, gap: timedelta = BURST_GAP, min_count: int = BURST_MIN_COUNT
) -> DataFrame:
    """Find per-user sessions of at least `min_count` transactions, each within `gap` of the last.

    Transactions in the same time bucket of length `gap` always share a session, so they are
    aggregated before the shuffle. The window that links buckets processes one row per bucket:
    at most 288 per user per day by default.
    """
    buckets = (
        filter_with_user_and_time(tx)
        .groupBy("user_id", slot("created_at", gap).alias("slot"))
        .agg(
            truncate_to_millis(F.min("created_at")).alias("started_at"),
            truncate_to_millis(F.max("created_at")).alias("ended_at"),
            M.row_count().alias("tx_count"),
            M.total("usd_amount").alias("total_volume"),
            M.flagged_count().alias("flagged_count"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_new_session = col("started_at") > add_duration(
        lag("ended_at").over(user_window), gap
    )
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("burst", count_if("after_pause").over(user_window))
        .groupBy("user_id", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("total_volume").cast(M.VOLUME_TYPE).alias("total_volume"),
            F.sum("flagged_count").alias("flagged_count"),
        )
        .filter(col("tx_count") >= min_count)
        .drop("burst")
    )
