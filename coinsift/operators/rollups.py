"""Time-based transaction rollups shared by batch jobs, refreshes and streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from coinsift.functions import measures as M
from coinsift.functions.cleaning import clean_column
from coinsift.functions.times import DAY, HOUR, floor_to_interval, to_utc_date


@dataclass(frozen=True)
class Rollup:
    """An aggregation of timestamped transactions, defined by named grouping columns and measures.

    The last column of the grouping key is the time bucket, which spans one `period`.
    """

    name: str
    period: timedelta
    groups: Callable[[], dict[str, Column]]
    measures: Callable[[], dict[str, Column]]

    @property
    def key(self) -> list[str]:
        return list(self.groups())

    def grouped(self, tx: DataFrame) -> DataFrame:
        """Drop transactions with a null `created_at` and add the grouping columns."""
        return tx.filter(col("created_at").isNotNull()).withColumns(self.groups())

    def of(self, tx: DataFrame, *extra_cols: str) -> DataFrame:
        """Aggregate batch or streaming `tx`, keeping `extra_cols` that are constant per group."""
        agg_exprs = [expr.alias(name) for name, expr in self.measures().items()]
        return self.grouped(tx).groupBy(*self.key, *extra_cols).agg(*agg_exprs)


HOURLY = Rollup(
    name="hourly_metrics",
    period=HOUR,
    groups=lambda: {"hour": floor_to_interval("created_at", HOUR)},
    measures=lambda: {
        "total_transactions": M.row_count(),
        "total_volume_usd": M.total("usd_amount"),
        "flagged_transactions": M.flagged_count(),
        "avg_risk_score": M.mean("risk_score"),
    },
)

USER_DAILY = Rollup(
    name="user_daily_stats",
    period=DAY,
    groups=lambda: {
        "user_id": clean_column("user_id"),
        "day": to_utc_date("created_at"),
    },
    measures=lambda: {
        "tx_count": M.row_count(),
        "total_volume": M.total("usd_amount"),
        "avg_amount": M.mean("usd_amount"),
        "max_amount": M.max_amount(),
        "flagged_count": M.flagged_count(),
        "avg_risk": M.mean("risk_score"),
    },
)


def daily_overview(hourly_metrics: DataFrame, user_daily_stats: DataFrame) -> DataFrame:
    """Return totals, peak hour and user activity per UTC day, using only the two rollups."""
    tx_count = col("total_transactions")
    daily_totals = hourly_metrics.groupBy(to_utc_date("hour").alias("day")).agg(
        F.sum(tx_count).alias("total_transactions"),
        F.sum("total_volume_usd").cast(M.VOLUME_TYPE).alias("total_volume_usd"),
        F.sum("flagged_transactions").alias("flagged_transactions"),
        (F.sum(col("avg_risk_score") * tx_count) / F.sum(tx_count)).alias(
            "avg_risk_score"
        ),
        F.min(struct(-tx_count, "hour"))["hour"].alias("peak_hour"),
    )
    user_activity = user_daily_stats.groupBy("day").agg(
        M.row_count().alias("active_users"),
        F.max("total_volume").alias("top_user_volume"),
    )
    return daily_totals.join(user_activity, "day")
