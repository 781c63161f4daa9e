"""Temporary views for querying stored tables with SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coinsift.functions.times import timestamp_or_now, month_key, utc
from coinsift.sources.table import MONTH_COLUMN


def filter_month_range(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter `df` to the month partitions from `start` through `end`, inclusive."""
    return df.filter(
        col(MONTH_COLUMN).between(
            month_key(timestamp_or_now(start)), month_key(timestamp_or_now(end))
        )
    )


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    period: Sequence[datetime] | None = None,
) -> DataFrame:
    """Register `tables` as temporary views and run `query` against them.

    Spark cannot derive a month partition filter from a timestamp filter. Given a `period` of
    [start, end), partitioned tables are pruned to the overlapping months, and the query can use
    the `:start` and `:end` parameters. Otherwise, the query can filter on `ym` directly.
    """
    bounds = (
        dict(zip(("start", "end"), map(utc, period), strict=True)) if period else {}
    )
    for name, df in tables.items():
        if period and MONTH_COLUMN in df.columns:
            df = filter_month_range(
                df, bounds["start"], bounds["end"] - timedelta(microseconds=1)
            )
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=bounds)
