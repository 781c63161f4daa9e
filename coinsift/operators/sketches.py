"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    when,
)

from coinsift.functions import measures as M
from coinsift.functions.cleaning import clean_columns, clean_column
from coinsift.functions.times import to_utc_date
from coinsift.model import DOLLARS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A KLL sketch of this size has a rank error of at most about 0.02%.
KLL_SIZE = 16_384

# Minimum share of transactions for a receiving address to count as frequent.
MIN_FREQUENT_SHARE = 0.002

# Number of intermediate groups for merging per-task sketches before the final single-task merge.
_MERGE_GROUPS = 256


def active_users(tx: DataFrame, window_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimate distinct users over each trailing window, for every day with transactions.

    The table is scanned once to build daily HyperLogLog sketches, which are merged per window.
    """
    daily_sketches = (
        tx.filter(col("created_at").isNotNull())
        .groupBy(to_utc_date("created_at").alias("seen_on"))
        .agg(
            M.row_count().alias("tx_count"),
            hll_sketch_agg(clean_column("user_id"), HLL_LOG_REGISTERS).alias("users"),
        )
    )
    age = col("age")
    window_sketches = {
        days: hll_union_agg(when(age < days, col("users"))) for days in window_days
    }
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("seen_on", age).alias("day"))
        .agg(
            F.sum(when(age == 0, col("tx_count"))).alias("tx_count"),
            *(
                hll_sketch_estimate(sketch).alias(f"users_{days}d")
                for days, sketch in window_sketches.items()
            ),
        )
        .filter(col("tx_count").isNotNull())
    )


def estimate_amount_quantiles(
    tx: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate USD amount percentiles per currency and transaction type.

    The sketch stores integer cents, so each estimate exactly matches an amount in the data.
    """
    cents = (clean_column("usd_amount") * 100).cast("bigint")
    group_stats = tx.groupBy(clean_columns("currency", "transaction_type")).agg(
        M.row_count().alias("tx_count"),
        kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
    )
    for percentile in percentiles:
        quantile = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        group_stats = group_stats.withColumn(
            f"p{percentile}", (quantile.cast("decimal(18,0)") / 100).cast(DOLLARS)
        )
    return group_stats.drop("sketch")


def _find_frequent_candidates(
    df: DataFrame, column: str, min_share: float
) -> tuple[list[str], int]:
    """Return candidate frequent values and the total row count.

    The candidates include every value with a frequency of at least `min_share`. There are at most
    slightly more than `1 / min_share` of them.
    """
    # Counts are never underestimated; this many counters keeps the error below `min_share / 4`.
    num_counters = math.ceil(12 / min_share)
    partial_sketches = df.groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS))).agg(
        expr(f"approx_top_k_accumulate({column}, {num_counters})").alias("summary"),
        M.row_count().alias("rows"),
    )
    estimate_expr = f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {num_counters})"
    # Spark cannot merge zero sketches, so group by a constant to get no rows for empty input.
    merged_row = (
        partial_sketches.groupBy(lit(True))
        .agg(expr(estimate_expr), F.sum("rows"))
        .first()
    )
    _, estimates, total_rows = merged_row or (True, [], 0)
    return [
        value for value, count in estimates if count / total_rows >= min_share
    ], total_rows


def find_frequent_addresses(
    tx: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return addresses that receive at least `min_share` of the transactions with a `to_address`.

    The first pass finds a few candidates with a frequent-items sketch. The second counts only
    those, so the long tail of rare addresses is never shuffled.
    """
    tx_with_address = tx.filter(col("to_address") != "")
    candidates, total_rows = _find_frequent_candidates(
        tx_with_address, "to_address", min_share
    )
    return (
        tx_with_address.filter(col("to_address").isin(candidates))
        .groupBy("to_address")
        .agg(
            M.row_count().alias("tx_estimate"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(try_divide("tx_estimate", "total_rows") >= min_share)
    )
