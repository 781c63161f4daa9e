"""Row numbers, ranks and running maxima over a total order, without a single-partition window.

The rows are range-partitioned and sorted. Each partition is processed independently and then
combined with a prefix aggregate of the preceding partitions. This collects one value per
partition, so driver memory is bounded by the number of shuffle partitions, not by the data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
)

from coinsift.frames import from_rows
from coinsift.functions.measures import row_count
from coinsift.operators.skew import join_dimension
from coinsift.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = 2**33 - 1
_HELPER_COLUMNS = ("_range", "_place", "_before")


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Each action resamples the range boundaries, so materialize the result to keep them stable.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_place": row_index})
    )


def _with_prefix_aggregate(
    partitioned_df: DataFrame, agg_expr: Column, combine: Callable, initial: int | None
) -> DataFrame:
    partition_aggs = sorted(partitioned_df.groupBy("_range").agg(agg_expr).collect())
    prefixes = accumulate([initial, *(row[1] for row in partition_aggs)], combine)
    rows = [
        (row[0], value) for row, value in zip(partition_aggs, prefixes, strict=False)
    ]
    prefix_df = from_rows(
        partitioned_df.sparkSession, rows, "_range int, _before bigint"
    )
    return partitioned_df.join(broadcast(prefix_df), "_range")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, ordered by `order_by`, which must be unique."""
    offset_df = _with_prefix_aggregate(
        _partition_by_range(df, order_by), row_count(), add, start
    )
    return offset_df.withColumn(output_col, col("_before") + col("_place")).drop(
        *_HELPER_COLUMNS
    )


def with_descending_rank(
    df: DataFrame, group_col: str, value_col: str, key_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within `group_col` by descending `value_col`, with gaps after ties.

    Scales to groups and ties of any size. `key_col` must uniquely identify a row, and all three
    input columns must be non-null.
    """
    numbered_df = with_row_number(df, [group_col, desc(value_col), key_col], "_row")
    tie_starts = numbered_df.groupBy(group_col, value_col).agg(
        F.min("_row").alias("_tie_start")
    )
    group_starts = numbered_df.groupBy(group_col).agg(
        F.min("_row").alias("_group_start")
    )
    ranks = join_dimension(
        tie_starts, group_starts, [group_col], [value_col], probe=numbered_df
    ).select(
        group_col,
        value_col,
        (col("_tie_start") - col("_group_start") + 1).alias(output_col),
    )
    return join_dimension(numbered_df, ranks, [group_col, value_col], [key_col]).drop(
        "_row"
    )


def with_preceding_max(
    df: DataFrame, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of the integer `value_col` over preceding rows. `order_by` must be unique."""

    def null_safe_max(*values: int | None) -> int | None:
        return max((value for value in values if value is not None), default=None)

    partitioned_df = _with_prefix_aggregate(
        _partition_by_range(df, [order_by]), F.max(value_col), null_safe_max, None
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = greatest("_before", F.max(value_col).over(window))
    return partitioned_df.withColumn(output_col, preceding_max).drop(*_HELPER_COLUMNS)
