"""Data-skipping filters that prune a large table scan to the key ranges of a small batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit, width_bucket

from coinsift.sizes import reads_little

# Maximum number of ranges per filter.
NUM_RANGES = 64

# Bucket width, in IDs or seconds. A bucket is never split across ranges.
_BUCKET_WIDTH = 1024


class KeyRanges(NamedTuple):
    """Inclusive ranges covering a batch's IDs or timestamps, and their total row count."""

    ranges: list[tuple]
    rows: int


def compute_key_ranges(batch_df: DataFrame, column: str) -> KeyRanges:
    """Compute ranges covering the IDs or timestamps in `column`, in one scan of `batch_df`.

    The overall range is split into equal-width bins, each narrowed to its min and max values.
    An old outlier therefore adds a single point instead of widening a range across the gap.
    """
    buckets_df = batch_df.groupBy(
        floor(col(column).cast("double") / _BUCKET_WIDTH)
    ).agg(
        F.min(column).alias("first"),
        F.max(column).alias("last"),
        count(column).alias("rows"),
    )
    # The bounds and the bins use the same columns of `buckets_df`, so Spark computes it once.
    bounds_df = buckets_df.agg(
        F.min("first").cast("double").alias("low"),
        F.max("last").cast("double").alias("high"),
        F.sum("rows").alias("total"),
    )
    bin_id = width_bucket(col("first").cast("double"), "low", "high", NUM_RANGES - 1)
    bins = (
        buckets_df.filter(col("rows") > 0)
        .crossJoin(broadcast(bounds_df))
        .groupBy(bin_id, "total")
    )
    # Predicate pushdown requires literal bounds. Collect through Arrow to preserve time zones.
    _, totals, *endpoints = (
        bins.agg(F.min("first"), F.max("last")).toArrow().to_pydict().values()
    )
    return KeyRanges(list(zip(*endpoints, strict=True)), totals[0] if totals else 0)


def in_any_range(column: str, ranges: Sequence[Sequence]) -> Column:
    """Build a pushdown-compatible predicate that `column` is in any of the inclusive `ranges`."""
    if len(ranges) < 2:
        return col(column).between(*ranges[0]) if ranges else lit(False)
    mid = len(ranges) // 2
    return in_any_range(column, ranges[:mid]) | in_any_range(column, ranges[mid:])


def prune_to_batch_ranges(
    target_df: DataFrame,
    batch: DataFrame | KeyRanges,
    column: str,
    margin: timedelta | None = None,
) -> DataFrame:
    """Filter `target_df` to the batch's ID or timestamp ranges in `column`.

    Nulls are always kept, and small scans are returned unfiltered.

    Args:
        batch: The batch, or its `compute_key_ranges` result so several filters can share a scan.
        margin: Extend each timestamp range by this duration on both sides.
    """
    if reads_little(target_df):
        return target_df
    key_ranges = (
        batch if isinstance(batch, KeyRanges) else compute_key_ranges(batch, column)
    )
    ranges = [
        (low - margin, high + margin) if margin else (low, high)
        for low, high in key_ranges.ranges
    ]
    return target_df.filter(in_any_range(column, ranges) | col(column).isNull())
