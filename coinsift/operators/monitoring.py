"""Replication monitoring: completeness, latency and source-to-target reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    getbit,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from coinsift.frames import labelled
from coinsift.functions.measures import row_count
from coinsift.functions.times import HOUR, floor_to_interval, to_utc_date
from coinsift.model import RECEIVED_AT, TEXT, Entity
from coinsift.operators.ordering import with_preceding_max
from coinsift.operators.skew import join_dimension
from coinsift.operators.versions import (
    as_earliest_version,
    get_latest_full_copy,
    latest_per_key,
    row_hash,
)

SLOW_LATENCY_THRESHOLD = timedelta(seconds=5)

_MICROS_PER_SECOND = 1_000_000


def compute_fill_rates(feed: DataFrame, entity: Entity) -> DataFrame:
    """Compute how often cleaning fills a null or empty value, per arrival day and column.

    Rows are reduced to two bitmasks before deduplication, so that shuffle moves four numbers per
    row instead of the whole row.
    """
    fields = [
        f
        for f in entity.fields
        if f.fill is not None and (f.type == TEXT or not f.required)
    ]

    def build_bitmask(predicate: Callable[[Column], Column], only_text: bool) -> Column:
        return sum(
            when(predicate(col(field.name)), 1 << bit).otherwise(0)
            for bit, field in enumerate(fields)
            if field.type == TEXT or not only_text
        )

    versions = feed.select(
        entity.key,
        RECEIVED_AT,
        build_bitmask(lambda value: value.isNull(), only_text=False).alias("nulls"),
        build_bitmask(lambda value: value == "", only_text=True).alias("empties"),
    ).distinct()
    mask_counts = versions.groupBy(
        to_utc_date(RECEIVED_AT).alias("day"), "nulls", "empties"
    ).count()
    column_names = lit([field.name for field in fields])
    return (
        mask_counts.select("*", posexplode(column_names).alias("bit", "column_name"))
        .groupBy("day", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(getbit("nulls", "bit") * col("count")).alias("null_count"),
            F.sum(getbit("empties", "bit") * col("count")).alias("empty_count"),
        )
        .withColumn(
            "fill_rate", (col("null_count") + col("empty_count")) / col("row_count")
        )
    )


def compute_sync_lag(
    feed: DataFrame, entity: Entity, slow_threshold: timedelta = SLOW_LATENCY_THRESHOLD
) -> DataFrame:
    """Report duplicate deliveries, latency and rows behind the cursor, per arrival hour.

    A row is behind the cursor if an earlier batch contained a change at least as recent. Polling
    for strictly newer changes would have missed it.
    """
    changed_micros = unix_micros(entity.cursor)
    batches = feed.groupBy(RECEIVED_AT).agg(F.max(changed_micros).alias("newest"))
    cursors = with_preceding_max(batches, RECEIVED_AT, "newest", "cursor").drop(
        "newest"
    )
    versions = feed.groupBy(
        RECEIVED_AT, entity.key, changed_micros.alias("changed")
    ).count()
    lag = unix_micros(RECEIVED_AT) - col("changed")
    total_lag = F.sum(lag.cast("decimal(20,0)")).cast("double")
    return (
        join_dimension(versions, cursors, [RECEIVED_AT], [entity.key], probe=feed)
        .groupBy(floor_to_interval(RECEIVED_AT, HOUR).alias("hour"))
        .agg(
            F.sum("count").alias("delivered_rows"),
            row_count().alias("distinct_rows"),
            (total_lag / row_count() / _MICROS_PER_SECOND).alias("avg_lag_seconds"),
            (F.max(lag) / _MICROS_PER_SECOND).alias("max_lag_seconds"),
            count_if(lag >= slow_threshold // timedelta(microseconds=1)).alias(
                "slow_rows"
            ),
            count_if(col("changed") <= col("cursor")).alias("behind_cursor_rows"),
        )
    )


def _count_differences(joined: DataFrame, entity: Entity) -> DataFrame:
    source_hash = col("in_source")
    target_hash = col("in_target")
    counts = joined.agg(
        count(source_hash).alias("source_rows"),
        count(target_hash).alias("target_rows"),
        count_if(target_hash.isNull()).alias("missing_keys"),
        count_if(source_hash.isNull()).alias("extra_keys"),
        count_if(source_hash != target_hash).alias("changed_keys"),
    )
    return labelled(counts, table_name=entity.name)


def reconcile(
    source: DataFrame, target: DataFrame, entity: Entity, hash_column: str | None = None
) -> DataFrame:
    """Count the keys that are missing, extra or changed in `target` compared with `source`.

    Only keys and hashes are shuffled. Identical source rows count once.

    Args:
        hash_column: Column of `target` that stores the `row_hash` of the source columns instead of
            their values.
    """
    key = entity.key
    hash_expr = row_hash(source.columns if hash_column else target.columns)
    target_hash = col(hash_column) if hash_column else hash_expr
    hashed_source = source.select(key, hash_expr.alias("in_source")).distinct()
    joined = hashed_source.join(
        target.select(key, target_hash.alias("in_target")), key, "full"
    )
    return _count_differences(joined, entity)


def reconcile_snapshot_with_feed(
    snapshot: DataFrame, feed: DataFrame, entity: Entity
) -> DataFrame:
    """Reconcile a snapshot with the latest state of its feed, reading each once.

    For an incrementally polled table, that state is the latest version of each row. For a
    full-refresh table it is the latest full copy, which is the only way to detect deletes.
    """
    if not entity.cursor:
        return reconcile(get_latest_full_copy(feed), snapshot, entity)
    key = entity.key
    version_order = entity.version_order
    hash_expr = row_hash(entity.columns)
    hashed_feed = latest_per_key(
        feed.select(key, *version_order, hash_expr.alias("in_feed")),
        [key],
        version_order,
    )
    hashed_snapshot = as_earliest_version(snapshot).select(
        key, hash_expr.alias("in_target"), struct(*version_order).alias("held_version")
    )
    is_snapshot_current = col("held_version") >= struct(*version_order)
    source_hash = when(is_snapshot_current, col("in_target")).otherwise(col("in_feed"))
    return _count_differences(
        hashed_snapshot.join(hashed_feed, key, "full").withColumn(
            "in_source", source_hash
        ),
        entity,
    )
