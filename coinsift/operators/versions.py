"""Deduplication of versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, xxhash64

from coinsift.functions.times import truncate_to_millis
from coinsift.model import RECEIVED_AT, Entity


def as_earliest_version(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to the feed schema, with a null arrival time that sorts earliest."""
    return snapshot.withColumn(RECEIVED_AT, lit(None).cast("timestamp"))


def get_identity_columns(df: DataFrame, entity: Entity) -> list[str]:
    """Return the columns that identify a row in `df`: the key, plus the arrival time for feeds."""
    return [name for name in (entity.key, RECEIVED_AT) if name in df.columns]


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Return a 64-bit row hash. `xxhash64` skips nulls, so null indicators are hashed too."""
    return xxhash64(*columns, *map(isnull, columns))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark plans this as a window group limit on both sides of the shuffle, so a map task emits one
    row per key regardless of how many versions a hot key has. Unlike `max_by` on a struct, this
    allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, ranking nulls lowest."""
    return first_per_key(df, key, [desc_nulls_last(name) for name in order_by])


def current_versions(versions: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest version per key at millisecond precision, breaking ties by last arrival."""
    version_order = (
        [truncate_to_millis(entity.version).desc_nulls_last()] if entity.version else []
    )
    return first_per_key(
        versions, [entity.key], [*version_order, desc_nulls_last(RECEIVED_AT)]
    )


def get_latest_full_copy(feed: DataFrame) -> DataFrame:
    """Return the latest load from a feed that delivers the full table each time."""
    return feed.filter(col(RECEIVED_AT) == feed.agg(F.max(RECEIVED_AT)).scalar())
