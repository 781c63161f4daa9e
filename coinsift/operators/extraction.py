"""Incremental extraction from source tables.

A cursor is a timestamp and an id. Without the id, rows with the same timestamp would be lost
whenever a page boundary falls among them. Timestamps keep microsecond precision here; otherwise the
same rows would be fetched repeatedly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    lit,
    struct,
    unix_micros,
    when,
)

from coinsift.functions.measures import row_count
from coinsift.functions.times import from_epoch_micros, timestamp_or_now
from coinsift.model import RECEIVED_AT, Entity
from coinsift.operators.ordering import with_row_number
from coinsift.operators.skew import join_dimension
from coinsift.operators.versions import latest_per_key
from coinsift.sizes import reads_little
from coinsift.sources.scratch import tidily

PAGE_SIZE = 1_000
LOOKBACK = timedelta(hours=24)


class Cursor(NamedTuple):
    """A position in a table that is ordered by change time, then by key."""

    at: datetime
    id: int

    @classmethod
    def of(cls, position: Sequence[int] | None) -> Cursor | None:
        """Build a cursor from a collected `high_water_mark`, or return None if it is null."""
        return cls(from_epoch_micros(position[0]), position[1]) if position else None


def high_water_mark(entity: Entity) -> Column:
    """Return an aggregate for the highest position with a non-null change time, for `Cursor.of`."""
    if entity.cursor is None:
        return lit(None)
    position = struct(unix_micros(entity.cursor), entity.key)
    return F.max(when(col(entity.cursor).isNotNull(), position))


def get_next_cursor(df: DataFrame, entity: Entity) -> Cursor | None:
    """Return the cursor to resume from after fetching `df`, or None if no row has a change time."""
    return (
        Cursor.of(df.agg(high_water_mark(entity)).first()[0]) if entity.cursor else None
    )


def get_first_page(
    df: DataFrame, entity: Entity, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first `page_size` rows, ordered by creation time (nulls last), then by key.

    For a large table, `created_at` is scanned on its own first. The page's last timestamp then
    filters the full-row scan so it can skip all newer data.
    """
    if not reads_little(df):
        oldest = df.select("created_at").dropna().orderBy("created_at").limit(page_size)
        count, cutoff_micros = oldest.agg(
            row_count(), F.max(unix_micros("created_at"))
        ).first()
        if count == page_size > 0:
            df = df.filter(
                col("created_at") <= timestamp_or_now(from_epoch_micros(cutoff_micros))
            )
    return df.orderBy(asc_nulls_last("created_at"), entity.key).limit(page_size)


def is_after(entity: Entity, cursor: Cursor | None) -> Column:
    """Match rows after `cursor`, or all rows if None. Supports pushdown to files and databases."""
    if cursor is None:
        return lit(True)
    changed_at = col(entity.cursor)
    cursor_at = timestamp_or_now(cursor.at)
    return (changed_at >= cursor_at) & (
        (changed_at > cursor_at) | (col(entity.key) > cursor.id)
    )


def get_changes_after(
    df: DataFrame, entity: Entity, cursor: Cursor | None
) -> DataFrame:
    """Return the rows after `cursor`, or all rows if it is None."""
    return df.filter(is_after(entity, cursor))


def get_arrivals_since(
    feed: DataFrame, since_micros: int | None, ingested: DataFrame, key: str
) -> DataFrame:
    """Return feed rows received at or after `since_micros`, excluding those already `ingested`.

    The boundary is inclusive because its batch may have been incomplete on the previous read.
    """
    if since_micros is None:
        return feed
    received_at = col(RECEIVED_AT)
    boundary = timestamp_or_now(from_epoch_micros(since_micros))
    ingested_keys = ingested.filter(received_at == boundary).select(
        col(key).alias("_taken")
    )
    is_ingested = (col(key) == col("_taken")) & (received_at == boundary)
    if reads_little(ingested_keys):
        return feed.filter(received_at >= boundary).join(
            broadcast(ingested_keys), is_ingested, "left_anti"
        )
    # Scan the later rows separately to keep them out of this join's shuffle.
    new_boundary_rows = feed.filter(received_at == boundary).join(
        ingested_keys, is_ingested, "left_anti"
    )
    return feed.filter(received_at > boundary).unionByName(new_boundary_rows)


def paginate(
    changes: DataFrame, entity: Entity, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add a 1-based `page_no` and `is_cursor`, which marks the last row of each page.

    All pages come from one distributed sort, not from one query per page.
    """
    numbered = with_row_number(changes, [entity.cursor, entity.key], "_row")
    row_number = col("_row")
    is_last = row_number == numbered.agg(F.max("_row")).scalar()
    return numbered.withColumns(
        {
            "page_no": ceil(row_number / page_size),
            "is_cursor": (row_number % page_size == 0) | is_last,
        }
    ).drop("_row")


def get_page_boundaries(
    changes: DataFrame, entity: Entity, page_size: int
) -> list[Cursor]:
    """Return the end cursor of each page except the last, in order. Ignores null change times."""
    positions = changes.select(entity.cursor, entity.key).dropna()
    if positions.count() <= page_size:
        return []
    with tidily(changes.sparkSession):
        page_ends = paginate(positions, entity, page_size).filter("is_cursor")
        boundaries = page_ends.select(unix_micros(entity.cursor), entity.key).collect()
    return sorted(map(Cursor.of, boundaries))[:-1]


def find_late_versions(
    feed: DataFrame, target: DataFrame, entity: Entity, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return late-arriving versions missing from `target`, up to `lookback` behind its cursor.

    Adds `kind`: 'missed_row' if the target lacks the key altogether, else 'missed_version'.
    """
    key = entity.key
    version_key = [entity.key, entity.cursor]
    cursor = get_next_cursor(target, entity)
    in_lookback = lit(False)
    if cursor:
        in_lookback = col(entity.cursor).between(
            timestamp_or_now(cursor.at - lookback), timestamp_or_now(cursor.at)
        )
    candidates = feed.filter(in_lookback)
    target_versions = target.select(version_key).join(
        candidates.select(key).distinct(), key, "left_semi"
    )
    missed = latest_per_key(candidates, version_key, [RECEIVED_AT]).join(
        target_versions, version_key, "left_anti"
    )
    target_keys = target_versions.select(
        key, lit("missed_version").alias("kind")
    ).distinct()
    return join_dimension(
        missed, target_keys, [key], version_key, probe=candidates
    ).fillna({"kind": "missed_row"})
