"""Streaming rollups, updated after every micro-batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coinsift.operators.rollups import HOURLY
from coinsift.streaming.control import DEFAULT_INTERVAL, start
from coinsift.sync.rollups import StandaloneRollup, RollupTable, select_rollup_inputs


def start_hourly_rollup_stream(
    inserts: DataFrame,
    hourly_table: RollupTable,
    checkpoint_dir: str,
    interval: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the hourly rollup of an insert-only stream where each transaction appears once.

    There is no watermark, so late data is always counted in its event-time hour. The state still
    stays small, at one row per hour.
    """
    return start(
        HOURLY.of(inserts),
        lambda batch, _: hourly_table.put(batch),
        checkpoint_dir,
        interval,
    )


def start_cdc_rollup_stream(
    feed: DataFrame,
    rollup: StandaloneRollup,
    checkpoint_dir: str,
    interval: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a rollup of a CDC stream, where newer transaction versions supersede older ones."""
    versions = select_rollup_inputs(feed)
    return start(
        versions, lambda batch, _: rollup.refresh(batch), checkpoint_dir, interval
    )
