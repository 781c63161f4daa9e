"""Continuous replication of the change feeds."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coinsift.functions.times import truncate_to_millis
from coinsift.model import Entity
from coinsift.operators.versions import as_earliest_version
from coinsift.sources.exchange import Source
from coinsift.sources.keyed_table import KeyedTable
from coinsift.streaming.control import DEFAULT_INTERVAL, start
from coinsift.sync.cycle import SyncCycleError
from coinsift.sync.warehouse import Replica, Warehouse

log = logging.getLogger(__name__)

# Maximum number of feed files the sync service reads per micro-batch.
MAX_FILES = 1_000


def start_sync_service(
    source: Source,
    warehouse: Warehouse,
    interval: timedelta | None = DEFAULT_INTERVAL,
    max_files: int | None = MAX_FILES,
) -> list[StreamingQuery]:
    """Start one streaming query per table to clean its feed and append it to the warehouse."""

    def start_replication(replica: Replica, feed: DataFrame) -> StreamingQuery:
        checkpoint_dir = f"{warehouse.root}/{replica.entity.name}/checkpoint"
        return start(
            feed, lambda batch, _: replica.append(batch), checkpoint_dir, interval
        )

    warehouse.create()
    feeds = {
        replica: source.feed_stream(replica.entity, max_files) for replica in warehouse
    }
    return [start_replication(replica, feed) for replica, feed in feeds.items()]


def start_polling(
    spark: SparkSession,
    poll: Callable[[], object],
    checkpoint_dir: str,
    interval: timedelta = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run a sync cycle on every trigger, for sources that must be polled for changes.

    A failed cycle is logged without stopping the query, since the next one resumes from the saved
    progress.
    """

    def try_poll(_batch: DataFrame, _batch_id: int) -> None:
        try:
            poll()
        except SyncCycleError:
            log.exception("The sync cycle failed and will be tried again")

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(rate_stream, try_poll, checkpoint_dir, interval)


class RawReplica:
    """The current state of a source table, with no validation or default values applied.

    A late-arriving older version never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, root: str, entity: Entity) -> None:
        self._root = root
        self._entity = entity
        self._table = KeyedTable(
            spark,
            root,
            entity.feed_schema,
            key=[entity.key],
            order=entity.version_order,
        )

    def read(self) -> DataFrame:
        """Return the latest row per key; `received_at` is null for rows from the snapshot."""
        return self._table.read()

    def load(self, snapshot: DataFrame) -> None:
        """Merge a snapshot, treating its rows as the earliest version of each key."""
        self._table.load(self._comparable(as_earliest_version(snapshot)))

    def follow(
        self, feed: DataFrame, interval: timedelta | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start a streaming query that upserts each micro-batch of `feed`."""
        return start(
            self._comparable(feed),
            lambda batch, _: self._table.upsert(batch),
            f"{self._root}/checkpoint",
            interval,
        )

    def _comparable(self, versions: DataFrame) -> DataFrame:
        version_col = self._entity.version
        return (
            versions.withColumn(version_col, truncate_to_millis(version_col))
            if version_col
            else versions
        )
