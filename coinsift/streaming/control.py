"""Helpers for starting and stopping streaming queries.

Every query passes its micro-batches to an idempotent `foreachBatch` handler. Combined with
checkpointing, this gives exactly-once semantics across restarts.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coinsift.functions.times import to_millis

DEFAULT_INTERVAL = timedelta(seconds=60)

# Applied unless set on the session. RocksDB keeps state off the JVM heap, changelog checkpointing
# saves only each batch's changes, and disabling row count metrics avoids a read on every write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config on start."""
    with _stream_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to `process_batch`.

    The query triggers every `interval`. If None, it processes all available data and then stops.
    """
    trigger = {"availableNow": True}
    if interval is not None:
        trigger = {"processingTime": f"{to_millis(interval)} milliseconds"}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def wait_for(*queries: StreamingQuery) -> None:
    """Block until all `queries` terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
