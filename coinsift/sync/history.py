"""An append-only history that stores every row version from a change feed exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from coinsift.frames import union_all
from coinsift.functions.times import from_epoch_micros, timestamp_or_now, week_start
from coinsift.model import RECEIVED_AT, TEXT, TIME, Entity
from coinsift.operators.extraction import get_arrivals_since
from coinsift.operators.quality import REASONS_COLUMN, split_valid_and_rejected
from coinsift.runtime import run_concurrently
from coinsift.sources.files import VersionedDocument
from coinsift.sources.table import Table


class HistoryTable:
    """The change history of one table, loaded in batches by UTC week of arrival.

    A batch is identified by its latest arrival time, in epoch microseconds.
    """

    def __init__(self, spark: SparkSession, root: str, entity: Entity) -> None:
        self._entity = entity
        self._progress = VersionedDocument(spark, f"{root}/progress")
        self.versions = Table(
            spark,
            f"{root}/versions",
            entity.analytic_schema.add(RECEIVED_AT, TIME),
            sort_by=[entity.key, RECEIVED_AT],
            month_of=RECEIVED_AT,
        )
        self.quarantine = Table(
            spark, f"{root}/quarantine", entity.feed_schema.add(REASONS_COLUMN, TEXT)
        )

    def load(self, feed: DataFrame) -> None:
        """Load the pending batches of `feed`, oldest first, saving progress after each."""
        for batch_end in self.pending(feed):
            self.write(feed, batch_end)
            self._progress.write({"received_through": batch_end})

    def pending(self, feed: DataFrame) -> list[int]:
        """Return the end times of the batches not yet recorded as loaded, oldest first."""
        by_week = self._unrecorded(feed).groupBy(week_start(RECEIVED_AT))
        return sorted(
            row[1] for row in by_week.agg(F.max(unix_micros(RECEIVED_AT))).collect()
        )

    def write(self, feed: DataFrame, batch_end: int) -> None:
        """Write the oldest pending batch without saving progress.

        Each table commits its high-water mark atomically with its rows, so retrying an interrupted
        batch appends only the missing rows.
        """
        in_batch = col(RECEIVED_AT) <= timestamp_or_now(from_epoch_micros(batch_end))
        valid_df, rejected_df = split_valid_and_rejected(
            self._unrecorded(feed).filter(in_batch), self._entity
        )

        def append_new_rows(table: Table, df: DataFrame) -> None:
            new_df = get_arrivals_since(
                df, table.mark(), table.read(), self._entity.key
            )
            table.append(new_df.distinct(), mark=batch_end)

        run_concurrently(
            feed.sparkSession,
            lambda: append_new_rows(self.versions, valid_df),
            lambda: append_new_rows(self.quarantine, rejected_df),
        )

    def _unrecorded(self, feed: DataFrame) -> DataFrame:
        key = self._entity.key
        received_through = self._progress.read().get("received_through")
        loaded_keys = (
            table.read().select(key, RECEIVED_AT)
            for table in (self.versions, self.quarantine)
        )
        return get_arrivals_since(feed, received_through, union_all(loaded_keys), key)
