"""Tables that keep the latest row per key, tolerating duplicate and out-of-order updates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, when
from pyspark.sql.types import StructType

from coinsift.frames import conform_to_schema, union_all
from coinsift.operators.versions import latest_per_key
from coinsift.sizes import can_broadcast, broadcast_if_small, reads_little
from coinsift.sources.pruning import compute_key_ranges, prune_to_batch_ranges
from coinsift.sources.scratch import ScratchSpace
from coinsift.sources.table import MONTH_COLUMN, Table

# Compaction rewrites whole month partitions, so `upsert` defers it until `recent` reaches this
# fraction of the base table. Reads join on the keys in `recent`, so its size is also capped.
SETTLE_SHARE = 0.02
COMPACTION_THRESHOLD_BYTES = 2**30

REPLACED = "replaced"

# Called before the write with a table's initial rows or the output of `KeyedTable.newer`.
ChangeCallback = Callable[[DataFrame], None]


class _Changes(NamedTuple):
    """Inserted and updated rows, whether any exist, and the count of replaced rows per month."""

    rows: DataFrame
    exist: bool
    losses: dict[int, int]


class KeyedTable:
    """A merge-on-read table where the current row for each `key` has the greatest `order` values.

    Storage is split in two to avoid rewriting a large table for every small batch. The base table,
    `settled`, has one row per key, partitioned by month and clustered by `sort_by`. The change log,
    `recent`, has the newer versions appended since, and its commit marker lists the months with
    superseded rows. Reads merge the two, and `settle` compacts the change log into the base table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str],
        sort_by: Sequence[str] = (),
        month_of: str | None = None,
    ) -> None:
        self.key = list(key)
        self.order = list(order)
        self.month_of = month_of
        self._sort_by = list(sort_by)
        self.settled = Table(spark, f"{path}/settled", schema, sort_by or key, month_of)
        self.recent = Table(spark, f"{path}/recent", schema, sort_by or key, month_of)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.settled.create()

    def months(self) -> list[int]:
        """Return the month partitions that may contain rows, oldest first."""
        return sorted({*self.recent.months(), *self.settled.months()})

    def scan(self) -> DataFrame:
        """Return the latest row per key with its month. Unchanged partitions skip the join."""
        # Read the change log state first so a concurrent `settle` cannot drop or duplicate rows.
        state = self.recent.state()
        base_df = self.settled.scan()
        if not state.folders:
            return base_df
        recent_df = self.recent.scan_folders(state.folders)
        affected_months = {*state.mark, *state.months()}
        is_affected = (
            col(MONTH_COLUMN).isin(affected_months) if self.month_of else lit(True)
        )
        unchanged_df = base_df.filter(is_affected).join(
            recent_df.select(self.key), self.key, "left_anti"
        )
        latest_df = latest_per_key(recent_df, self.key, self.order)
        return union_all([base_df.filter(~is_affected), unchanged_df, latest_df])

    def scan_versions(self) -> DataFrame:
        """Return all stored rows with their month, including superseded ones. Requires no join."""
        return self.recent.scan().unionByName(self.settled.scan())

    def read(self) -> DataFrame:
        """Return the latest row per key."""
        return self.scan().drop(MONTH_COLUMN)

    def read_as(self, name: str, expr: Column) -> DataFrame:
        """Return each key with `expr`, such as a hash, evaluated on its latest row as `name`.

        The expression is evaluated during the scan, so its input columns are never shuffled.
        """
        # Read the change log state first, as in `scan`.
        folders = self.recent.folders()
        base_df = self.settled.scan()
        base_values_df = base_df.select(*self.key, expr.alias(name))
        if not folders:
            return base_values_df
        rank = struct(*self.order).alias("_rank")
        recent_df = self.recent.scan_folders(folders).select(
            *self.key, expr.alias(name), rank
        )
        # Base rows have a null rank, so any version in the change log takes precedence.
        versions_df = recent_df.unionByName(base_values_df, allowMissingColumns=True)
        return latest_per_key(versions_df, self.key, ["_rank"]).drop("_rank")

    def count(self) -> int:
        """Count the keys. Only Parquet footers are read for unchanged partitions."""
        return self.scan().count()

    def load(self, rows: DataFrame, on_change: ChangeCallback | None = None) -> None:
        """Merge `rows`, whose keys must be unique. An empty table can be written directly."""
        if on_change or self._has_rows():
            self.merge(rows, on_change)
        else:
            self.settled.replace_clustered(rows)

    def add(
        self, updates_df: DataFrame, on_change: ChangeCallback | None = None
    ) -> None:
        """Like `upsert`, but write an initial batch with unique keys directly to the base table.

        Such a batch is often a full table, which every read would have to deduplicate while it
        stayed in the change log. The batch is evaluated several times, so it must be deterministic.
        """
        if self._has_rows() or self._repeats_a_key(updates_df):
            self.upsert(updates_df, on_change)
            return
        if on_change:
            on_change(updates_df)
        self.settled.replace_clustered(updates_df, [])

    def upsert(
        self,
        updates_df: DataFrame,
        on_change: ChangeCallback | None = None,
        all_newer: bool = False,
    ) -> None:
        """Append new keys and newer versions to the change log. Replaying a batch writes nothing.

        Files are rewritten only by periodic compaction, and lookups are pruned to the batch's
        key ranges.

        Args:
            all_newer: Whether every update is known to be newer than the stored row. If so, the
                lookup is skipped when keys cannot change partition and `on_change` is not set.
        """
        if not (on_change or self._has_rows()):
            self.recent.append(
                latest_per_key(updates_df, self.key, self.order), mark=[]
            )
            return
        if all_newer and not on_change and self.month_of in (None, *self.key):
            self.recent.append(updates_df, mark=self.recent.mark() or [])
        else:
            with self._changes(updates_df, self.scan(), on_change) as (
                changes_df,
                has_changes,
                replaced_counts,
            ):
                if not has_changes:
                    return
                self.recent.append(
                    changes_df,
                    mark=sorted({*(self.recent.mark() or ()), *replaced_counts}),
                )
        if not self.recent.is_due_for_tidying():
            return
        threshold_bytes = min(
            COMPACTION_THRESHOLD_BYTES, SETTLE_SHARE * self.settled.size_in_bytes()
        )
        if self.recent.size_in_bytes() >= threshold_bytes:
            self.settle()
        else:
            self.recent.tidy()

    def merge(
        self, updates_df: DataFrame, on_change: ChangeCallback | None = None
    ) -> None:
        """Merge `updates_df` into the base table, rewriting only partitions with replaced rows.

        Merging duplicate or stale versions writes nothing.
        """
        self.settle()
        self._merge(updates_df, on_change)

    def settle(self) -> None:
        """Compact the change log into the base table. Safe to retry after a failure."""
        folders = self.recent.folders()
        if not folders:
            return
        # Files replaced by the previous compaction were kept until now so readers could finish.
        self.settled.purge()
        self.recent.purge()
        self._merge(self.recent.scan_folders(folders))
        self.recent.drop(folders)

    def newer(self, updates_df: DataFrame, target_df: DataFrame) -> DataFrame:
        """Return the latest update per key, if it is new or supersedes a row in `target_df`.

        The `replaced` struct holds the month, ordering and sort columns of the superseded row.
        It is null for a new key.
        """
        updates_df = conform_to_schema(updates_df, self.settled.schema)
        candidates_df = (
            target_df
            if reads_little(target_df)
            else self._around(updates_df, target_df)
        )
        candidates_df = (
            candidates_df
            if self.month_of
            else candidates_df.withColumn(MONTH_COLUMN, lit(0))
        )
        field_names = dict.fromkeys([MONTH_COLUMN, *self.order, *self._sort_by])
        # Build the struct after the join, since it is larger to shuffle than separate columns.
        target_row = struct(*(f"held.{name}" for name in field_names))
        target_order = struct(*(f"{REPLACED}.{name}" for name in self.order))
        return (
            latest_per_key(updates_df, self.key, self.order)
            .alias("batch")
            .join(candidates_df.alias("held"), self.key, "left")
            .select(
                "batch.*",
                when(col(f"held.{MONTH_COLUMN}").isNotNull(), target_row).alias(
                    REPLACED
                ),
            )
            .filter(col(REPLACED).isNull() | (struct(*self.order) > target_order))
        )

    def _around(self, updates_df: DataFrame, target_df: DataFrame) -> DataFrame:
        keys_df = updates_df.select(self.key)
        key_ranges = compute_key_ranges(updates_df, self.key[0])
        pruned_df = prune_to_batch_ranges(target_df, key_ranges, self.key[0])
        # Without a broadcast, the semi join would add a scan and still require a shuffle.
        if not can_broadcast(keys_df, key_ranges.rows):
            return pruned_df
        return pruned_df.join(broadcast(keys_df.distinct()), self.key, "left_semi")

    def _has_rows(self) -> bool:
        return bool(self.recent.folders() or self.settled.folders())

    def _repeats_a_key(self, updates_df: DataFrame) -> bool:
        return (
            not updates_df.groupBy(self.key).count().filter(col("count") > 1).isEmpty()
        )

    @contextmanager
    def _changes(
        self,
        updates_df: DataFrame,
        target_df: DataFrame,
        on_change: ChangeCallback | None,
    ) -> Iterator[_Changes]:
        with ScratchSpace(self.settled.spark) as scratch:
            changes_df = scratch.hold(self.newer(updates_df, target_df))
            counts = changes_df.groupBy(f"{REPLACED}.{MONTH_COLUMN}").count().collect()
            if on_change and counts:
                on_change(changes_df)
            replaced_counts = {
                month: count for month, count in counts if month is not None
            }
            yield _Changes(changes_df, bool(counts), replaced_counts)

    def _merge(
        self, updates_df: DataFrame, on_change: ChangeCallback | None = None
    ) -> None:
        state = self.settled.state()
        target_df = self.settled.scan_folders(state.folders)
        with self._changes(updates_df, target_df, on_change) as (
            changes_df,
            has_changes,
            replaced_counts,
        ):
            if not has_changes:
                return
            affected_folders = state.of_months(replaced_counts)
            replaced_keys_df = changes_df.filter(
                col(f"{REPLACED}.{MONTH_COLUMN}").isNotNull()
            ).select(self.key)
            replaced_keys_df = broadcast_if_small(
                replaced_keys_df, sum(replaced_counts.values())
            )
            unchanged_df = (
                self.settled.scan_folders(affected_folders)
                .drop(MONTH_COLUMN)
                .join(replaced_keys_df, self.key, "left_anti")
            )
            self.settled.replace_clustered(
                unchanged_df.unionByName(changes_df.drop(REPLACED)), affected_folders
            )
