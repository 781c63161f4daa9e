"""Materialized transaction rollups, refreshed on inserts and on score, amount or date updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from coinsift.frames import from_rows
from coinsift.functions.times import HOUR, truncate_to_millis, floor_to_interval
from coinsift.model import RECEIVED_AT, SCORE, TRANSACTIONS
from coinsift.operators.rollups import Rollup
from coinsift.operators.skew import HotKeys, hot_keys_by, join_dimension
from coinsift.operators.versions import as_earliest_version
from coinsift.runtime import map_concurrently
from coinsift.sizes import reads_little
from coinsift.sources.keyed_table import REPLACED, KeyedTable
from coinsift.sources.pruning import (
    KeyRanges,
    compute_key_ranges,
    prune_to_batch_ranges,
)
from coinsift.sources.table import MONTH_COLUMN, Table

_TRANSACTION_KEY = ["transaction_id"]
_GROUPING_COLUMNS = ("user_id", "created_at")
_MEASURE_COLUMNS = ("usd_amount", "risk_score", "is_flagged")
_REVISION_COLUMN = "revision"


def select_rollup_inputs(versions: DataFrame) -> DataFrame:
    """Select the columns that rollups need from transaction versions."""
    updated_at = truncate_to_millis("updated_at").alias("updated_at")
    return versions.select(
        *_TRANSACTION_KEY,
        *_GROUPING_COLUMNS,
        *_MEASURE_COLUMNS,
        updated_at,
        RECEIVED_AT,
    )


class RollupTable:
    """A materialized rollup, partitioned by month, that supports upserts by group key."""

    def __init__(self, spark: SparkSession, path: str, rollup: Rollup) -> None:
        self.rollup = rollup
        empty_df = rollup.of(from_rows(spark, [], TRANSACTIONS.schema))
        schema = empty_df.withColumn(_REVISION_COLUMN, lit(0).cast("bigint")).schema
        self.table = KeyedTable(
            spark, path, schema, rollup.key, [_REVISION_COLUMN], (), rollup.key[-1]
        )

    def scan(self) -> DataFrame:
        """Return the non-empty groups, including the month partition column."""
        count_col = next(iter(self.rollup.measures()))
        return (
            self.table.scan().filter(col(count_col).isNotNull()).drop(_REVISION_COLUMN)
        )

    def read(self) -> DataFrame:
        """Return the non-empty groups."""
        return self.scan().drop(MONTH_COLUMN)

    def load(self, aggregates: DataFrame) -> None:
        """Write the initial state of the rollup."""
        self.table.settled.replace_clustered(
            aggregates.withColumn(_REVISION_COLUMN, lit(0))
        )

    def put(self, aggregates: DataFrame) -> None:
        """Upsert aggregates by group key. A row with null measures acts as a tombstone."""
        revision = lit(self.table.recent.revision() + 1)
        self.table.upsert(
            aggregates.withColumn(_REVISION_COLUMN, revision), all_newer=True
        )


class Rollups:
    """Materialized rollups of `facts`, a transaction table whose sort key includes user and time.

    A streaming aggregate cannot retract an old version's contribution, and a maximum cannot be
    corrected by subtraction. Instead, only the groups that changed transactions leave or enter are
    recomputed. Their users and hours are marked stale before the facts change and cleared only once
    all rollups are refreshed, so the next `catch_up` recovers from an interruption at any point.
    """

    def __init__(self, root: str, facts: KeyedTable, rollups: Sequence[Rollup]) -> None:
        self._spark = facts.settled.spark
        self._root = root
        self._facts = facts
        self._rollups = rollups
        schema = "user_id bigint, created_at timestamp"
        self._stale = Table(
            self._spark, f"{root}/stale_groups", schema, month_of="created_at"
        )

    def stored(self, rollup: Rollup) -> RollupTable:
        """Return the table that stores `rollup`."""
        return RollupTable(self._spark, f"{self._root}/{rollup.name}", rollup)

    def parts(self) -> list[Table]:
        """Return all physical tables backing the rollups."""
        tables = [self.stored(rollup).table for rollup in self._rollups]
        return [
            self._stale,
            *(part for table in tables for part in (table.settled, table.recent)),
        ]

    def are_built(self) -> bool:
        """Return whether `build` has completed."""
        return bool(self._stale.revision())

    def scan(self, rollup: Rollup) -> DataFrame:
        """Return a rollup with its month column, computed from the facts if unbuilt or stale."""
        if self.are_built() and not self._stale.folders():
            return self.stored(rollup).scan()
        aggregates = rollup.of(self._exact_facts(), MONTH_COLUMN)
        return aggregates.select(*rollup.key, *rollup.measures(), MONTH_COLUMN)

    def build(self) -> None:
        """Materialize the rollups from all facts, unless already built."""
        if self.are_built():
            return
        facts = self._exact_facts()
        map_concurrently(
            self._spark,
            lambda rollup: self.stored(rollup).load(rollup.of(facts)),
            self._rollups,
        )
        self._stale.create()

    def note(self, changes: DataFrame) -> None:
        """Mark the users and hours of pending changes, and of any rows they replace, as stale."""
        group_keys = changes.select(*_GROUPING_COLUMNS)
        if REPLACED in changes.columns:
            previous_cols = (f"{REPLACED}.{name}" for name in _GROUPING_COLUMNS)
            group_keys = changes.select(
                stack(lit(2), *_GROUPING_COLUMNS, *previous_cols).alias(
                    *_GROUPING_COLUMNS
                )
            )
        hourly_keys = group_keys.withColumn(
            "created_at", floor_to_interval("created_at", HOUR)
        )
        self._stale.append(hourly_keys.dropna(subset="created_at").distinct())

    def catch_up(self) -> None:
        """Recompute the groups marked stale by `note`, pruning the facts to their time ranges."""
        folders = self._stale.folders()
        if not folders:
            return
        stale_keys = self._stale.scan_folders(folders)
        month_filter = col(MONTH_COLUMN).isin(self._stale.months())
        facts = self._exact_facts().filter(month_filter)
        stale_hours = (
            stale_keys
            if reads_little(facts)
            else compute_key_ranges(stale_keys, "created_at")
        )
        hot_keys = (
            {}
            if reads_little(stale_keys)
            else self._hot_groups(month_filter, stale_hours)
        )

        def refresh_rollup(rollup: Rollup) -> None:
            # The semi join implies this filter. Applying it to both joins lets them share a scan.
            has_timestamp = col(rollup.key[-1]).isNotNull()
            stale_groups = (
                rollup.grouped(stale_keys)
                .select(rollup.key)
                .filter(has_timestamp)
                .distinct()
            )
            pruned_facts = rollup.grouped(
                prune_to_batch_ranges(facts, stale_hours, "created_at", rollup.period)
            )
            matched_facts = join_dimension(
                pruned_facts,
                stale_groups,
                rollup.key,
                _TRANSACTION_KEY,
                "left_semi",
                hot_keys.get(rollup),
            )
            self.stored(rollup).put(
                stale_groups.join(rollup.of(matched_facts), rollup.key, "left")
            )

        map_concurrently(self._spark, refresh_rollup, self._rollups)
        self._stale.drop(folders)
        self._stale.purge()

    def _hot_groups(
        self, month_filter: Column, stale_hours: DataFrame | KeyRanges
    ) -> dict[Rollup, HotKeys]:
        # One pass covers all rollups. It is only an estimate, so it may count superseded versions.
        margin = max(rollup.period for rollup in self._rollups)
        versions = prune_to_batch_ranges(
            self._facts.scan_versions().filter(month_filter),
            stale_hours,
            "created_at",
            margin,
        )
        for rollup in self._rollups:
            versions = rollup.grouped(versions)
        hot_keys = hot_keys_by(versions, *(rollup.key for rollup in self._rollups))
        return dict(zip(self._rollups, hot_keys, strict=True))

    def _exact_facts(self) -> DataFrame:
        # Scores have two decimal places, so casting the stored float recovers the exact decimal.
        return self._facts.scan().withColumn(
            "risk_score", col("risk_score").cast(SCORE)
        )


class StandaloneRollup:
    """A materialized rollup that keeps its own narrow fact table instead of using a warehouse."""

    def __init__(self, spark: SparkSession, root: str, rollup: Rollup) -> None:
        self.facts = KeyedTable(
            spark,
            f"{root}/contributions",
            select_rollup_inputs(from_rows(spark, [], TRANSACTIONS.feed_schema)).schema,
            key=_TRANSACTION_KEY,
            order=TRANSACTIONS.version_order,
            sort_by=[*_TRANSACTION_KEY, *_GROUPING_COLUMNS],
            month_of="created_at",
        )
        self._rollups = Rollups(root, self.facts, [rollup])
        self.groups = self._rollups.stored(rollup)

    def read(self) -> DataFrame:
        """Return the rollup as stored."""
        return self.groups.read()

    def build(self, snapshot: DataFrame) -> None:
        """Materialize the rollup from a snapshot, unless already built."""
        if not self._rollups.are_built():
            self.facts.load(select_rollup_inputs(as_earliest_version(snapshot)))
            self._rollups.build()

    def refresh(self, versions: DataFrame) -> None:
        """Upsert feed rows and refresh the rollup. Duplicate or outdated versions are no-ops."""
        self._rollups.build()
        self.facts.upsert(select_rollup_inputs(versions), self._rollups.note)
        self._rollups.catch_up()
