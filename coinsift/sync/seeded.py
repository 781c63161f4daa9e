"""A complete set of source tables seeded with synthetic data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coinsift.frames import from_rows
from coinsift.functions.cleaning import is_flagged
from coinsift.functions.draws import DEFAULT_SEED
from coinsift.functions.measures import total
from coinsift.model import MERCHANTS, TRANSACTIONS, USERS, WALLETS, Entity
from coinsift.operators import quality, seeding
from coinsift.operators.writes import with_defaults
from coinsift.runtime import map_concurrently
from coinsift.sources.exchange import Source

# Number of transactions generated per user.
NORMAL_PER_USER = 10
FLAGGED_PER_USER = 1

_SEEDED_ENTITIES = (MERCHANTS, TRANSACTIONS, USERS, WALLETS)
_AUDIT_SCHEMA = (
    "table_name string, count bigint, flagged_count bigint, orphan_count bigint, "
    "duplicate_count bigint"
)


class SeededDatabase:
    """A source folder of synthetic data that any job can read like a real source."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.source = Source(spark, folder)

    def fill(self, num_users: int, now: datetime, seed: int = DEFAULT_SEED) -> None:
        """Create any missing tables and seed them with data for `num_users` users.

        Non-empty tables are skipped, so a failed run is safe to retry.
        """
        self.source.create()

        def seed_table(entity: Entity, df: DataFrame) -> DataFrame:
            if self.source.snapshot(entity).isEmpty():
                self.source.insert(entity, with_defaults(df, entity, now))
            return self.source.snapshot(entity)

        seed_table(MERCHANTS, seeding.generate_merchants(self._spark).coalesce(1))
        users_df = seed_table(
            USERS, seeding.generate_users(self._spark, num_users, seed)
        )
        senders = seeding.SenderPool(
            seed_table(WALLETS, seeding.generate_wallets(users_df, seed))
        )
        num_normal = NORMAL_PER_USER * num_users
        num_flagged = FLAGGED_PER_USER * num_users
        normal_df = senders.transactions(seeding.NORMAL, num_normal, now, seed=seed)
        flagged_df = senders.transactions(
            seeding.LARGE_WITHDRAWAL, num_flagged, now, num_normal + 1, seed
        )
        seed_table(TRANSACTIONS, normal_df.unionByName(flagged_df))

    def audit(self) -> DataFrame:
        """Count total, flagged, orphaned and duplicate rows per seeded table, sorted by name."""
        snapshots = {
            entity.name: self.source.snapshot(entity) for entity in _SEEDED_ENTITIES
        }
        orphans = quality.orphan_keys(snapshots)

        def audit_table(entity: Entity) -> tuple:
            df = snapshots[entity.name]
            orphan_ids = orphans.filter(col("child_table") == entity.snapshot).select(
                "row_id"
            )
            return (
                entity.name.capitalize(),
                df.count(),
                df.filter(is_flagged()).count() if entity is TRANSACTIONS else 0,
                orphan_ids.distinct().count(),
                quality.duplicate_keys(df, entity)
                .agg(total(col("row_count") - 1))
                .first()[0],
            )

        return from_rows(
            self._spark,
            map_concurrently(self._spark, audit_table, _SEEDED_ENTITIES),
            _AUDIT_SCHEMA,
        )
