"""Data quality checks and replication monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinsift.frames import union_all
from coinsift.inputs import read_transactions
from coinsift.model import (
    MERCHANT_TRANSACTIONS,
    RECEIVED_AT,
    REPLICATED_ENTITIES,
    TRANSACTIONS,
    USERS,
    WALLETS,
    Entity,
)
from coinsift.operators import monitoring, quality
from coinsift.sources.exchange import Source


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the table, row and column of each not-null violation.

    Checks the source's required columns and those for which the sync has no default.
    """
    source = Source(spark, source_dir)
    return union_all(
        quality.null_violations(source.snapshot(entity), entity)
        for entity in REPLICATED_ENTITIES
    )


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report domain constraint violations in transactions.

    Covers negative ids, invalid addresses, out-of-range counts and strings over the length limit.
    """
    return quality.domain_violations(read_transactions(spark, source_dir), TRANSACTIONS)


def rejection_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows rejected by the sync, grouped by table, column and reason.

    This tells the source's owners what to fix. Duplicate rows count once, and a row with multiple
    violations counts once per violation.
    """
    source = Source(spark, source_dir)

    def count_rejections(entity: Entity) -> DataFrame:
        _, rejected_df = quality.split_valid_and_rejected(
            source.history(entity), entity
        )
        versions = rejected_df.select(
            entity.key, RECEIVED_AT, quality.REASONS_COLUMN
        ).distinct()
        return quality.rejection_reasons(versions, entity)

    return union_all(map(count_rejections, REPLICATED_ENTITIES))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate ids and unique constraint violations across snapshots and feeds.

    A duplicate id shows how many versions a row has. A name, email, address or hash is reported
    only if it has appeared under more than one id.
    """
    source = Source(spark, source_dir)
    entities = (USERS, WALLETS, TRANSACTIONS)
    return union_all(
        quality.duplicate_keys(source.history(entity), entity) for entity in entities
    )


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report foreign key values that have no parent row. Null keys are ignored."""
    source = Source(spark, source_dir)
    entities = (*REPLICATED_ENTITIES, MERCHANT_TRANSACTIONS)
    return quality.orphan_keys(
        {entity.name: source.snapshot(entity) for entity in entities}
    )


def default_fill_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the rate of null and empty values per transaction column and arrival date.

    Defaults mask missing values in reports, so a rising rate is easy to overlook.
    """
    return monitoring.compute_fill_rates(
        Source(spark, source_dir).feed(TRANSACTIONS), TRANSACTIONS
    )


def sync_lag_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute replication lag and delivery counts for transactions by arrival hour.

    Also counts the rows that polling by update time alone would have missed.
    """
    return monitoring.compute_sync_lag(
        Source(spark, source_dir).feed(TRANSACTIONS), TRANSACTIONS
    )


def reconcile_replica(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each snapshot with its feed, reporting missing, extra and changed keys."""
    source = Source(spark, source_dir)
    return union_all(
        monitoring.reconcile_snapshot_with_feed(
            source.snapshot(entity), source.feed(entity), entity
        )
        for entity in REPLICATED_ENTITIES
    )
