"""Read the current rows of the exchange's tables from a warehouse or a source directory.

Operators accept both raw and cleaned rows, so a job that reads through this module can run on
either a directory of source snapshots or a synced warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coinsift.model import TRANSACTIONS, Entity
from coinsift.operators.reports import newest_time
from coinsift.sources.exchange import Source
from coinsift.sources.table import MONTH_COLUMN
from coinsift.sources.views import filter_month_range
from coinsift.sync.warehouse import Warehouse


def read_tables(spark: SparkSession, folder: str, *entities: Entity) -> list[DataFrame]:
    """Read the tables for `entities`, in order, from a warehouse or else from source snapshots."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return [warehouse[entity.name].read() for entity in entities]
    return Source(spark, folder).snapshots(*entities)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transactions table, the input to most jobs."""
    return read_tables(spark, folder, TRANSACTIONS)[0]


def read_transactions_between(
    spark: SparkSession, folder: str, start: datetime, end: datetime
) -> DataFrame:
    """Read a superset of the transactions from `start` to `end`, pruning warehouse partitions."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return filter_month_range(warehouse[TRANSACTIONS.name].scan(), start, end).drop(
            MONTH_COLUMN
        )
    return Source(spark, folder).snapshot(TRANSACTIONS)


def get_last_transaction_time(spark: SparkSession, folder: str) -> datetime | None:
    """Return the latest transaction time, scanning a warehouse's month partitions newest first."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.exists():
        return newest_time(Source(spark, folder).snapshot(TRANSACTIONS))
    table = warehouse[TRANSACTIONS.name].table
    monthly_dfs = (
        table.scan().filter(f"{MONTH_COLUMN} = {month}")
        for month in reversed(table.months())
    )
    return next(filter(None, map(newest_time, monthly_dfs)), None)
