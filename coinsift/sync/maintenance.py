"""Layout, compaction and retention of stored tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coinsift.functions.cleaning import clean_columns
from coinsift.functions.times import timestamp_or_now, utc
from coinsift.model import TRANSACTIONS
from coinsift.sizes import spread
from coinsift.sources.table import TARGET_FILE_BYTES, Table

log = logging.getLogger(__name__)

# To use every core, small tables get smaller files, down to this fraction of the target size.
_LEAST_FILE_SHARE = 1 / 16


def vacuum_table(table: Table) -> None:
    """Delete unreferenced files written by this run, and warn about those from earlier runs."""
    for path in table.purge():
        log.warning(
            "Unused, but left in place because an earlier run wrote it: %s", path
        )


def store_by_month(
    transactions: DataFrame, path: str, cluster_users: bool = False
) -> Table:
    """Overwrite `path` with cleaned transactions, partitioned by month and sorted by user and time.

    Args:
        cluster_users: Cluster each user's rows into as few files per month as possible. This costs
            a shuffle but makes single-user queries cheap.
    """
    table = Table(
        transactions.sparkSession,
        path,
        TRANSACTIONS.analytic_schema,
        TRANSACTIONS.sort_by,
        TRANSACTIONS.month_of,
    )
    if cluster_users:
        table.replace_clustered(transactions.select(clean_columns()))
    else:
        table.replace(spread(transactions).select(clean_columns()))
    return table


def compact(
    table: Table,
    reduce_rows: Callable[[DataFrame], DataFrame] | None = None,
    months: Collection[int] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact a table, or selected month partitions, into a few large, sorted files.

    Readers see the old files until the new ones are complete. The file count never increases.

    Args:
        reduce_rows: Transform applied during the rewrite, for example to deduplicate by key.
    """
    folders = table.folders(months)
    if not folders:
        return
    df = table.scan_folders(folders)
    target_file_count = table.size_in_bytes(months) / target_file_bytes
    num_cores = table.spark.sparkContext.defaultParallelism
    desired_tasks = math.ceil(
        max(target_file_count, min(num_cores, target_file_count / _LEAST_FILE_SHARE))
    )
    # A task writes one extra file for each month boundary in its range.
    num_boundaries = len(table.months()) - 1 if table.month_of else 0
    num_tasks = max(min(desired_tasks, table.file_count(months) - num_boundaries), 1)
    table.replace_clustered(reduce_rows(df) if reduce_rows else df, folders, num_tasks)
    vacuum_table(table)


def expire(table: Table, keep: timedelta, now: datetime) -> None:
    """Delete rows older than `now - keep` from a month-partitioned table, keeping null timestamps.

    Earlier partitions are dropped without a scan, and later ones are untouched. Only the partition
    containing the cutoff is rewritten, and only if it has expired rows.
    """
    cutoff = utc(now) - keep
    cutoff_month = cutoff.year * 100 + cutoff.month
    expired_folders = table.folders(range(1, cutoff_month))
    cutoff_folders = table.folders([cutoff_month])
    df = table.scan_folders(cutoff_folders)
    is_expired = col(table.month_of) < timestamp_or_now(cutoff)
    if not df.filter(is_expired).isEmpty():
        table.replace(df.filter(~is_expired), expired_folders + cutoff_folders)
    elif expired_folders:
        table.drop(expired_folders)
    vacuum_table(table)
