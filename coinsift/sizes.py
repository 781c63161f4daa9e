"""Size-based heuristics for broadcast joins and repartitioning.

The broadcast limit is the session's `spark.sql.autoBroadcastJoinThreshold`. Setting it to -1 forces
every job to use its large-table code path.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from coinsift.sources import files

# The size Spark reports for a source without statistics, such as a database table.
_UNKNOWN_SIZE = 2**63 - 1

_BYTES_PER_KEY_COLUMN = 8

# Minimum on-disk input size that justifies a task, and maximum input size per scan task.
_LEAST_TASK_BYTES = 4 * 2**20
_FULL_TASK_BYTES = 128 * 2**20


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(df: DataFrame) -> int | None:
    """Return the total on-disk input size of `df`, or None if unknown. Triggers no Spark job."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    return size_bytes if size_bytes < _UNKNOWN_SIZE else None


def reads_little(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is known and within the broadcast threshold."""
    size_bytes = input_bytes(df)
    return size_bytes is not None and size_bytes <= _get_broadcast_threshold(
        df.sparkSession
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work if low parallelism would leave cores idle.

    A Parquet row group is read by a single task, and some writers put a million rows in one group.
    Inputs that are large or already have enough row groups are returned unchanged.
    """
    size_bytes = input_bytes(df) or 0
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _LEAST_TASK_BYTES)
    if num_partitions < 2 or size_bytes >= num_cores * _FULL_TASK_BYTES:
        return df
    paths = [path for path in df.inputFiles() if path.endswith(".parquet")][
        :num_partitions
    ]
    num_row_groups = sum(
        files.row_group_count(df.sparkSession, unquote(path)) for path in paths
    )
    return (
        df.repartition(num_partitions) if 2 * num_row_groups <= num_partitions else df
    )


def can_broadcast(keys_df: DataFrame, row_count: int) -> bool:
    """Return whether `row_count` rows of id or timestamp keys fit the broadcast threshold."""
    size_bytes = row_count * len(keys_df.columns) * _BYTES_PER_KEY_COLUMN
    return size_bytes <= _get_broadcast_threshold(keys_df.sparkSession)


def broadcast_if_small(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` rows of id or timestamp keys fit the threshold."""
    return broadcast(keys_df) if can_broadcast(keys_df, row_count) else keys_df
