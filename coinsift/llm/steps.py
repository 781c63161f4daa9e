"""Helpers for running an operator in steps, keeping only one step's shuffle files on disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coinsift.sizes import shuffle_partitions
from coinsift.sources.scratch import ScratchSpace

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Cap on the tasks an operator requests, since Spark tracks a shuffle block per map/reduce pair.
MAX_TASKS = 50_000


@contextmanager
def stepwise(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space and have Spark clean up shuffle files after each step.

    Each step is materialized to shared storage, so its shuffle files are not needed afterwards,
    even if an executor is lost. Spark would otherwise keep them until its next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchSpace(spark, compression="zstd") as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_by_id(
    df: DataFrame, partition_col: str, num_partitions: int
) -> DataFrame:
    """Repartition by an integer id in [0, `num_partitions`), avoiding skew from hash collisions.

    Ids beyond `MAX_TASKS`, or the session's shuffle partition count if greater, are assigned
    round-robin. A task processes one id at a time, so memory use and results are unaffected.
    """
    num_tasks = max(min(num_partitions, MAX_TASKS), shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_tasks, partition_col)
