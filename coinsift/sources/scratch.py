"""Intermediate results, materialized in the shared directory to survive executor loss.

Parquet is used instead of RDD checkpoints so that downstream steps get column pruning, and Spark
plans them from the actual data size instead of an estimate that grows with every join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from coinsift.runtime import shared_dir
from coinsift.sources import files
from coinsift.sources.published import create_writer

_current_scratch: ContextVar[ScratchSpace | None] = ContextVar("scratch", default=None)


def _new_path(spark: SparkSession) -> str:
    return files.unique_path(f"{shared_dir(spark)}/coinsift/scratch-")


def _write_and_reload(
    df: DataFrame, path: str, compression: str = "snappy"
) -> DataFrame:
    create_writer(df).option("compression", compression).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage.

    Outside a `tidily` block the files are retained, since the result may be read at any time.
    """
    scratch = _current_scratch.get()
    return (
        scratch.hold(df)
        if scratch
        else _write_and_reload(df, _new_path(df.sparkSession))
    )


@contextmanager
def tidily(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit. The block must write its own outputs."""
    with ScratchSpace(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)


class ScratchSpace:
    """Temporary storage for intermediate results, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, compression: str = "snappy") -> None:
        self._spark = spark
        self._compression = compression
        self._paths: list[str] = []
        self._slots: dict[str, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for path in self._paths:
            files.discard(self._spark, path)

    def hold(self, df: DataFrame, slot: str | None = None) -> DataFrame:
        """Materialize `df`, then delete any previous result stored in the same `slot`."""
        path = _new_path(self._spark)
        self._paths.append(path)
        materialized_df = _write_and_reload(df, path, self._compression)
        if slot in self._slots:
            files.discard(self._spark, self._slots[slot])
        if slot:
            self._slots[slot] = path
        return materialized_df
