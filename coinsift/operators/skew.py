"""Joins that mitigate data skew by salting hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
does not hold when one side is aggregated on the join key, which is the usual case here: joining a
market maker's transactions to its baseline, for example. `join_dimension` detects and salts such
keys.

The choice of hot keys affects only partitioning, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from coinsift.frames import conform_to_schema
from coinsift.sizes import input_bytes, reads_little, shuffle_partitions
from coinsift.sources.scratch import materialize

# Salt buckets per average shuffle partition. A key is hot if its rows exceed one bucket.
SALT_BUCKETS_PER_PARTITION = 4

# Approximate input to sample per bucket, and the minimum count of a hot key in the sample.
_SAMPLE_BYTES_PER_BUCKET = 10_000
_MIN_SAMPLE_OCCURRENCES = 10

_SALT_COLUMN = "_salt"

# Joins a dimension to facts that were prepared beforehand; its second argument is the join type.
Join = Callable[[DataFrame, str], DataFrame]


def _hash_expr(key_schema: StructType) -> str:
    # Equal values of different types hash differently, so cast both join sides to the same types.
    cast_exprs = (
        f"try_cast({column.name} AS {column.dataType.simpleString()})"
        for column in key_schema
    )
    return f"xxhash64({', '.join(cast_exprs)})"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a join key.

    `digest` is the SQL expression that hashes `key`. `pieces` maps each salt bucket count to the
    hashes of the hot values that use it.
    """

    key: Sequence[str]
    digest: str = ""
    pieces: Mapping[int, Sequence[int]] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    @property
    def join_key(self) -> list[str]:
        """The join columns for the outputs of `scatter` and `replicate`."""
        return [*self.key, _SALT_COLUMN] if self else list(self.key)

    def matches(self) -> Column:
        """Return a predicate for rows with a hot key."""
        return self._among(chain(*self.pieces.values())) if self else lit(False)

    def scatter(self, facts: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each fact row to one of its key's salt buckets by hashing `spread_by`."""
        if not self:
            return facts
        return facts.withColumn(
            _SALT_COLUMN, pmod(F.hash(*spread_by), self._piece_count())
        )

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row across all of its key's salt buckets."""
        if not self:
            return dimension
        return dimension.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._piece_count() - 1))
        )

    def _among(self, hashes: Iterable[int]) -> Column:
        return expr(
            f"{self.digest} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
        )

    def _piece_count(self) -> Column:
        bucket_counts = (
            when(self._among(hashes), count) for count, hashes in self.pieces.items()
        )
        return coalesce(*bucket_counts, lit(1))


def hot_keys_by(df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Estimate the hot values of each of `keys`, including null, in one pass over those columns.

    The number of shuffle partitions bounds the number of hot values. A small table has none.
    """
    if reads_little(df):
        return [HotKeys(key) for key in keys]
    num_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    fraction = min(1.0, num_buckets * _SAMPLE_BYTES_PER_BUCKET / (input_bytes(df) or 1))
    hash_exprs = [_hash_expr(df.select(*key).schema) for key in keys]
    explode_expr = f"posexplode(array({', '.join(hash_exprs)})) AS (key_no, digest)"
    counts = (
        df.sample(fraction, seed=0)
        .selectExpr(explode_expr)
        .rollup("key_no", "digest")
        .count()
    )
    top_counts = (
        counts.filter(
            col("key_no").isNotNull() & (col("count") >= _MIN_SAMPLE_OCCURRENCES)
        )
        .orderBy(desc("count"))
        .take(len(keys) * (num_buckets + 1))
    )
    # The largest count is a rollup subtotal, equal to the number of sampled rows.
    bucket_size = top_counts[0]["count"] / num_buckets if top_counts else 0
    hot_hashes = [{} for _ in keys]
    for key_index, key_hash, count in top_counts:
        if key_hash is not None and count > bucket_size:
            # Round up to a power of two to keep the IN lists few, however many keys are hot.
            hot_hashes[key_index].setdefault(
                2 ** math.ceil(math.log2(count / bucket_size)), []
            ).append(key_hash)
    return list(map(HotKeys, keys, hash_exprs, hot_hashes))


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Estimate the hot values of a single key; see `hot_keys_by`."""
    return hot_keys_by(df, key)[0]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    probe: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` with one row per `key`, preserving the facts' column order.

    A dimension known to be small is left for Spark to broadcast. Otherwise both sides are
    shuffled, with the hot keys salted.

    Args:
        spread_by: Columns of `facts` to derive the salt from. They should vary within a key.
        how: "left", "inner", "left_semi" or "left_anti".
        probe: DataFrame to sample for hot keys if `facts` is expensive to recompute, such as its
            upstream table. Pass precomputed `HotKeys` to reuse one sample across several joins.
    """
    if reads_little(dimension):
        hot_keys = HotKeys(key)
    elif isinstance(probe, HotKeys):
        hot_keys = probe
    else:
        key_schema = facts.select(*key).union(dimension.select(*key)).schema
        hot_keys = find_hot_keys(conform_to_schema(probe or facts, key_schema), key)
    joined_df = hot_keys.scatter(facts, spread_by).join(
        hot_keys.replicate(dimension), hot_keys.join_key, how
    )
    return joined_df.select(*dict.fromkeys([*facts.columns, *joined_df.columns])).drop(
        _SALT_COLUMN
    )


def measured(aggregate: DataFrame) -> DataFrame:
    """Materialize a large table's aggregate, such as one row per country, before `join_dimension`.

    Otherwise Spark shuffles the facts before it knows how small the aggregate is. With its actual
    size known, it is broadcast if it is within the session's threshold, and shuffled if not.
    """
    return aggregate if reads_little(aggregate) else materialize(aggregate)


def narrowed(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large `df` with a semi-join on `keys`, if `keys` is small enough to broadcast.

    Otherwise return `df` unchanged. This reduces a downstream shuffle that only needs `keys`.
    """
    if reads_little(df):
        return df
    keys = materialize(keys)
    return df.join(keys, keys.columns, "left_semi") if reads_little(keys) else df


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: Sequence[str], spread_by: Sequence[str]
) -> Iterator[Join]:
    """Yield a function that joins a dimension, as the left side, to `facts`.

    For iterative jobs: a large fact table is salted, repartitioned, sorted and cached once, so each
    join shuffles only the dimension. Cached partitions are recomputed if an executor is lost.
    """
    if reads_little(facts):
        yield lambda dimension, how: dimension.join(broadcast(facts), list(key), how)
        return
    hot_keys = find_hot_keys(facts, key)
    join_key = hot_keys.join_key
    salted_facts = (
        hot_keys.scatter(facts, spread_by)
        .repartition(*join_key)
        .sortWithinPartitions(*join_key)
    )
    salted_facts.persist().count()
    try:
        yield lambda dimension, how: hot_keys.replicate(dimension).join(
            salted_facts, join_key, how
        ).drop(_SALT_COLUMN)
    finally:
        salted_facts.unpersist()
