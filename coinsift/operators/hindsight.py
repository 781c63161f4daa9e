"""Point-in-time joins of events to the versions of other tables that had arrived by then."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from coinsift.functions.cleaning import clean_column
from coinsift.functions.times import HOUR, truncate_to_millis, slot
from coinsift.model import RECEIVED_AT, USERS, WALLETS, Entity
from coinsift.operators.skew import hot_keys_by, join_dimension
from coinsift.sources.scratch import materialize

_TRANSACTION_KEY = ["transaction_id"]

# Sentinel hour bucket for snapshot rows, which have no arrival time and sort before all others.
_MIN_LONG = -(2**63)


def lookup_as_of(
    lookups: DataFrame, history: DataFrame, entity: Entity, aliases: Mapping[str, str]
) -> DataFrame:
    """For each distinct id and time in `lookups`, return columns of the version current by then.

    Lookups and versions are unioned into one timeline per id, and the latest version is forward
    filled. Each window partition has one row per timestamp within an hour, or one row per hour, so
    even a wallet with a third of all versions or lookups causes no skew.

    Args:
        lookups: Two columns, an id of `entity` and a timestamp.
        aliases: Maps each `history` column to return to its output name.
    """
    key, time_column = lookups.columns
    state = struct(truncate_to_millis(entity.version), RECEIVED_AT, *aliases)
    versions = history.select(entity.key, RECEIVED_AT, state).toDF(
        key, time_column, "state"
    )
    lookup_rows = lookups.dropna().withColumn("is_asked", lit(True))
    timeline = (
        versions.unionByName(lookup_rows, allowMissingColumns=True)
        .groupBy(key, time_column)
        .agg(F.max("state").alias("state"), F.max("is_asked").alias("is_asked"))
        .withColumn("hour", coalesce(slot(time_column, HOUR), lit(_MIN_LONG)))
    )
    preceding_hours = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_start_states = timeline.groupBy(key, "hour").agg(
        F.max(F.max("state")).over(preceding_hours).alias("before")
    )
    running_state = F.max("state").over(
        Window.partitionBy(key, "hour").orderBy(time_column)
    )
    return (
        timeline.join(hour_start_states, [key, "hour"])
        .withColumn("state", greatest("before", running_state))
        .filter("is_asked")
        .select(
            key,
            time_column,
            *(col("state")[name].alias(alias) for name, alias in aliases.items()),
        )
    )


def _get_first_arrivals(
    feed: DataFrame, snapshot: DataFrame, tx_columns: Sequence[str]
) -> DataFrame:
    flag = clean_column("is_flagged").alias("flag")
    versions = feed.groupBy(_TRANSACTION_KEY).agg(
        F.min(struct(RECEIVED_AT, *tx_columns, flag)).alias("first"),
        F.max(struct(truncate_to_millis("updated_at"), RECEIVED_AT, flag)).alias(
            "last"
        ),
    )
    return versions.join(snapshot, _TRANSACTION_KEY, "left_anti").select(
        *_TRANSACTION_KEY,
        col("first")[RECEIVED_AT].alias("arrived_at"),
        *(f"first.{name}" for name in tx_columns),
        col("first.flag").alias("flagged_at_arrival"),
        col("last.flag").alias("flagged_finally"),
    )


def state_at_arrival(
    feed: DataFrame, snapshot: DataFrame, users: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Return each new transaction in `feed` as it first arrived, with point-in-time attributes.

    `users` and `wallets` are version histories. Only `flagged_finally` depends on later arrivals.
    """
    tx_columns = "user_id", "from_wallet_id", "usd_amount"
    enriched = arrivals = materialize(_get_first_arrivals(feed, snapshot, tx_columns))
    sender_aliases = {"kyc_level": "kyc_level", "risk_score": "user_risk_score"}
    wallet_aliases = {"user_id": "wallet_owner_id", "balance": "wallet_balance"}
    hot_keys_per_join = hot_keys_by(
        arrivals, ["user_id", "arrived_at"], ["from_wallet_id", "arrived_at"]
    )
    dimensions = (users, USERS, sender_aliases), (wallets, WALLETS, wallet_aliases)
    for hot_keys, dimension in zip(hot_keys_per_join, dimensions, strict=True):
        enriched = join_dimension(
            enriched,
            lookup_as_of(arrivals.select(hot_keys.key), *dimension),
            hot_keys.key,
            _TRANSACTION_KEY,
            probe=hot_keys,
        )
    added_columns = (
        *sender_aliases.values(),
        *wallet_aliases.values(),
        "flagged_at_arrival",
        "flagged_finally",
    )
    return enriched.select(*_TRANSACTION_KEY, "arrived_at", *tx_columns, *added_columns)
