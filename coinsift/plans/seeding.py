"""Jobs that generate labelled synthetic datasets, scaled to the tables in a source directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, split

from coinsift.frames import union_all
from coinsift.functions.draws import DEFAULT_SEED
from coinsift.model import TRANSACTIONS, USERS, WALLETS
from coinsift.operators import seeding
from coinsift.operators.anomalies import DEFAULT_RULES, AnomalyRules, anomalies_report
from coinsift.operators.writes import next_id, with_defaults
from coinsift.plans import AS_OF
from coinsift.runtime import output_dir
from coinsift.sizes import spread
from coinsift.sources.exchange import Source
from coinsift.sources.published import publish, read_published
from coinsift.sources.scratch import tidily
from coinsift.sync.seeded import SeededDatabase

_PAYMENT_COLUMNS = (
    "user_id",
    "from_wallet_id",
    "amount",
    "currency",
    "usd_amount",
    "transaction_type",
)
_CONTEXT_COLUMNS = ("risk_score", "is_flagged", "country_code", "created_at")


def seed_database(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    users: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = AS_OF,
) -> DataFrame:
    """Create the seven source tables, seed them with labelled data and validate the result.

    `users` is the number of users to generate and defaults to the source's user count.
    """
    database = SeededDatabase(spark, f"{output_dir(spark, out_dir)}/seeded")
    user_count = (
        Source(spark, source_dir).snapshot(USERS).count() if users is None else users
    )
    database.fill(user_count, now, seed)
    return database.audit()


def seed_users(
    spark: SparkSession, source_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many synthetic users as there are users in the source."""
    return seeding.generate_users(
        spark, Source(spark, source_dir).snapshot(USERS).count(), seed
    )


def seed_wallets(
    spark: SparkSession, source_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one to five synthetic wallets per source user."""
    return seeding.generate_wallets(Source(spark, source_dir).snapshot(USERS), seed)


def seed_transactions(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    per_wallet: int = 4,
    seed: int = DEFAULT_SEED,
    now: datetime = AS_OF,
) -> DataFrame:
    """Generate and write a month of normal transactions sent from source wallets with an owner."""
    with tidily(spark):
        senders = seeding.SenderPool(Source(spark, source_dir).snapshot(WALLETS))
        generated_df = senders.transactions(
            seeding.NORMAL, per_wallet * senders.count, now, seed=seed
        )
        tx_df = with_defaults(generated_df, TRANSACTIONS, now).select(
            TRANSACTIONS.columns
        )
        stored_df = publish(tx_df, f"{output_dir(spark, out_dir)}/seeded_transactions")
    return stored_df.select(
        "transaction_id",
        "transaction_hash",
        *_PAYMENT_COLUMNS,
        "status",
        *_CONTEXT_COLUMNS,
    )


def _inject_transactions(
    tx_df: DataFrame,
    wallets_df: DataFrame,
    profile_counts: Mapping[seeding.TransactionProfile, int],
    path: str,
    seed: int,
    now: datetime,
) -> DataFrame:
    """Publish `tx_df` plus the requested synthetic rows per profile, and read back the new rows."""
    first_id = next_id(tx_df, TRANSACTIONS)
    start_ids = accumulate(profile_counts.values(), initial=first_id)
    with tidily(tx_df.sparkSession):
        senders = seeding.SenderPool(wallets_df)
        injected_df = union_all(
            senders.transactions(profile, count, now, start_id, seed)
            for (profile, count), start_id in zip(
                profile_counts.items(), start_ids, strict=False
            )
        )
        stored_df = publish(
            spread(tx_df).unionByName(with_defaults(injected_df, TRANSACTIONS, now)),
            path,
        )
    return stored_df.filter(col("transaction_id") >= first_id)


def inject_labelled_anomalies(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    one_per: int = 10,
    seed: int = DEFAULT_SEED,
    now: datetime = AS_OF,
) -> DataFrame:
    """Inject synthetic multi-million withdrawals into a stored copy of the transactions.

    The injected rows are flagged and returned as ground truth for evaluating a detector.
    """
    tx_df, wallets_df = Source(spark, source_dir).snapshots(TRANSACTIONS, WALLETS)
    path = f"{output_dir(spark, out_dir)}/labelled_transactions"
    profile_counts = {seeding.LARGE_WITHDRAWAL: tx_df.count() // one_per}
    injected_df = _inject_transactions(
        tx_df, wallets_df, profile_counts, path, seed, now
    )
    return injected_df.select(
        "transaction_id",
        *_PAYMENT_COLUMNS,
        "status",
        "confirmations",
        *_CONTEXT_COLUMNS,
    )


def inject_anomaly_patterns(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    one_per: int = 50,
    rules: AnomalyRules = DEFAULT_RULES,
    seed: int = DEFAULT_SEED,
    now: datetime = AS_OF,
) -> DataFrame:
    """Inject large-amount, watchlist, round-amount and velocity anomalies to check rule coverage.

    Each pattern adds about one transaction per `one_per` existing rows to a stored copy, and the
    rules run on that copy. Returns each injected row with its `anomaly_type`, whether the matching
    rule is expected to fire (`is_due`), and whether it did (`is_caught`). `is_due` is false for the
    first rows of a velocity burst, before the count threshold is reached.
    """
    tx_df, wallets_df = Source(spark, source_dir).snapshots(TRANSACTIONS, WALLETS)
    path = f"{output_dir(spark, out_dir)}/patterned_transactions"
    rows_per_pattern = tx_df.count() // one_per
    profile_counts = {
        profile: rows_per_pattern - rows_per_pattern % profile.run_length
        for profile in seeding.PATTERNS.values()
    }
    reason_to_type = {
        profile.flag_reason: name for name, profile in seeding.PATTERNS.items()
    }
    injected_df = _inject_transactions(
        tx_df, wallets_df, profile_counts, path, seed, now
    ).replace(reason_to_type, subset="flag_reason")
    detected_df = anomalies_report(read_published(spark, path), rules)
    anomaly_type = col("flag_reason")
    tx_id = col("transaction_id")
    first_velocity_id = (
        injected_df.filter(anomaly_type == "velocity").agg(F.min(tx_id)).scalar()
    )
    burst_position = (tx_id - first_velocity_id) % seeding.PATTERNS[
        "velocity"
    ].run_length + 1
    is_detected = array_contains(split("anomaly_types", ","), anomaly_type).eqNullSafe(
        True
    )
    joined_df = injected_df.join(
        detected_df.select(tx_id, "anomaly_types"), "transaction_id", "left"
    )
    return joined_df.select(
        "transaction_id",
        *_PAYMENT_COLUMNS,
        *_CONTEXT_COLUMNS,
        anomaly_type.alias("anomaly_type"),
        ((anomaly_type != "velocity") | (burst_position >= rules.velocity_count)).alias(
            "is_due"
        ),
        is_detected.alias("is_caught"),
    )
