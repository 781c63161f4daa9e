"""Labelled synthetic datasets of any size, for testing detectors and models.

Every value is derived from the seed and the row id, so the same seed produces the same rows on any
cluster. Generators return only the columns they populate; `writes.with_defaults` adds the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from coinsift.frames import from_rows
from coinsift.functions.draws import DEFAULT_SEED, Draws
from coinsift.functions.times import to_millis
from coinsift.model import COINS, DOLLARS, SCORE
from coinsift.operators.ordering import with_row_number
from coinsift.operators.skew import join_dimension

# Categorical values that the generators sample from.
HOME_COUNTRIES = ("US", "GB", "DE", "FR", "JP", "KR", "SG", "AU", "CA", "BR")
KYC_LEVELS = ("basic", "intermediate", "advanced")
WALLET_TYPES = ("hot", "cold")
CURRENCIES = ("BTC", "ETH", "USDT", "BNB", "SOL")
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer", "payment", "trade")
STATUSES = ("completed", "pending", "failed")
NETWORKS = ("Bitcoin", "Ethereum", "BSC", "Polygon", "Solana")

# Fictional merchants: name, category, country and risk level.
MERCHANT_ROWS = (
    ("Anvil Cycle Works", "sporting_goods", "DK", "low"),
    ("Bramble Books", "bookshop", "IE", "low"),
    ("Copperline Bullion", "precious_metals", "AE", "high"),
    ("Dovetail Furniture", "home_goods", "PL", "low"),
    ("Ember Gift Cards", "prepaid_cards", "GB", "high"),
    ("Fjord Ferries", "ferries", "NO", "low"),
    ("Gantry Auctions", "auction_house", "BE", "medium"),
    ("Heron Remittance", "money_transfer", "PH", "high"),
    ("Ivory Gate Nominees", "shell_companies", "VG", "critical"),
    ("Jacaranda Language School", "education", "MX", "low"),
    ("Kiln Street Pottery", "crafts", "PT", "low"),
    ("Lumen Watches", "luxury_goods", "HK", "medium"),
    ("Marlin Yacht Charter", "rentals", "GR", "medium"),
    ("Nettle Pharmacy", "health", "AT", "low"),
    ("Orchard Relief Fund", "charity", "KE", "medium"),
    ("Pylon Mobile", "telecom", "EE", "low"),
    ("Quickdrop Cash Kiosks", "cash_machines", "BZ", "critical"),
    ("Rook Ticket Resale", "tickets", "ES", "medium"),
    ("Saffron Grocers", "groceries", "IN", "low"),
    ("Tern Solar", "utilities", "NZ", "low"),
)

VERIFIED_SHARE = 0.7
MAX_WALLETS = 5
RUN_GAP = timedelta(seconds=30)

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TransactionProfile:
    """Parameters for generating transactions. Ranges (pairs) and choices are sampled uniformly.

    Attributes:
        status_out_of: Each status has probability `1 / status_out_of`; the remainder are null.
        ip_prefix: Leading octets of the sender's IP address.
        period: Lookback period before the reference time to sample timestamps from.
        flag_reason: Reason the transactions are flagged, or None to leave them unflagged.
        usd_digits: Decimal places to round the USD amount to; -3 rounds to thousands.
        run_length: Number of consecutive transactions sent from one wallet, `RUN_GAP` apart.
    """

    name: str
    amount: tuple[float, float]
    usd_amount: tuple[float, float]
    fee: tuple[float, float]
    risk_score: tuple[float, float]
    confirmations: tuple[int, int]
    currencies: Sequence[str]
    types: Sequence[str]
    statuses: Sequence[str]
    status_out_of: int
    networks: Sequence[str]
    countries: Sequence[str]
    ip_prefix: Sequence[int]
    period: timedelta
    flag_reason: str | None
    usd_digits: int = 2
    run_length: int = 1


NORMAL = TransactionProfile(
    name="normal",
    amount=(0.001, 1_000.001),
    usd_amount=(10, 50_010),
    fee=(0, 10),
    risk_score=(0, 30),
    confirmations=(0, 99),
    currencies=CURRENCIES,
    types=TRANSACTION_TYPES,
    statuses=STATUSES,
    status_out_of=10,
    networks=NETWORKS,
    countries=HOME_COUNTRIES,
    ip_prefix=(192, 168),
    period=timedelta(days=30),
    flag_reason=None,
)

LARGE_WITHDRAWAL = TransactionProfile(
    name="large_withdrawal",
    amount=(50_000, 1_000_000),
    usd_amount=(2_000_000, 52_000_000),
    fee=(0, 100),
    risk_score=(70, 100),
    confirmations=(6, 6),
    currencies=("BTC",),
    types=("withdrawal",),
    statuses=("completed",),
    status_out_of=1,
    networks=("Bitcoin",),
    countries=("US", "RU", "CN", "KP"),
    ip_prefix=(10,),
    period=timedelta(days=7),
    flag_reason="Large amount transaction",
)

# One profile per anomaly rule. The last three differ from `NORMAL` only in what their rule tests.
PATTERNS = {
    "large_amount": replace(LARGE_WITHDRAWAL, usd_amount=(10_000_001, 52_000_000)),
    "geographic": replace(
        NORMAL,
        name="watched",
        countries=("RU", "CN", "KP"),
        flag_reason="High risk country",
    ),
    "round_amount": replace(
        NORMAL,
        name="split",
        usd_amount=(1_000, 9_000),
        usd_digits=-3,
        flag_reason="Round pattern",
    ),
    "velocity": replace(
        NORMAL, name="burst", run_length=8, flag_reason="Rapid pattern"
    ),
}


def _generate_ids(
    spark: SparkSession, id_col: str, count: int, first_id: int = 1
) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(first_id, first_id + count, numPartitions=num_partitions).toDF(
        id_col
    )


def _random_address(rng: Draws, name: str) -> Column:
    return concat(lit("0x"), rng.digest(name))


def generate_users(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate users with ids from 1 to `count`."""
    rng = Draws(seed, lit("user"), "user_id")
    user_id_str = col("user_id").cast("string")
    return _generate_ids(spark, "user_id", count).withColumns(
        {
            "username": concat(lit("user_"), user_id_str),
            "email": concat(lit("user"), user_id_str, lit("@exchange.example")),
            "full_name": concat(lit("User "), user_id_str),
            "country_code": rng.choice("country", HOME_COUNTRIES),
            "kyc_level": rng.choice("level", KYC_LEVELS),
            "is_verified": rng.chance("verified", VERIFIED_SHARE),
            "risk_score": rng.uniform("risk", 0, 100).cast(SCORE),
        }
    )


def generate_merchants(spark: SparkSession) -> DataFrame:
    """Create merchants from `MERCHANT_ROWS`, with ids starting at 1."""
    schema = (
        "merchant_id bigint, merchant_name string, merchant_category string, "
        "country_code string, risk_level string"
    )
    return from_rows(
        spark, ((n, *row) for n, row in enumerate(MERCHANT_ROWS, 1)), schema
    )


def generate_wallets(
    users: DataFrame, seed: int = DEFAULT_SEED, max_per_user: int = MAX_WALLETS
) -> DataFrame:
    """Generate 1 to `max_per_user` wallets per user, with ids starting at 1 in `user_id` order."""
    wallet_count = (
        Draws(seed, lit("owner"), "user_id")
        .integer("wallets", 1, max_per_user)
        .cast("int")
    )
    wallets = users.select(
        "user_id", explode(sequence(lit(1), wallet_count)).alias("wallet_no")
    )
    rng = Draws(seed, lit("wallet"), "user_id", "wallet_no")
    return with_row_number(wallets, ["user_id", "wallet_no"], "wallet_id").withColumns(
        {
            "wallet_address": _random_address(rng, "address"),
            "wallet_type": rng.choice("type", WALLET_TYPES),
            "currency": rng.choice("currency", CURRENCIES),
            "balance": rng.uniform("balance", 0, 10_000).cast(COINS),
            "is_active": lit(True),
        }
    )


class SenderPool:
    """Wallets that have an owner, indexed so that senders can be sampled with an equi-join."""

    def __init__(self, wallets: DataFrame) -> None:
        owned_wallets = wallets.select(
            col("wallet_id").alias("from_wallet_id"), "user_id"
        ).dropna()
        self._numbered = with_row_number(owned_wallets, ["from_wallet_id"], "_pick")
        self.count = owned_wallets.count()

    def transactions(
        self,
        profile: TransactionProfile,
        count: int,
        now: datetime,
        first_id: int = 1,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        """Generate `count` transactions matching `profile`, with ids starting at `first_id`.

        The result is empty if the pool has no wallets.
        """
        spark = self._numbered.sparkSession
        rng = Draws(seed, lit(profile.name), "transaction_id")
        ids = _generate_ids(
            spark, "transaction_id", count if self.count else 0, first_id
        )
        index_in_run = (col("transaction_id") - first_id) % profile.run_length
        run_rng = Draws(seed, lit(profile.name), col("transaction_id") - index_in_run)
        run_end_micros = unix_micros(run_rng.moment("time", now, profile.period))
        offset_micros = (
            (profile.run_length - 1 - index_in_run) * to_millis(RUN_GAP) * 1_000
        )
        usd_amount = F.round(
            rng.uniform("dollars", *profile.usd_amount), profile.usd_digits
        )
        sender_indices = ids.withColumn(
            "_pick", run_rng.integer("wallet", 1, max(self.count, 1))
        )
        ip_suffix = (
            rng.integer(f"ip{i}", 0, 254) for i in range(len(profile.ip_prefix), 4)
        )
        tx = join_dimension(
            sender_indices, self._numbered, ["_pick"], ["transaction_id"]
        ).drop("_pick")
        return tx.withColumns(
            {
                "transaction_hash": rng.digest("hash"),
                "to_address": _random_address(rng, "address"),
                "amount": rng.uniform("amount", *profile.amount).cast(COINS),
                "currency": rng.choice("currency", profile.currencies),
                "usd_amount": usd_amount.cast(DOLLARS),
                "fee": rng.uniform("fee", *profile.fee).cast(COINS),
                "transaction_type": rng.choice("type", profile.types),
                "status": rng.choice("status", profile.statuses, profile.status_out_of),
                "network": rng.choice("network", profile.networks),
                "confirmations": rng.integer("depth", *profile.confirmations).cast(
                    "int"
                ),
                "risk_score": rng.uniform("risk", *profile.risk_score).cast(SCORE),
                "is_flagged": lit(profile.flag_reason is not None),
                "flag_reason": lit(profile.flag_reason).cast("string"),
                "ip_address": concat_ws(".", *map(lit, profile.ip_prefix), *ip_suffix),
                "country_code": rng.choice("country", profile.countries),
                "created_at": timestamp_micros(run_end_micros - offset_micros),
            }
        )
