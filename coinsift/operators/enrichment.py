"""Views that combine transactions with users, wallets, merchants and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from coinsift.functions import measures as M
from coinsift.functions.cleaning import clean_columns, clean_column, is_flagged
from coinsift.functions.times import truncate_to_millis
from coinsift.model import ALERTS, MERCHANTS, USERS, WALLETS
from coinsift.operators.ordering import with_descending_rank
from coinsift.operators.skew import HotKeys, hot_keys_by, join_dimension
from coinsift.sizes import reads_little

RISKY_LEVELS = ("high", "critical")
OPEN_STATUSES = ("open", "investigating")

_TRANSACTION_KEY = ["transaction_id"]


def _build_sender_lookup(users: DataFrame) -> DataFrame:
    return users.filter(col("user_id") != 0).select(
        "user_id",
        clean_column("country_code", USERS).alias("user_country"),
        clean_column("kyc_level", USERS).alias("kyc_level"),
        clean_column("risk_score", USERS).alias("user_risk_score"),
    )


def _build_source_wallet_lookup(wallets: DataFrame) -> DataFrame:
    return wallets.filter(col("wallet_id") != 0).select(
        col("wallet_id").alias("from_wallet_id"),
        clean_column("wallet_type", WALLETS).alias("wallet_type"),
        clean_column("currency", WALLETS).alias("wallet_currency"),
    )


def _with_sender_and_wallet(
    df: DataFrame,
    users: DataFrame,
    wallets: DataFrame,
    row_key: list[str],
    probe: DataFrame,
) -> DataFrame:
    join_keys = (["user_id"], ["from_wallet_id"])
    both_small = all(map(reads_little, (users, wallets)))
    hot_users, hot_wallets = (
        map(HotKeys, join_keys) if both_small else hot_keys_by(probe, *join_keys)
    )
    df = join_dimension(
        df, _build_sender_lookup(users), hot_users.key, row_key, probe=hot_users
    )
    return join_dimension(
        df,
        _build_source_wallet_lookup(wallets),
        hot_wallets.key,
        row_key,
        probe=hot_wallets,
    )


def _count_known_users() -> Column:
    return count_distinct(when(col("user_id") != 0, col("user_id")))


def _coalesce_to_zero(*names: str) -> list[Column]:
    return [coalesce(name, lit(0)).alias(name) for name in names]


def enrich_transactions(
    tx: DataFrame, users: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Enrich every transaction with sender and source wallet details, null where unmatched."""
    base = tx.select(
        *_TRANSACTION_KEY, *clean_columns("user_id", "from_wallet_id", "usd_amount")
    )
    return _with_sender_and_wallet(base, users, wallets, _TRANSACTION_KEY, probe=base)


def merchant_payments(
    links: DataFrame, tx: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return one row per link that matches a transaction and a merchant, with details of both."""
    payment_columns = ("transaction_id", "user_id", "usd_amount", "created_at")
    merchant_columns = (
        "merchant_id",
        "merchant_name",
        "merchant_category",
        "risk_level",
    )
    base = links.select(
        col("id").alias("link_id"), *_TRANSACTION_KEY, "merchant_id", "payment_method"
    )
    payments = join_dimension(
        base,
        tx.select(clean_columns(*payment_columns)),
        _TRANSACTION_KEY,
        ["link_id"],
        "inner",
    )
    merchant_details = merchants.select(
        clean_columns(*merchant_columns, entity=MERCHANTS)
    )
    joined = join_dimension(
        payments, merchant_details, ["merchant_id"], ["link_id"], "inner", probe=base
    )
    return joined.select(
        "link_id", *payment_columns, "payment_method", *merchant_columns
    )


def alert_details(alerts: DataFrame, tx: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich every alert with its transaction's amount and risk score and its user's name."""
    alert_columns = (
        "alert_id",
        "transaction_id",
        "user_id",
        "alert_type",
        "severity",
        "status",
    )
    base = alerts.select(clean_columns(*alert_columns, entity=ALERTS))
    amounts = tx.select(*_TRANSACTION_KEY, *clean_columns("usd_amount", "risk_score"))
    enriched = join_dimension(base, amounts, _TRANSACTION_KEY, ["alert_id"])
    usernames = users.select("user_id", "username")
    return join_dimension(enriched, usernames, ["user_id"], ["alert_id"], probe=base)


def merchant_risk_exposure(
    merchants: DataFrame, links: DataFrame, tx: DataFrame
) -> DataFrame:
    """Aggregate payments per merchant and rank merchants by flagged volume within risk level."""
    distinct_links = links.select("merchant_id", *_TRANSACTION_KEY).dropna().distinct()
    amounts = tx.select(*_TRANSACTION_KEY, "user_id", "usd_amount", "is_flagged")
    payment_totals = (
        join_dimension(
            distinct_links,
            amounts,
            _TRANSACTION_KEY,
            ["merchant_id"],
            "inner",
            probe=links,
        )
        .groupBy("merchant_id")
        .agg(
            M.row_count().alias("payment_count"),
            _count_known_users().alias("payer_count"),
            M.total("usd_amount").alias("total_volume"),
            M.total(when(is_flagged(), col("usd_amount"))).alias("flagged_volume"),
        )
    )
    exposure = merchants.join(payment_totals, "merchant_id", "left").select(
        *clean_columns("merchant_id", "risk_level", entity=MERCHANTS),
        *_coalesce_to_zero(
            "payment_count", "payer_count", "total_volume", "flagged_volume"
        ),
    )
    return with_descending_rank(
        exposure, "risk_level", "flagged_volume", "merchant_id", "level_rank"
    )


def kyc_risk_breakdown(
    tx: DataFrame, users: DataFrame, wallets: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate volume, flags and alerts by KYC level and wallet type.

    Transactions are pre-aggregated by user and wallet, so the two dimension joins shuffle few rows.
    """
    alerted = (
        alerts.select(_TRANSACTION_KEY).distinct().withColumn("alerted", lit(True))
    )
    subtotals = (
        tx.join(alerted, _TRANSACTION_KEY, "left")
        .groupBy("user_id", "from_wallet_id")
        .agg(
            M.row_count().alias("tx_count"),
            F.sum("usd_amount").alias("volume"),
            M.flagged_count().alias("flagged"),
            count("alerted").alias("alerted"),
            F.sum("risk_score").alias("risk"),
        )
    )
    subtotals = _with_sender_and_wallet(
        subtotals, users, wallets, ["user_id", "from_wallet_id"], probe=tx
    )
    group_keys = [
        coalesce(c, lit("unmatched")).alias(c) for c in ("kyc_level", "wallet_type")
    ]
    return subtotals.groupBy(group_keys).agg(
        F.sum("tx_count").alias("tx_count"),
        _count_known_users().alias("user_count"),
        M.total("volume").cast(M.VOLUME_TYPE).alias("total_volume"),
        F.sum("flagged").alias("flagged_count"),
        F.sum("alerted").alias("alerted_count"),
        (M.total("risk").cast("double") / F.sum("tx_count")).alias("avg_risk"),
    )


def _aggregate_user_spending(
    tx: DataFrame, links: DataFrame, merchants: DataFrame
) -> DataFrame:
    risky_merchants = merchants.filter(col("risk_level").isin(*RISKY_LEVELS)).select(
        "merchant_id"
    )
    risky_links = join_dimension(
        links, risky_merchants, ["merchant_id"], ["id"], "left_semi"
    )
    risky_payments = (
        risky_links.select(_TRANSACTION_KEY).distinct().withColumn("risky", lit(True))
    )
    by_country = (
        tx.filter(col("user_id") != 0)
        .join(risky_payments, _TRANSACTION_KEY, "left")
        .groupBy("user_id", *clean_columns("country_code"))
        .agg(
            M.row_count().alias("tx_count"),
            F.sum("usd_amount").alias("volume"),
            M.flagged_count().alias("flagged"),
            F.sum(when(col("risky"), col("usd_amount"))).alias("risky_volume"),
            F.max("created_at").alias("last_at"),
        )
    )
    frequency_order = struct(-col("tx_count"), "country_code")
    return by_country.groupBy("user_id").agg(
        F.sum("tx_count").alias("tx_count"),
        F.sum("volume").cast(M.VOLUME_TYPE).alias("total_volume"),
        F.sum("flagged").alias("flagged_count"),
        F.sum("risky_volume").cast(M.VOLUME_TYPE).alias("risky_merchant_volume"),
        F.min(frequency_order)["country_code"].alias("usual_country"),
        truncate_to_millis(F.max("last_at")).alias("last_tx_at"),
    )


def user_risk_profile(
    users: DataFrame,
    wallets: DataFrame,
    tx: DataFrame,
    alerts: DataFrame,
    links: DataFrame,
    merchants: DataFrame,
) -> DataFrame:
    """Build a risk profile per user. Each table is reduced to one row per user before joining."""

    def count_per_user(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.filter(col("user_id") != 0)
            .groupBy("user_id")
            .agg(M.row_count().alias(alias))
        )

    open_alerts = alerts.filter(clean_column("status", ALERTS).isin(*OPEN_STATUSES))
    return (
        users.select("user_id")
        .join(count_per_user(wallets, "wallet_count"), "user_id", "left")
        .join(_aggregate_user_spending(tx, links, merchants), "user_id", "left")
        .join(count_per_user(open_alerts, "open_alerts"), "user_id", "left")
        .select(
            "user_id",
            *_coalesce_to_zero(
                "wallet_count", "tx_count", "total_volume", "flagged_count"
            ),
            *_coalesce_to_zero("risky_merchant_volume", "open_alerts"),
            "usual_country",
            "last_tx_at",
        )
    )
