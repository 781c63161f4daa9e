"""Investigation views that combine multiple tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinsift.inputs import read_tables, read_transactions
from coinsift.model import (
    ALERTS,
    MERCHANT_TRANSACTIONS,
    MERCHANTS,
    TRANSACTIONS,
    USERS,
    WALLETS,
)
from coinsift.operators import alerts, enrichment, graph, hindsight
from coinsift.sources.exchange import Source


def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each transaction with its sender and source wallet details.

    All transactions are kept; the details are null when the user or wallet is unknown.
    """
    tables = read_tables(spark, source_dir, TRANSACTIONS, USERS, WALLETS)
    return enrichment.enrich_transactions(*tables)


def state_at_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each new transaction to its sender and wallet state as of its arrival time.

    Together with the final flag, this allows backtesting a screening rule without look-ahead bias.
    """
    source = Source(spark, source_dir)
    feed_and_snapshot = source.feed(TRANSACTIONS), source.snapshot(TRANSACTIONS)
    return hindsight.state_at_arrival(
        *feed_and_snapshot, source.history(USERS), source.history(WALLETS)
    )


def merchant_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each payment link to its transaction and merchant, keeping links that match both."""
    tables = Source(spark, source_dir).snapshots(
        MERCHANT_TRANSACTIONS, TRANSACTIONS, MERCHANTS
    )
    return enrichment.merchant_payments(*tables)


def alert_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each alert with the related amount, risk score and username."""
    return enrichment.alert_details(
        *read_tables(spark, source_dir, ALERTS, TRANSACTIONS, USERS)
    )


def alert_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the alert backlog by severity and status for investigator workload planning.

    Returns the alert count, unassigned count, USD exposure, oldest alert and mean time to
    resolution.
    """
    return alerts.alert_backlog(*read_tables(spark, source_dir, ALERTS, TRANSACTIONS))


def merchant_risk_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare merchants by flagged payment volume within each risk level."""
    tables = Source(spark, source_dir).snapshots(
        MERCHANTS, MERCHANT_TRANSACTIONS, TRANSACTIONS
    )
    return enrichment.merchant_risk_exposure(*tables)


def kyc_risk_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether lower KYC levels and hot wallets correlate with more flags and alerts.

    Transactions with an unknown user or wallet are counted under 'unmatched'.
    """
    tables = read_tables(spark, source_dir, TRANSACTIONS, USERS, WALLETS, ALERTS)
    return enrichment.kyc_risk_breakdown(*tables)


def user_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one risk profile row per user for account reviews.

    Covers wallets, volume, flags, USD paid to risky merchants, open alerts, most frequent country
    and last activity.
    """
    tables = Source(spark, source_dir).snapshots(
        USERS, WALLETS, TRANSACTIONS, ALERTS, MERCHANT_TRANSACTIONS, MERCHANTS
    )
    return enrichment.user_risk_profile(*tables)


def wallet_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each wallet's incoming and outgoing transfers and distinct counterparties."""
    return graph.wallet_connections(read_transactions(spark, source_dir))


def wallet_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each wallet's connected component in the transfer graph, with its size and flags.

    A component is identified by its lowest wallet id.
    """
    return graph.wallet_components(read_transactions(spark, source_dir))


def wallet_flow_rank(
    spark: SparkSession, source_dir: str, *, iterations: int = graph.RANK_ITERATIONS
) -> DataFrame:
    """Rank wallets by USD-weighted PageRank to find where funds accumulate."""
    return graph.flow_rank(read_transactions(spark, source_dir), iterations)


def flagged_funds_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the wallets that flagged funds may have reached, with the earliest time for each.

    Funds can only leave a wallet after they have arrived, and failed transfers are excluded.
    """
    return graph.flagged_funds_reach(read_transactions(spark, source_dir))
