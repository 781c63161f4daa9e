"""Generate alerts for flagged transactions and monitor the alert backlog."""

from __future__ import annotations

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    translate,
    try_divide,
    unix_millis,
    when,
)

from coinsift.functions import measures as M
from coinsift.functions.cleaning import clean_columns, is_flagged
from coinsift.functions.times import (
    truncate_to_millis,
    timestamp_or_now,
    seconds_between,
)
from coinsift.model import ALERTS, RECEIVED_AT, TRANSACTIONS
from coinsift.operators.skew import join_dimension, narrowed
from coinsift.operators.versions import current_versions

# Maps keywords in `flag_reason` to alert types; the first matching entry takes precedence.
ALERT_TYPES = {
    "large": "large_transaction",
    "country": "high_risk_country",
    "pattern": "suspicious_pattern",
    "multiple": "multiple_flags",
}

# Minimum risk scores for critical and high severity; all other alerts are medium.
CRITICAL_SCORE_THRESHOLD = 90
HIGH_SCORE_THRESHOLD = 80


def _alert_columns() -> list[Column]:
    reason = translate("flag_reason", ascii_uppercase, ascii_lowercase)
    type_matches = (
        when(reason.contains(keyword), name) for keyword, name in ALERT_TYPES.items()
    )
    is_critical = col("risk_score") >= CRITICAL_SCORE_THRESHOLD
    is_high = col("risk_score") >= HIGH_SCORE_THRESHOLD
    return [
        *clean_columns("transaction_id", "user_id"),
        coalesce(*type_matches, lit("unknown")).alias("alert_type"),
        when(is_critical, "critical")
        .when(is_high, "high")
        .otherwise("medium")
        .alias("severity"),
        when(is_critical, "investigating").otherwise("open").alias("status"),
    ]


def derive_alerts(tx: DataFrame) -> DataFrame:
    """Return one alert per flagged transaction.

    The alert type is derived from the flag reason, and the severity from the risk score.
    """
    return tx.filter(is_flagged()).select(
        *_alert_columns(), *clean_columns("created_at")
    )


def derive_arrival_alerts(versions: DataFrame) -> DataFrame:
    """Return one alert per flagged transaction version, timestamped with its ingestion time."""
    raised_at = col(RECEIVED_AT).alias("raised_at")
    return versions.filter(is_flagged()).select(*_alert_columns(), raised_at)


def flagged_without_alert(
    versions: DataFrame, alerts: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return transactions whose latest version is flagged but that have no matching alert.

    `waiting_seconds` is the time elapsed between the transaction's creation and `now`.
    """
    alerted_ids = alerts.select("transaction_id").distinct()

    def filter_flagged_unalerted(df: DataFrame) -> DataFrame:
        return df.filter(is_flagged()).join(alerted_ids, "transaction_id", "left_anti")

    candidates = filter_flagged_unalerted(
        versions.select("transaction_id", "is_flagged").distinct()
    )
    candidate_versions = narrowed(versions, candidates.select("transaction_id"))
    unalerted = filter_flagged_unalerted(
        current_versions(candidate_versions, TRANSACTIONS)
    )
    return unalerted.select(
        *clean_columns("transaction_id", "user_id", "usd_amount", "risk_score"),
        seconds_between("created_at", timestamp_or_now(now)).alias("waiting_seconds"),
    )


def alert_backlog(alerts: DataFrame, tx: DataFrame) -> DataFrame:
    """Aggregate alert counts, USD exposure, age and resolution time by severity and status.

    Each transaction counts once towards a group's exposure, even if several alerts reference it.
    """
    group_cols = ["severity", "status"]
    elapsed_millis = unix_millis("resolved_at") - unix_millis("created_at")
    resolve_millis = when(elapsed_millis >= 0, elapsed_millis.cast("decimal(20,0)"))
    per_transaction = alerts.groupBy(
        *clean_columns(*group_cols, entity=ALERTS), "transaction_id"
    ).agg(
        M.row_count().alias("alerts"),
        count_if(col("assigned_to").isNull()).alias("unassigned"),
        F.min("created_at").alias("oldest"),
        F.sum(resolve_millis).alias("resolve_millis"),
        count(resolve_millis).alias("resolved"),
    )
    amounts = tx.select("transaction_id", "usd_amount")
    mean_millis = try_divide(F.sum("resolve_millis").cast("double"), F.sum("resolved"))
    return (
        join_dimension(
            per_transaction, amounts, ["transaction_id"], group_cols, probe=alerts
        )
        .groupBy(group_cols)
        .agg(
            F.sum("alerts").alias("alert_count"),
            F.sum("unassigned").alias("unassigned_count"),
            M.total("usd_amount").alias("exposure_usd"),
            truncate_to_millis(F.min("oldest")).alias("oldest_created_at"),
            (mean_millis / 1000).alias("avg_resolve_seconds"),
        )
    )
