"""Jobs that apply write requests from the audit log to copies of the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coinsift.model import ALERTS, AUDIT_LOG, TRANSACTIONS, USERS, WALLETS
from coinsift.operators import writes
from coinsift.plans import AS_OF
from coinsift.runtime import output_dir, run_concurrently
from coinsift.sizes import spread
from coinsift.sources.exchange import Source
from coinsift.sources.published import publish, publish_all
from coinsift.sources.scratch import tidily
from coinsift.sources.table import Table


def insert_with_defaults(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Apply the logged insert requests to a stored copy of the transactions.

    Omitted columns get the source defaults, and new ids are assigned in submission order. Returns
    the inserted rows. Malformed requests are quarantined.
    """
    tx_df, audit_log_df = Source(spark, source_dir).snapshots(TRANSACTIONS, AUDIT_LOG)
    root = f"{output_dir(spark, out_dir)}/inserts"
    table = Table(spark, f"{root}/transactions", TRANSACTIONS.schema)
    _, (inserted_df, rejected_df) = run_concurrently(
        spark,
        lambda: table.replace(spread(tx_df)),
        lambda: writes.insert_rows(
            writes.filter_requests(audit_log_df, "insert"), tx_df, now
        ),
    )
    run_concurrently(
        spark,
        lambda: table.append(inserted_df),
        lambda: publish(rejected_df, f"{root}/refused"),
    )
    return inserted_df.select(
        "log_id",
        "transaction_id",
        *writes.INSERTABLE_COLUMNS,
        "created_at",
        "updated_at",
    )


def check_insert_requests(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the logged insert requests against the source constraints without applying them.

    Returns "ok" or the rejection reason for each request. Rejected requests are also saved with
    their raw payload.
    """
    audit_log_df, *tables = Source(spark, source_dir).snapshots(
        AUDIT_LOG, TRANSACTIONS, USERS, WALLETS
    )
    root = f"{output_dir(spark, out_dir)}/insert_checks"
    with tidily(spark):
        validation_df = writes.check_inserts(
            writes.filter_requests(audit_log_df, "insert"), *tables
        )
        validation_df = publish(validation_df, f"{root}/verdicts")
    publish(validation_df.filter(col("verdict") != "ok"), f"{root}/refused")
    return validation_df.select("log_id", "verdict")


def apply_updates(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Apply the logged update requests to a stored copy of the transactions.

    Sets `updated_at` to `now` on updated rows so that the next sync picks them up. Returns every
    transaction with the number of requests applied to it.
    """
    tx_df, audit_log_df = Source(spark, source_dir).snapshots(TRANSACTIONS, AUDIT_LOG)
    root = f"{output_dir(spark, out_dir)}/updates"
    with tidily(spark):
        updated_df, rejected_df = writes.update_rows(
            writes.filter_requests(audit_log_df, "update"), spread(tx_df), now
        )
        stored_df, _ = publish_all(root, transactions=updated_df, refused=rejected_df)
    return stored_df.select(
        "transaction_id", *writes.UPDATABLE_COLUMNS, "updated_at", "updates_applied"
    )


def delete_users_cascade(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply the logged account closures and write the remaining users and wallets.

    Accounts still referenced by transactions or alerts are not deleted. Returns each request's
    outcome and the number of wallets removed by the cascading delete.
    """
    source = Source(spark, source_dir)
    root = f"{output_dir(spark, out_dir)}/closures"
    requests_df = source.snapshot(AUDIT_LOG).filter(col("action") == "close_account")
    result = writes.delete_users(
        requests_df, *source.snapshots(USERS, WALLETS, TRANSACTIONS, ALERTS)
    )
    publish_all(root, users=result.users, wallets=result.wallets)
    return result.outcomes
