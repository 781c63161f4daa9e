"""Risk reports over the current transactions.

Null amounts and scores default to 0, and null senders to user 0. Ties are broken by ascending key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from coinsift.frames import labelled, union_all
from coinsift.functions.cleaning import exceeds_threshold, clean_columns
from coinsift.functions.measures import VOLUME_TYPE
from coinsift.functions.times import HOUR
from coinsift.inputs import (
    get_last_transaction_time,
    read_transactions_between,
    read_tables,
    read_transactions,
)
from coinsift.model import REPLICATED_ENTITIES, TRANSACTIONS
from coinsift.operators import reports, sketches
from coinsift.operators.rollups import HOURLY
from coinsift.runtime import map_concurrently, output_dir
from coinsift.sources.exchange import Source
from coinsift.sources.published import FORMATS, publish
from coinsift.sources.table import MONTH_COLUMN
from coinsift.sources.views import filter_month_range, run_sql
from coinsift.sync.maintenance import store_by_month
from coinsift.sync.warehouse import Warehouse

PERIOD_BREAKDOWN_SQL = """
SELECT currency, transaction_type, count(*) AS tx_count,
       sum(amount) AS total_amount, sum(fee) AS total_fee, sum(usd_amount) AS total_volume
FROM transactions
WHERE created_at >= :start AND created_at < :end
GROUP BY currency, transaction_type
"""
BREAKDOWN_PERIOD = datetime(2025, 1, 25, tzinfo=UTC), datetime(2025, 2, 8, tzinfo=UTC)


class _Report(NamedTuple):
    """A standard report definition. Rows are identified by `subject` and ranked by `measure`."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    subject: str | None
    measure: str


_STANDARD_REPORTS = (
    _Report("summary", reports.overall_summary, None, "total_volume"),
    _Report(
        "high_risk", reports.high_risk_transactions, "transaction_id", "risk_score"
    ),
    _Report("user_stats", reports.busiest_users, "user_id", "total_tx"),
    _Report(
        "large_amounts", reports.large_transactions, "transaction_id", "usd_amount"
    ),
    _Report("by_country", reports.country_volumes, "country_code", "total_volume"),
)


def _resolve_now(
    spark: SparkSession, source_dir: str, now: datetime | None
) -> datetime:
    return now or get_last_transaction_time(spark, source_dir) or datetime.now(UTC)


def overall_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row of exchange-wide totals across all transaction statuses."""
    return reports.overall_summary(read_transactions(spark, source_dir))


def high_risk_transactions(
    spark: SparkSession,
    source_dir: str,
    *,
    threshold: float = reports.HIGH_RISK_THRESHOLD,
    top: int = reports.DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top transactions by risk score above `threshold`, flagged or not, for review."""
    return reports.high_risk_transactions(
        read_transactions(spark, source_dir), threshold, top
    )


def busiest_users(
    spark: SparkSession, source_dir: str, *, top: int = reports.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top users by transaction count, with their amount and risk statistics."""
    return reports.busiest_users(read_transactions(spark, source_dir), top)


def large_transactions(
    spark: SparkSession,
    source_dir: str,
    *,
    threshold: float = reports.LARGE_AMOUNT_THRESHOLD,
    top: int = reports.DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top transactions by USD amount above `threshold`."""
    return reports.large_transactions(
        read_transactions(spark, source_dir), threshold, top
    )


def country_volumes(
    spark: SparkSession, source_dir: str, *, top: int = reports.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top countries by volume sent, with their mean risk score and flagged count."""
    return reports.country_volumes(read_transactions(spark, source_dir), top)


def hourly_today(
    spark: SparkSession, source_dir: str, *, now: datetime | None = None
) -> DataFrame:
    """Return today's hourly transaction count, volume, flagged count and risk, newest first.

    If `now` is omitted, today is the UTC date of the latest transaction. If `source_dir` is a
    warehouse, the result is read from its materialized hourly rollup.
    """
    now = _resolve_now(spark, source_dir, now)
    warehouse = Warehouse(spark, source_dir)
    if not warehouse.exists():
        return reports.hourly_today(
            Source(spark, source_dir).snapshot(TRANSACTIONS), now
        )
    hourly_df = filter_month_range(warehouse.rollups.scan(HOURLY), now, now).drop(
        MONTH_COLUMN
    )
    return reports.filter_to_day(hourly_df, "hour", now).orderBy(desc("hour"))


def velocity_last_hour(
    spark: SparkSession,
    source_dir: str,
    *,
    now: datetime | None = None,
    window: timedelta = HOUR,
    min_count: int = reports.VELOCITY_MIN_COUNT,
) -> DataFrame:
    """Return users with high transaction velocity in the trailing window, highest count first.

    If `now` is omitted, the window ends at the latest transaction.
    """
    now = _resolve_now(spark, source_dir, now)
    tx_df = read_transactions_between(spark, source_dir, now - window, now)
    return reports.recent_velocity(tx_df, now, window, min_count)


def user_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's baseline: mean, dispersion and maximum of amounts, and mean risk score."""
    return reports.user_baseline(read_transactions(spark, source_dir))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transaction counts and percentages per risk bucket: up to 30, up to 70, above 70."""
    return reports.risk_distribution(read_transactions(spark, source_dir))


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the users, wallets, merchants, transactions and alerts."""
    tables = zip(
        REPLICATED_ENTITIES,
        read_tables(spark, source_dir, *REPLICATED_ENTITIES),
        strict=True,
    )
    return reports.table_counts({entity.name: df for entity, df in tables})


def standard_reports(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Write the summary, high-risk, user, large-amount and country reports as five files.

    Input files are listed once, so all five reports read a consistent snapshot. Returns the rank,
    subject and ranking measure of each report row.
    """
    tx_df = read_transactions(spark, source_dir)
    root = output_dir(spark, out_dir)

    def publish_report(report_no: int, report: _Report) -> DataFrame:
        report_df = publish(report.build(tx_df), f"{root}/{report.name}", file_format)
        subject = col(report.subject) if report.subject else lit("all")
        is_id = report.subject and report.subject.endswith("_id")
        summary_df = report_df.select(
            subject.cast("string").alias("subject"),
            (subject if is_id else lit(None)).cast("bigint").alias("subject_id"),
            col(report.measure).cast(VOLUME_TYPE).alias("measure"),
        )
        return labelled(summary_df, report_no=report_no, report=report.name)

    combined_df = union_all(
        [publish_report(*entry) for entry in enumerate(_STANDARD_REPORTS, 1)]
    )
    rank_window = Window.partitionBy("report_no").orderBy(
        desc("measure"), "subject_id", "subject"
    )
    line_no = row_number().over(rank_window).alias("line_no")
    return combined_df.select("report_no", "report", line_no, "subject", "measure")


def export_high_risk_files(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    threshold: float = reports.HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Export all transactions above the risk threshold as CSV, JSON Lines and Parquet.

    Reads back and returns all three exports, so callers can verify a lossless round trip.
    """
    root = output_dir(spark, out_dir)
    columns = (
        "user_id",
        "amount",
        "usd_amount",
        "risk_score",
        "flag_reason",
        "created_at",
    )
    high_risk_df = read_transactions(spark, source_dir).filter(
        exceeds_threshold("risk_score", threshold)
    )
    export_df = high_risk_df.select("transaction_id", *clean_columns(*columns))

    def export(file_format: str) -> DataFrame:
        return labelled(
            publish(export_df, f"{root}/{file_format}", file_format),
            file_format=file_format,
        )

    return union_all(map_concurrently(spark, export, FORMATS))


def adhoc_sql_period(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    statement: str | None = None,
    period: Sequence[datetime] | None = None,
) -> DataFrame:
    """Write transactions partitioned by month and run SQL on them, pruning to `period` if given.

    The statement can reference the `transactions` view and the period bounds `:start` and `:end`.
    The default statement aggregates the period by currency and type. Custom statements have no
    default period.
    """
    if statement is None:
        statement = PERIOD_BREAKDOWN_SQL
        period = period or BREAKDOWN_PERIOD
    path = f"{output_dir(spark, out_dir)}/transactions_by_month"
    table = store_by_month(read_transactions(spark, source_dir), path)
    return run_sql(spark, statement, {"transactions": table.scan()}, period)


def active_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day, with about 1% error."""
    return sketches.active_users(read_transactions(spark, source_dir))


def amount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles of USD amount per currency and type.

    Useful for choosing a large-transaction threshold.
    """
    return sketches.estimate_amount_quantiles(read_transactions(spark, source_dir))


def frequent_addresses_approx(
    spark: SparkSession, source_dir: str, *, share: float = sketches.MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find frequent destination addresses, such as exchanges and mixers."""
    return sketches.find_frequent_addresses(read_transactions(spark, source_dir), share)
