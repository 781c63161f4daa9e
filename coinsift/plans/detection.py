"""Batch and streaming jobs for rule-based detection and alerting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from coinsift.inputs import read_transactions
from coinsift.model import ALERTS, TRANSACTIONS
from coinsift.operators import alerts, anomalies, timeline
from coinsift.operators.anomalies import DEFAULT_RULES, AnomalyRules
from coinsift.operators.features import compute_amount_baselines
from coinsift.plans import AS_OF
from coinsift.runtime import output_dir
from coinsift.sources.exchange import Source
from coinsift.sources.published import is_published, publish, read_published
from coinsift.sources.table import Table
from coinsift.streaming import monitors
from coinsift.streaming.control import wait_for


def velocity_anomalies(
    spark: SparkSession, source_dir: str, *, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions where the user's trailing-window count is at or above the threshold."""
    return anomalies.detect_velocity_anomalies(
        read_transactions(spark, source_dir), rules
    )


def large_amount_anomalies(
    spark: SparkSession, source_dir: str, *, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions above the USD amount threshold."""
    return anomalies.detect_row_anomalies(
        read_transactions(spark, source_dir), "large_amount", rules
    )


def baseline_amount_anomalies(
    spark: SparkSession, source_dir: str, *, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions whose amount has a per-user z-score above the threshold.

    This catches amounts that are unusually large for a user but below the global threshold.
    """
    return anomalies.detect_baseline_anomalies(
        read_transactions(spark, source_dir), rules
    )


def geographic_anomalies(
    spark: SparkSession, source_dir: str, *, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions sent from a watchlisted country, regardless of the sender's residence."""
    return anomalies.detect_row_anomalies(
        read_transactions(spark, source_dir), "geographic", rules
    )


def round_amount_anomalies(
    spark: SparkSession, source_dir: str, *, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions in exact multiples of the round unit, which may indicate structuring."""
    return anomalies.detect_row_anomalies(
        read_transactions(spark, source_dir), "round_amount", rules
    )


def anomalies_report(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    rules: AnomalyRules = DEFAULT_RULES,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish one row per anomalous transaction, with the names of the rules it triggers.

    The rules cover country, risk score, large amounts, round amounts and velocity.
    """
    report = anomalies.anomalies_report(read_transactions(spark, source_dir), rules)
    return publish(
        report, f"{output_dir(spark, out_dir)}/anomalies_report", file_format
    )


def detector_label_agreement(
    spark: SparkSession, source_dir: str, *, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each rule's precision and recall, using the source's flags as labels.

    Run with different thresholds to compare detections and false positives.
    """
    return anomalies.compute_confusion_matrices(
        read_transactions(spark, source_dir), rules
    )


def rapid_succession_bursts(
    spark: SparkSession,
    source_dir: str,
    *,
    gap: timedelta = timeline.BURST_GAP,
    min_count: int = timeline.BURST_MIN_COUNT,
) -> DataFrame:
    """Summarize each burst of closely spaced transactions in one row for investigation.

    A burst ends after inactivity longer than `gap` and must have at least `min_count` transactions.
    """
    return timeline.find_bursts(read_transactions(spark, source_dir), gap, min_count)


def derive_alerts(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store alerts for flagged transactions, deriving type from reason and severity from score.

    Transactions that already have an alert in `out_dir` are skipped.
    """
    alerts_df = alerts.derive_alerts(read_transactions(spark, source_dir))
    key = ["transaction_id"]
    table = Table(
        spark, f"{output_dir(spark, out_dir)}/derived_alerts", alerts_df.schema, key
    )
    table.append_missing(alerts_df, key)
    return table.read()


def flagged_without_alert(
    spark: SparkSession, source_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Return flagged transactions that have no alert, with how long each has been pending.

    Flags cleared by a later version are excluded.
    """
    source = Source(spark, source_dir)
    return alerts.flagged_without_alert(
        source.history(TRANSACTIONS), source.history(ALERTS), now
    )


def _get_findings(monitor: monitors.Monitor) -> DataFrame:
    wait_for(monitor.query)
    return monitor.findings()


def velocity_stream(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    rules: AnomalyRules = DEFAULT_RULES,
    lateness: timedelta | None = None,
    interval: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Report users as soon as their transaction count in a sliding window reaches the threshold.

    The window slides every five minutes. Returns one row per user and window.
    """
    feed = Source(spark, source_dir, strict=True).feed_stream(TRANSACTIONS, max_files)
    job_dir = f"{output_dir(spark, out_dir)}/velocity_stream"
    monitor = monitors.watch_velocity(
        feed, job_dir, rules, lateness=lateness, interval=interval
    )
    return _get_findings(monitor)


def alert_stream(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    interval: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Store an alert when the first flagged version of a transaction arrives.

    Later versions neither update the alert nor raise another.
    """
    feed = Source(spark, source_dir, strict=True).feed_stream(TRANSACTIONS, max_files)
    job_dir = f"{output_dir(spark, out_dir)}/alert_stream"
    return _get_findings(monitors.raise_alerts(feed, job_dir, interval))


def screening_stream(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    rules: AnomalyRules = DEFAULT_RULES,
    interval: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Screen each incoming transaction version against the thresholds and its sender's baseline.

    Baselines are persisted on the first run and reused after a restart.
    """
    source = Source(spark, source_dir, strict=True)
    job_dir = f"{output_dir(spark, out_dir)}/screening_stream"
    if not is_published(spark, f"{job_dir}/baselines"):
        publish(
            compute_amount_baselines(source.snapshot(TRANSACTIONS)),
            f"{job_dir}/baselines",
        )
    baselines = read_published(spark, f"{job_dir}/baselines")
    feed = source.feed_stream(TRANSACTIONS, max_files).select(
        *anomalies.SCREENING_COLUMNS
    )

    def screen_batch(batch_df: DataFrame) -> DataFrame:
        return anomalies.screen_transactions(batch_df, baselines, rules)

    return _get_findings(monitors.watch_versions(feed, screen_batch, job_dir, interval))
