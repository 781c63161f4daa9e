"""Rule-based anomaly detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from coinsift.functions import measures as M
from coinsift.functions.cleaning import exceeds_threshold, clean_columns, is_flagged
from coinsift.functions.times import HOUR
from coinsift.model import RECEIVED_AT
from coinsift.operators import timeline
from coinsift.operators.features import amount_vs_baseline, with_amount_scores
from coinsift.operators.reports import HIGH_RISK_THRESHOLD, VELOCITY_MIN_COUNT

# The change feed columns read by `screen_transactions`.
SCREENING_COLUMNS = (
    "transaction_id",
    RECEIVED_AT,
    "user_id",
    "usd_amount",
    "country_code",
    "risk_score",
)

_ANOMALY_COLUMNS = ("transaction_id", "user_id", "usd_amount", "created_at")
_RULE_INPUT_COLUMNS = (*_ANOMALY_COLUMNS, "country_code", "risk_score", "is_flagged")

# Floating-point error can push a z-score that equals the threshold a few ULPs above it.
_FLOAT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for the anomaly rules.

    Attributes:
        countries: The country watch list; codes must match exactly.
        risk_above: Risk scores above this threshold are high risk.
        amount_above: USD amounts above this threshold are large.
        round_unit: Positive multiples of this USD amount are round, a sign of structuring.
        velocity_count: The minimum number of transactions by one user within `velocity_window`
            that triggers the velocity rule.
        deviations: The z-score threshold. Amounts more than this many standard deviations above
            the user's mean are outliers.
    """

    countries: Sequence[str] = ("RU", "CN", "KP")
    risk_above: float = HIGH_RISK_THRESHOLD
    amount_above: float = 10_000_000
    round_unit: int = 1_000
    velocity_count: int = VELOCITY_MIN_COUNT
    velocity_window: timedelta = HOUR
    deviations: float = 3

    def row_rules(self) -> dict[str, Column]:
        """Return the row-level rule conditions by name. A null result means no match."""
        amount = col("usd_amount")
        dollars = amount.cast("bigint")
        return {
            "geographic": col("country_code").isin(*self.countries),
            "high_risk": exceeds_threshold("risk_score", self.risk_above),
            "large_amount": exceeds_threshold("usd_amount", self.amount_above),
            "round_amount": (dollars % self.round_unit == 0)
            & (amount > 0)
            & (amount == dollars),
        }

    def too_fast(self) -> Column:
        """Return the velocity rule condition. Requires the `tx_in_window` column."""
        return col("tx_in_window") >= self.velocity_count

    def above_baseline(self) -> Column:
        """Return the baseline rule condition. Requires the `amount_z` column."""
        return col("amount_z") > self.deviations + _FLOAT_TOLERANCE


DEFAULT_RULES = AnomalyRules()


def _to_anomaly_records(df: DataFrame, anomaly_type: str) -> DataFrame:
    return df.select(
        *clean_columns(*_ANOMALY_COLUMNS), lit(anomaly_type).alias("anomaly_type")
    )


def _matched_rule_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def _prepare_rule_conditions(
    tx: DataFrame, rules: AnomalyRules
) -> tuple[DataFrame, dict[str, Column]]:
    velocity_df = timeline.with_velocity(
        tx.select(*_RULE_INPUT_COLUMNS), rules.velocity_window
    )
    return velocity_df, {**rules.row_rules(), "velocity": rules.too_fast()}


def detect_row_anomalies(
    tx: DataFrame, anomaly_type: str, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions that match the `anomaly_type` rule in `AnomalyRules.row_rules`."""
    return _to_anomaly_records(tx.filter(rules.row_rules()[anomaly_type]), anomaly_type)


def detect_velocity_anomalies(
    tx: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions where the user's trailing-window count meets the velocity threshold."""
    velocity_df = timeline.with_velocity(
        timeline.filter_with_user_and_time(tx).select(*_ANOMALY_COLUMNS),
        rules.velocity_window,
    )
    return _to_anomaly_records(velocity_df.filter(rules.too_fast()), "velocity")


def detect_baseline_anomalies(
    tx: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions whose per-user amount z-score exceeds the threshold."""
    scored = amount_vs_baseline(tx, "created_at")
    return _to_anomaly_records(scored.filter(rules.above_baseline()), "above_baseline")


def anomalies_report(tx: DataFrame, rules: AnomalyRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per transaction matching a row-level or velocity rule, with the rule names."""
    velocity_df, conditions = _prepare_rule_conditions(tx, rules)
    rule_count = sum(
        when(condition, 1).otherwise(0) for condition in conditions.values()
    )
    return velocity_df.filter(reduce(or_, conditions.values())).select(
        *clean_columns(*_ANOMALY_COLUMNS),
        _matched_rule_names(conditions).alias("anomaly_types"),
        rule_count.alias("rule_count"),
    )


def compute_confusion_matrices(
    tx: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute a confusion matrix per rule and for 'any' rule, with source flags as ground truth."""
    velocity_df, conditions = _prepare_rule_conditions(tx, rules)
    conditions["any"] = reduce(or_, conditions.values())
    rule_aggs = (
        struct(
            count_if(condition & is_flagged()).alias("hits"),
            count_if(condition).alias("all"),
        )
        for condition in conditions.values()
    )
    counts = velocity_df.agg(M.row_count(), M.flagged_count(), *rule_aggs).toDF(
        "rows", "positives", *conditions
    )
    true_positives = col("caught.hits")
    predicted_positives = col("caught.all")
    actual_positives = col("positives")
    return counts.unpivot(["rows", "positives"], None, "detector", "caught").select(
        "detector",
        true_positives.alias("true_positives"),
        (predicted_positives - true_positives).alias("false_positives"),
        (actual_positives - true_positives).alias("false_negatives"),
        (col("rows") - actual_positives - predicted_positives + true_positives).alias(
            "true_negatives"
        ),
        try_divide(true_positives, predicted_positives).alias("precision_rate"),
        try_divide(true_positives, actual_positives).alias("recall_rate"),
    )


def screen_transactions(
    incoming: DataFrame, baselines: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return incoming transaction versions matching a row-level or per-user baseline rule."""
    versions = incoming.select(*SCREENING_COLUMNS)
    scored = with_amount_scores(versions.distinct(), baselines, probe=versions)
    conditions = {**rules.row_rules(), "above_baseline": rules.above_baseline()}
    return scored.filter(reduce(or_, conditions.values())).select(
        "transaction_id",
        RECEIVED_AT,
        *clean_columns("user_id", "usd_amount"),
        _matched_rule_names(conditions).alias("anomaly_types"),
    )
