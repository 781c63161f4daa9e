"""Test reports and anomaly rules against hand-calculated results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from coinsift.operators import alerts, anomalies, reports
from coinsift.operators.anomalies import AnomalyRules
from coinsift.plans.reports import standard_reports
from coinsift.sources.published import read_published
from tests.support import (
    START,
    at,
    collect_by_key,
    collect_rows,
    transactions,
    write_source,
)

# 15 synthetic transactions: (user ID, USD amount, risk score, flag reason).
SAMPLE_TRANSACTIONS = [
    (1, 5_000, 15.5, None),
    (2, 500, 20.0, None),
    (1, 6_000, 18.2, None),
    (3, 2_500, 22.5, None),
    (4, 15_000, 16.8, None),
    (5, 4_000, 25.0, None),
    (2, 1_000, 19.5, None),
    (1, 10_000, 17.3, None),
    (3, 5_000, 21.0, None),
    (4, 9_000, 14.5, None),
    (2, 5_000, 85.5, "Large amount withdrawal"),
    (1, 500_000, 92.3, "Extremely large transaction"),
    (5, 20_000, 78.9, "High risk country"),
    (3, 250_000, 88.2, "Suspicious pattern"),
    (4, 300_000, 95.7, "Multiple red flags"),
]
SAMPLE_TRANSACTION_ROWS = [
    dict(
        user_id=user,
        usd_amount=usd,
        risk_score=risk,
        flag_reason=reason,
        is_flagged=bool(reason),
    )
    for user, usd, risk, reason in SAMPLE_TRANSACTIONS
]


@pytest.fixture(scope="module")
def ledger(spark):
    return transactions(spark, SAMPLE_TRANSACTION_ROWS)


def ids(df):
    return [row[0] for row in collect_rows(df, "transaction_id")]


def test_reports_match_expected_values(ledger):
    assert collect_rows(reports.overall_summary(ledger)) == [
        (15, 5, 1_133_000, 75_533.33, 5, 42.06)
    ]
    assert ids(reports.high_risk_transactions(ledger)) == [15, 12, 14, 11, 13]
    assert ids(reports.large_transactions(ledger)) == []
    assert collect_rows(reports.country_volumes(ledger)) == [
        ("XX", 15, 1_133_000, 42.06, 5)
    ]
    # User 1's mean risk score is 35.825 as a decimal but slightly higher with 32-bit floats.
    assert collect_rows(reports.busiest_users(ledger)) == [
        (1, 4, 130_250.00, 213_483.46, 500_000, 1, 35.83),
        (2, 3, 2_166.67, 2_013.84, 5_000, 1, 41.67),
        (3, 3, 85_833.33, 116_087.85, 250_000, 1, 43.90),
        (4, 3, 108_000.00, 135_786.60, 300_000, 1, 42.33),
        (5, 2, 12_000.00, 8_000.00, 20_000, 1, 51.95),
    ]


def test_alerts_and_risk_bands_match_expected_values(ledger):
    alerts_df = alerts.derive_alerts(ledger)
    assert collect_by_key(
        alerts_df, "transaction_id", "alert_type", "severity", "status"
    ) == {
        11: ("large_transaction", "high", "open"),
        12: ("large_transaction", "critical", "investigating"),
        13: ("high_risk_country", "medium", "open"),
        14: ("suspicious_pattern", "high", "open"),
        15: ("multiple_flags", "critical", "investigating"),
    }
    bands = reports.risk_distribution(ledger)
    assert collect_by_key(bands, "band", "tx_count") == {"normal": 10, "high": 5}


def test_standard_reports_are_published_even_when_empty(spark, ledger, tmp_path, out):
    standard_reports(
        spark,
        write_source(tmp_path, src_transactions=SAMPLE_TRANSACTION_ROWS),
        out_dir=out,
    )
    users_df, large_tx_df = (
        read_published(spark, f"{out}/{n}") for n in ("user_stats", "large_amounts")
    )
    assert collect_rows(users_df) == collect_rows(reports.busiest_users(ledger))
    assert large_tx_df.isEmpty()
    assert large_tx_df.columns == reports.large_transactions(ledger).columns


def test_thresholds_are_exclusive(spark):
    boundary_row = {"risk_score": "70.00", "usd_amount": "1000000.00"}
    tx = transactions(
        spark, [boundary_row, {"risk_score": "70.01", "usd_amount": "1000000.01"}, {}]
    )
    assert ids(reports.high_risk_transactions(tx)) == [2]
    assert ids(reports.large_transactions(tx)) == [2]
    assert ids(reports.high_risk_transactions(tx, threshold=-1)) == [2, 1, 3]


def test_ties_are_broken_by_ascending_id(spark):
    tx = transactions(
        spark, [{"transaction_id": n, "risk_score": 99} for n in range(11, 0, -1)]
    )
    assert ids(reports.high_risk_transactions(tx)) == list(range(1, 11))


def test_means_treat_null_as_zero_and_round_half_to_even(spark):
    amounts = {
        1: [None, 100],
        2: ["0.02", "0.03"],
        3: ["0.03", "0.04"],
        4: ["1.00", "1.01"],
    }
    rows = [
        {"user_id": user, "usd_amount": usd}
        for user in amounts
        for usd in amounts[user]
    ]
    means = collect_by_key(
        reports.busiest_users(transactions(spark, rows)), "user_id", "avg_amount"
    )
    assert means == {1: 50, 2: 0.02, 3: 0.04, 4: 1.0}


def test_stddev_is_numerically_stable_for_large_and_nearly_equal_amounts(spark):
    largest = Decimal("9999999999999999.99")
    amounts = {
        1: [7],
        2: [largest] * 300,
        3: [largest, largest - 2],
        4: [largest, -largest] * 150,
    }
    rows = [
        {"user_id": user, "usd_amount": usd}
        for user in amounts
        for usd in amounts[user]
    ]
    stddevs = collect_by_key(
        reports.user_baseline(transactions(spark, rows)), "user_id", "std_amount"
    )
    assert stddevs == {1: 0, 2: 0, 3: 1, 4: pytest.approx(1e16)}


def test_amount_exactly_three_stddevs_above_mean_is_not_anomalous(spark):
    # One outlier among n equal amounts lies sqrt(n) standard deviations above the mean.
    rows = [
        {"user_id": user, "usd_amount": usd}
        for user, baseline_count in enumerate([9] * 30 + [10], 1)
        for usd in ["0.07"] * baseline_count + [f"{user}0.13"]
    ]
    assert collect_rows(
        anomalies.detect_baseline_anomalies(transactions(spark, rows)), "user_id"
    ) == [(31,)]


def test_recent_velocity_uses_inclusive_window_and_counts_second_boundaries(spark):
    times = {
        1: [at(hours=-1), *[at(microseconds=999)] * 4],
        2: [at(hours=-1, microseconds=-1), *[START] * 4],
        3: [at(seconds=-1.1), *[at(seconds=-0.9)] * 5],
        4: [*[START] * 4, at(milliseconds=1)],
    }
    rows = [
        {"user_id": user, "created_at": time} for user in times for time in times[user]
    ]
    velocity_df = reports.recent_velocity(transactions(spark, rows), START)
    assert collect_rows(velocity_df) == [(3, 6, 1), (1, 5, 3_600)]


def test_hourly_today_uses_utc_day_boundaries(spark):
    hours = (-12.001, -12, 11.999, 12)
    tx = transactions(spark, [{"created_at": at(hours=offset)} for offset in hours])
    assert collect_rows(reports.hourly_today(tx, START), "hour") == [
        (at(hours=11),),
        (at(hours=-12),),
    ]


def test_anomaly_rule_thresholds_are_configurable(spark):
    rules = AnomalyRules(
        countries=["NA"],
        risk_above=10.5,
        amount_above=600,
        round_unit=250,
        velocity_count=2,
        velocity_window=timedelta(days=2),
    )
    rows = [
        {
            "country_code": "RU",
            "risk_score": 10.5,
            "usd_amount": "250.01",
            "user_id": 7,
        },
        {"country_code": "NA", "usd_amount": 500},
        {"risk_score": 11, "usd_amount": 601, "user_id": 7, "created_at": at(days=2)},
    ]
    report = anomalies.anomalies_report(transactions(spark, rows), rules)
    assert collect_by_key(report, "transaction_id", "anomaly_types", "rule_count") == {
        2: ("geographic,round_amount", 2),
        3: ("high_risk,large_amount,velocity", 3),
    }
