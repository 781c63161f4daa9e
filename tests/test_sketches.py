"""Test that estimates stay within their error bounds, even when inputs exceed sketch capacity."""

from datetime import timedelta

import numpy as np
import pytest

from coinsift.inputs import read_transactions
from coinsift.operators import sketches
from tests.support import collect_by_key, collect_rows


@pytest.fixture(scope="module", params=["awkward", "many"])
def tx(request, spark, awkward_source):
    if request.param == "awkward":
        return read_transactions(spark, awkward_source)
    return spark.range(300_000).selectExpr(
        "pmod(hash(id), 150000) AS user_id",
        "timestamp_seconds(id * 12) AS created_at",
        "if(id % 10 = 0, 'ETH', '') AS currency",
        "'trade' AS transaction_type",
        "cast(exp(pmod(hash(id, 1), 1000000) / 6e4) AS decimal(18,2)) AS usd_amount",
    )


def test_active_user_estimates_are_within_five_percent(tx):
    users_by_day = {}
    for user, time in collect_rows(
        tx.dropna(subset="created_at"), "user_id", "created_at"
    ):
        users_by_day.setdefault(time.date(), []).append(user or 0)
    active_users_df = sketches.active_users(tx)
    actual = collect_by_key(
        active_users_df, "day", "tx_count", "users_1d", "users_7d", "users_30d"
    )
    assert {day: row[0] for day, row in actual.items()} == {
        day: len(users_by_day[day]) for day in users_by_day
    }
    for day, (_, *estimates) in actual.items():
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            expected = len(
                set().union(
                    *(
                        users_by_day.get(day - timedelta(n), [])
                        for n in range(window_days)
                    )
                )
            )
            assert abs(estimate - expected) <= max(2, 0.05 * expected)


def test_quantiles_are_observed_amounts_within_rank_error(tx):
    groups = {}
    for currency, tx_type, usd in collect_rows(
        tx, "currency", "transaction_type", "usd_amount"
    ):
        groups.setdefault((currency or "BTC", tx_type or "unknown"), []).append(
            int((usd or 0) * 100)
        )
    actual = collect_rows(sketches.estimate_amount_quantiles(tx))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(groups[key]) for key in groups
    }
    for currency, tx_type, count, *estimates in actual:
        cents = np.sort(groups[currency, tx_type])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = np.flatnonzero(cents == int(estimate * 100)) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_frequent_address_counts_are_exact_at_high_cardinality(spark):
    address_expr = (
        "CASE WHEN id % 500 = 0 THEN 'on the line' WHEN id % 500 = 1 AND id > 1 THEN 'just short' "
        "WHEN id % 4 = 2 THEN 'hub' ELSE string(id) END AS to_address"
    )
    frequent_df = sketches.find_frequent_addresses(
        spark.range(400_000).selectExpr(address_expr)
    )
    assert collect_by_key(frequent_df, "to_address", "tx_estimate", "total_rows") == {
        "on the line": (800, 400_000),
        "hub": (100_000, 400_000),
    }
