"""Tests for per-user transaction counts, gaps and bursts against a brute-force reference."""

import random
import re
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from coinsift.operators import timeline
from tests.support import (
    at,
    collect_by_key,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    create_session,
    transactions,
)


def truncate_to_millis(ts):
    return ts.replace(microsecond=ts.microsecond // 1_000 * 1_000)


@pytest.fixture(scope="module")
def events():
    """Generate skewed events: user 1 spans many days, user 2 clusters around one midnight."""
    rng = random.Random(3)

    def sample_near_midnight(days):
        minutes = rng.choice([-61, -60, -5, 0, 0, 5, 10, 59, 60, 300])
        micros = rng.choice([0, 999, 1_000, -1])
        return at(days=days, hours=12, minutes=minutes, microseconds=micros)

    rows = [
        (1, sample_near_midnight(rng.choice([*range(40), 70, 200]))) for _ in range(250)
    ]
    rows += [
        (2, sample_near_midnight(rng.choice([0] * 20 + [-3, 1, 9]))) for _ in range(250)
    ]
    rows += [
        (rng.randint(3, 25), sample_near_midnight(rng.randint(0, 1)))
        for _ in range(200)
    ]
    rows += [(user, at()) for user in [None, 0] * 25] + [
        (user, None) for user in [1, 2, 3] * 5
    ]
    rng.shuffle(rows)
    # Use IDs that collide with epoch days, so a bucket cannot be identified by its number alone.
    return dict(zip([0, *range(20_000, 21_000)], rows, strict=False))


def create_events_df(spark, events):
    rows = [
        {"transaction_id": tx_id, "user_id": user, "created_at": ts, "usd_amount": 1}
        for tx_id, (user, ts) in events.items()
    ]
    return transactions(spark, rows)


def sort_valid_events(events):
    return sorted(
        (user, truncate_to_millis(ts), tx_id)
        for tx_id, (user, ts) in events.items()
        if user and ts
    )


def expected_pace(events, window):
    velocity_by_id = dict.fromkeys(events, (None, None, None))
    for _, rows in groupby(sort_valid_events(events), key=lambda row: row[0]):
        rows, prev_ts = list(rows), None
        for _, ts, tx_id in rows:
            velocity_by_id[tx_id] = (
                sum(other_ts.date() == ts.date() for _, other_ts, _ in rows),
                sum(ts - window <= other_ts <= ts for _, other_ts, _ in rows),
                prev_ts and int(ts.timestamp()) - int(prev_ts.timestamp()),
            )
            prev_ts = ts
    return velocity_by_id


@pytest.mark.parametrize(
    "window", [timedelta(hours=1), timedelta(days=3)], ids=["hour", "days"]
)
@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_velocity_matches_brute_force_reference(request, session, events, window):
    velocity_df = timeline.with_velocity(
        create_events_df(request.getfixturevalue(session), events), window
    )
    assert collect_by_key(
        velocity_df, "transaction_id", *timeline.VELOCITY_COLUMNS
    ) == expected_pace(events, window)


@pytest.mark.parametrize(
    ("hot_user", "hot_time"),
    [("1", "id * 200"), ("1", "id"), ("1", "5"), ("1", "NULL"), ("NULL", "5")],
    ids=[
        "one user",
        "one user and day",
        "one user and instant",
        "one user undated",
        "no sender",
    ],
)
def test_hot_key_does_not_cause_partition_skew(spark, hot_user, hot_time):
    tx_df = (
        create_session(spark, broadcasts=False, partitions=16)
        .range(60_000)
        .selectExpr(
            "id AS transaction_id",
            f"if(id % 3 = 0, {hot_user}, id % 5000 + 2) AS user_id",
            f"timestamp_seconds(if(id % 3 = 0, {hot_time}, id * 200)) AS created_at",
        )
    )
    velocity_df = timeline.with_velocity(tx_df).filter("nvl(tx_in_window, 1) > 0")
    assert max_partition_fraction(velocity_df) < 2 / 16


def test_null_timestamp_has_null_velocity_when_id_collides_with_hot_day(large_spark):
    epoch_day = int(at().timestamp()) // 86_400
    events = {epoch_day: (1, None)} | {
        tx_id: (1, at(seconds=tx_id * 7)) for tx_id in range(200)
    }
    velocity_df = timeline.with_velocity(create_events_df(large_spark, events))
    expected = expected_pace(events, timedelta(hours=1))
    assert (
        collect_by_key(velocity_df, "transaction_id", *timeline.VELOCITY_COLUMNS)
        == expected
    )


def test_hot_day_windows_are_partitioned_by_minute(large_spark):
    events = {tx_id: (1, at(seconds=tx_id * 7)) for tx_id in range(200)}
    plan = get_physical_plan(
        timeline.with_velocity(create_events_df(large_spark, events))
    )
    partition_specs = re.findall(
        r"Arguments: \[.*windowspecdefinition.*\], \[(.*)\], \[_millis", plan
    )
    assert any("_minute" in spec for spec in partition_specs)


def test_trailing_count_alone_uses_one_shuffle_and_no_join(large_spark):
    tx_df = large_spark.range(60_000).selectExpr(
        "id AS transaction_id",
        "id % 2 + 1 AS user_id",
        "timestamp_seconds(id * 200) AS created_at",
    )
    plan = get_physical_plan(
        timeline.with_velocity(tx_df).select("transaction_id", "tx_in_window")
    )
    assert plan.count(") Exchange") == 1
    assert "Join" not in plan


def test_find_bursts_sessionizes_by_inactivity_gap(large_spark, events):
    rows = sort_valid_events(events)
    runs = [[rows[0]]]
    for prev_row, row in pairwise(rows):
        if row[0] != prev_row[0] or row[1] - prev_row[1] > timeline.BURST_GAP:
            runs.append([])
        runs[-1].append(row)
    expected = [
        (run[0][0], run[0][1], run[-1][1], len(run)) for run in runs if len(run) >= 5
    ]
    bursts_df = timeline.find_bursts(create_events_df(large_spark, events))
    assert (
        sorted(collect_rows(bursts_df, "user_id", "started_at", "ended_at", "tx_count"))
        == expected
    )
    assert any(
        started_at.date() != ended_at.date() for _, started_at, ended_at, _ in expected
    )
