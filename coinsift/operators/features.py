"""Per-transaction features for detectors and models.

User, wallet and country statistics are aggregated first and then joined back. A window over the
whole group would be skewed, since one group could be a third of the table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from coinsift.functions import measures as M
from coinsift.functions.cleaning import clean_columns, clean_column
from coinsift.functions.draws import DEFAULT_SEED, Draws
from coinsift.functions.times import HOUR, to_utc_date
from coinsift.model import TRANSACTIONS
from coinsift.operators import timeline
from coinsift.operators.graph import wallet_connections
from coinsift.operators.skew import HotKeys, join_dimension, measured
from coinsift.operators.versions import get_identity_columns
from coinsift.runtime import map_concurrently

TEST_FRACTION = 0.3

_TRANSACTION_KEY = ["transaction_id"]
_EVENT_COLUMNS = [*_TRANSACTION_KEY, "user_id", "created_at"]

# Z-scores within this tolerance of 0 are reported as 0.
_Z_SCORE_EPSILON = 1e-9


def select_training_columns(tx: DataFrame) -> DataFrame:
    """Select the input columns for model training, with `is_flagged` as `label`."""
    return tx.select(
        *clean_columns("transaction_id", "user_id", "usd_amount", "risk_score"),
        clean_column("is_flagged").alias("label"),
        *clean_columns("country_code", "transaction_type"),
    )


def with_train_test_split(
    df: DataFrame,
    key: str = "transaction_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, 'train' or 'test'. The assignment depends only on the seed and the row's key."""
    is_test = Draws(seed, key).chance("split", test_fraction)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def compute_amount_baselines(tx: DataFrame) -> DataFrame:
    """Compute the count, exact sum and standard deviation of each known user's amounts."""
    return (
        tx.filter(col("user_id") != 0)
        .groupBy("user_id")
        .agg(
            M.row_count().alias("baseline_count"),
            M.total("usd_amount").alias("baseline_total"),
            M.amount_stddev().alias("baseline_deviation"),
        )
    )


def with_amount_scores(
    tx: DataFrame, baselines: DataFrame, probe: DataFrame | HotKeys | None = None
) -> DataFrame:
    """Add `amount_ratio` and `amount_z`: the amount's ratio to its user's mean, and its z-score.

    Each is null without a baseline or on division by zero. See `join_dimension` for `probe`.
    """
    count = col("baseline_count")
    total = col("baseline_total")
    amount = clean_column("usd_amount")
    # Subtract as decimals, because a large amount and its mean may differ only in the last digits.
    z_score = try_divide(
        (amount * count - total).cast("double") / count, "baseline_deviation"
    )
    scores = {
        "amount_ratio": try_divide(amount.cast("double") * count, total.cast("double")),
        "amount_z": when(F.abs(z_score) <= _Z_SCORE_EPSILON, 0.0).otherwise(z_score),
    }
    joined = join_dimension(
        tx, baselines, ["user_id"], get_identity_columns(tx, TRANSACTIONS), probe=probe
    )
    return joined.withColumns(scores).select(*tx.columns, *scores)


def amount_vs_baseline(tx: DataFrame, *extra_columns: str) -> DataFrame:
    """Score each known user's transactions against a baseline of all that user's amounts."""
    columns = clean_columns("usd_amount", *extra_columns)
    known_user_tx = tx.filter(col("user_id") != 0).select(
        *_TRANSACTION_KEY, "user_id", *columns
    )
    return with_amount_scores(known_user_tx, measured(compute_amount_baselines(tx)))


def _compute_velocity_features(tx: DataFrame, window: timedelta = HOUR) -> DataFrame:
    return timeline.with_velocity(
        timeline.filter_with_user_and_time(tx).select(_EVENT_COLUMNS), window
    )


def daily_frequency(tx: DataFrame) -> DataFrame:
    """Return each transaction with its user's transaction count for that UTC day."""
    return _compute_velocity_features(tx).select(
        *_TRANSACTION_KEY,
        "user_id",
        to_utc_date("created_at").alias("day"),
        "tx_per_day",
    )


def time_since_last(tx: DataFrame) -> DataFrame:
    """Compute the seconds since the user's previous transaction, ordered by time and then id."""
    return _compute_velocity_features(tx).select(*_EVENT_COLUMNS, "seconds_since_last")


def rolling_count(tx: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Count the user's transactions in each row's trailing `window`, including bounds and ties."""
    return _compute_velocity_features(tx, window).select(
        *_EVENT_COLUMNS, "tx_in_window"
    )


def _mean_risk_by_country(tx: DataFrame) -> DataFrame:
    return tx.groupBy(clean_columns("country_code")).agg(
        M.mean("risk_score").alias("country_risk")
    )


def country_risk(tx: DataFrame) -> DataFrame:
    """Return each transaction with the mean risk score of its origin country."""
    countries = tx.select(*_TRANSACTION_KEY, *clean_columns("country_code"))
    return join_dimension(
        countries,
        measured(_mean_risk_by_country(tx)),
        ["country_code"],
        _TRANSACTION_KEY,
    )


def transaction_features(tx: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Build amount, frequency, velocity, geographic and network features, plus the three labels.

    The statistics cover all of `tx`, including later rows. To avoid data leakage when evaluating a
    model, build its training features from the training rows only.
    """
    label_columns = ("is_flagged", "risk_score", "flag_reason")
    input_columns = (
        "user_id",
        "usd_amount",
        "created_at",
        "country_code",
        "from_wallet_id",
    )
    base = tx.select(*_TRANSACTION_KEY, *clean_columns(*input_columns, *label_columns))
    degrees = wallet_connections(tx).select(
        col("wallet_id").alias("from_wallet_id"), "out_degree", "in_degree"
    )
    aggregates = compute_amount_baselines(tx), degrees, _mean_risk_by_country(tx)
    baselines, degrees, country_risks = map_concurrently(
        tx.sparkSession, measured, aggregates
    )
    timeline_skew, (hot_wallets, hot_countries) = timeline.detect_timeline_skew(
        base, ["from_wallet_id"], ["country_code"]
    )
    features = with_amount_scores(
        timeline.with_velocity(base, window, timeline_skew),
        baselines,
        timeline_skew.users,
    )
    features = join_dimension(
        features, degrees, ["from_wallet_id"], _TRANSACTION_KEY, probe=hot_wallets
    )
    return join_dimension(
        features, country_risks, ["country_code"], _TRANSACTION_KEY, probe=hot_countries
    ).select(
        *_TRANSACTION_KEY,
        "user_id",
        "usd_amount",
        "amount_ratio",
        "amount_z",
        *timeline.VELOCITY_COLUMNS,
        "country_risk",
        "out_degree",
        "in_degree",
        *label_columns,
    )
