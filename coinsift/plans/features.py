"""Feature tables for model training.

Jobs that compute a single feature from user history return only transactions that have a sender
and, for time-based features, a timestamp.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from coinsift.functions.draws import DEFAULT_SEED
from coinsift.functions.times import HOUR
from coinsift.inputs import read_transactions
from coinsift.ml.encoding import FeatureEncoding
from coinsift.operators import features
from coinsift.runtime import output_dir
from coinsift.sources.published import new_edition, publish
from coinsift.sources.scratch import tidily


def ml_export(
    spark: SparkSession,
    source_dir: str,
    *,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish seven cleaned training columns per transaction, using the flag as `label`."""
    training_df = features.select_training_columns(read_transactions(spark, source_dir))
    return publish(training_df, f"{output_dir(spark, out_dir)}/ml_export", file_format)


def time_since_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the seconds since the user's previous transaction, or null for their first."""
    return features.time_since_last(read_transactions(spark, source_dir))


def daily_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the user's transaction count for the same UTC day."""
    return features.daily_frequency(read_transactions(spark, source_dir))


def amount_vs_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add each amount's ratio to the user's mean and its per-user z-score."""
    return features.amount_vs_baseline(read_transactions(spark, source_dir))


def rolling_hour_count(
    spark: SparkSession, source_dir: str, *, window: timedelta = HOUR
) -> DataFrame:
    """Add the user's transaction count over the trailing `window` ending at each transaction."""
    return features.rolling_count(read_transactions(spark, source_dir), window)


def country_risk_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the average risk of transactions from the same country."""
    return features.country_risk(read_transactions(spark, source_dir))


def transaction_features(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish amount, velocity, country and wallet features in one table, with the three labels."""
    with tidily(spark):
        features_df = features.transaction_features(
            read_transactions(spark, source_dir)
        )
        return publish(
            features_df, f"{output_dir(spark, out_dir)}/transaction_features"
        )


def feature_matrix(
    spark: SparkSession, source_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Encode each transaction as a vector of user, amount, and one-hot encoded country and type.

    The encoding is saved so that new data can be encoded consistently. The risk score is excluded
    to avoid label leakage.
    """
    training_df = features.select_training_columns(read_transactions(spark, source_dir))
    with tidily(spark), new_edition(
        spark, f"{output_dir(spark, out_dir)}/encoding"
    ) as encoding_dir:
        FeatureEncoding.learn(training_df).save(encoding_dir)
    encoded_df = FeatureEncoding.load(spark, encoding_dir).with_vector(
        training_df, ["transaction_id"]
    )
    return encoded_df.select("transaction_id", "label", "features")


def holdout_split(
    spark: SparkSession,
    source_dir: str,
    *,
    test_share: float = features.TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each transaction to 'train' or 'test' by hashing its id, so the split is stable."""
    training_df = features.select_training_columns(read_transactions(spark, source_dir))
    labels = training_df.select("transaction_id", "label")
    return features.with_train_test_split(labels, "transaction_id", test_share, seed)
