"""A scorecard that predicts which transactions will be flagged.

The model is a logistic regression over binned features. Binning captures sharp thresholds and
reduces any number of transactions to one count per combination of bins. The optimizer iterates over
those counts, so the transactions are read only once.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log10,
    log2,
    when,
)

from coinsift.functions.cleaning import clean_columns, clean_column
from coinsift.ml.encoding import FeatureEncoding
from coinsift.operators.anomalies import DEFAULT_RULES
from coinsift.operators.timeline import with_velocity
from coinsift.sources import files
from coinsift.sources.published import current_version_dir, new_edition
from coinsift.sources.scratch import ScratchSpace

FEATURES = ("amount_band", "is_round", "pace_band", "country_code", "transaction_type")

# Strength of the L2 prior that shrinks each bin's coefficient towards 0, in transactions.
PRIOR_STRENGTH = 2.0

_CELLS_PER_TASK = 200_000
_TOLERANCE = 1e-4


def build_binned_features(transactions: DataFrame) -> DataFrame:
    """Return each transaction's timestamp, `label` and `FEATURES`, without look-ahead.

    Amounts use half-decade log bins. The trailing-hour count is exact up to 8, then log2-binned.
    """
    input_cols = ("transaction_id", "user_id", "created_at", "usd_amount", "is_flagged")
    velocity_df = with_velocity(
        transactions.select(*input_cols, "country_code", "transaction_type")
    )
    tx_count = coalesce("tx_in_window", lit(0))
    bin_exprs = {
        "amount_band": floor(log10(greatest(clean_column("usd_amount"), lit(1))) * 2),
        "is_round": DEFAULT_RULES.row_rules()["round_amount"].eqNullSafe(True),
        "pace_band": when(tx_count <= 8, tx_count).otherwise(ceil(log2(tx_count)) + 5),
    }
    return velocity_df.select(
        "transaction_id",
        "created_at",
        clean_column("is_flagged").alias("label"),
        *(expr.cast("string").alias(name) for name, expr in bin_exprs.items()),
        *clean_columns("country_code", "transaction_type"),
    )


@dataclass(frozen=True)
class Scorecard:
    """Models a flag's log odds as `intercept` plus the `points` at a row's `encoding` indices."""

    encoding: FeatureEncoding
    intercept: float
    points: list[float]

    @classmethod
    def train(cls, binned: DataFrame) -> Scorecard:
        """Fit on `build_binned_features` output. If a class is missing, fit only the base rate."""
        with ScratchSpace(binned.sparkSession) as scratch:
            bin_counts = scratch.hold(binned.groupBy(*FEATURES, "label").count())
            label_counts = dict(
                bin_counts.groupBy("label").agg(F.sum("count")).collect()
            )
            encoding = FeatureEncoding.learn(bin_counts, (), FEATURES)
            if len(label_counts) < 2:
                return cls(
                    encoding,
                    math.log(
                        (label_counts.get(1, 0) + 0.5) / (label_counts.get(0, 0) + 0.5)
                    ),
                    [],
                )
            # Fix the partitioning and row order so the optimizer's sums and result are deterministic.
            num_partitions = math.ceil(bin_counts.count() / _CELLS_PER_TASK)
            vectors = encoding.with_vector(bin_counts, FEATURES).repartition(
                num_partitions, *FEATURES
            )
            sorted_vectors = vectors.sortWithinPartitions(*FEATURES, "label")
            model = LogisticRegression(
                weightCol="count",
                regParam=PRIOR_STRENGTH / sum(label_counts.values()),
                standardization=False,
                tol=_TOLERANCE,
            ).fit(
                sorted_vectors.withColumn("features", array_to_vector(col("features")))
            )
        return cls(encoding, model.intercept, model.coefficients.toArray().tolist())

    def with_probability(self, binned: DataFrame) -> DataFrame:
        """Add `flag_probability`. Feature values unseen in training contribute no points."""
        points = from_json(lit(json.dumps(self.points)), "array<double>")
        contributions = (
            coalesce(get(points, index), lit(0.0)) for index in self.encoding.positions
        )
        probability = 1 / (1 + exp(-sum(contributions, lit(self.intercept))))
        indexed = self.encoding.with_positions(binned, ["transaction_id"])
        return indexed.select(*binned.columns, probability.alias("flag_probability"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorecard to `path`, replacing any previous version."""
        weights = {"intercept": self.intercept, "points": self.points}
        with new_edition(spark, path) as version_dir:
            self.encoding.save(version_dir)
            files.write_json(spark, f"{version_dir}/scorecard.json", weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        """Load the scorecard from `path`."""
        version_dir = current_version_dir(spark, path)
        weights = files.read_json(spark, f"{version_dir}/scorecard.json")
        return cls(FeatureEncoding.load(spark, version_dir), **weights)
