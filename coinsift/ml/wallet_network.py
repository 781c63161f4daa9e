"""A graph neural network that scores how likely a wallet is to take part in flagged transactions.

The model follows SIGN (Frasca et al., 2020). Message passing is precomputed once with joins and
aggregations over the full graph; an MLP is then trained on each wallet's node and neighbourhood
features. There is no neighbour sampling, and training needs no further joins. Flags are used only
as labels, so test labels cannot leak through neighbour features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    posexplode,
)

from coinsift.functions import measures as M
from coinsift.functions.cleaning import clean_column
from coinsift.functions.draws import DEFAULT_SEED
from coinsift.model import WALLETS
from coinsift.operators.anomalies import DEFAULT_RULES
from coinsift.operators.features import with_train_test_split
from coinsift.operators.graph import get_neighbours
from coinsift.operators.skew import repeated_lookup
from coinsift.sources.published import current_version_dir, new_edition
from coinsift.sources.scratch import ScratchSpace, materialize

HOPS = 2
HIDDEN = 8
MAX_ITERATIONS = 25

_NON_FEATURE_COLUMNS = ("wallet_id", "label", "split")


def _log(value: Column) -> Column:
    return log1p(greatest(value.cast("double"), lit(0.0)))


def _build_node_features(tx: DataFrame, wallets: DataFrame) -> DataFrame:
    is_sender = col("side") == 0
    amount = col("usd_amount")
    rules = DEFAULT_RULES.row_rules()
    endpoints = posexplode(array("from_wallet_id", "to_wallet_id")).alias(
        "side", "wallet_id"
    )
    activity = (
        tx.select("*", endpoints)
        .filter(col("wallet_id") != 0)
        .groupBy("wallet_id")
        .agg(
            (M.flagged_count() > 0).cast("int").alias("label"),
            _log(count_if(is_sender)).alias("sent"),
            _log(count_if(~is_sender)).alias("received"),
            _log(F.sum(amount)).alias("volume"),
            _log(F.max(amount)).alias("largest"),
            _log(count_if(rules["geographic"])).alias("watched"),
            _log(count_if(rules["round_amount"])).alias("even_sums"),
        )
    )
    wallet_attributes = wallets.select(
        "wallet_id",
        lit(1.0).alias("registered"),
        _log(col("balance")).alias("balance"),
        (clean_column("wallet_type", WALLETS) == "hot").cast("double").alias("hot"),
        clean_column("is_active", WALLETS).cast("double").alias("active"),
    )
    return activity.join(wallet_attributes, "wallet_id", "full").fillna(0)


def build_neighbourhood_features(
    tx: DataFrame, wallets: DataFrame, hops: int = HOPS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each wallet's `label`, `split`, node features and mean neighbour features per hop.

    Includes every wallet that appears in `wallets` or `tx`.
    """
    with ScratchSpace(tx.sparkSession) as scratch:
        features = scratch.hold(_build_node_features(tx, wallets))
        feature_cols = [
            name for name in features.columns if name not in _NON_FEATURE_COLUMNS
        ]
        messages = features.drop("label")
        edges = scratch.hold(get_neighbours(tx))
        with repeated_lookup(edges, ["wallet_id"], ["neighbour"]) as join_edges:
            for hop in range(1, hops + 1):
                messages = scratch.hold(
                    join_edges(messages, "inner")
                    .groupBy(col("neighbour").alias("wallet_id"))
                    .agg(*(F.round(avg(name), 6).alias(name) for name in feature_cols))
                )
                hop_features = messages.withColumnsRenamed(
                    {name: f"{name}_hop{hop}" for name in feature_cols}
                )
                features = features.join(hop_features, "wallet_id", "left")
        return materialize(
            with_train_test_split(features.fillna(0), "wallet_id", seed=seed)
        )


def train(features: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel | None:
    """Fit the model on the training split, or return None if that split is empty."""
    train_df = features.filter(col("split") == "train")
    if train_df.isEmpty():
        return None
    feature_cols = [
        name for name in features.columns if name not in _NON_FEATURE_COLUMNS
    ]
    layers = [len(feature_cols), HIDDEN, 2]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        MultilayerPerceptronClassifier(
            layers=layers, maxIter=MAX_ITERATIONS, seed=seed
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def save(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, including its scaler, to `path`, replacing any previous version."""
    with new_edition(spark, path) as version_dir:
        model.save(version_dir)


def load(spark: SparkSession, path: str) -> PipelineModel:
    """Load the fitted pipeline from `path`."""
    return PipelineModel.load(current_version_dir(spark, path))


def score(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each wallet's `label`, `split` and `risk_probability` (0.5 if `model` is None)."""
    if model is None:
        return features.select(
            *_NON_FEATURE_COLUMNS, lit(0.5).alias("risk_probability")
        )
    risk = vector_to_array("probability")[1].alias("risk_probability")
    return model.transform(features).select(*_NON_FEATURE_COLUMNS, risk)
