"""A recurrent model of each user's transaction sequence.

The model predicts each transaction's amount, timing, type, country and device from the user's
history and uses the prediction error as an anomaly score. It is never trained on flags.

Transactions are sorted globally by user and time, then split into fixed-length chunks. A chunk may
span several users or part of one user's history, so high-volume users do not cause task skew.
Scoring propagates the hidden state across chunks, so it matches a single pass over each user's full
history regardless of chunk boundaries. Training is data parallel: each task updates the weights on
its own shard of chunks, and Spark averages the results (McMahan et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log10,
    log1p,
    lower,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from coinsift.functions.cleaning import clean_column
from coinsift.functions.draws import DEFAULT_SEED
from coinsift.functions.times import seconds_between
from coinsift.ml.affine_scan import MAPS_SCHEMA, compute_prefix_states
from coinsift.ml.recurrent import RecurrentNetwork
from coinsift.operators.features import with_train_test_split
from coinsift.operators.ordering import with_row_number
from coinsift.operators.seeding import TRANSACTION_TYPES
from coinsift.operators.timeline import filter_with_user_and_time
from coinsift.sources import files
from coinsift.sources.published import current_version_dir, new_edition

# Transactions per chunk, and the number of preceding transactions prepended as warm-up. The warm-up
# limits how far gradients backpropagate past the start of a chunk during training.
CHUNK_LENGTH = 48
WARM_UP = 16

# The features predicted for each transaction, and the cardinality of each.
FEATURE_CARDINALITIES = {
    "amount": 18,
    "timing": 16,
    "type": len(TRANSACTION_TYPES) + 1,
    "country": 2,
    "device": 2,
}

NETWORK = RecurrentNetwork(list(FEATURE_CARDINALITIES.values()), hidden=24)

# Shard weights are averaged AVERAGING_ROUNDS times per epoch. In each round, every shard runs
# STEPS_PER_ROUND Adam steps on mini-batches of TRAIN_BATCH_SIZE chunks.
AVERAGING_ROUNDS = 4
STEPS_PER_ROUND = 40
TRAIN_BATCH_SIZE = 24
LEARNING_RATE = 0.02

# Maximum number of chunks scored at a time, to bound task memory.
SCORING_BATCH_SIZE = 256

_MIN_SHARDS = 4
_SCORED_SCHEMA = "transaction_id long, user_id long, label int, trains boolean, surprise double, aspect long"


def _encode_step(chunk_window: Window) -> Column:
    """Pack a transaction's tokens into a mixed-radix integer with bases `FEATURE_CARDINALITIES`."""

    def bucketize(value: Column, feature: str) -> Column:
        return least(floor(value), lit(FEATURE_CARDINALITIES[feature] - 1))

    def has_changed(name: str) -> Column:
        return col("follows") & (col(name) != lag(name).over(chunk_window))

    gap_seconds = seconds_between(lag("created_at").over(chunk_window), "created_at")
    tokens = [
        bucketize(log10(greatest("usd_amount", lit(1))) * 2, "amount"),
        when(col("follows"), bucketize(log1p(gap_seconds) + 1, "timing")),
        col("type"),
        has_changed("country"),
        has_changed("device"),
    ]
    code = lit(0)
    for token, base in zip(tokens, FEATURE_CARDINALITIES.values(), strict=True):
        code = code * base + coalesce(token.cast("int"), lit(0))
    return code


def build_sequence_chunks(tx: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return one row per chunk (`strip`) with its `steps`. Some users are held out from training."""

    def hash_non_empty(name: str) -> Column:
        return when(col(name) != "", xxhash64(name))

    events = filter_with_user_and_time(tx).select(
        "transaction_id",
        "user_id",
        "created_at",
        "usd_amount",
        clean_column("is_flagged").alias("label"),
        array_position(lit(list(TRANSACTION_TYPES)), lower("transaction_type")).alias(
            "type"
        ),
        hash_non_empty("country_code").alias("country"),
        hash_non_empty("device_id").alias("device"),
    )
    indexed = with_row_number(
        events, ["user_id", "created_at", "transaction_id"], "place", start=0
    )
    row_index = col("place")
    chunk_ids = sequence(
        floor(row_index / CHUNK_LENGTH), floor((row_index + WARM_UP) / CHUNK_LENGTH)
    )
    chunk_window = Window.partitionBy("strip").orderBy("place")
    step = struct(
        (row_index - col("strip") * CHUNK_LENGTH + WARM_UP).cast("int").alias("slot"),
        "follows",
        _encode_step(chunk_window).alias("code"),
        (col("split") == "train").alias("trains"),
        "transaction_id",
        "user_id",
        "label",
    )
    return (
        with_train_test_split(indexed, "user_id", seed=seed)
        .withColumn("strip", explode(chunk_ids))
        .withColumn(
            "follows", col("user_id").eqNullSafe(lag("user_id").over(chunk_window))
        )
        .withColumn("step", step)
        .groupBy("strip")
        .agg(collect_list("step").alias("steps"))
    )


def _to_padded_arrays(
    chunks: pa.ListArray,
) -> tuple[tuple[np.ndarray, np.ndarray], list[np.ndarray]]:
    """Return each step's (chunk, slot) index, and the padded tokens, carry mask and loss mask."""
    steps = chunks.flatten()
    lengths = chunks.value_lengths().to_numpy()
    indices = np.repeat(np.arange(len(chunks)), lengths), steps.field("slot").to_numpy()
    tokens = np.zeros(
        (len(chunks), WARM_UP + CHUNK_LENGTH, len(FEATURE_CARDINALITIES)), np.int64
    )
    tokens[indices] = np.transpose(
        np.unravel_index(steps.field("code"), list(FEATURE_CARDINALITIES.values()))
    )
    carry_mask, loss_mask = np.zeros((2, *tokens.shape[:2]), bool)
    carry_mask[indices] = steps.field("follows").to_numpy(zero_copy_only=False)
    loss_mask[indices] = steps.field("trains").to_numpy(zero_copy_only=False) & (
        indices[1] >= WARM_UP
    )
    return indices, [tokens, carry_mask, loss_mask]


def _iter_scoring_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).to_batches(SCORING_BATCH_SIZE)


def _with_initial_states(chunks: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add each chunk's initial hidden `state`, computed from all preceding transactions."""

    def compute_affine_maps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_scoring_batches(batches):
            _, (tokens, carry_mask, _) = _to_padded_arrays(batch["steps"])
            decay, offset = NETWORK.effect(
                weights, tokens[:, WARM_UP:], carry_mask[:, WARM_UP:]
            )
            yield pa.record_batch(
                {"link": batch["strip"], "decay": [*decay], "offset": [*offset]}
            )

    states = compute_prefix_states(
        chunks.mapInArrow(compute_affine_maps, MAPS_SCHEMA), chunks.count()
    )
    return chunks.join(states.toDF("strip", "state"), "strip")


def _train_shard(
    weights: np.ndarray, shard: pa.Table, learning_rate: float, seed: int
) -> np.ndarray:
    """Run `STEPS_PER_ROUND` Adam steps on one shard and return the updated weights."""
    _, arrays = _to_padded_arrays(shard.sort_by("strip")["steps"].combine_chunks())
    batch_indices = np.resize(
        np.random.default_rng(seed).permutation(len(shard)),
        (STEPS_PER_ROUND, TRAIN_BATCH_SIZE),
    )
    weights = weights.astype(np.float32)
    exp_avg = np.zeros_like(weights)
    exp_avg_sq = np.zeros_like(weights)
    for step, indices in enumerate(batch_indices, 1):
        gradient = NETWORK.gradient(weights, *(array[indices] for array in arrays))
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * gradient**2
        update = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - learning_rate * update
    return weights


def _train_and_average(
    sharded: DataFrame, weights: np.ndarray, learning_rate: float, seed: int
) -> np.ndarray:
    def train_local_model(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"weights": [_train_shard(weights, shard, learning_rate, seed)]}
        )

    shard_weights = sharded.groupBy("shard").applyInArrow(
        train_local_model, "weights array<float>"
    )
    # Decimal addition is associative, so the mean does not depend on task completion order.
    mean = avg(col("weight").cast("decimal(11,8)")).cast("double").alias("weight")
    exploded = shard_weights.select(posexplode("weights").alias("at", "weight"))
    return exploded.groupBy("at").agg(mean).toArrow().sort_by("at")["weight"].to_numpy()


@dataclass(frozen=True)
class SequenceModel:
    """The trained weights of `NETWORK`."""

    weights: np.ndarray

    @classmethod
    def train(
        cls, chunks: DataFrame, epochs: int = 1, seed: int = DEFAULT_SEED
    ) -> SequenceModel:
        """Fit the model on the training users in `chunks`, visiting each at least once per epoch.

        Chunks are grouped into cohorts that are scheduled round-robin, one per averaging round.
        Small datasets have fewer cohorts than rounds, so their cohorts are reused.
        """
        weights = NETWORK.initial_weights(seed)
        num_chunks = chunks.count()
        num_full_shards = math.ceil(num_chunks / (STEPS_PER_ROUND * TRAIN_BATCH_SIZE))
        num_shards = max(_MIN_SHARDS, math.ceil(num_full_shards / AVERAGING_ROUNDS))
        num_cohorts = math.ceil(num_full_shards / num_shards)
        num_partitions = min(
            num_shards, 4 * chunks.sparkSession.sparkContext.defaultParallelism
        )
        shard_id = pmod("strip", lit(num_shards)).cast("int")
        for round_index in range(epochs * AVERAGING_ROUNDS if num_chunks else 0):
            cohort = chunks.filter(
                floor(col("strip") / num_shards) % num_cohorts
                == round_index % num_cohorts
            )
            sharded = cohort.withColumn("shard", shard_id).repartitionById(
                num_partitions, "shard"
            )
            weights = _train_and_average(
                sharded, weights, LEARNING_RATE / (1 + round_index), seed + round_index
            )
        return cls(weights)

    def score(self, chunks: DataFrame) -> DataFrame:
        """Return one row per transaction with its anomaly score and least likely feature.

        `surprise` is the transaction's negative log likelihood. `anomaly_score` is 1 minus the
        geometric mean of the probabilities the model assigned to its feature values.
        """
        weights = self.weights
        passthrough_cols = ["transaction_id", "user_id", "label", "trains"]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _iter_scoring_batches(batches):
                (chunk_index, slot), (tokens, carry_mask, _) = _to_padded_arrays(
                    batch["steps"]
                )
                initial_state = np.stack(batch["state"].to_numpy(False))
                after_warm_up = slot >= WARM_UP
                nll = NETWORK.surprise(
                    weights, tokens[:, WARM_UP:], carry_mask[:, WARM_UP:], initial_state
                )
                nll = nll[chunk_index[after_warm_up], slot[after_warm_up] - WARM_UP]
                steps = batch["steps"].flatten().filter(after_warm_up)
                columns = [
                    *map(steps.field, passthrough_cols),
                    nll.sum(1),
                    nll.argmax(1),
                ]
                yield pa.record_batch(
                    columns, [*passthrough_cols, "surprise", "aspect"]
                )

        scored = _with_initial_states(chunks, weights).mapInArrow(
            score_batches, _SCORED_SCHEMA
        )
        return scored.select(
            *passthrough_cols[:3],
            when(col("trains"), "train").otherwise("test").alias("split"),
            "surprise",
            lit(list(FEATURE_CARDINALITIES))[col("aspect").cast("int")].alias(
                "least_expected"
            ),
            (1 - exp(-col("surprise") / len(FEATURE_CARDINALITIES))).alias(
                "anomaly_score"
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to `path`, replacing any previous version."""
        with new_edition(spark, path) as version_dir:
            files.write_json(
                spark, f"{version_dir}/weights.json", {"weights": self.weights.tolist()}
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SequenceModel:
        """Load the model from `path`."""
        saved = files.read_json(
            spark, f"{current_version_dir(spark, path)}/weights.json"
        )
        return cls(np.array(saved["weights"]))
