"""A toxicity classifier: FTRL-proximal logistic regression on hashed n-grams and skip-grams.

Features are unigrams, word prefixes as crude stems, bigrams and 1-skip bigrams. Each task trains
on one partition of the examples, and Spark averages the resulting weights. L1 regularization
leaves only a few thousand of the 16 million weights nonzero, so the model is broadcast and scoring
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from coinsift.llm.arrays import (
    TokenizedTexts,
    combine_hashes,
    hash_words,
    mix_hashes,
    segment_ids,
    positions_in_segment,
    split_text_batches,
)
from coinsift.llm.columns import doc_id, text_or_empty
from coinsift.llm.ftrl import FtrlOptimizer, logistic
from coinsift.llm.steps import repartition_by_id, stepwise
from coinsift.sources import files
from coinsift.sources.published import current_version_dir, new_edition

# Words and stems hash to the lower half of the feature space, word pairs to the upper half.
HASH_BITS = 24
_PAIR_BUCKETS = 2 ** (HASH_BITS - 1)
_BIAS_INDEX = 0

_STEM_LETTERS = 4
_PAIR_DISTANCES = (1, 2)

# Pairs are numerous and noisy, so they are down-weighted. Values are divided by the square root of
# the text length plus `_LENGTH_OFFSET`, so that no single word dominates a very short text.
_PAIR_VALUE = _BIAS_VALUE = 0.3
_LENGTH_OFFSET = 50

# Target bytes of training text per task.
LEARNER_BYTES = 16 * 2**20


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR form: distinct indices per text, values and row offsets."""
    words = TokenizedTexts.of(texts).terms()
    word_hashes = hash_words(words.vocabulary)[words.codes]
    stem_hashes = mix_hashes(hash_words(words.prefixes(_STEM_LETTERS)))[words.codes]
    row_keys = np.arange(len(texts), dtype=np.uint64) << HASH_BITS
    word_row_keys = row_keys[segment_ids(words.offsets)]
    positions = positions_in_segment(words.offsets)
    shift = 65 - HASH_BITS
    keys = [
        row_keys | _BIAS_INDEX,
        word_row_keys | word_hashes >> shift,
        word_row_keys | stem_hashes >> shift,
    ]
    for distance in _PAIR_DISTANCES:
        pair_hashes = mix_hashes(
            combine_hashes(np.roll(word_hashes, distance), word_hashes) + distance
        )
        keys.append(
            (word_row_keys | _PAIR_BUCKETS | pair_hashes >> shift)[
                positions >= distance
            ]
        )
    keys, counts = np.unique(np.concatenate(keys).view(np.int64), return_counts=True)
    row_ids = keys >> HASH_BITS
    indices = (keys & (2**HASH_BITS - 1)).astype(np.int32)
    values = np.sqrt(counts / (words.lengths + _LENGTH_OFFSET)[row_ids]).astype(
        np.float32
    )
    values[indices >= _PAIR_BUCKETS] *= _PAIR_VALUE
    values[indices == _BIAS_INDEX] = _BIAS_VALUE
    return indices, values, row_ids.searchsorted(np.arange(len(texts) + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of up to `2 ** HASH_BITS` active feature indices and their weights."""

    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that `text` is toxic, scoring it without truncation.

        Null or empty text is scored on the bias term alone.
        """
        broadcast_model = spark.sparkContext.broadcast((self.coordinates, self.weights))

        @arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(2**HASH_BITS, np.float32)
            weights.put(*broadcast_model.value)
            for column in columns:
                margins = [np.empty(0)]
                for batch in split_text_batches(
                    [pa.record_batch({"text": column})], 2**20
                ):
                    indices, values, offsets = _extract_features(batch["text"])
                    terms = weights[indices] * values
                    margins.append(
                        np.add.reduceat(terms, offsets[:-1], dtype=np.float64)
                    )
                yield pa.array(logistic(np.concatenate(margins)))

        return toxicity(make_valid_utf8(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, replacing any previous version."""
        payload = {name: values.tolist() for name, values in vars(self).items()}
        with new_edition(spark, path) as version_dir:
            files.write_json(spark, f"{version_dir}/weights.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load the model from `path`."""
        payload = files.read_json(
            spark, f"{current_version_dir(spark, path)}/weights.json"
        )
        return cls(
            np.array(payload["coordinates"], np.int64), np.array(payload["weights"])
        )


def _train_partition(
    examples: pa.Table, optimizer: FtrlOptimizer, epochs: int, toxic_weight: float
) -> pa.Table:
    examples, features = examples.sort_by("text"), []
    for batch in split_text_batches(examples.to_batches(), 2**20):
        indices, values, offsets = _extract_features(batch["text"])
        features += (
            (indices[start:end], values[start:end]) for start, end in pairwise(offsets)
        )
    labels = examples["toxic"].to_pylist()
    rng = np.random.default_rng(0)
    shuffled_order = (i for _ in range(epochs) for i in rng.permutation(len(labels)))
    stream = (
        (*features[i], labels[i], toxic_weight ** labels[i]) for i in shuffled_order
    )
    indices, weights = optimizer.fit(stream, 2**HASH_BITS)
    return pa.table({"coordinate": indices, "weight": weights})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    epochs: int = 4,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    learner_bytes: int = LEARNER_BYTES,
) -> ToxicityModel:
    """Train on the `docs` whose `doc_id` has a `toxic` label (0 or 1) in `labels`.

    Texts are deduplicated so that a large group of duplicates cannot dominate. A text is toxic if
    any of its labels is positive. Null ids and labels are skipped, and other columns are ignored.
    With no training examples, the model scores every text 0.5.

    Args:
        max_examples: Maximum number of labelled ids to use, sampled by a hash of the id.
    """
    doc_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    labelled = texts.join(broadcast(sample), "doc_id")
    with stepwise(docs.sparkSession) as scratch:
        examples = scratch.hold(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        total_bytes, num_examples, num_toxic = examples.selectExpr(
            "ifnull(sum(octet_length(text)), 0)", "count(*)", "count_if(toxic = 1)"
        ).first()
        num_partitions = total_bytes // learner_bytes + 1
        # Partially balance the classes, so the minority is learned while clean texts still score low.
        toxic_weight = ((num_examples - num_toxic + 1) / (num_toxic + 1)) ** 0.5

        def train(partition: pa.Table) -> pa.Table:
            return _train_partition(partition, optimizer, epochs, toxic_weight)

        with_partition_id = examples.withColumn(
            "part", pmod(F.hash("text"), num_partitions)
        )
        by_partition = repartition_by_id(
            with_partition_id, "part", num_partitions
        ).groupBy("part")
        weights = by_partition.applyInArrow(train, "coordinate bigint, weight float")
        avg_weights = (
            weights.groupBy("coordinate")
            .agg(F.sum("weight") / num_partitions)
            .toArrow()
        )
    return ToxicityModel(*(column.to_numpy() for column in avg_weights.columns))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the toxicity `score` column, preserving all rows, including duplicates."""
    return docs.withColumn("score", model.score(docs.sparkSession, text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score(docs.sparkSession, text_or_empty()) < threshold)
