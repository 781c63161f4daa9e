"""Build training sequences: toxicity filtering, exact and near deduplication, then packing.

Each stage takes a session, the previous stage's output and the corpus folder. All but the last
return a subset of their input rows unchanged, regardless of schema. Null text is treated as empty.
Empty texts are deduplicated to one row, as are repeated rows. Empty input produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinsift.llm.exact_dedup import drop_exact_duplicates
from coinsift.llm.jobs import read_table
from coinsift.llm.near_dedup import drop_near_duplicates
from coinsift.llm.packing import pack_documents
from coinsift.llm.steps import stepwise
from coinsift.llm.toxicity import drop_toxic, fit_toxicity
from coinsift.sources.scratch import materialize, tidily


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table in `sf_dir` and drop toxic documents."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir`, so executor loss
    only recomputes the current step. A checkpoint is deleted once the next stage has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with stepwise(spark) as scratch:
        for _, stage in filter_stages:
            with tidily(spark):
                docs = scratch.hold(stage(spark, docs, sf_dir), "documents")
        return materialize(final_stage(spark, docs, sf_dir))
