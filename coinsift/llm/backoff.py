"""Language-model scoring with Stupid Backoff (Brants et al., 2007), implemented with joins.

A word's score is the relative frequency of the longest observed n-gram ending with it, multiplied
by `alpha` for each context word dropped. The model stays distributed. For each order, the documents
are exploded into n-grams, a count table is aggregated from those, and the two are joined,
co-partitioned by n-gram hash. The counts are then joined back to the documents to sum the scores.

One row per word would shuffle several times the size of the corpus. Instead, n-grams are
pre-aggregated within each block of documents, which also avoids hot keys for common words, and
packed into one row per block and shard. N-grams are represented as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    try_divide,
)

from coinsift.frames import union_all
from coinsift.llm import arrays
from coinsift.llm.columns import doc_id, text_or_empty
from coinsift.llm.steps import repartition_by_id, stepwise
from coinsift.sizes import shuffle_partitions
from coinsift.sources.scratch import materialize

# Maximum expected number of n-grams per shard for one order, which bounds task memory.
SHARD_NGRAMS = 2_000_000


def _build_blocks(docs_df: DataFrame) -> DataFrame:
    """Return one row per `block` of documents, with words as `codes` into a hashed `vocabulary`."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            words = arrays.TokenizedTexts.of(batch["text"]).terms()
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "words": [len(words.codes)],
                    "offsets": [words.offsets.astype(np.int64).tobytes()],
                    "vocabulary": [arrays.hash_words(words.vocabulary).tobytes()],
                    "codes": [words.codes.astype(np.int32).tobytes()],
                }
            )

    texts_df = docs_df.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    schema = "doc_ids array<bigint>, words bigint, offsets binary, vocabulary binary, codes binary"
    return texts_df.mapInArrow(tokenize_batches, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _decode_column(
    rows: pa.RecordBatch | pa.Table, name: str, dtype: type = np.int64
) -> np.ndarray:
    return arrays.from_binary(rows[name], dtype)[0]


def _extract_ngrams(
    block: pa.RecordBatch | pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes and a mask of the words that end a complete n-gram."""
    offsets = _decode_column(block, "offsets")
    hashes = _decode_column(block, "vocabulary", np.uint64)[
        _decode_column(block, "codes", np.int32)
    ]
    is_complete = arrays.positions_in_segment(offsets) >= n - 1
    return arrays.ngram_hashes(hashes, offsets, n)[is_complete], is_complete


def _count_block_ngrams(blocks_df: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Return the sorted distinct `ngrams` and their counts (`times`) per `block` and `shard`."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            ngrams, counts = np.unique(_extract_ngrams(block, n)[0], return_counts=True)
            shard_ids = ((ngrams >> 32) * num_shards >> 32).astype(np.int32)
            shard_offsets = arrays.run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[shard_offsets[:-1]],
                    "block": pa.repeat(block["block"][0], len(shard_offsets) - 1),
                    "ngrams": arrays.to_binary(ngrams, shard_offsets),
                    "times": arrays.to_binary(counts.astype(np.int32), shard_offsets),
                }
            )

    ngrams_df = blocks_df.mapInArrow(
        count_ngrams, "shard int, block bigint, ngrams binary, times binary"
    )
    return repartition_by_id(ngrams_df, "shard", num_shards)


def _build_count_table(ngrams_df: DataFrame, num_shards: int, least: int) -> DataFrame:
    """Return the sorted `ngrams` and their `counts` per `shard`, dropping counts below `least`."""

    def aggregate_counts(rows: pa.Table) -> pa.Table:
        ngrams, inverse = np.unique(
            _decode_column(rows, "ngrams", np.uint64), return_inverse=True
        )
        counts = np.bincount(inverse, _decode_column(rows, "times", np.int32)).astype(
            np.int64
        )
        ngrams = ngrams[counts >= least].tobytes()
        counts = counts[counts >= least].tobytes()
        return pa.table(
            {"shard": rows["shard"][:1], "ngrams": [ngrams], "counts": [counts]}
        )

    counts_df = ngrams_df.groupBy("shard").applyInArrow(
        aggregate_counts, "shard int, ngrams binary, counts binary"
    )
    return repartition_by_id(counts_df, "shard", num_shards)


def _join_counts(ngrams_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace each row's n-grams with their `counts`, using 0 for those not in the count table."""

    def lookup_counts(queries: pa.Table, count_table: pa.Table) -> pa.Table:
        ngrams, offsets = arrays.from_binary(queries["ngrams"], np.uint64)
        indices = pc.index_in(
            ngrams, pa.array(_decode_column(count_table, "ngrams", np.uint64))
        )
        counts = (
            pc.take(_decode_column(count_table, "counts"), indices)
            .fill_null(0)
            .to_numpy()
        )
        counts = arrays.to_binary(counts, offsets)
        return queries.select(["shard", "block"]).append_column("counts", counts)

    cogrouped = ngrams_df.groupBy("shard").cogroup(counts_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        lookup_counts, "shard int, block bigint, counts binary"
    )


def _ngram_counts_per_word(
    block: pa.Table, block_counts: pa.Table, n: int, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word of a block, or 0 if none ends there."""
    ngrams, is_complete = _extract_ngrams(block, n)
    inverse = np.unique(ngrams, return_inverse=True)[1]
    corpus_counts = _decode_column(
        block_counts.filter(pc.field("n") == n).sort_by("shard"), "counts"
    )[inverse]
    if leave_one_out:
        doc_ngram_keys = (
            arrays.segment_ids(_decode_column(block, "offsets"))[is_complete]
            * len(ngrams)
            + inverse
        )
        _, inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        corpus_counts -= in_doc_counts[inverse]
    counts = np.zeros(len(is_complete), np.int64)
    counts[is_complete] = corpus_counts
    return counts


def _score_block(
    block: pa.Table,
    block_counts: pa.Table,
    order: int,
    alpha: float,
    total_words: int,
    leave_one_out: bool,
) -> pa.Table:
    offsets = _decode_column(block, "offsets")
    lengths = np.diff(offsets)
    doc_indices = arrays.segment_ids(offsets)
    positions = arrays.positions_in_segment(offsets)
    context_counts = total_words - leave_one_out * lengths[doc_indices]
    scores = 1 / (context_counts + 1)
    for n in range(1, order + 1):
        counts = _ngram_counts_per_word(block, block_counts, n, leave_one_out)
        scores[positions >= n - 1] *= alpha
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": lengths,
            "full_matches": np.bincount(
                doc_indices[counts > 0], minlength=len(lengths)
            ),
            "log_score": np.bincount(doc_indices, np.log(scores), len(lengths)).astype(
                np.float64
            ),
        }
    )


def _count_total_words(blocks_df: DataFrame) -> int:
    return blocks_df.agg(F.sum("words")).first()[0] or 0


def compute_backoff_scores(
    docs_df: DataFrame,
    corpus_df: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `full_matches`, `log_score` and `perplexity` for each row.

    Words are lowercased and stripped of outer punctuation. `log_score` sums the natural logarithms
    of their scores, and `full_matches` counts the words matched at the full `order`. A document's
    first words use the available context. An unseen word scores `alpha / (corpus word count + 1)`.

    A null or empty text has no words, a `log_score` of 0 and a null perplexity. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input gives an empty result.

    Args:
        corpus_df: The reference corpus for n-gram counts. By default each row is scored against all
            other rows of `docs_df` (leave-one-out), since every n-gram would otherwise match
            itself. Duplicate documents still contribute to each other's counts.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError("The order must be positive, and alpha above 0 and at most 1")
    spark = docs_df.sparkSession
    leave_one_out = corpus_df is None
    with stepwise(spark) as scratch:
        blocks_df = scratch.hold(_build_blocks(docs_df))
        corpus_blocks_df = (
            blocks_df if leave_one_out else scratch.hold(_build_blocks(corpus_df))
        )
        total_words = _count_total_words(corpus_blocks_df)
        num_shards = max(
            shuffle_partitions(spark),
            max(total_words, _count_total_words(blocks_df)) // SHARD_NGRAMS + 1,
        )
        block_count_dfs = []
        for n in range(1, order + 1):
            doc_ngrams_df = _count_block_ngrams(blocks_df, n, num_shards)
            corpus_ngrams_df = (
                doc_ngrams_df
                if leave_one_out
                else _count_block_ngrams(corpus_blocks_df, n, num_shards)
            )
            # Singleton n-grams occur in no other document, so leave-one-out can safely prune them.
            counts_df = _build_count_table(
                corpus_ngrams_df, num_shards, least=2 if leave_one_out else 1
            )
            block_count_dfs.append(
                scratch.hold(_join_counts(doc_ngrams_df, counts_df)).withColumn(
                    "n", lit(n)
                )
            )

        def score_group(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            return _score_block(
                block, block_counts, order, alpha, total_words, leave_one_out
            )

        cogrouped = blocks_df.groupBy("block").cogroup(
            union_all(block_count_dfs).groupBy("block")
        )
        schema = "doc_id bigint, n_words bigint, full_matches bigint, log_score double"
        scores_df = materialize(cogrouped.applyInArrow(score_group, schema))
    return scores_df.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))
