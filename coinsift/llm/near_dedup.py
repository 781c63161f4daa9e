"""Near-duplicate detection with HyperMinHash sketches, verified against the full shingle sets.

1. Sketch each text. Identical shingle sets collapse into one node, so copies add no comparisons.
2. Compare the sketches of nodes that share an LSH band. Pairs whose corrected Jaccard estimate is
   near or above the threshold are merged into candidate clusters.
3. Re-read only the texts in candidate clusters and link them by exact Jaccard similarity.
4. Take the connected components of those edges as the duplicate clusters.

Bucket and candidate cluster sizes are not capped; see `tiles`. Sketches can only cause false
negatives, about 1 in 100,000 for pairs exactly at the threshold. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from coinsift.llm import arrays, hyperminhash
from coinsift.llm.identity import document_key, select_kept_rows, join_documents_by_key
from coinsift.llm.steps import stepwise
from coinsift.llm.tiles import BLOCK_MEMBERS, Matcher, find_spanning_edges
from coinsift.operators.components import label_connected_components
from coinsift.operators.skew import join_dimension
from coinsift.sources.scratch import materialize


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A too-short text forms one shingle."""
    tokens = arrays.TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = arrays.hash_words(tokens.vocabulary)[tokens.codes]
    shingles = arrays.mix_hashes(
        arrays.ngram_hashes(hashes, tokens.offsets, shingle_words)
    )
    shingle_sets = []
    for doc_shingles in np.split(shingles, tokens.offsets[1:-1]):
        full_shingles = np.sort(
            doc_shingles[min(len(doc_shingles), shingle_words) - 1 :]
        )
        shingle_sets.append(full_shingles[arrays.run_offsets(full_shingles)[:-1]])
    return shingle_sets


def _sketch_documents(
    docs: DataFrame, shingle_words: int, band_width: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            sizes = [len(s) for s in shingle_sets]
            row_offsets = np.arange(len(shingle_sets) + 1)
            registers = hyperminhash.compute_sketches(
                np.concatenate(shingle_sets), arrays.lengths_to_offsets(sizes)
            )
            bands = hyperminhash.band_keys(registers, band_width)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": sizes,
                    "digest": [xxhash.xxh3_128_digest(s) for s in shingle_sets],
                    "registers": arrays.to_binary(
                        registers, row_offsets * registers.shape[1]
                    ),
                    "bands": pa.ListArray.from_arrays(
                        row_offsets * bands.shape[1], bands.ravel()
                    ),
                }
            )

    return docs.select(document_key(), "text").mapInArrow(
        sketch_batches,
        "key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, digest binary, "
        "registers binary, bands array<bigint>",
    )


def _make_sketch_matcher(tile: pa.RecordBatch, bar: float) -> Matcher:
    registers = arrays.from_binary(tile["registers"], np.uint16)[0].reshape(
        len(tile), -1
    )
    sizes = tile["n_shingles"].to_numpy()
    return lambda row, other_rows: hyperminhash.meets_jaccard_threshold(
        bar, registers[row], sizes[row], registers[other_rows], sizes[other_rows]
    )


def _make_exact_matcher(
    tile: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> Matcher:
    shingle_sets = compute_shingle_sets(tile["text"], shingle_words)
    sizes = np.array([len(s) for s in shingle_sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Drop shingles found in only one text of the tile, since they cannot be in any intersection.
    shared_ids = [
        ids[doc_freq[ids] > 1] for ids in np.split(shingle_ids, sizes.cumsum()[:-1])
    ]
    max_overlap = np.array([len(ids) for ids in shared_ids])

    def meets_threshold(
        overlap: np.ndarray, row: int, other_rows: np.ndarray
    ) -> np.ndarray:
        union = sizes[row] + sizes[other_rows] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    def match_rows(row: int, other_rows: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            np.minimum(max_overlap[row], max_overlap[other_rows]), row, other_rows
        )
        if len(candidates := other_rows[is_match]):
            has_shingle = np.zeros(len(doc_freq), bool)
            has_shingle[shared_ids[row]] = True
            overlap = np.array(
                [np.count_nonzero(has_shingle[shared_ids[i]]) for i in candidates]
            )
            is_match[is_match] = meets_threshold(overlap, row, candidates)
        return is_match

    return match_rows


def _cluster_duplicates(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    docs = docs.select("doc_id", col("text").cast("string"))
    sketch_matcher = partial(
        _make_sketch_matcher, bar=hyperminhash.estimate_lower_bound(threshold)
    )
    exact_threshold = Fraction(threshold).limit_denominator()
    exact_matcher = partial(
        _make_exact_matcher, shingle_words=shingle_words, threshold=exact_threshold
    )
    with stepwise(docs.sparkSession) as scratch:
        sketched = _sketch_documents(
            docs, shingle_words, hyperminhash.choose_band_width(threshold)
        )
        rows = scratch.hold(sketched.withColumn("node", monotonically_increasing_id()))
        sort_key = struct(
            isnull("key.doc_id"), "key", "node", "n_shingles", "registers", "bands"
        )
        representatives = (
            rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min(sort_key).alias("first"))
        )
        node_columns = [f"first.{name}" for name in rows.columns if name != "digest"]
        nodes = scratch.hold(representatives.select("digest", *node_columns))

        lsh_buckets = nodes.selectExpr("explode(bands) AS group", "node", "0 AS bytes")
        sketches = nodes.select("node", "n_shingles", "registers")
        candidate_edges = find_spanning_edges(
            lsh_buckets, sketches, sketch_matcher, scratch, block_members
        )
        candidates = nodes.select("node", "key").join(
            label_connected_components(candidate_edges, scratch), "node"
        )

        texts = join_documents_by_key(docs, candidates).selectExpr(
            "node", "label AS group", "row.text"
        )
        texts = scratch.hold(texts.withColumn("bytes", octet_length("text")))
        payloads = texts.select("node", "text")
        verified_edges = find_spanning_edges(
            texts, payloads, exact_matcher, scratch, block_members
        )

        labelled = nodes.join(
            label_connected_components(verified_edges, scratch), "node", "left"
        )
        labelled = labelled.selectExpr(
            "digest", "key.doc_id", "ifnull(label, node) AS label"
        )
        labelled = scratch.hold(labelled)
        component_ids = labelled.groupBy("label").agg(
            F.min("doc_id").alias("component_id")
        )
        clusters = join_dimension(
            labelled, component_ids, ["label"], ["digest"]
        ).select("digest", "component_id")
        return materialize(
            join_dimension(
                rows.drop("registers", "bands"), clusters, ["digest"], ["node"]
            )
            .selectExpr("key", "key.doc_id", "n_shingles", "component_id")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
            .withColumn("kept", expr("doc_id <=> component_id"))
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and the `kept` flag for each row.

    The full text is tokenised on ASCII whitespace, with only A to Z lower-cased. Two texts are
    linked if the Jaccard similarity of their shingles is at least `threshold`. `component_id` is
    the smallest id in the connected component, and rows with that id are `kept`.

    Null and blank texts never match. Duplicate rows are preserved. Null ids sort last, so they are
    kept only in clusters with no non-null id. Other columns are ignored, and empty input returns an
    empty result.
    """
    return _cluster_duplicates(docs, shingle_words, threshold, block_members).drop(
        "key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the full rows that `find_near_duplicates` marks as `kept`, one per document key."""
    return select_kept_rows(docs, _cluster_duplicates(docs, shingle_words, threshold))
