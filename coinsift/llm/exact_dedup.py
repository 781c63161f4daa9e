"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries. Spark's external sort orders each
range so that duplicates are adjacent, and each text is compared in full with the previous one.
Equality is never decided by a hash.

A boundary may fall inside a duplicate group, so large groups spread across tasks without causing
skew. The partial groups are then merged by comparing their first texts, again in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    expr,
    inline,
    isnull,
    lag,
    length,
    lit,
    replace,
    row_number,
    sha2,
    struct,
    substring,
    when,
)

from coinsift.llm.columns import count_at_most, literal_array, text_or_empty
from coinsift.llm.identity import document_key, select_kept_rows
from coinsift.llm.steps import repartition_by_id, stepwise
from coinsift.sizes import input_bytes, shuffle_partitions
from coinsift.sources.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"

# Target stored input size per range. The range limit bounds the sample and the boundary list.
RANGE_BYTES = 64 * 2**20
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 40

_BOUNDARY_PREFIX_BYTES = 16


def remove_whitespace(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    for character in WHITESPACE:
        text = replace(text, lit(character))
    return text


def _with_sort_key(docs: DataFrame) -> DataFrame:
    """Compute each row's normalised `content` and `position`, a compact range-partitioning key.

    The key concatenates a content prefix, a digest to separate texts with the same prefix, and a
    hash of the document key to salt duplicates. `family` is the unsalted part that duplicates share.
    """
    normalised = docs.select(
        document_key(),
        length(text_or_empty()).alias("chars"),
        remove_whitespace(text_or_empty()).cast("binary").alias("content"),
    ).withColumn("text_sha256", sha2("content", 256))
    content_key = concat_ws(
        " ", F.hex(substring("content", 1, _BOUNDARY_PREFIX_BYTES)), "text_sha256"
    )
    salted_key = concat("family", F.hex(F.hash("key")))
    return normalised.withColumn("family", content_key).withColumn(
        "position", salted_key
    )


def _sample_range_boundaries(docs: DataFrame) -> list[str]:
    target_ranges = max(
        shuffle_partitions(docs.sparkSession), (input_bytes(docs) or 0) // RANGE_BYTES
    )
    num_ranges = min(target_ranges, MAX_RANGES)
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(docs.count(), 1))
    sampled = _with_sort_key(docs.sample(fraction, seed=0)).select("position")
    keys = sorted(position for (position,) in sampled.collect())
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _partition_by_range(docs: DataFrame) -> DataFrame:
    """Give each `range` its own partition. `divided` flags groups that may span a boundary."""
    boundaries = _sample_range_boundaries(docs)
    range_id = count_at_most(boundaries, "string", col("position"))
    range_bounds = F.slice(
        literal_array(["", *boundaries], "string"), col("range") + 1, 2
    )
    spans_boundary = exists(
        range_bounds, lambda boundary: boundary.startswith(col("family"))
    )
    rows = (
        _with_sort_key(docs)
        .withColumn("range", range_id)
        .withColumn("divided", spans_boundary)
    )
    return repartition_by_id(
        rows.drop("family", "position"), "range", len(boundaries) + 1
    )


def _label_duplicate_runs(rows: DataFrame) -> DataFrame:
    """Number each `run` of consecutive duplicates and flag the row to keep as its `head`."""
    sort_window = Window.partitionBy("range").orderBy(
        "content", desc("chars"), asc_nulls_last("key.doc_id"), "key.text_hash"
    )
    is_head = ~col("content").eqNullSafe(lag("content").over(sort_window))
    ranked = rows.withColumns(
        {"place": row_number().over(sort_window), "head": is_head}
    )
    pruned = ranked.withColumn("content", expr("if(head AND divided, content, NULL)"))
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    return pruned.withColumn(
        "run", count_if("head").over(cumulative_window)
    ).withColumns(
        {
            "run_size": count("*").over(run_window),
            "head_id": F.max(when(col("head"), col("key.doc_id"))).over(run_window),
        }
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return the group's `best` head and `whole_size` per boundary run (at most two per range)."""
    priority = struct(
        -col("chars"), isnull("head_id"), "head_id", "key.text_hash", "range"
    )
    groups = (
        runs.filter("head AND divided")
        .groupBy("content")
        .agg(
            F.min(priority).alias("best"),
            F.sum("run_size").alias("whole_size"),
            collect_list(struct("range", "run")).alias("parts"),
        )
    )
    return groups.select(inline("parts"), "best", "whole_size")


def _build_dedup_decisions(docs: DataFrame) -> DataFrame:
    with stepwise(docs.sparkSession):
        runs = materialize(_label_duplicate_runs(_partition_by_range(docs)))
    merged = runs.join(broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left")
    return merged.selectExpr(
        "key",
        "key.doc_id",
        "if(divided, best.head_id, head_id) AS keep_id",
        "if(divided, whole_size, run_size) AS group_size",
        "head AND (NOT divided OR best.range = range) AS kept",
        "text_sha256",
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised `text_sha256` per row.

    Texts of any length are duplicates if they are equal after removing whitespace; null, empty and
    blank texts form one group. The row with the most characters is kept, with ties broken by the
    smallest id (nulls last). Repeated rows are counted separately, and exactly one row per group
    is `kept`. Other columns are ignored, and empty input returns an empty result.
    """
    return _build_dedup_decisions(docs).drop("key")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their columns."""
    return select_kept_rows(docs, _build_dedup_decisions(docs))
