"""Test that shards are balanced, slots are contiguous and few edges cross shards."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import Row

from coinsift.frames import from_rows
from coinsift.llm import jobs
from coinsift.llm.sharding import (
    assign_shards,
    select_move_batches,
    compute_balanced_shares,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, random_text
from tests.support import collect_by_key, read_table, collect_rows


def assert_balanced_and_contiguous(sharded, num_shards):
    rows = collect_rows(
        sharded.selectExpr("shard", "slot", "octet_length(ifnull(text, '')) + 1")
    )
    mean_shard_size = sum(row[2] for row in rows) / num_shards
    max_doc_size = max(row[2] for row in rows)
    assert {row[0] for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row[0] == shard]
        assert sorted(row[1] for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row[2] for row in shard_rows) <= max(
            1.01 * mean_shard_size, mean_shard_size + max_doc_size
        )


def test_job_balances_shard_sizes_and_colocates_duplicates(spark, source):
    assignments = jobs.balanced_shards(spark, source).toArrow().to_pandas()
    joined = assignments.merge(
        read_table(source, "documents").to_pandas(), validate="one_to_one"
    )
    assert len(joined) == len(read_table(source, "documents"))
    assert list(joined.text_crc32) == [
        zlib.crc32(text.encode()) for text in joined.text
    ]
    assert list(joined["size"]) == [len(text.encode()) + 1 for text in joined.text]
    shard_sizes = joined.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 8
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= joined["size"].max()
    assert joined.groupby("text").shard.nunique().max() == 1


def test_edge_case_rows_keep_columns_and_are_written_in_slot_order(spark, out):
    rows = EDGE_CASE_ROWS + [(n, random_text(n, 3_000)) for n in range(100)]
    docs = documents(spark, rows)
    sharded = assign_shards(docs, 3)
    assert set(sharded.columns) == set(docs.columns)
    assert collect_multiset(sharded, "doc_id", "text", "node") == Counter(
        (*row, "node") for row in rows
    )
    assert_balanced_and_contiguous(sharded, 3)
    write_shards(sharded, out)
    slots = pq.read_table(f"{out}/shard=1")["slot"].to_pylist()
    assert slots == list(range(sharded.where("shard = 1").count()))


def test_oversized_group_fills_one_shard_and_keeps_shards_balanced(large_spark):
    rows = [(n, random_text(n if n % 3 else -1, 20)) for n in range(1_200)]
    sharded = assign_shards(documents(large_spark, rows), 8)
    assert_balanced_and_contiguous(sharded, 8)
    assert (
        max(collect_multiset(sharded.where("doc_id % 3 = 0"), "shard").values())
        > 0.9 * 1_200 / 8
    )


def test_heavily_duplicated_row_is_spread_across_shards(large_spark):
    rows = [
        (n, random_text(n, 20)) if n % 3 else (None, random_text(-1, 20))
        for n in range(1_200)
    ]
    docs = documents(large_spark, rows)
    sharded = assign_shards(docs, 8)
    assert collect_multiset(sharded, "doc_id", "text") == Counter(rows)
    assert_balanced_and_contiguous(sharded, 8)
    assert collect_multiset(assign_shards(docs.repartition(3), 8)) == collect_multiset(
        sharded
    )


def test_label_propagation_colocates_communities(spark):
    edges = [(a, b) for a in range(400) for b in range(a + 1, a // 5 * 5 + 5)]
    edges_df = from_rows(
        spark, [*edges, (1, 0), (1, 1), (None, 2), (3, 999)], "a int, b int"
    )
    sharded = assign_shards(
        documents(spark, [(n, f"{n:03}") for n in range(400)]), 4, edges_df
    )
    assert_balanced_and_contiguous(sharded, 4)
    shard_by_doc = collect_by_key(sharded, "doc_id", "shard")
    # Hash partitioning would cut about 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.1 * len(edges)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()


def test_full_shards_allow_swaps_but_reject_one_way_moves():
    forward_move, reverse_move = (
        Row(lot=n, shard=n, target=1 - n, size=4, gain=2) for n in (0, 1)
    )
    low_gain_move = Row(lot=2, shard=0, target=1, size=4, gain=1)
    assert sorted(
        select_move_batches(
            [forward_move, reverse_move, low_gain_move], [10, 10], capacity=10
        )
    ) == [0, 1]
    assert select_move_batches([forward_move], [10, 10], capacity=10) == []


def test_balancing_skips_shard_already_above_target_size():
    assert compute_balanced_shares([0, 50, 4], 10) == [7, 0, 3]
