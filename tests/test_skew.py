"""Test joins and ordering on skewed data, where one key accounts for a third of the rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coinsift.operators.ordering import (
    with_row_number,
    with_descending_rank,
    with_preceding_max,
)
from coinsift.operators.skew import (
    find_hot_keys,
    hot_keys_by,
    join_dimension,
    measured,
    repeated_lookup,
)
from coinsift.sizes import broadcast_if_small, spread
from tests.support import (
    assert_frames_equal,
    collect_by_key,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    create_session,
)


def create_skewed_fact_df(spark, rows=6_000):
    """Create a fact table with key 7 in a third of rows, null in a sixth and other keys rare."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 500 END"
    return spark.range(rows).selectExpr("id", f"{key_expr} AS key")


def create_dimension_df(spark):
    return spark.range(400).selectExpr("id AS key", "id * 10 AS value")


def test_only_frequent_keys_are_detected_as_hot(large_spark):
    facts = create_skewed_fact_df(large_spark, rows=600_000)
    hot_keys, hot_composite_keys = hot_keys_by(facts, ["key"], ["key", "id"])
    assert set(
        collect_rows(facts.filter(hot_keys.matches()).select("key").distinct())
    ) == {(7,), (None,)}
    assert not hot_composite_keys


def test_small_table_has_no_hot_keys(spark):
    assert not find_hot_keys(create_skewed_fact_df(spark), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large_spark, how):
    facts = create_skewed_fact_df(large_spark)
    dimension = create_dimension_df(large_spark)
    salted_df = join_dimension(facts, dimension, ["key"], ["id"], how)
    assert_frames_equal(
        salted_df, facts.join(dimension, "key", how).select(salted_df.columns)
    )


@pytest.mark.parametrize(
    "types", [("int", "bigint"), ("bigint", "smallint"), ("string", "int")]
)
def test_join_key_type_coercion_matches_plain_join(large_spark, types):
    facts = create_skewed_fact_df(large_spark).selectExpr(
        "id", f"cast(key AS {types[0]}) AS key"
    )
    dimension = create_dimension_df(large_spark).selectExpr(
        f"cast(key AS {types[1]}) AS key", "value"
    )
    expected = facts.join(dimension, "key").count()
    assert (
        join_dimension(facts, dimension, ["key"], ["id"], "inner").count() == expected
    )
    with repeated_lookup(facts, ["key"], ["id"]) as join_facts:
        assert join_facts(dimension, "inner").count() == expected


def test_salting_scales_with_partition_count(spark):
    session = create_session(spark, broadcasts=False, partitions=64)
    facts = create_skewed_fact_df(session, rows=60_000)
    dimension = create_dimension_df(session)
    assert max_partition_fraction(facts.join(dimension, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(join_dimension(facts, dimension, ["key"], ["id"]))
        < 3 / 64
    )


def test_repeated_lookup_matches_plain_join(large_spark):
    facts = create_skewed_fact_df(large_spark)
    dimension = create_dimension_df(large_spark)
    with repeated_lookup(facts, ["key"], ["id"]) as join_facts:
        assert_frames_equal(
            join_facts(dimension, "inner"), dimension.join(facts, "key")
        )


def test_aggregate_is_broadcast_only_if_measured_size_is_small(spark):
    session = create_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    facts = create_skewed_fact_df(session, rows=60_000)

    def get_join_plan(key):
        return get_physical_plan(
            join_dimension(facts, measured(facts.groupBy(key).count()), [key], ["id"])
        )

    assert "BroadcastHashJoin" in get_join_plan("key")
    assert "BroadcastHashJoin" not in get_join_plan("id")


def test_keys_are_broadcast_only_up_to_the_threshold(spark):
    keys = spark.range(10**9)
    assert "Broadcast" in get_physical_plan(
        spark.range(10**9).join(broadcast_if_small(keys, 1_000), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(10**9).join(broadcast_if_small(keys, 10**7), "id")
    )


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(1_000, False), (100_000, True)]
)
def test_only_scans_with_few_row_groups_are_repartitioned(
    spark, tmp_path, monkeypatch, rows_per_group, is_shuffled
):
    monkeypatch.setattr("coinsift.sizes._LEAST_TASK_BYTES", 1_000)
    path = str(tmp_path / "with a space.parquet")
    pq.write_table(
        pa.table({"id": range(100_000)}), path, row_group_size=rows_per_group
    )
    assert (
        "Exchange" in get_physical_plan(spread(spark.read.parquet(path)))
    ) == is_shuffled


def test_row_numbers_are_consecutive_across_partitions(large_spark):
    facts = create_skewed_fact_df(large_spark).fillna(-1)
    numbered_df = with_row_number(facts, ["key", "id"], "place", start=5)
    sorted_rows = sorted(collect_rows(facts, "key", "id"))
    assert collect_by_key(numbered_df, "place", "key", "id") == dict(
        enumerate(sorted_rows, 5)
    )


def test_ties_share_a_rank_across_partitions(large_spark):
    facts = create_skewed_fact_df(large_spark, rows=600)
    df = facts.selectExpr("id", "id % 2 AS side", "nvl(key, 0) AS value")
    ranked_df = with_descending_rank(df, "side", "value", "id", "rank")
    input_rows = collect_rows(df)
    assert collect_by_key(ranked_df, "id", "rank") == {
        row_id: 1 + sum(other[1] == side and other[2] > value for other in input_rows)
        for row_id, side, value in input_rows
    }


def test_preceding_max_excludes_current_and_following_rows(large_spark):
    df = large_spark.range(200).selectExpr("id", "id * 37 % 101 + id AS value")
    values = [value for _, value in collect_rows(df)]
    actual = collect_by_key(
        with_preceding_max(df, "id", "value", "earlier"), "id", "earlier"
    )
    assert actual == {i: max(values[:i], default=None) for i in range(200)}
