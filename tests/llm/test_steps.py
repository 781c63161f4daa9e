"""Results must not change when logical partitions outnumber tasks, as on a very large corpus."""

from pyspark.sql.functions import spark_partition_id

from coinsift.llm import backoff, steps
from coinsift.llm.packing import pack_documents
from tests.llm.corpus import collect_multiset, documents, random_text

ROWS = [(number, random_text(number, number, 30)) for number in range(80)]


def test_repartition_by_id_distributes_evenly_across_max_tasks(spark, monkeypatch):
    monkeypatch.setattr(steps, "MAX_TASKS", 10)
    repartitioned_df = steps.repartition_by_id(
        spark.range(1_000).selectExpr("int(id) AS part"), "part", 1_000
    )
    assert collect_multiset(repartitioned_df, spark_partition_id()) == {
        (task,): 100 for task in range(10)
    }


def test_packing_is_unchanged_when_bins_share_a_task(spark, monkeypatch):
    expected = collect_multiset(
        pack_documents(documents(spark, ROWS), capacity=64, bin_bytes=2_500)
    )
    monkeypatch.setattr(steps, "MAX_TASKS", 1)
    assert (
        collect_multiset(
            pack_documents(documents(spark, ROWS), capacity=64, bin_bytes=2_500)
        )
        == expected
    )


def test_backoff_scores_are_unchanged_when_count_shards_share_a_task(
    spark, monkeypatch
):
    expected = collect_multiset(
        backoff.compute_backoff_scores(documents(spark, ROWS), order=2)
    )
    monkeypatch.setattr(steps, "MAX_TASKS", 1)
    monkeypatch.setattr(backoff, "SHARD_NGRAMS", 100)
    assert (
        collect_multiset(
            backoff.compute_backoff_scores(documents(spark, ROWS), order=2)
        )
        == expected
    )
