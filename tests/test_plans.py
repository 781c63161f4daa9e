"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re
from types import SimpleNamespace

import pytest

from coinsift.catalog import get_jobs
from coinsift.model import RECEIVED_AT, TRANSACTIONS
from coinsift.runtime import SHARED_DIR_SETTING, shared_dir
from coinsift.sync.warehouse import Replica
from tests.support import at, get_physical_plan, transactions


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("high_risk_transactions", "GreaterThan(risk_score,70.00)"),
        ("large_transactions", "GreaterThan(usd_amount,1000000.00)"),
        ("large_amount_anomalies", "GreaterThan(usd_amount,10000000.00)"),
        ("geographic_anomalies", "In(country_code, [CN,KP,RU])"),
        ("hourly_today", "GreaterThanOrEqual(created_at,"),
        ("velocity_last_hour", "GreaterThanOrEqual(created_at,"),
    ],
)
def test_predicate_is_pushed_down_to_scan(spark, small_source, name, condition):
    assert condition in get_physical_plan(get_jobs()[name](spark, small_source))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("overall_summary", "user_id usd_amount risk_score is_flagged"),
        ("country_volumes", "country_code usd_amount risk_score is_flagged"),
        ("risk_distribution", "risk_score"),
        ("rolling_hour_count", "transaction_id user_id created_at"),
        ("wallet_connections", "from_wallet_id to_wallet_id to_address"),
        ("table_counts", ""),
    ],
)
def test_unused_columns_are_pruned(spark, small_source, name, columns):
    assert get_scanned_columns(
        get_physical_plan(get_jobs()[name](spark, small_source))
    ) == set(columns.split())


@pytest.mark.parametrize(
    "name",
    [
        "high_risk_transactions",
        "large_transactions",
        "busiest_users",
        "country_volumes",
    ],
)
def test_top_n_avoids_global_sort(spark, small_source, name):
    plan = get_physical_plan(get_jobs()[name](spark, small_source))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "alert_details",
        "amount_vs_baseline",
        "country_risk_feature",
        "enrich_transactions",
        "merchant_payments",
        "orphan_keys",
        "time_since_last",
        "user_risk_profile",
    ],
)
def test_large_tables_are_not_broadcast_or_shuffled_to_single_partition(
    large_spark, small_source, name
):
    plan = get_physical_plan(get_jobs()[name](large_spark, small_source))
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)


@pytest.fixture(scope="module")
def warehouse_dir(large_spark, tmp_path_factory):
    """Build a warehouse for January to March 2025, with rollups and a recent row version in March."""
    path = str(tmp_path_factory.mktemp("warehouse"))
    replica = Replica(large_spark, path, TRANSACTIONS)
    rows = [{"created_at": at(days=days)} for days in (0, 10, 40)]
    replica.load(transactions(large_spark, rows))
    replica.rollups.build()
    replica.append(
        transactions(large_spark, [{**rows[2], "transaction_id": 3, RECEIVED_AT: at()}])
    )
    return path


def scans(plan):
    return re.findall(r"\) Scan parquet.*?ReadSchema", plan, re.DOTALL)


def test_warehouse_report_joins_only_partitions_with_recent_versions(
    large_spark, warehouse_dir
):
    plan = get_physical_plan(
        get_jobs()["high_risk_transactions"](large_spark, warehouse_dir)
    )
    unchanged_scan, updated_scan = (scan for scan in scans(plan) if "/settled/" in scan)
    assert re.search(r"PartitionFilters: .*NOT \(ym#\d+ = 202503\)", unchanged_scan)
    assert re.search(r"PartitionFilters: .*, \(ym#\d+ = 202503\)", updated_scan)
    assert all(
        "GreaterThan(risk_score" in scan for scan in (unchanged_scan, updated_scan)
    )
    assert len(re.findall(r"\) \w+Join", plan)) == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [("hourly_today", "hourly_metrics"), ("velocity_last_hour", "transactions")],
)
def test_current_period_report_prunes_to_one_month_partition(
    large_spark, warehouse_dir, name, table
):
    report_df = get_jobs()[name](large_spark, warehouse_dir)
    settled_scans = [
        scan for scan in scans(get_physical_plan(report_df)) if "/settled/" in scan
    ]
    assert settled_scans
    for scan in settled_scans:
        assert re.search(
            r"PartitionFilters: .*(, \(ym#\d+ =|>= 202503.*<=) 202503", scan
        ), scan
    assert all(
        re.search(f"/{table}/(settled|recent)/", file)
        for file in report_df.inputFiles()
    )


@pytest.mark.parametrize(
    "name", ["transaction_features", "enrich_transactions", "kyc_risk_breakdown"]
)
def test_hot_key_detection_samples_only_once(
    large_spark, awkward_source, monkeypatch, name
):
    df_class = type(large_spark.range(0))
    sample_calls = []
    original_sample = df_class.sample
    monkeypatch.setattr(
        df_class,
        "sample",
        lambda *args, **kwargs: sample_calls.append(args)
        or original_sample(*args, **kwargs),
    )
    get_jobs()[name](large_spark, awkward_source)
    assert len(sample_calls) == 1


@pytest.mark.parametrize("master", ["local-cluster[2,1,1024]", "yarn"])
def test_cluster_requires_shared_dir_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_hot_key_versions_are_partially_deduplicated_before_shuffle(
    spark, small_source
):
    plan = get_physical_plan(get_jobs()["flagged_without_alert"](spark, small_source))
    assert "row_number(), 1, Partial" in plan


def test_intermediate_results_are_written_to_shared_dir(spark, small_source):
    assert shared_dir(spark) == spark.conf.get(SHARED_DIR_SETTING)
    intermediate_files = get_jobs()["seed_wallets"](spark, small_source).inputFiles()
    assert intermediate_files
    assert all(shared_dir(spark) in path for path in intermediate_files)
