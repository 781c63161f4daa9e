"""Test the distribution, integrity and reproducibility of generated data."""

import math
from datetime import timedelta

import pytest

from coinsift.model import ENTITIES, TRANSACTIONS, USERS, WALLETS
from coinsift.operators import seeding as generators
from coinsift.operators.anomalies import AnomalyRules, anomalies_report
from coinsift.operators.quality import duplicate_keys
from coinsift.plans import AS_OF, seeding
from coinsift.sources.exchange import Source
from coinsift.sources.published import read_published
from coinsift.sync.seeded import SeededDatabase
from tests.support import (
    assert_frames_equal,
    collect_by_key,
    read_table,
    collect_rows,
    write_source,
)


def assert_matches_distribution(values, probabilities):
    """Assert that frequencies approximate `probabilities`; a list implies equal probabilities."""
    if not isinstance(probabilities, dict):
        probabilities = dict.fromkeys(probabilities, 1 / len(probabilities))
    counts = values.value_counts(dropna=False)
    sample_size = len(values)
    assert set(counts.index) <= set(probabilities)
    for value, probability in probabilities.items():
        assert (
            abs(counts.get(value, 0) - probability * sample_size)
            <= 2.5 * math.sqrt(sample_size) + 1
        )


def assert_uniform_distribution(values, low, high):
    assert low <= values.min() <= values.max() <= high
    assert_matches_distribution(
        ((values - low) / (high - low) * 10).astype(int).clip(upper=9), range(10)
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def owners(source):
    wallets = read_table(source, "src_wallets").to_pandas().dropna(subset="user_id")
    return dict(zip(wallets.wallet_id, wallets.user_id, strict=True))


def test_seed_users(spark, source):
    users = to_pandas(seeding.seed_users(spark, source)).set_index("user_id")
    assert sorted(users.index) == list(
        range(1, len(read_table(source, "src_users")) + 1)
    )
    assert list(users.loc[7][:3]) == ["user_7", "user7@exchange.example", "User 7"]
    assert_matches_distribution(users.country_code, generators.HOME_COUNTRIES)
    assert_matches_distribution(users.kyc_level, ["basic", "intermediate", "advanced"])
    assert_matches_distribution(users.is_verified, {True: 0.7, False: 0.3})
    assert_uniform_distribution(users.risk_score.astype(float), 0, 100)


def test_generated_columns_are_statistically_independent(spark):
    users = generators.generate_users(spark, 200_000)
    groups = users.groupBy(
        "country_code", "kyc_level", (users.risk_score / 25).cast("int") % 4
    )
    counts = [row["count"] for row in groups.count().collect()]
    expected = 200_000 / 120
    # With 119 degrees of freedom, the chi-squared statistic exceeds 190 once in 25,000 trials.
    assert sum((count - expected) ** 2 / expected for count in counts) < 190


def test_seed_wallets(spark, source):
    wallets = to_pandas(seeding.seed_wallets(spark, source)).sort_values(
        ["user_id", "wallet_no"]
    )
    assert set(wallets.user_id) == set(
        read_table(source, "src_users")["user_id"].to_pylist()
    )
    assert list(wallets.wallet_id) == list(range(1, len(wallets) + 1))
    assert list(wallets.wallet_no) == list(wallets.groupby("user_id").cumcount() + 1)
    assert wallets.wallet_address.is_unique
    assert wallets.wallet_address.str.fullmatch("0x[0-9a-f]{32}").all()
    assert_matches_distribution(wallets.groupby("user_id").size(), range(1, 6))
    assert_matches_distribution(wallets.wallet_type, ["hot", "cold"])
    assert_matches_distribution(wallets.currency, generators.CURRENCIES)
    assert_uniform_distribution(wallets.balance.astype(float), 0, 10_000)


def test_seed_transactions(spark, source, owners):
    tx = to_pandas(seeding.seed_transactions(spark, source))
    assert sorted(tx.transaction_id) == list(range(1, 4 * len(owners) + 1))
    assert tx.transaction_hash.is_unique
    assert (tx.from_wallet_id.map(owners) == tx.user_id).all()
    assert not tx.is_flagged.any()
    assert_matches_distribution(tx.from_wallet_id, list(owners))
    assert_matches_distribution(tx.transaction_type, generators.TRANSACTION_TYPES)
    assert_matches_distribution(
        tx.status.fillna(""), {"completed": 0.1, "pending": 0.1, "failed": 0.1, "": 0.7}
    )
    assert_uniform_distribution(tx.amount.astype(float), 0.001, 1_000.001)
    assert_uniform_distribution(tx.usd_amount.astype(float), 10, 50_010)
    assert_uniform_distribution(tx.risk_score.astype(float), 0, 30)
    assert_uniform_distribution(tx.created_at, AS_OF - timedelta(days=30), AS_OF)


def test_injected_anomalies_are_appended_without_changing_existing_rows(
    spark, source, owners, out
):
    existing_df = Source(spark, source).snapshot(TRANSACTIONS)
    count, max_id = existing_df.selectExpr("count(*)", "max(transaction_id)").first()
    tx = to_pandas(seeding.inject_labelled_anomalies(spark, source, out_dir=out))
    assert sorted(tx.transaction_id) == list(
        range(max_id + 1, max_id + 1 + count // 10)
    )
    assert (tx.from_wallet_id.map(owners) == tx.user_id).all()
    constant_columns = tx[
        ["currency", "transaction_type", "status", "confirmations", "is_flagged"]
    ]
    assert constant_columns.drop_duplicates().values.tolist() == [
        ["BTC", "withdrawal", "completed", 6, True]
    ]
    assert_matches_distribution(tx.country_code, ["US", "RU", "CN", "KP"])
    assert_uniform_distribution(tx.amount.astype(float), 50_000, 1_000_000)
    assert_uniform_distribution(tx.usd_amount.astype(float), 2_000_000, 52_000_000)
    assert_uniform_distribution(tx.risk_score.astype(float), 70, 100)
    assert_uniform_distribution(tx.created_at, AS_OF - timedelta(days=7), AS_OF)
    published_df = read_published(spark, f"{out}/labelled_transactions")
    assert_frames_equal(published_df.where(f"transaction_id <= {max_id}"), existing_df)
    injected_df = published_df.where(f"transaction_id > {max_id}")
    assert injected_df.join(existing_df, "transaction_hash").isEmpty()


def test_each_injected_pattern_is_detected_by_its_rule(spark, source, out):
    injected_df = seeding.inject_anomaly_patterns(spark, source, out_dir=out)
    published_df = read_published(spark, f"{out}/patterned_transactions")
    assert duplicate_keys(
        published_df.join(injected_df, "transaction_id", "semi"), TRANSACTIONS
    ).isEmpty()
    detected = collect_by_key(
        anomalies_report(published_df), "transaction_id", "anomaly_types"
    )
    rows = to_pandas(injected_df).sort_values("transaction_id")
    assert set(rows.anomaly_type) == set(generators.PATTERNS)
    for anomaly_type, ids in rows.groupby("anomaly_type").transaction_id:
        # The first four transactions in each burst of eight are below the velocity threshold.
        expected_ids = [
            tx_id
            for i, tx_id in enumerate(ids)
            if anomaly_type != "velocity" or i % 8 >= 4
        ]
        assert all(anomaly_type in detected[tx_id] for tx_id in expected_ids)
        assert expected_ids == list(ids[rows.is_due])
        assert list(rows.is_caught[ids.index]) == [
            anomaly_type in detected.get(tx_id, "") for tx_id in ids
        ]


def test_injected_patterns_expose_false_negatives(spark, small_source):
    injected_df = seeding.inject_anomaly_patterns(
        spark, small_source, rules=AnomalyRules(countries=["NZ"])
    )
    undetected_df = injected_df.where("is_due AND NOT is_caught")
    assert set(collect_rows(undetected_df, "anomaly_type")) == {("geographic",)}


def test_no_anomalies_are_injected_without_an_owned_wallet(spark, tmp_path):
    source_dir = write_source(
        tmp_path, src_transactions=[{}] * 20, src_wallets=[{"user_id": None}]
    )
    assert seeding.inject_labelled_anomalies(spark, source_dir).isEmpty()


def test_generated_database_is_deterministic_for_a_given_seed(spark, large_spark, out):
    first_db = SeededDatabase(spark, f"{out}/a")
    second_db = SeededDatabase(large_spark, f"{out}/b")
    for database in (first_db, second_db, first_db):
        database.fill(40, AS_OF)
    for entity in ENTITIES.values():
        assert_frames_equal(
            first_db.source.snapshot(entity), second_db.source.snapshot(entity)
        )
    other_users = generators.generate_users(spark, 40, seed=1)
    assert collect_rows(other_users) != collect_rows(
        generators.generate_users(spark, 40)
    )
    report = first_db.audit()
    audit = collect_by_key(report, *report.columns)
    assert 40 <= audit["Wallets"][0] <= 200
    assert audit == {
        "Merchants": (20, 0, 0, 0),
        "Transactions": (440, 40, 0, 0),
        "Users": (40, 0, 0, 0),
        "Wallets": (audit["Wallets"][0], 0, 0, 0),
    }


def test_audit_detects_orphans_and_duplicates(spark, out):
    database = SeededDatabase(spark, out)
    database.fill(3, AS_OF)
    users, wallets = database.source.snapshots(USERS, WALLETS)
    orphan_df = wallets.where("wallet_id = 1").replace(1, 99, ["wallet_id", "user_id"])
    database.source.insert(USERS, users.where("user_id = 1"))
    database.source.insert(WALLETS, orphan_df)
    audit = collect_by_key(
        database.audit(), "table_name", "orphan_count", "duplicate_count"
    )
    assert (audit["Users"], audit["Wallets"]) == ((0, 1), (1, 1))
