"""Tests for model reproducibility and performance on held-out data."""

import math

import numpy as np
import pytest
from coinsift.inputs import read_transactions
from coinsift.ml import affine_scan, sequences, wallet_network
from coinsift.ml.encoding import FeatureEncoding
from coinsift.ml.recurrent import RecurrentNetwork
from coinsift.ml.wallet_network import build_neighbourhood_features
from coinsift.model import WALLETS
from coinsift.operators.features import with_train_test_split
from coinsift.operators.timeline import filter_with_user_and_time
from coinsift.plans import features
from coinsift.sources.published import current_version_dir
from coinsift.sources.scratch import materialize
from tests.support import (
    area_under_roc,
    at,
    collect_by_key,
    make_df,
    read_table,
    collect_rows,
    transactions,
    write_source,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_flags_top_six_percent(scored):
    assert scored.anomaly_score.between(0, 1, inclusive="right").all()
    assert abs(scored.is_anomaly.mean() - 0.06) <= 0.01
    scores_by_flag = scored.groupby("is_anomaly").anomaly_score
    assert scores_by_flag.max()[False] < scores_by_flag.min()[True]


def test_feature_vectors_encode_categories_in_byte_order(spark, tmp_path, out):
    rows = [
        {"user_id": 4, "usd_amount": 2.5, "country_code": "us", "is_flagged": True},
        {"country_code": "🙂", "transaction_type": "trade"},
        {"country_code": "Ａ", "transaction_type": ""},
        {"country_code": ""},
    ]
    source_dir = write_source(tmp_path, src_transactions=rows)
    matrix_df = features.feature_matrix(spark, source_dir, out_dir=out)
    assert collect_by_key(matrix_df, "transaction_id", "label", "features") == {
        1: (1, [4, 2.5, 0, 1, 0, 0, 0, 1]),
        2: (0, [0, 0, 0, 0, 0, 1, 1, 0]),
        3: (0, [0, 0, 0, 0, 1, 0, 0, 1]),
        4: (0, [0, 0, 1, 0, 0, 0, 0, 1]),
    }
    encoding = FeatureEncoding.load(
        spark, current_version_dir(spark, f"{out}/encoding")
    )
    feature_names = collect_by_key(encoding.entries, "position", "name")
    assert encoding.numeric == ["user_id", "usd_amount"]
    assert (feature_names[2], feature_names[3]) == (
        "country_code=XX",
        "country_code=us",
    )
    unseen_df = transactions(
        spark, [{"user_id": 1, "usd_amount": 1, "country_code": "NZ"}]
    )
    vectors_df = encoding.with_vector(unseen_df, ["transaction_id"])
    assert collect_rows(vectors_df, "features") == [([1, 1, 0, 0, 0, 0, 0, 1],)]


def test_encoding_supports_high_cardinality_columns(large_spark):
    df = large_spark.range(150_000).selectExpr(
        "id", "format_string('%06d', id) AS code"
    )
    encoding = FeatureEncoding.learn(df, (), ["code"])
    assert encoding.length == 150_000
    assert (
        encoding.with_positions(df, ["id"]).where("code_position = id").count()
        == 150_000
    )


def test_train_test_split_is_proportional_and_stable(spark, source):
    tx_df = read_transactions(spark, source)
    split_df = features.holdout_split(spark, source)
    rows = to_pandas(split_df.join(tx_df, "transaction_id"))
    for group_key in (rows.label * 0, rows.label, rows.created_at.dt.month):
        for _, group in rows.groupby(group_key):
            test_count = (group.split == "test").sum()
            assert abs(test_count - 0.3 * len(group)) <= 2 * math.sqrt(len(group)) + 1
    subset_df = with_train_test_split(tx_df.where("usd_amount > 100").repartition(3))
    split_by_id = collect_by_key(split_df, "transaction_id", "split")
    assert (
        collect_by_key(subset_df, "transaction_id", "split").items()
        <= split_by_id.items()
    )


def test_recurrent_gradient_matches_finite_differences():
    network = RecurrentNetwork([3, 2], hidden=4)
    rng = np.random.default_rng(0)
    weights = network.initial_weights(0) * 5
    tokens = rng.integers(0, 2, (3, 6, 2))
    continuation_mask, loss_mask = rng.random((2, 3, 6)) < 0.7

    def compute_loss(params):
        return (
            network.surprise(params, tokens, continuation_mask)
            .sum(axis=2)[loss_mask]
            .mean()
        )

    expected = [
        (compute_loss(weights + h) - compute_loss(weights - h)) / 2e-6
        for h in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(
        weights, tokens, continuation_mask, loss_mask
    ) == pytest.approx(expected, abs=1e-6)


def test_sequence_model_detects_common_amount_that_is_anomalous_for_user(large_spark):
    def get_amount(user, step):
        is_anomaly = step == 40 and user % 10 == 0
        return 10 if (user % 20 < 10) != is_anomaly else 100_000

    steps = [
        (user, step)
        for user in range(1, 61)
        for step in range(2_000 if user == 1 else 60)
    ]
    rows = [
        {
            "user_id": user,
            "created_at": at(hours=step),
            "usd_amount": get_amount(user, step),
        }
        for user, step in steps
    ]
    chunks_df = sequences.build_sequence_chunks(
        transactions(large_spark, [*rows, {}, {"user_id": 0}])
    ).cache()
    scored_df = sequences.SequenceModel.train(chunks_df).score(chunks_df)
    scores = collect_by_key(
        scored_df, "transaction_id", "anomaly_score", "least_expected"
    )
    assert len(scores) == len(rows)
    post_warmup_ids = [tx_id for tx_id in scores if steps[tx_id - 1][1] > 1]
    top_ids = sorted(post_warmup_ids, key=scores.get)[-6:]
    assert {steps[tx_id - 1] for tx_id in top_ids} == {
        (n, 40) for n in range(10, 61, 10)
    }
    assert {scores[tx_id][1] for tx_id in top_ids} == {"amount"}


def test_chunked_scores_match_single_pass_regardless_of_other_users(
    large_spark, monkeypatch
):
    monkeypatch.setattr(affine_scan, "GROUP", 3)
    network = sequences.NETWORK
    exponents = np.random.default_rng(0).integers(0, 8, 500)
    weights = network.initial_weights(0) * 3
    # Push gate activations toward zero so the hidden state persists for hundreds of steps.
    network._split(weights)[0][:, : network.hidden] -= 1
    tokens = np.zeros((1, len(exponents), len(sequences.FEATURE_CARDINALITIES)), int)
    tokens[0, :, 0], tokens[0, 1:, 1] = 2 * exponents, int(math.log1p(3_600)) + 1
    expected = network.surprise(
        weights, tokens, np.arange(len(exponents))[None] > 0
    ).sum(axis=2)[0]
    user_rows = [
        {
            "user_id": 2,
            "created_at": at(hours=step),
            "usd_amount": 2 * 10 ** int(exponent),
        }
        for step, exponent in enumerate(exponents)
    ]
    for other_row_count in (0, 70):
        chunks_df = sequences.build_sequence_chunks(
            transactions(large_spark, user_rows + [{"user_id": 1}] * other_row_count)
        )
        scored_df = (
            sequences.SequenceModel(weights)
            .score(materialize(chunks_df))
            .where("user_id = 2")
        )
        actual = [
            surprisal
            for _, surprisal in sorted(
                collect_rows(scored_df, "transaction_id", "surprise")
            )
        ]
        assert actual == pytest.approx(expected, rel=1e-9)


def test_message_passing_averages_neighbour_features_per_hop(large_spark):
    edges = [(1, 2), (1, 2), (2, 3), (4, 2), (3, 3)]
    tx_df = transactions(
        large_spark,
        [{"from_wallet_id": src, "to_wallet_id": dst} for src, dst in edges],
    )
    wallets_df = make_df(large_spark, WALLETS, [{"wallet_id": 1}, {"wallet_id": 9}])
    features_df = build_neighbourhood_features(tx_df, wallets_df)
    assert collect_by_key(
        features_df, "wallet_id", "registered", "registered_hop1", "registered_hop2"
    ) == {
        1: (1, 0, 0.333333),
        2: (0, 0.333333, 0),
        3: (0, 0, 0.333333),
        4: (0, 0, 0.333333),
        9: (1, 0, 0),
    }


def test_graph_model_detects_risk_visible_only_in_neighbour_features(spark):
    # Senders have identical features and are flagged only when they pay a cold wallet.
    sender_labels = {sender: sender % 3 == 0 for sender in range(1, 301)}.items()
    tx_rows = [
        {"from_wallet_id": n, "to_wallet_id": n + 1_000, "is_flagged": risky}
        for n, risky in sender_labels
    ]
    wallet_rows = [
        {"wallet_id": n + 1_000, "wallet_type": "cold" if risky else "hot"}
        for n, risky in sender_labels
    ]
    tables = transactions(spark, tx_rows), make_df(spark, WALLETS, wallet_rows)

    def compute_held_out_auc(hops):
        features_df = build_neighbourhood_features(*tables, hops)
        scored_df = wallet_network.score(features_df, wallet_network.train(features_df))
        held_out = to_pandas(scored_df.where("split = 'test' AND wallet_id < 1000"))
        return area_under_roc(held_out.risk_probability, held_out.label)

    assert compute_held_out_auc(hops=0) < 0.6
    assert compute_held_out_auc(hops=2) > 0.95
