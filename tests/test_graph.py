"""Tests comparing the wallet graph algorithms with single-machine reference implementations."""

import random

import numpy as np
import pytest

from coinsift.operators import components, graph
from tests.support import at, collect_by_key, create_session, transactions


def create_transfers_df(spark, edges):
    return transactions(
        spark,
        [
            {"from_wallet_id": src, "to_wallet_id": dst, **attrs}
            for src, dst, attrs in edges
        ],
    )


def find_connected_components(pairs):
    component_by_node = {}
    for src, dst in pairs:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("seed", range(20))
def test_component_roots_match_reference(seed):
    endpoints = np.random.default_rng(seed).integers(0, 60, (2, seed * 4))
    component_by_node = find_connected_components(endpoints.T.tolist())
    expected = [min(component_by_node.get(node, {node})) for node in range(60)]
    assert components.find_component_roots(endpoints, 60).tolist() == expected


def test_components_handle_long_chain_hub_and_isolated_nodes(spark, monkeypatch):
    rng = random.Random(5)
    pairs = [(n, n + 1) for n in range(1_000, 1_600)]
    pairs += [(-1, n) for n in range(2_000, 2_400)]
    pairs += [(rng.randint(1, 150), rng.randint(1, 150)) for _ in range(90)]
    pairs += [(9_000, 9_000), (2**63 - 1, -(2**63)), *pairs[:50]]
    flags = [rng.random() < 0.2 for _ in pairs]
    edges = [
        (*pair, {"is_flagged": flag}) for pair, flag in zip(pairs, flags, strict=True)
    ]
    edges += [(0, 1_000, {}), (0, 2_000, {}), (None, 7_777, {})]
    # Use small Arrow batches so that each task processes its edges in several chunks.
    session = create_session(spark, broadcasts=False, partitions=4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 2)
    result_df = graph.wallet_components(create_transfers_df(session, edges))
    flagged_senders = [src for (src, _), flag in zip(pairs, flags, strict=True) if flag]
    assert collect_by_key(
        result_df, "wallet_id", "component_id", "component_size", "flagged_edges"
    ) == {
        wallet: (
            min(component),
            len(component),
            sum(sender in component for sender in flagged_senders),
        )
        for wallet, component in find_connected_components(pairs).items()
    }


@pytest.mark.parametrize(("session", "iterations"), [("spark", 20), ("large_spark", 7)])
def test_flow_rank_matches_power_iteration(request, session, iterations):
    rng = random.Random(6)
    flows = [
        (rng.choice([1, rng.randint(1, 20)]), rng.randint(3, 30)) for _ in range(150)
    ]
    flows = [(src, dst, rng.choice([None, -5, 0, 1, 40, 9_000])) for src, dst in flows]
    edges = [
        (src, dst, {"usd_amount": usd})
        for src, dst, usd in [*flows, (0, 1, 5), (1, None, 5)]
    ]
    valid_flows = [
        (src, dst, usd) for src, dst, usd in flows if src != dst and (usd or 0) > 0
    ]
    wallets = sorted({wallet for src, dst, _ in valid_flows for wallet in (src, dst)})
    adjacency = np.zeros((len(wallets), len(wallets)))
    for src, dst, usd in valid_flows:
        adjacency[wallets.index(src), wallets.index(dst)] += usd
    adjacency[adjacency.sum(axis=1) == 0] = 1
    ranks = np.full(len(wallets), 1 / len(wallets))
    for _ in range(iterations):
        ranks = 0.15 / len(wallets) + 0.85 * ranks @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    result_df = graph.flow_rank(
        create_transfers_df(request.getfixturevalue(session), edges), iterations
    )
    expected = dict(zip(wallets, ranks, strict=True))
    assert collect_by_key(result_df, "wallet_id", "flow_rank") == pytest.approx(
        expected, rel=1e-12
    )


def test_taint_propagates_along_long_chain_but_not_backward_in_time(spark):
    chain = [(n, n + 1, {"created_at": at(seconds=n // 2)}) for n in range(2, 40)]
    edges = [
        (1, 2, {"is_flagged": True, "created_at": at(seconds=1, microseconds=999)}),
        *chain,
        (40, 2, {"created_at": at(minutes=5)}),
        (10, 50, {"created_at": at(seconds=3)}),
        (10, 51, {"created_at": at(minutes=5), "status": "failed"}),
        (10, 52, {"created_at": None}),
        (60, 61, {"is_flagged": True, "status": "failed"}),
    ]
    result_df = graph.flagged_funds_reach(create_transfers_df(spark, edges))
    assert collect_by_key(
        result_df, "wallet_id", "reached_at", "tainted_moves", "is_direct"
    ) == {
        2: (at(seconds=1), 2, True),
        **{dst: (attrs["created_at"], 1, False) for _, dst, attrs in chain},
    }


def test_only_frontier_wallets_are_joined_to_transfers(spark):
    transfers_df = spark.sql(
        "VALUES (1, 3, 7, false), (2, 4, 7, false) m(sender, receiver, at, flagged)"
    )
    reached_df = spark.sql(
        "VALUES (1, 5, true), (2, 5, false) r(sender, since, improved)"
    )
    with graph._prepare_unflagged_join(transfers_df) as join_transfers:
        assert collect_by_key(
            join_transfers(reached_df, "left"), "sender", "receiver"
        ) == {1: 3, 2: None}
