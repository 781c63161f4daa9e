"""Algorithms on the wallet graph, in which every transaction is an edge.

The iterative jobs checkpoint their state to shared storage, so a lost executor costs at most a few
iterations. Skew from high-degree nodes is handled by partial aggregation and salted joins.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from coinsift.frames import from_rows
from coinsift.functions import measures as M
from coinsift.functions.cleaning import is_flagged
from coinsift.functions.times import truncate_to_millis
from coinsift.operators.components import label_connected_components
from coinsift.operators.skew import Join, join_dimension, repeated_lookup
from coinsift.sources.scratch import ScratchSpace, materialize

DAMPING = 0.85
RANK_ITERATIONS = 20

# Number of iterations that are planned and run as one query between checkpoints.
CHECKPOINT_INTERVAL = 5

# Virtual node for the rank that is distributed evenly across all wallets. No wallet has id 0.
_POOL_NODE_ID = 0


def _wallet_id_or_null(name: str) -> Column:
    return when(col(name) != 0, col(name))


def _get_wallet_transfers(tx: DataFrame) -> DataFrame:
    between_wallets = (col("from_wallet_id") != 0) & (col("to_wallet_id") != 0)
    renames = {"from_wallet_id": "sender", "to_wallet_id": "receiver"}
    return tx.filter(between_wallets).withColumnsRenamed(renames)


def _explode_rows(names: str, *rows: tuple[Column | str, ...]) -> Column:
    """Explode each input row into several rows in a single pass."""
    columns = names.split()
    structs = (
        struct(
            *(
                _to_column(value).alias(name)
                for value, name in zip(row, columns, strict=True)
            )
        )
        for row in rows
    )
    return inline(array(*structs))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def get_neighbours(tx: DataFrame) -> DataFrame:
    """Return distinct (`wallet_id`, `neighbour`) edges in both directions, excluding self-loops."""
    undirected_edges = _explode_rows(
        "wallet_id neighbour", ("sender", "receiver"), ("receiver", "sender")
    )
    return (
        _get_wallet_transfers(tx)
        .filter(col("sender") != col("receiver"))
        .select(undirected_edges)
        .distinct()
    )


def wallet_connections(tx: DataFrame) -> DataFrame:
    """Count each wallet's outgoing and incoming transactions and distinct counterparties.

    The counterparty of a transaction is its receiving wallet, falling back to its address.
    """
    receiver = _wallet_id_or_null("to_wallet_id")
    address = when(receiver.isNull() & (col("to_address") != ""), col("to_address"))
    edges = tx.groupBy(
        _wallet_id_or_null("from_wallet_id").alias("sender"),
        receiver.alias("receiver"),
        address.alias("address"),
    ).agg(M.row_count().alias("tx_count"))
    has_receiver = col("receiver").isNotNull() | col("address").isNotNull()
    endpoints = _explode_rows(
        "wallet_id outgoing has_partner",
        ("sender", lit(True), has_receiver),
        ("receiver", lit(False), col("sender").isNotNull()),
    )
    is_outgoing = col("outgoing")
    has_counterparty = col("has_partner")
    return (
        edges.select(endpoints, "tx_count")
        .filter(col("wallet_id").isNotNull())
        .groupBy("wallet_id")
        .agg(
            M.total(when(is_outgoing, col("tx_count"))).alias("out_tx"),
            M.total(when(~is_outgoing, col("tx_count"))).alias("in_tx"),
            count_if(is_outgoing & has_counterparty).alias("out_degree"),
            count_if(~is_outgoing & has_counterparty).alias("in_degree"),
        )
    )


def wallet_components(tx: DataFrame) -> DataFrame:
    """Return each wallet's connected component: lowest wallet id, size and flagged edge count."""
    low = least("sender", "receiver")
    high = greatest("sender", "receiver")
    pairs = _get_wallet_transfers(tx).groupBy(low.alias("node"), high.alias("other"))
    with ScratchSpace(tx.sparkSession) as scratch:
        edges = scratch.hold(pairs.agg(M.flagged_count().alias("flagged")))
        members = label_connected_components(edges.drop("flagged"), scratch)
        flagged_counts = (
            edges.filter(col("flagged") > 0)
            .groupBy("node")
            .agg(F.sum("flagged").alias("sum"))
        )
        components = (
            members.join(flagged_counts, "node", "left")
            .groupBy("label")
            .agg(
                F.min("node").alias("component_id"),
                M.row_count().alias("component_size"),
                M.total("sum").alias("flagged_edges"),
            )
        )
        joined = join_dimension(members, components, ["label"], ["node"])
        return materialize(joined.withColumnRenamed("node", "wallet_id").drop("label"))


def _build_transition_edges(
    flows: DataFrame, senders: DataFrame, num_wallets: int, damping: float
) -> DataFrame:
    """Express a PageRank iteration as weighted edges, so that it needs no global sum.

    A wallet's rank is its incoming contributions plus an equal share of the pool node. The pool is
    1 minus all contributions, so every sender has a negative-weight edge to it. The pool's outgoing
    edges propagate the senders' shares of the pool.
    """
    weight = (col("usd").cast("double") / col("sent").cast("double") * damping).alias(
        "share"
    )
    transfer_edges = join_dimension(flows, senders, ["sender"], ["receiver"]).select(
        "sender", "receiver", weight
    )
    wallet_edges = transfer_edges.union(
        senders.select("sender", lit(_POOL_NODE_ID), lit(-damping))
    )
    pool_edges = wallet_edges.groupBy("receiver").agg(
        lit(_POOL_NODE_ID).alias("sender"),
        try_divide(F.sum("share"), lit(num_wallets)).alias("share"),
    )
    return wallet_edges.unionByName(pool_edges)


def _propagate_rank(edges_with_values: DataFrame) -> DataFrame:
    """Compute each receiver's next `value`, keyed by `sender` for the following iteration."""
    base_value = when(col("receiver") == _POOL_NODE_ID, 1.0).otherwise(0.0)
    next_values = edges_with_values.groupBy("receiver").agg(
        base_value + F.sum(col("value") * col("share"))
    )
    return next_values.toDF("sender", "value")


def flow_rank(
    tx: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each wallet's PageRank, with edges weighted by USD sent. The ranks sum to 1.

    Many wallets are dangling nodes that never send. Their rank returns to the pool regardless of
    which one holds it, so their incoming edges are skipped in all iterations but the last.
    """
    if iterations < 1:
        raise ValueError("Ranking takes at least one iteration")
    transfers = _get_wallet_transfers(tx).filter(
        "usd_amount > 0 AND sender <> receiver"
    )
    pair_totals = transfers.groupBy("sender", "receiver").agg(
        F.sum("usd_amount").alias("usd")
    )
    with ScratchSpace(tx.sparkSession) as scratch:
        flows = scratch.hold(pair_totals)
        endpoints = flows.select(
            _explode_rows("sender usd", ("sender", "usd"), ("receiver", lit(None)))
        )
        wallets = scratch.hold(
            endpoints.groupBy("sender").agg(F.sum("usd").alias("sent"))
        )
        num_wallets = wallets.count()
        edges = scratch.hold(
            _build_transition_edges(flows, wallets.dropna(), num_wallets, damping)
        )
        dangling_nodes = wallets.filter(col("sent").isNull()).select(
            col("sender").alias("receiver")
        )
        active_edges = scratch.hold(
            join_dimension(edges, dangling_nodes, ["receiver"], ["sender"], "left_anti")
        )
        state = from_rows(
            tx.sparkSession, [(_POOL_NODE_ID, 1.0)], "sender bigint, value double"
        )
        with repeated_lookup(active_edges, ["sender"], ["receiver"]) as join_edges:
            for iteration in range(1, iterations):
                state = _propagate_rank(join_edges(state, "inner"))
                if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations - 1:
                    state = scratch.hold(state, "ranks")
        state = scratch.hold(
            _propagate_rank(
                join_dimension(edges, state, ["sender"], ["receiver"], "inner")
            )
        )
        pool_value = (
            state.filter(col("sender") == _POOL_NODE_ID).agg(F.sum("value")).scalar()
        )
        rank = coalesce("value", lit(0.0)) + try_divide(pool_value, lit(num_wallets))
        ranks = wallets.join(state, "sender", "left").select("sender", rank)
        return materialize(ranks.toDF("wallet_id", "flow_rank"))


def _propagate_taint(frontier: DataFrame, join_transfers: Join) -> DataFrame:
    """Run one relaxation step, propagating taint along subsequent transfers of `improved` wallets."""
    candidate_times = _explode_rows(
        "sender since before",
        ("sender", "since", "since"),
        (when(col("at") >= col("since"), col("receiver")), "at", lit(None)),
    )
    return _min_taint_time_by_sender(
        join_transfers(frontier, "left").select(candidate_times).dropna(subset="sender")
    )


def _prepare_unflagged_join(transfers: DataFrame) -> AbstractContextManager[Join]:
    """Prepare a reusable join to unflagged transfers, keyed so only `improved` wallets match."""
    unflagged = transfers.selectExpr("*", "NOT flagged improved").filter(
        "improved AND sender <> receiver"
    )
    return repeated_lookup(unflagged, ["sender", "improved"], ["receiver", "at"])


def _min_taint_time_by_sender(candidate_times: DataFrame) -> DataFrame:
    improved = ~F.min("since").eqNullSafe(F.min("before"))
    return candidate_times.groupBy("sender").agg(
        F.min("since").alias("since"), improved.alias("improved")
    )


def _compute_earliest_taint(transfers: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the earliest time that each `sender` received tainted funds, as `since`.

    Relaxes edges until no arrival time improves, with no limit on path length. Between checkpoints,
    only the wallets in the search frontier are shuffled.
    """
    direct_receivers = transfers.filter("flagged").groupBy(
        col("receiver").alias("sender")
    )
    reached = direct_receivers.agg(
        F.min("at").alias("since"), lit(True).alias("improved")
    )
    propagated_time = when(~col("improved"), col("since")).alias("before")
    with _prepare_unflagged_join(transfers) as join_transfers:
        while not (frontier := reached.filter("improved")).isEmpty():
            for _ in range(CHECKPOINT_INTERVAL):
                frontier = _propagate_taint(frontier, join_transfers)
            frontier_times = frontier.select("sender", "since", propagated_time)
            previous_times = reached.select("sender", "since", "since")
            reached = scratch.hold(
                _min_taint_time_by_sender(frontier_times.union(previous_times)),
                "reached",
            )
    return reached.drop("improved")


def flagged_funds_reach(tx: DataFrame) -> DataFrame:
    """Return wallets reachable by flagged funds, with first arrival and tainted transfer count.

    A non-failed transfer between wallets is tainted if it is flagged, or if its sender had received
    a tainted transfer at or before that time.
    """
    is_valid = col("created_at").isNotNull() & ~col("status").eqNullSafe("failed")
    transfer_columns = [
        truncate_to_millis("created_at").alias("at"),
        is_flagged().alias("flagged"),
    ]
    with ScratchSpace(tx.sparkSession) as scratch:
        transfers = scratch.hold(
            _get_wallet_transfers(tx)
            .filter(is_valid)
            .groupBy("sender", "receiver", *transfer_columns)
            .agg(M.row_count().alias("moves"))
        )
        joined = join_dimension(
            transfers,
            _compute_earliest_taint(transfers, scratch),
            ["sender"],
            ["receiver", "at"],
        )
        return materialize(
            joined.filter(col("flagged") | (col("at") >= col("since")))
            .groupBy(col("receiver").alias("wallet_id"))
            .agg(
                F.min("at").alias("reached_at"),
                F.sum("moves").alias("tainted_moves"),
                bool_or("flagged").alias("is_direct"),
            )
        )
