"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), with built-in functions.

Linked documents start out spread evenly. In each pass a join tells every one of them where its
neighbours are, and it asks to move to the shard that holds the most. Two neighbours never move at
once, so every move lowers the number of cut links. Moves are granted, greatest gain first, as far
as the shards' capacity allows. Documents without links then level the shards.

Only byte totals per shard or lot are collected, and the hashes of the few rows whose repeats fill a
part of a shard. Their number does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from coinsift.llm.columns import count_at_most, doc_id, literal_array, text_or_empty
from coinsift.llm.identity import non_text_columns
from coinsift.llm.steps import stepwise
from coinsift.operators.ordering import with_row_number
from coinsift.operators.skew import find_hot_keys, join_dimension
from coinsift.sizes import shuffle_partitions
from coinsift.sources.published import create_writer
from coinsift.sources.scratch import ScratchSpace, materialize

# Moves are granted in lots: about so many in all, told apart by gains up to `_TOP_GAIN`.
_MOVE_BATCHES = 2**16
_MAX_GAIN = 8

# The repeats of a row move as one while they fill at most one such part of a shard.
_PARTS_PER_SHARD = 100

# Joins a table with one row per `node` to the links, giving each row to the node's neighbours.
NeighbourJoin = Callable[[DataFrame], DataFrame]


def _with_node_id(docs: DataFrame) -> DataFrame:
    """Each `row` with its `node`. Rows whose hashes collide merely travel together."""
    node = xxhash64(doc_id(), text_or_empty())
    return docs.select(node.alias("node"), struct("*").alias("row"))


def _build_nodes(keyed: DataFrame) -> DataFrame:
    rows = keyed.select("node", "row.doc_id", "row.text")
    return rows.groupBy("node").agg(
        F.min(doc_id()).alias("doc_id"),
        F.min(xxhash64(text_or_empty())).alias("text_hash"),
        F.sum(octet_length(text_or_empty()) + 1).alias("size"),
        F.count("*").alias("rows"),
    )


def _find_oversized_nodes(
    nodes: DataFrame, size: int, rows: int, shards: int
) -> list[int]:
    """The nodes of several rows that hold over a part of all `size` or `rows`: under two a part."""
    parts = max(_PARTS_PER_SHARD * shards, shuffle_partitions(nodes.sparkSession))
    bulky = nodes.filter(
        f"rows > 1 AND (size > {size // parts} OR rows > {rows // parts})"
    )
    return [node for (node,) in bulky.select("node").collect()]


def _split_duplicate_nodes(repeats: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Give each row a `node` of its own. Only identical rows are ordered by where they lay."""
    ties = {"rest": non_text_columns(), "place": monotonically_increasing_id()}
    numbered = with_row_number(
        scratch.hold(repeats.withColumns(ties)), ["node", *ties], "number"
    )
    return numbered.select(xxhash64("node", "number").alias("node"), "row")


def _build_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Every link in both directions, as `node` and `neighbour`. Equal texts form a star."""
    copies = nodes.groupBy("text_hash").agg(
        F.min("node").alias("hub"), F.count("*").alias("count")
    )
    stars = join_dimension(
        nodes, copies.filter("count > 1"), ["text_hash"], ["node"], "inner"
    )
    pairs = stars.select("node", "hub").toDF("a", "b")
    if links is not None:
        by_id = nodes.groupBy("doc_id").agg(F.min("node"))
        given = links.toDF("a_id", "b_id").selectExpr(
            "bigint(a_id) a_id", "bigint(b_id) b_id"
        )
        for end, other in ("ab", "ba"):
            known = by_id.toDF(f"{end}_id", end)
            given = join_dimension(
                given, known, [f"{end}_id"], [f"{other}_id"], "inner"
            )
        pairs = pairs.union(given.select("a", "b"))
        pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    return pairs.filter("a <> b").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    )


def _with_prefix_sum(
    nodes: DataFrame, weight: str, shards: int
) -> tuple[DataFrame, int]:
    """Add `before`, the `weight` of the nodes ahead in the same `shard`. Also give the total."""
    lots = math.ceil(4 * shuffle_partitions(nodes.sparkSession) / shards)
    nodes = nodes.withColumn(
        "lot", (col("shard") * lots + pmod("node", lots)).cast("int")
    )
    totals = dict(nodes.groupBy("lot").sum(weight).collect())
    starts = []
    for first in range(0, shards * lots, lots):
        earlier = (totals.get(lot, 0) for lot in range(first, first + lots - 1))
        starts += accumulate(earlier, initial=0)
    in_lot = F.sum(weight).over(Window.partitionBy("lot").orderBy("node")) - col(weight)
    before = get(literal_array(starts, "bigint"), "lot") + in_lot
    return nodes.withColumn("before", before).drop("lot"), sum(totals.values())


def compute_balanced_shares(loads: Sequence[int], amount: int) -> list[int]:
    """How to divide `amount` among shards with these `loads`, so that the lightest end level."""
    filled = accumulate(sorted(loads))
    level = min(-(-(amount + held) // count) for count, held in enumerate(filled, 1))
    return [max(0, level - load) for load in loads]


def _distribute_nodes(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Give `nodes` a `shard`, in hash order, so that they level the `loads`."""
    lined_up, total = _with_prefix_sum(nodes.withColumn("shard", lit(0)), "size", 1)
    bounds = list(accumulate(compute_balanced_shares(loads, total)))[:-1]
    shard = count_at_most(bounds, "bigint", expr("before + size div 2"))
    return lined_up.select("node", "size", "rows", shard.alias("shard"))


def _get_shard_loads(placed: DataFrame, shards: int) -> list[int]:
    loads = dict(placed.groupBy("shard").sum("size").collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _propose_moves(placed: DataFrame, to_neighbours: NeighbourJoin) -> DataFrame:
    """The nodes with more neighbours in a `target` shard than at home, and that `gain`."""
    heard = to_neighbours(placed.select("node", col("shard").alias("target")))
    votes = heard.groupBy("node", "target").agg(F.count("*").alias("votes"))
    tallies = (
        votes.join(placed, "node")
        .groupBy("node", "shard", "size")
        .agg(
            F.max(struct("votes", F.hash("node", "target"), "target")).alias("best"),
            expr("sum(if(target = shard, votes, 0))").alias("at_home"),
            F.sum("votes").alias("degree"),
        )
    )
    gain = (col("best.votes") - col("at_home")).alias("gain")
    # Of two neighbours, the one with fewer links has the first turn, so a star closes in one pass.
    turn = struct("degree", "node").alias("turn")
    return tallies.select("node", "shard", "size", "best.target", gain, turn).filter(
        "gain > 0"
    )


def _drop_conflicting_moves(
    wishes: DataFrame, to_neighbours: NeighbourJoin
) -> DataFrame:
    """The wishes of the nodes whose turn comes before that of every neighbour with a wish."""
    heard = to_neighbours(wishes.select("node", "turn"))
    rivals = heard.groupBy("node").agg(F.min("turn").alias("rival"))
    return wishes.join(rivals, "node", "left").filter("rival IS NULL OR turn < rival")


def select_move_batches(
    lots: Sequence[Row], loads: Sequence[int], capacity: int
) -> list[int]:
    """The lots of moves that can go together without raising any shard above `capacity`.

    Each has a number `lot`, a `gain`, and a `size` that would go from `shard` to `target`. All are
    granted at first, so full shards can trade. An overfull shard then refuses its least useful.
    """
    after = list(loads)
    arriving = [[] for _ in loads]
    for lot in sorted(lots, key=lambda lot: (-lot.gain / lot.size, lot.lot)):
        after[lot.shard] -= lot.size
        after[lot.target] += lot.size
        arriving[lot.target].append(lot)
    unchecked = set(range(len(loads)))
    while unchecked:
        shard = unchecked.pop()
        while after[shard] > max(capacity, loads[shard]):
            refused = arriving[shard].pop()
            after[shard] -= refused.size
            after[refused.shard] += refused.size
            unchecked.add(refused.shard)
    return [lot.lot for granted in arriving for lot in granted]


def _filter_moves_by_capacity(
    wishes: DataFrame, loads: Sequence[int], capacity: int
) -> DataFrame | None:
    """The wishes that the shards have room for, or None if there are none."""
    splits = max(1, _MOVE_BATCHES // (_MAX_GAIN * len(loads) ** 2))
    route = col("shard").cast("bigint") * len(loads) + col("target")
    grade = route * _MAX_GAIN + least("gain", lit(_MAX_GAIN)) - 1
    wishes = wishes.withColumn("lot", grade * splits + pmod(F.hash("node"), splits))
    lots = wishes.groupBy("lot", "shard", "target").agg(
        F.sum("size").alias("size"), F.sum("gain").alias("gain")
    )
    granted = select_move_batches(lots.collect(), loads, capacity)
    return (
        wishes.filter(f"lot IN ({', '.join(map(str, granted))})") if granted else None
    )


def _run_label_propagation(
    placed: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: int,
    passes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    hubs = find_hot_keys(edges, ["node"])

    def to_neighbours(nodes: DataFrame) -> DataFrame:
        joined = hubs.scatter(edges, ["neighbour"]).join(
            hubs.replicate(nodes), hubs.join_key
        )
        return joined.drop(*hubs.join_key).withColumnRenamed("neighbour", "node")

    for _ in range(passes):
        loads = _get_shard_loads(placed, shards)
        # Wishes without room are set aside first, or they would hold up their neighbours for ever.
        wishes = scratch.hold(_propose_moves(placed, to_neighbours), "wishes")
        if (possible := _filter_moves_by_capacity(wishes, loads, capacity)) is None:
            break
        asking = scratch.hold(
            _drop_conflicting_moves(possible, to_neighbours), "asking"
        )
        if (moves := _filter_moves_by_capacity(asking, loads, capacity)) is None:
            break
        moved = placed.join(moves.select("node", "target"), "node", "left")
        moved = moved.withColumn("shard", coalesce("target", "shard")).drop("target")
        placed = scratch.hold(moved, "placed")
    return placed


def assign_shards(
    docs: DataFrame,
    shards: int,
    links: DataFrame | None = None,
    slack: float = 0.01,
    passes: int = 20,
) -> DataFrame:
    """`docs` with a `shard`, from 0, and a `slot` in it, from 0 without gaps.

    A document's size is its UTF-8 bytes plus 1; a null text is empty. No shard exceeds the mean
    size by more than the share `slack` or by more than one document, whichever is greater. Equal
    texts are linked, so they share a shard unless it has no room for them. Rows that repeat both
    id, null or not, and text get a slot each, and count as one document up to a hundredth of a
    shard. Ties are decided by hash, so a rerun gives the same result. Columns named `shard` or
    `slot` are replaced; no rows give no rows.

    Args:
        links: Further pairs of ids that belong together. Null and unknown ids link nothing.
        passes: The most passes of propagation. It ends sooner when no document can move.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = _with_node_id(docs.drop("shard", "slot"))
    with stepwise(docs.sparkSession) as scratch:
        nodes = scratch.hold(_build_nodes(keyed))
        size, rows = (
            total or 0 for total in nodes.agg(F.sum("size"), F.sum("rows")).first()
        )
        if bulky := _find_oversized_nodes(nodes, size, rows, shards):
            is_bulky = col("node").isin(bulky)
            apart = _split_duplicate_nodes(keyed.filter(is_bulky), scratch)
            keyed = keyed.filter(~is_bulky).union(apart)
            nodes = scratch.hold(nodes.filter(~is_bulky).union(_build_nodes(apart)))
        edges = scratch.hold(_build_edges(nodes, links))
        ends = edges.select("node", lit(True).alias("linked")).distinct()
        nodes = scratch.hold(
            nodes.select("node", "size", "rows").join(ends, "node", "left")
        )
        capacity = int(size * (1 + slack) / shards)
        linked = scratch.hold(
            _distribute_nodes(nodes.filter("linked"), [0] * shards), "placed"
        )
        linked = _run_label_propagation(
            linked, edges, shards, capacity, passes, scratch
        )
        free = _distribute_nodes(
            nodes.filter("linked IS NULL"), _get_shard_loads(linked, shards)
        )
        numbered, _ = _with_prefix_sum(
            scratch.hold(linked.unionByName(free)), "rows", shards
        )
        places = materialize(numbered.select("node", "shard", "before"))
    repeats = Window.partitionBy("node").orderBy(non_text_columns())
    slot = col("before") + row_number().over(repeats) - 1
    return keyed.join(places, "node").select("row.*", "shard", slot.alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` to the new `folder`: a subfolder per shard, by slot."""
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    create_writer(ordered).partitionBy("shard").save(folder)
