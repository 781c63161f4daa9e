"""Find connected members of each group without materializing all pairs or collecting the group.

Members are compared within tasks, in tiles of bounded size, and each tile emits a spanning forest
with one edge per member. A small group is a single tile. A larger one is split into blocks that
share a few pivots, which connects a large cluster of near-duplicates in linear time. Members left
outside the group's largest component then share a tile with every other member, so no match is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from coinsift.llm.arrays import groups
from coinsift.operators.skew import join_dimension
from coinsift.sources.scratch import ScratchSpace

# Target members per block. Blocks hold fewer if the average payload exceeds `_MEMBER_BYTES`.
BLOCK_MEMBERS = 1024
_MEMBER_BYTES = 8192
_NUM_PIVOTS = 16

# Takes a row index in a tile and candidate row indices, and returns a mask of the matches.
Matcher = Callable[[int, np.ndarray], np.ndarray]

# Builds a `Matcher` for a tile's rows.
MatcherFactory = Callable[[pa.RecordBatch], Matcher]


def find_component_roots(num_members: int, matcher: Matcher) -> np.ndarray:
    """Return the lowest index in each member's component, skipping pairs already connected."""
    roots = np.arange(num_members)
    unvisited = np.arange(num_members)
    while len(unvisited):
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = matcher(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    return roots


def _compare_within_tiles(
    assignments: DataFrame, payloads: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Return each assigned `group` and `node` with its `root` in the tile, preferring pivots."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            roots = tile["node"].take(
                find_component_roots(len(tile), matcher_factory(tile))
            )
            yield tile.select(["group", "node", "weight", "crowded"]).append_column(
                "root", roots
            )

    tiles = assignments.join(payloads, "node").repartition("tile")
    return tiles.sortWithinPartitions("tile", desc("pivot"), "node").mapInArrow(
        compare,
        "group bigint, node bigint, weight double, crowded boolean, root bigint",
    )


def _assign_to_tiles(
    members: DataFrame, *tile_keys: Column, pivot: bool = False
) -> DataFrame:
    tile_id = xxhash64("group", *tile_keys).alias("tile")
    return members.select(
        "group", "node", "weight", "crowded", tile_id, lit(pivot).alias("pivot")
    )


def _block(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _with_block_counts(
    members: DataFrame, block_members: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each group's `blocks` count, dropping singletons and deduplicating identical groups."""
    weight = greatest(col("bytes") / _MEMBER_BYTES, lit(1.0)) / block_members
    weighted = members.select("group", "node", weight.alias("weight"))
    group_stats = weighted.groupBy("group").agg(
        count("*").alias("count"),
        bit_xor(xxhash64("node")).alias("roster"),
        least(ceil(F.sum("weight")), count("*")).alias("blocks"),
    )
    by_fingerprint = group_stats.filter("count > 1").groupBy("count", "roster")
    block_counts = by_fingerprint.agg(
        F.min("group").alias("group"), F.max("blocks").alias("blocks")
    )
    block_counts = scratch.hold(block_counts)
    with_blocks = join_dimension(
        weighted, block_counts.select("group", "blocks"), ["group"], ["node"], "inner"
    )
    return scratch.hold(with_blocks.withColumn("crowded", col("blocks") > 1))


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the group's pivots into each."""
    pivots = (
        members.filter("crowded")
        .groupBy("group", "crowded", "blocks", pmod(F.hash("node"), _NUM_PIVOTS))
        .agg(F.min("node").alias("node"), min_by("weight", "node").alias("weight"))
        .withColumn("block", explode(expr("sequence(0L, blocks - 1)")))
    )
    return _assign_to_tiles(members, _block("blocks")).union(
        _assign_to_tiles(pivots, col("block"), pivot=True)
    )


def _build_cross_block_tiles(
    large_groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Build one tile per pair of a group's blocks, unless both are in its largest component."""
    component_sizes = large_groups.groupBy("group", "root").count()
    largest_components = component_sizes.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("core")
    )
    members = scratch.hold(
        join_dimension(large_groups, largest_components, ["group"], ["node"])
        .groupBy("group", "node", "weight", "crowded")
        .agg(expr("bool_or(root = core)").alias("inside"))
    )
    block_counts = members.groupBy("group").agg(
        expr("ceil(sum(if(inside, 0, weight)))").alias("outer_blocks"),
        expr("ceil(sum(if(inside, weight, 0)))").alias("inner_blocks"),
    )
    unresolved_groups = join_dimension(
        members, block_counts.filter("outer_blocks > 0"), ["group"], ["node"], "inner"
    )
    own_block = when(col("inside"), col("outer_blocks") + _block("inner_blocks"))
    partner_blocks = expr(
        "sequence(0L, outer_blocks - 1 + if(inside, 0, inner_blocks))"
    )
    block_pairs = unresolved_groups.withColumn(
        "own", own_block.otherwise(_block("outer_blocks"))
    )
    block_pairs = block_pairs.withColumn("partner", explode(partner_blocks))
    return _assign_to_tiles(
        block_pairs, least("own", "partner"), greatest("own", "partner")
    )


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: MatcherFactory,
    scratch: ScratchSpace,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return `node`-to-`root` edges with the same connected components as all in-group matches.

    Args:
        members: Rows of `group`, `node` and the node's payload size in `bytes`.
        payloads: The columns that `matcher_factory` reads, keyed by `node`.
    """
    with_blocks = _with_block_counts(members, block_members, scratch)
    forests = scratch.hold(
        _compare_within_tiles(
            _build_block_tiles(with_blocks), payloads, matcher_factory
        )
    )
    if not (large_groups := forests.filter("crowded")).isEmpty():
        cross_block_forests = _compare_within_tiles(
            _build_cross_block_tiles(large_groups, scratch), payloads, matcher_factory
        )
        forests = forests.union(scratch.hold(cross_block_forests))
    return forests.filter("node <> root").select("node", "root").distinct()
