"""Connected components of an undirected graph of any size and shape.

Implements randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration puts the
nodes in a new random order by hashing them, and partitions the edges by their higher endpoint hash.
Each task contracts its local components into their lowest-hash nodes. Nodes seen by several tasks
link those roots into the next, smaller graph. The edge count never grows and the node count drops
by a constant fraction in expectation, so even a long chain takes O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, xxhash64

from coinsift.operators.skew import join_dimension
from coinsift.sources.scratch import ScratchSpace

# Number of Arrow batches of edges that a task contracts at a time. Bounds its memory usage.
BATCHES_AT_ONCE = 200


def find_component_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's component. `endpoints` has a column per edge."""
    roots = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots


def _merge_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_AT_ONCE):
        a, b, a_hash, b_hash = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            [a, b], return_index=True, return_inverse=True
        )
        hash_order = np.concatenate([a_hash, b_hash])[first_indices].argsort(
            kind="stable"
        )
        roots = find_component_roots(
            hash_order.argsort()[endpoints].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes[hash_order], "root": nodes[hash_order][roots]}
        )


def _contract_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each `node` with its `root` from every task that saw it, and the lowest as `label`."""
    hashed = edges.withColumns(
        {f"{end}_turn": xxhash64(lit(iteration), end) for end in "ab"}
    )
    # Rebalancing splits a hub's edges across tasks; sorting makes task retries deterministic.
    rebalanced = hashed.withColumn("later", greatest("a_turn", "b_turn")).hint(
        "rebalance", "later"
    )
    ordered = rebalanced.sortWithinPartitions("later", "a", "b").select(hashed.columns)
    roots = ordered.mapInArrow(_merge_within_partition, "node bigint, root bigint")
    return roots.withColumn(
        "label", F.min("root").over(Window.partitionBy("node"))
    ).distinct()


def label_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each `node` of the two-column `edges`, with one member of its component as `label`."""
    label_stack, edges = [], edges.toDF("a", "b")
    while True:
        contracted = scratch.hold(_contract_edges(edges, len(label_stack)))
        label_stack.append(contracted.filter(col("root") == col("label")).drop("root"))
        root_links = contracted.filter(col("root") != col("label"))
        if root_links.isEmpty():
            break
        edges = root_links.select(
            col("root").alias("a"), col("label").alias("b")
        ).distinct()
    labels = label_stack.pop()
    for previous_labels in reversed(label_stack):
        joined = join_dimension(
            previous_labels, labels.toDF("label", "final"), ["label"], ["node"]
        )
        labels = scratch.hold(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
    return labels
