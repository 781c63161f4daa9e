"""Parallel prefix scan over a chain of affine maps of any length, with bounded work per task.

Consecutive maps are composed in groups, giving a shorter chain that is scanned recursively. Each
group then computes its own states from its initial state (Blelloch, 1990).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

MAPS_SCHEMA = "link bigint, decay array<double>, offset array<double>"

# Maximum number of maps that a task composes at a time.
GROUP = 4_096


def _scan_maps(
    maps: pa.Table, state: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined decay of `maps`, and the states before each map and after the last."""
    decays, offsets = (np.stack(maps[name].to_numpy()) for name in ("decay", "offset"))
    states = [np.broadcast_to(state, decays.shape[1])]
    for decay, offset in zip(decays, offsets, strict=True):
        states.append(states[-1] * decay + offset)
    return decays.prod(axis=0), np.array(states)


def _compose_maps(maps: pa.Table) -> pa.Table:
    decay, states = _scan_maps(maps.sort_by("link"), 0.0)
    return pa.table(
        {"link": maps["group"][:1], "decay": [decay], "offset": [states[-1]]}
    )


def _expand_states(maps: pa.Table) -> pa.Table:
    maps = maps.sort_by("link")
    _, states = _scan_maps(maps, np.array(maps["state"][0].as_py()))
    return pa.table({"link": maps["link"], "state": list(states[:-1])})


def compute_prefix_states(maps: DataFrame, num_maps: int) -> DataFrame:
    """Compute the `state` before each `link`, numbered 0 to `num_maps` - 1 (an exclusive scan).

    The initial state is all zeros, and each link maps it to `state * decay + offset`.
    """
    grouped = maps.withColumn("group", expr(f"link div {GROUP}"))
    if num_maps <= GROUP:
        with_initial_state = grouped.withColumn("state", array(lit(0.0)))
    else:
        composed_maps = grouped.groupBy("group").applyInArrow(
            _compose_maps, MAPS_SCHEMA
        )
        initial_states = compute_prefix_states(
            composed_maps, math.ceil(num_maps / GROUP)
        )
        with_initial_state = grouped.join(
            initial_states.toDF("group", "state"), "group"
        )
    return with_initial_state.groupBy("group").applyInArrow(
        _expand_states, "link bigint, state array<double>"
    )
