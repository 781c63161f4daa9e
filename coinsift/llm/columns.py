"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
)


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal. Unlike `lit`, this sends all values to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_at_most(bounds: Sequence, element_type: str, value: Column) -> Column:
    """Count the `bounds` that are <= `value` by binary search. `bounds` must be ascending."""
    bounds_array = literal_array(bounds, element_type)
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def search_step(acc: Column, stride: Column) -> Column:
        can_advance = get(bounds_array, acc["count"] + stride - 1) <= acc["value"]
        return acc.withField(
            "count", acc["count"] + when(can_advance, stride).otherwise(0)
        )

    # Store the value in the accumulator so it is evaluated once rather than once per stride.
    initial = struct(lit(0).alias("count"), value.alias("value"))
    return aggregate(
        literal_array(strides, "int"), initial, search_step, lambda acc: acc["count"]
    )
