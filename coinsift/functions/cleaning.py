"""Normalize source values to the analytic schema.

Cleaning replaces nulls and empty strings with each column's fill value, casts flags to 0 or 1,
casts scores to 32-bit floats and truncates timestamps to milliseconds. Case, whitespace and
monetary precision are preserved. Cleaning is idempotent, so operators accept both source and
stored rows. They filter before cleaning to allow predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coinsift.model import FLAG, SCORE, TEXT, TIME, TRANSACTIONS, Entity, Field

# Use SQL strings so that projecting a wide table takes only one JVM call per column.
_CONVERSIONS = {
    TIME: "timestamp_millis(unix_millis({}))",
    FLAG: "cast({} AS int)",
    # A direct cast is slow (it goes through a string); this matches it for all two-decimal scores.
    SCORE: "cast(cast({} AS double) AS float)",
}


def _build_cleaning_sql(field: Field) -> str:
    expr = _CONVERSIONS.get(field.type, "{}").format(field.name)
    if field.fill is None:
        return expr
    if field.type == TEXT:
        return f"if({expr} <> '', {expr}, '{field.fill}')"
    return (
        f"coalesce({expr}, cast({field.fill} AS {field.analytic_type.simpleString()}))"
    )


def clean_column(name: str, entity: Entity = TRANSACTIONS) -> Column:
    """Return the cleaning expression for one column of `entity`."""
    return F.expr(_build_cleaning_sql(entity[name]))


def clean_columns(*names: str, entity: Entity = TRANSACTIONS) -> list[Column]:
    """Return cleaned columns aliased to their original names. Defaults to all analytic columns."""
    names = names or entity.analytic_schema.names
    return [F.expr(f"{_build_cleaning_sql(entity[name])} AS {name}") for name in names]


def is_flagged() -> Column:
    """Return whether a transaction is flagged, treating null as not flagged."""
    return col("is_flagged").cast("boolean").eqNullSafe(True)


def exceeds_threshold(name: str, threshold: float) -> Column:
    """Build a pushdown-compatible predicate for values above `threshold`, treating null as 0."""
    column = col(name)
    predicate = column > (int(threshold) if threshold == int(threshold) else threshold)
    return predicate | column.isNull() if threshold < 0 else predicate
