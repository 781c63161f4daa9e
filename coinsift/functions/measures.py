"""Aggregate expressions for transactions. Null amounts and scores count as 0, even in means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    count_if,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from coinsift.functions.cleaning import clean_column, is_flagged

# Data type of summed USD amounts.
VOLUME_TYPE = "decimal(28,2)"


def row_count() -> Column:
    """Count the rows."""
    return count(lit(1))


def total(column: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def mean(column: Column | str) -> Column:
    """Return the mean as a double. Decimals are summed exactly, so row order has no effect."""
    return try_divide(total(column).cast("double"), row_count())


def rounded_mean(column: Column | str) -> Column:
    """Return the mean, rounded half to even to two decimal places before casting to double."""
    return bround(try_divide(total(column), row_count()), 2).cast("double")


def flagged_count() -> Column:
    """Count the flagged transactions."""
    return count_if(is_flagged())


def max_amount() -> Column:
    """Return the maximum USD amount."""
    return F.max(clean_column("usd_amount"))


def amount_stddev() -> Column:
    """Return the population standard deviation of the USD amounts.

    It uses exact sums, so equal amounts give exactly 0, nearly equal amounts lose no precision and
    row order has no effect. Groups whose sums overflow 38 digits fall back to floating point.
    """
    amount = clean_column("usd_amount")
    variance_numerator = try_subtract(
        try_multiply(try_sum(amount * amount), row_count()),
        try_multiply(total("usd_amount"), total("usd_amount")),
    )
    approx_stddev = when(F.min(amount) == F.max(amount), 0.0).otherwise(
        stddev_pop(amount)
    )
    return coalesce(
        sqrt(variance_numerator.cast("double")) / row_count(), approx_stddev
    )
