"""Data quality checks derived from the table definitions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    explode,
    expr,
    lit,
    split,
    xxhash64,
)

from coinsift.frames import labelled, union_all
from coinsift.functions.cleaning import clean_columns
from coinsift.functions.measures import row_count
from coinsift.model import ENTITIES, ID, INT, Entity
from coinsift.operators.skew import join_dimension, narrowed

# Limits of the analytic column types for counters, country codes and IP addresses.
MAX_COUNTER = 65_535
COUNTRY_BYTES = 2
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

REASONS_COLUMN = "reasons"


class Check(NamedTuple):
    """A column constraint. `broken` is a SQL predicate that is true for rows that violate it."""

    column: str
    violation: str
    broken: str


def _domain_checks(entity: Entity) -> Iterator[Check]:
    for field in entity.fields:
        name = field.name
        if field.type == ID and field.replicated:
            yield Check(name, "negative", f"{name} < 0")
        elif field.type == INT:
            yield Check(name, "range", f"{name} < 0 OR {name} > {MAX_COUNTER}")
        elif name == "country_code":
            yield Check(name, "length", f"octet_length({name}) > {COUNTRY_BYTES}")
        elif name == "ip_address":
            yield Check(name, "ipv4", f"{name} <> '' AND {name} NOT RLIKE r'{IPV4}'")


def _length_checks(entity: Entity) -> Iterator[Check]:
    for field in entity.fields:
        name, limit = field.name, field.max_length
        if limit and name != "country_code":
            # Check the cheap byte length first, so characters are counted only for long strings.
            yield Check(
                name,
                "length",
                f"octet_length({name}) > {limit} AND len({name}) > {limit}",
            )


def _null_checks(entity: Entity, also_required: bool = False) -> Iterator[Check]:
    for field in entity.fields:
        if field.needs_value or (also_required and field.required):
            yield Check(field.name, "null", f"{field.name} IS NULL")


def _any_check_fails(checks: list[Check]) -> Column:
    return expr(" OR ".join(check.broken for check in checks))


def _find_violations(df: DataFrame, key_col: str, checks: list[Check]) -> DataFrame:
    violation_exprs = (
        f"if({predicate}, struct('{column}' AS column_name, '{violation}' AS violation, "
        f"cast({column} AS string) AS bad_value), NULL)"
        for column, violation, predicate in checks
    )
    exploded_df = df.filter(_any_check_fails(checks)).selectExpr(
        key_col, f"inline(array({', '.join(violation_exprs)}))"
    )
    return exploded_df.filter(col("column_name").isNotNull())


def _rejection_checks(entity: Entity) -> list[Check]:
    return [*_null_checks(entity), *_domain_checks(entity)]


def is_rejected(entity: Entity) -> Column:
    """Return a predicate for source rows that violate the analytic table's constraints."""
    return _any_check_fails(_rejection_checks(entity)).eqNullSafe(True)


def split_valid_and_rejected(
    df: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame]:
    """Validate source rows against the analytic table's constraints and return (valid, rejected).

    Valid rows are cleaned, with any columns that `entity` does not declare placed last. Rejected
    rows keep their original values and gain `reasons`, such as "created_at:null,ip_address:ipv4".
    """
    checks = _rejection_checks(entity)
    has_violation = _any_check_fails(checks)
    reasons = (
        expr(f"if({predicate}, '{column}:{violation}', NULL)")
        for column, violation, predicate in checks
    )
    extra_cols = [name for name in df.columns if name not in entity.columns]
    return (
        df.filter(~has_violation.eqNullSafe(True)).select(
            *clean_columns(entity=entity), *extra_cols
        ),
        df.filter(has_violation).withColumn(REASONS_COLUMN, concat_ws(",", *reasons)),
    )


def rejection_reasons(rejected_df: DataFrame, entity: Entity) -> DataFrame:
    """Count rows and distinct ids `split_valid_and_rejected` rejected, by column and violation."""
    reason_parts = split(col("reason"), ":")
    counts = (
        rejected_df.select(
            entity.key, explode(split(REASONS_COLUMN, ",")).alias("reason")
        )
        .groupBy(
            reason_parts[0].alias("column_name"), reason_parts[1].alias("violation")
        )
        .agg(
            row_count().alias("row_count"), count_distinct(entity.key).alias("id_count")
        )
    )
    return labelled(counts, table_name=entity.name)


def domain_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per value that is invalid for its source or analytic column type."""
    return _find_violations(
        df, entity.key, [*_domain_checks(entity), *_length_checks(entity)]
    )


def null_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per null in a column that the source requires or has no analytic default."""
    violations = _find_violations(
        df, entity.key, list(_null_checks(entity, also_required=True))
    )
    report_df = violations.select(col(entity.key).alias("row_id"), "column_name")
    return labelled(report_df, table_name=entity.name)


def _find_duplicate_ids(history: DataFrame, key_col: str) -> DataFrame:
    counts = (
        history.groupBy(key_col).agg(row_count().alias("rows")).filter(col("rows") > 1)
    )
    return counts.select(col(key_col).cast("string"), "rows", lit(1).cast("bigint"))


def _find_duplicate_values(history: DataFrame, column: str, key_col: str) -> DataFrame:
    # Shuffle only hashes to find the few candidate duplicates, then compare their exact values.
    hashed_df = history.select(column, key_col, xxhash64(column).alias("digest"))
    hash_groups = hashed_df.groupBy("digest").agg(
        (F.min(key_col) < F.max(key_col)).alias("is_shared")
    )
    candidates = narrowed(hashed_df, hash_groups.filter("is_shared").select("digest"))
    counts = candidates.groupBy(column).agg(
        row_count(), count_distinct(key_col).alias("ids")
    )
    return counts.filter(col("ids") > 1)


def duplicate_keys(history: DataFrame, entity: Entity) -> DataFrame:
    """Return duplicate ids, and values of unique columns that are shared by multiple ids."""
    key_col, *unique_cols = entity.unique_columns
    duplicates = {key_col: _find_duplicate_ids(history, key_col)}
    duplicates |= {
        column: _find_duplicate_values(history, column, key_col)
        for column in unique_cols
    }
    output_cols = ("key_value", "row_count", "id_count")
    return union_all(
        labelled(df.toDF(*output_cols), table_name=entity.name, column_name=column)
        for column, df in duplicates.items()
    )


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per orphaned foreign key reference in `tables`, keyed by entity name."""

    def find_orphans(child: Entity, column: str, parent: Entity) -> DataFrame:
        foreign_keys = tables[child.name].select(
            col(child.key).alias("row_id"), col(column).alias("missing_id")
        )
        parent_keys = tables[parent.name].select(col(parent.key).alias("missing_id"))
        orphans = join_dimension(
            foreign_keys.dropna(), parent_keys, ["missing_id"], ["row_id"], "left_anti"
        )
        return orphans.select(
            lit(child.snapshot).alias("child_table"),
            "row_id",
            lit(column).alias("column_name"),
            lit(parent.snapshot).alias("parent_table"),
            "missing_id",
        )

    return union_all(
        find_orphans(ENTITIES[name], field.name, ENTITIES[field.parent])
        for name in tables
        for field in ENTITIES[name].fields
        if field.parent in tables
    )
