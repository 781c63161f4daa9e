"""Bulk inserts, updates and deletes that apply the source's defaults and constraints.

Requests come from the audit log. Their `new_values` are raw, unvalidated JSON objects keyed by
column name. Each job parses them once into a table of typed values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, max_by, struct, when

from coinsift.frames import union_all
from coinsift.functions import json_values as J
from coinsift.functions.measures import row_count
from coinsift.functions.times import timestamp_or_now
from coinsift.model import TRANSACTIONS, Entity, Field
from coinsift.operators.ordering import with_row_number
from coinsift.operators.skew import join_dimension
from coinsift.sources.scratch import materialize

# Transaction columns that requests may set, and those covered by the constraint check.
UPDATABLE_COLUMNS = ("status", "risk_score", "is_flagged", "flag_reason")
INSERTABLE_COLUMNS = (
    "transaction_hash",
    "user_id",
    "from_wallet_id",
    "amount",
    "currency",
    "usd_amount",
    "transaction_type",
    "status",
    "fee",
    "confirmations",
    "risk_score",
    "flag_reason",
    "is_flagged",
)
CONSTRAINED_COLUMNS = (
    "transaction_hash",
    "user_id",
    "from_wallet_id",
    "amount",
    "currency",
    "transaction_type",
    "risk_score",
)

_REQUEST_COLUMNS = ("log_id", "record_id", "new_values")


class WriteResult(NamedTuple):
    """The output rows of a batch of requests, and the rejected requests with their `verdict`."""

    rows: DataFrame
    refused: DataFrame


class DeleteResult(NamedTuple):
    """The outcome of each requested user deletion, and the remaining users and wallets."""

    outcomes: DataFrame
    users: DataFrame
    wallets: DataFrame


def filter_requests(
    audit_log: DataFrame, action: str, entity: Entity = TRANSACTIONS
) -> DataFrame:
    """Return the audit log requests for the given `action` and table."""
    condition = (col("action") == action) & (col("table_name") == entity.name)
    return audit_log.filter(condition).select(*_REQUEST_COLUMNS)


def _default_value(field: Field, now: datetime | None) -> Column:
    return (timestamp_or_now(now) if field.stamped else lit(field.omitted)).cast(
        field.type
    )


def with_defaults(
    df: DataFrame, entity: Entity, now: datetime | None = None
) -> DataFrame:
    """Add the columns missing from `df` using the source's defaults. Existing nulls are kept."""
    missing_fields = [field for field in entity.fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: _default_value(field, now) for field in missing_fields}
    )


def next_id(existing: DataFrame, entity: Entity) -> int:
    """Return the maximum id in `existing` plus one, or 1 if it is empty."""
    return (existing.agg(F.max(entity.key)).first()[0] or 0) + 1


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def _parse_requests(
    requests: DataFrame,
    fields: Sequence[Field],
    required: Sequence[Field] = (),
    limited: Sequence[Field] = (),
) -> DataFrame:
    """Parse and validate requests, adding `value`, `given` and `verdict` columns.

    `value` is a struct of typed field values, and `given` is a struct of field presence flags.
    `verdict` is 'malformed' if the payload is not a JSON object, 'missing' if a `required` field
    has no value, 'domain' if a value does not fit its type or exceeds a `limited` field's maximum
    length, and null otherwise.
    """
    raw_json = col("new_values")
    parsed = col("parsed")
    members = {field.name: J.get_member(parsed, field.name) for field in fields}
    # Rebalance first: the log compresses so well that each scan task gets too much JSON to parse.
    rebalanced_df = requests.hint("rebalance", "log_id")
    typed_df = rebalanced_df.withColumn(
        "parsed", J.parse_object(raw_json, members)
    ).withColumn(
        "value",
        struct(
            *(
                J.get_typed_member(raw_json, parsed, f.name, f.type).alias(f.name)
                for f in fields
            )
        ),
    )
    value = col("value")
    has_type_mismatch = _any_of(
        J.has_value(member) & value[name].isNull() for name, member in members.items()
    )
    exceeds_max_length = _any_of(
        length(value[field.name]) > field.max_length for field in limited
    )
    verdict = (
        when(~J.is_object(raw_json, parsed), "malformed")
        .when(
            _any_of(~J.has_value(members[field.name]) for field in required), "missing"
        )
        .when(has_type_mismatch | exceeds_max_length, "domain")
    )
    presence_flags = struct(
        *(member.isNotNull().alias(name) for name, member in members.items())
    )
    return materialize(
        typed_df.select(
            *_REQUEST_COLUMNS,
            "value",
            presence_flags.alias("given"),
            verdict.alias("verdict"),
        )
    )


def _get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(col("verdict").isNotNull()).select(
        *_REQUEST_COLUMNS, "verdict"
    )


def insert_rows(
    requests: DataFrame,
    existing: DataFrame,
    now: datetime | None = None,
    entity: Entity = TRANSACTIONS,
    columns: Sequence[str] = INSERTABLE_COLUMNS,
) -> WriteResult:
    """Convert insert requests into complete rows, each with its `log_id`.

    Omitted fields get their defaults and explicit nulls are kept. Ids are assigned in submission
    order, starting after the maximum id in `existing`. Only required values and types are
    validated; see `check_inserts`.
    """
    fields = [entity[name] for name in columns]
    parsed_df = _parse_requests(
        requests, fields, required=[field for field in fields if field.required]
    )
    presence_flags = col("given")
    value = col("value")
    values = (
        when(presence_flags[f.name], value[f.name])
        .otherwise(_default_value(f, now))
        .alias(f.name)
        for f in fields
    )
    valid_df = parsed_df.filter(col("verdict").isNull()).select("log_id", *values)
    numbered_df = with_row_number(
        valid_df, ["log_id"], entity.key, next_id(existing, entity)
    )
    return WriteResult(
        with_defaults(numbered_df, entity, now), _get_rejected_requests(parsed_df)
    )


def check_inserts(
    requests: DataFrame, tx: DataFrame, users: DataFrame, wallets: DataFrame
) -> DataFrame:
    """Validate transaction inserts against the constraints as if they ran sequentially.

    `verdict` is the first of 'malformed', 'missing', 'domain', 'orphan' and 'duplicate' that
    applies, or 'ok'. If otherwise valid requests share an unused hash, only the earliest is 'ok'.
    """
    fields = [TRANSACTIONS[name] for name in CONSTRAINED_COLUMNS]
    parsed_df = _parse_requests(
        requests,
        fields,
        required=[field for field in fields if field.required],
        limited=[field for field in fields if field.max_length],
    )
    valid_df = parsed_df.filter(col("verdict").isNull()).select("log_id", "value.*")

    def find_orphans(foreign_key: str, parent_ids: DataFrame) -> DataFrame:
        references = valid_df.select("log_id", foreign_key).dropna()
        unmatched_df = join_dimension(
            references,
            parent_ids.toDF(foreign_key),
            [foreign_key],
            ["log_id"],
            "left_anti",
        )
        return unmatched_df.select("log_id")

    orphans = find_orphans("user_id", users.select("user_id"))
    orphans = orphans.union(
        find_orphans("from_wallet_id", wallets.select("wallet_id"))
    ).distinct()
    key = ["transaction_hash"]
    requested_hashes = valid_df.select(key).distinct()
    existing_hashes = (
        join_dimension(tx, requested_hashes, key, ["transaction_id"], "left_semi")
        .select(key)
        .distinct()
    )
    candidates = valid_df.join(orphans, "log_id", "left_anti")
    first_per_hash = candidates.groupBy(key).agg(F.min("log_id").alias("log_id"))
    constraint_verdicts = orphans.withColumn("later", lit("orphan")).unionByName(
        first_per_hash.join(existing_hashes, key, "left_anti").select(
            "log_id", lit("ok").alias("later")
        )
    )
    return parsed_df.join(constraint_verdicts, "log_id", "left").select(
        *_REQUEST_COLUMNS,
        coalesce("verdict", "later", lit("duplicate")).alias("verdict"),
    )


def update_rows(
    requests: DataFrame,
    existing: DataFrame,
    now: datetime | None = None,
    entity: Entity = TRANSACTIONS,
    columns: Sequence[str] = UPDATABLE_COLUMNS,
) -> WriteResult:
    """Apply partial updates and return all `existing` rows with an `updates_applied` count.

    Conflicts are resolved per column by last write wins. This is an aggregation, so multiple
    requests for one row are combined before the shuffle. An updated row's `updated_at` is set to
    `now` even if no value changed, because the next sync relies on it to detect the update.
    """
    key = entity.key
    parsed_df = _parse_requests(requests, [entity[name] for name in columns])
    valid_df = parsed_df.filter(col("verdict").isNull())
    log_id_if_set = {name: when(col("given")[name], col("log_id")) for name in columns}
    patches = valid_df.groupBy(col("record_id").alias(key)).agg(
        row_count().alias("updates_applied"),
        struct(*(F.max(log_id_if_set[c]).isNotNull().alias(c) for c in columns)).alias(
            "given"
        ),
        struct(
            *(max_by(f"value.{c}", log_id_if_set[c]).alias(c) for c in columns)
        ).alias("value"),
    )
    update_count = col("updates_applied")
    changes = {
        c: when(col("given")[c], col("value")[c]).otherwise(col(c)) for c in columns
    }
    changes["updated_at"] = when(update_count > 0, timestamp_or_now(now)).otherwise(
        col("updated_at")
    )
    changes["updates_applied"] = coalesce(update_count, lit(0))
    updated_df = (
        existing.join(patches, key, "left").withColumns(changes).drop("given", "value")
    )
    existing_ids = existing.select(col(key).alias("record_id"))
    unmatched_df = join_dimension(
        valid_df, existing_ids, ["record_id"], ["log_id"], "left_anti"
    )
    rejected_df = _get_rejected_requests(parsed_df).union(
        unmatched_df.select(*_REQUEST_COLUMNS, lit("unmatched"))
    )
    return WriteResult(updated_df, rejected_df)


def delete_users(
    user_ids: DataFrame,
    users: DataFrame,
    wallets: DataFrame,
    tx: DataFrame,
    alerts: DataFrame,
) -> DeleteResult:
    """Delete the users in `user_ids` together with their wallets.

    The delete cascades only to wallets. A user is 'blocked' if a transaction or alert references
    them, or a transaction was sent from one of their wallets, as deleting them would orphan rows.
    """
    requested_ids = user_ids.select("user_id").dropna().distinct()
    wallet_owners = wallets.select("wallet_id", "user_id")
    owned_wallets = join_dimension(
        wallet_owners, requested_ids, ["user_id"], ["wallet_id"], "inner"
    )
    source_wallet_ids = tx.select(col("from_wallet_id").alias("wallet_id")).distinct()
    referencing_dfs = (
        tx,
        alerts,
        owned_wallets.join(source_wallet_ids, "wallet_id", "left_semi"),
    )
    referenced_ids = union_all(
        df.select("user_id") for df in referencing_dfs
    ).distinct()
    outcome = (
        when(col("known").isNull(), "unknown")
        .when(col("needed"), "blocked")
        .otherwise("deleted")
    )
    wallets_deleted = coalesce(when(outcome == "deleted", col("count")), lit(0))
    outcomes = materialize(
        requested_ids.join(
            users.select("user_id", lit(True).alias("known")), "user_id", "left"
        )
        .join(referenced_ids.withColumn("needed", lit(True)), "user_id", "left")
        .join(owned_wallets.groupBy("user_id").count(), "user_id", "left")
        .select(
            "user_id",
            outcome.alias("outcome"),
            wallets_deleted.alias("wallets_deleted"),
        )
    )
    deleted_ids = outcomes.filter(col("outcome") == "deleted").select("user_id")
    return DeleteResult(
        outcomes,
        users.join(deleted_ids, "user_id", "left_anti"),
        join_dimension(wallets, deleted_ids, ["user_id"], ["wallet_id"], "left_anti"),
    )
