"""Schema definitions for the exchange's seven tables.

Readers, cleaning, constraint checks, defaults and storage layouts are all derived from these
definitions, so adding a column means adding one line here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()
COINS = DecimalType(20, 8)
DOLLARS = DecimalType(18, 2)
SCORE = DecimalType(5, 2)

# Metadata column added by change feeds: the ingestion timestamp of the row's batch.
RECEIVED_AT = "received_at"


@dataclass(frozen=True)
class Field:
    """A column definition for both the source table and the analytic table.

    Attributes:
        required: Whether the source column has a NOT NULL constraint.
        unique: Whether the source column has a UNIQUE constraint.
        max_length: The maximum string length in the source, in characters.
        parent: The table this column references as a foreign key.
        omitted: The source's default value when an insert omits the column.
        stamped: Whether the column defaults to the current timestamp when an insert omits it.
        fill: The value that replaces nulls and empty strings in the analytic table.
        optional: Whether the column remains nullable in the analytic table.
        replicated: Whether the column is included in the analytic table.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    parent: str | None = None
    omitted: str | int | bool | None = None
    stamped: bool = False
    fill: str | int | None = None
    optional: bool = False
    replicated: bool = True

    @property
    def analytic_type(self) -> DataType:
        """The type in the analytic table, where flags are 0 or 1 and scores are 32-bit floats."""
        return {FLAG: INT, SCORE: FloatType()}.get(self.type, self.type)

    @property
    def needs_value(self) -> bool:
        """Whether the column is non-nullable in the analytic table and has no fill value."""
        return self.replicated and not self.optional and self.fill is None


@dataclass(frozen=True)
class Entity:
    """The definition of an exchange table. The first field is the primary key.

    Attributes:
        snapshot: The name of the table's full snapshot in a source directory.
        feed: The name of the table's change feed in a source directory.
        version: The column that orders a row's versions; ingestion time breaks ties.
        cursor: The cursor column used to poll the source for changes.
        sort_by: The sort columns for the analytic table's files.
        month_of: The timestamp column used to partition the analytic table by month.
    """

    name: str
    fields: tuple[Field, ...]
    snapshot: str
    feed: str | None = None
    version: str | None = None
    cursor: str | None = None
    sort_by: tuple[str, ...] = ()
    month_of: str | None = None

    def __getitem__(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise KeyError(f"{self.name} has no column {name!r}")

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_columns(self) -> list[str]:
        """The primary key, followed by the columns with a UNIQUE constraint."""
        return [self.key, *(field.name for field in self.fields if field.unique)]

    @property
    def version_order(self) -> list[str]:
        """The columns that order a row's versions; the highest values identify the latest."""
        return [self.version, RECEIVED_AT] if self.version else [RECEIVED_AT]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def feed_schema(self) -> StructType:
        return self.schema.add(RECEIVED_AT, TIME)

    @property
    def analytic_schema(self) -> StructType:
        replicated_fields = [field for field in self.fields if field.replicated]
        return StructType(
            [
                StructField(field.name, field.analytic_type)
                for field in replicated_fields
            ]
        )


USERS = Entity(
    "users",
    (
        Field("user_id", ID, required=True),
        Field("username", TEXT, required=True, unique=True, max_length=50),
        Field("email", TEXT, required=True, unique=True, max_length=100),
        Field("full_name", TEXT, max_length=100, fill=""),
        Field("country_code", TEXT, max_length=2, fill="XX"),
        Field("kyc_level", TEXT, max_length=20, omitted="basic", fill="basic"),
        Field("is_verified", FLAG, omitted=False, fill=0),
        Field("risk_score", SCORE, omitted=0, fill=0),
        Field("registration_date", TIME, stamped=True),
        Field("last_login", TIME, optional=True),
        Field("created_at", TIME, stamped=True),
        Field("updated_at", TIME, stamped=True),
    ),
    snapshot="src_users",
    feed="user_feed",
    version="updated_at",
    cursor="updated_at",
    sort_by=("user_id",),
)

WALLETS = Entity(
    "wallets",
    (
        Field("wallet_id", ID, required=True),
        Field("user_id", ID, parent="users"),
        Field("wallet_address", TEXT, required=True, unique=True, max_length=100),
        Field("wallet_type", TEXT, max_length=20, omitted="hot", fill="hot"),
        Field("currency", TEXT, required=True, max_length=10, fill="BTC"),
        Field("balance", COINS, omitted=0, fill=0),
        Field("is_active", FLAG, omitted=True, fill=0),
        Field("created_at", TIME, stamped=True),
        Field("updated_at", TIME, stamped=True),
    ),
    snapshot="src_wallets",
    feed="wallet_feed",
    version="updated_at",
    cursor="updated_at",
    sort_by=("user_id", "wallet_id"),
)

MERCHANTS = Entity(
    "merchants",
    (
        Field("merchant_id", ID, required=True),
        Field("merchant_name", TEXT, required=True, max_length=100),
        Field("merchant_category", TEXT, max_length=50, fill="general"),
        Field("country_code", TEXT, max_length=2, fill="XX"),
        Field("risk_level", TEXT, max_length=20, omitted="low", fill="low"),
        Field("is_active", FLAG, omitted=True, fill=0),
        Field("created_at", TIME, stamped=True),
    ),
    snapshot="src_merchants",
    feed="merchant_feed",
    version="created_at",
    sort_by=("merchant_id",),
)

TRANSACTIONS = Entity(
    "transactions",
    (
        Field("transaction_id", ID, required=True),
        Field("transaction_hash", TEXT, required=True, unique=True, max_length=100),
        Field("user_id", ID, parent="users", fill=0),
        Field("from_wallet_id", ID, parent="wallets", fill=0),
        Field("to_wallet_id", ID, fill=0),
        Field("to_address", TEXT, max_length=100, fill=""),
        Field("amount", COINS, required=True, fill=0),
        Field("currency", TEXT, required=True, max_length=10, fill="BTC"),
        Field("usd_amount", DOLLARS, fill=0),
        Field("fee", COINS, omitted=0, fill=0),
        Field("transaction_type", TEXT, required=True, max_length=20, fill="unknown"),
        Field("status", TEXT, max_length=20, omitted="pending", fill="pending"),
        Field("network", TEXT, max_length=20, fill="unknown"),
        Field("confirmations", INT, omitted=0, fill=0),
        Field("block_number", ID, optional=True),
        Field("risk_score", SCORE, omitted=0, fill=0),
        Field("is_flagged", FLAG, omitted=False, fill=0),
        Field("flag_reason", TEXT, fill=""),
        Field("ip_address", TEXT, fill="0.0.0.0"),
        Field("device_id", TEXT, max_length=100, fill=""),
        Field("country_code", TEXT, max_length=2, fill="XX"),
        Field("created_at", TIME, stamped=True),
        Field("completed_at", TIME, optional=True),
        Field("updated_at", TIME, stamped=True),
        Field("reviewed_by", ID, replicated=False),
        Field("reviewed_at", TIME, replicated=False),
        Field("user_agent", TEXT, replicated=False),
    ),
    snapshot="src_transactions",
    feed="transaction_feed",
    version="updated_at",
    cursor="updated_at",
    sort_by=("user_id", "created_at", "transaction_id"),
    month_of="created_at",
)

ALERTS = Entity(
    "alerts",
    (
        Field("alert_id", ID, required=True),
        Field("transaction_id", ID, parent="transactions"),
        Field("user_id", ID, parent="users"),
        Field("alert_type", TEXT, required=True, max_length=50, fill="unknown"),
        Field("severity", TEXT, max_length=20, omitted="medium", fill="low"),
        Field("description", TEXT, fill=""),
        Field("status", TEXT, max_length=20, omitted="open", fill="open"),
        Field("assigned_to", ID, optional=True),
        Field("created_at", TIME, stamped=True),
        Field("resolved_at", TIME, optional=True),
    ),
    snapshot="src_alerts",
    feed="alert_feed",
    cursor="created_at",
    sort_by=("severity", "status", "created_at", "alert_id"),
)

MERCHANT_TRANSACTIONS = Entity(
    "merchant_transactions",
    (
        Field("id", ID, required=True),
        Field("transaction_id", ID, parent="transactions", optional=True),
        Field("merchant_id", ID, parent="merchants", optional=True),
        Field("payment_method", TEXT, max_length=50, optional=True),
        Field("created_at", TIME, stamped=True),
    ),
    snapshot="merchant_transactions",
)

AUDIT_LOG = Entity(
    "audit_log",
    (
        Field("log_id", ID, required=True),
        Field("user_id", ID, optional=True),
        Field("action", TEXT, required=True, max_length=100),
        Field("table_name", TEXT, max_length=50, optional=True),
        Field("record_id", ID, optional=True),
        Field("old_values", TEXT, optional=True),
        Field("new_values", TEXT, optional=True),
        Field("ip_address", TEXT, optional=True),
        Field("created_at", TIME, stamped=True),
    ),
    snapshot="audit_log",
)

# Entities replicated to analytic tables, in dependency order (parents before children).
REPLICATED_ENTITIES = (USERS, WALLETS, MERCHANTS, TRANSACTIONS, ALERTS)

ENTITIES = {
    entity.name: entity
    for entity in (*REPLICATED_ENTITIES, MERCHANT_TRANSACTIONS, AUDIT_LOG)
}
