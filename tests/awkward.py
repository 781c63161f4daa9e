"""Generate a small synthetic source dataset in which most values are edge cases.

Values are sampled from short lists, so ties, nulls, duplicates and orphaned foreign keys occur
together. Keys are skewed: one user, one wallet and one merchant each have a third of the rows.
"""

import json
import random

from coinsift.model import (
    ALERTS,
    AUDIT_LOG,
    COINS,
    DOLLARS,
    ENTITIES,
    FLAG,
    ID,
    INT,
    MERCHANT_TRANSACTIONS,
    MERCHANTS,
    RECEIVED_AT,
    SCORE,
    TEXT,
    TIME,
    TRANSACTIONS,
    USERS,
    WALLETS,
)
from tests.support import at, write_source

ROW_COUNTS = {
    USERS: 14,
    WALLETS: 40,
    MERCHANTS: 12,
    TRANSACTIONS: 700,
    ALERTS: 60,
    MERCHANT_TRANSACTIONS: 150,
    AUDIT_LOG: 400,
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "null",
    "NULL",
    'a "quote", \\ and\nbreak\r\n',
    " padded ",
    "Ünï🙂",
    "x" * 101,
]

VALUES_BY_TYPE = {
    FLAG: [True, False, False, False],
    INT: [0, 1, 6, 65_535] * 6 + [-1, 65_536],
    SCORE: [
        "0",
        "-1.5",
        "12.34",
        "30",
        "30.01",
        "70",
        "70.01",
        "80",
        "89.99",
        "90",
        "92.3",
    ],
    COINS: [
        "0",
        "0.00000001",
        "-3.5",
        "1",
        "999999999999.99999999",
        "123456789012.12345678",
    ],
    DOLLARS: ["0", "-1000", "0.01", "12.5", "19.99", "250", "500", "3000", "3000.01"]
    * 3
    + ["1000000", "1000000.01", "10000000", "10000000.01"],
}

VALUES_BY_COLUMN = {
    "country_code": ["US", "US", "US", "RU", "CN", "KP", "NA", "ru", "XX", "", "É"] * 2
    + ["ÉS", "RU "],
    "ip_address": ["10.0.0.1", "255.255.255.255", "0.0.0.0", ""] * 12
    + ["1.2.3.04", "::1", "1.2.3.4\n", "1.2.3.4/32", "256.1.1.1", "١.2.3.4"],
    "currency": ["BTC", "BTC", "ETH", "btc", "", "ELEVENCHARS"],
    "transaction_type": ["transfer", "payment", "Payment", "unknown", ""],
    "status": [
        "completed",
        "pending",
        "failed",
        "Failed",
        "open",
        "investigating",
        "",
        " ",
    ],
    "severity": ["low", "high", "HIGH", ""],
    "risk_level": ["low", "high", "critical", "High", ""],
    "kyc_level": ["basic", "advanced", "", "unmatched"],
    "wallet_type": ["hot", "cold", "", "Hot"],
    "flag_reason": [
        "LARGE pattern",
        "Multiple country",
        "pattern",
        "multiple",
        "MULTİPLE",
        *EDGE_CASE_STRINGS,
    ],
}

JSON_VALUES = {
    TEXT: ['"a"', '"ok"', '""', '"\\u00e9 \\"q\\""'] * 8
    + ['"' + "y" * 21 + '"', "7", "{}"],
    FLAG: ["true", "false"] * 12 + ['"true"', "1"],
    ID: ["1", "2", "3", "5"] * 8 + ["999", "0", '"1"', "9223372036854775808", "[1]"],
    INT: ["0", "6", "-1"] * 10 + ["2147483648", "false"],
    SCORE: ["12.345", "-0.005", "999.994", "70", "1e1"] * 6 + ["999.995", '"5"'],
    DOLLARS: ["10.005", "5", "-2.5"] * 10 + ["1e16"],
    COINS: ["1.5", "0.000000005", "12"] * 10 + ["1000000000000", '"1.5"'],
}

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "7",
    '"text"',
    '{"status": "a"',
    "{} {}",
]


def _random_timestamp(rng):
    day = rng.choice([-45, 0, 0, 0, 1, 9, 10, 28, 29, 52])
    minute = rng.choice([0, 0, 1, 5, 10, 55, 60, 719, 720, 721, 900])
    return at(
        days=day,
        minutes=minute,
        microseconds=rng.choice([0, 0, 1, 999, 1_000, 900_000]),
    )


def _random_foreign_key(rng, parent):
    random_keys = [rng.randint(1, ROW_COUNTS[parent] + 2) for _ in range(19)]
    return rng.choice([1] * 11 + random_keys + [0, -1])


def _random_request_json(rng):
    if rng.random() < 0.1:
        return rng.choice(INVALID_JSON_OBJECTS)
    payload = {"nested": '{"status": 5, "amount": null}'}
    for field in TRANSACTIONS.fields:
        if field.type != TIME and rng.random() < (0.97 if field.required else 0.5):
            payload[field.name] = rng.choice([*JSON_VALUES[field.type], "null"])
    if rng.random() < 0.9:
        payload["transaction_hash"] = json.dumps(
            f"transaction_hash-{rng.randint(690, 760)}"
        )
    return (
        "{" + ", ".join(f'"{name}": {value}' for name, value in payload.items()) + "}"
    )


def _random_value(rng, entity, field):
    if not field.required and rng.random() < 0.07:
        return None
    if field.unique:
        return f"{field.name}-{rng.randint(1, ROW_COUNTS[entity])}"
    if field.type == TIME:
        return _random_timestamp(rng)
    if field.type == ID:
        return _random_foreign_key(rng, ENTITIES.get(field.parent, WALLETS))
    return rng.choice(
        VALUES_BY_COLUMN.get(field.name)
        or VALUES_BY_TYPE.get(field.type, EDGE_CASE_STRINGS)
    )


def _row(rng, entity, key):
    row = {field.name: _random_value(rng, entity, field) for field in entity.fields}
    if entity is AUDIT_LOG:
        row["action"] = rng.choice(
            ["insert", "update"] * 4 + ["close_account", "INSERT"]
        )
        row["table_name"] = rng.choice(["transactions"] * 12 + ["users", None])
        row["new_values"] = _random_request_json(rng)
    return {**row, entity.key: key}


def _generate_feed(rng, entity):
    rows = []
    for minutes in (0, 1, 61, 1_500, 9_000, 10_800, 10_801, 20_000):
        keys = {
            1,
            *(
                rng.randint(-1, ROW_COUNTS[entity] * 5 // 4)
                for _ in range(ROW_COUNTS[entity] // 4)
            ),
        }
        batch = [_row(rng, entity, key) for key in sorted(keys)]
        for row in batch:
            row[RECEIVED_AT] = at(days=52, minutes=minutes)
            if "updated_at" in row:
                row["updated_at"] = _random_timestamp(rng)
        rows += batch * rng.choice([1, 1, 2])
    return rows


def write_edge_case_source(directory, seed=1):
    """Write all snapshots and feeds to `directory` in random row order and return its path."""
    rng, tables = random.Random(seed), {}
    for entity, row_count in ROW_COUNTS.items():
        keys = [key for key in range(-1, row_count + 1) if key != 4]
        # Add accounts that can be closed: they are unreferenced or referenced only by wallets.
        keys += range(20, 30) if entity is USERS else []
        tables[entity.snapshot] = [_row(rng, entity, key) for key in keys]
        if entity.feed:
            tables[entity.feed] = _generate_feed(rng, entity)
    for i, wallet_id in enumerate([41, 42, 50, 51, 52, 53, 54, 55]):
        wallet = {**_row(rng, WALLETS, wallet_id), "user_id": 20 + i // 2}
        tables[WALLETS.snapshot].append(wallet)
    for rows in tables.values():
        rng.shuffle(rows)
    return write_source(directory, **tables)
