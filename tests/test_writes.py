"""Tests for applying inserts, updates and deletes from the audit log, using synthetic requests."""

from decimal import Decimal

from coinsift.model import TRANSACTIONS, USERS, WALLETS
from coinsift.plans import AS_OF, requests
from coinsift.sources.exchange import Source
from coinsift.sources.published import read_published
from coinsift.sources.table import Table
from tests.support import (
    START,
    assert_frames_equal,
    collect_by_key,
    collect_rows,
    write_source,
)


def make_write_request(action, payload, **extra_fields):
    return {
        "action": action,
        "table_name": "transactions",
        "new_values": payload,
        **extra_fields,
    }


def insert(extra_json="", amount="1", name="new"):
    required_json = (
        f'"transaction_hash": "{name}", "amount": {amount}, "currency": "", '
    )
    return make_write_request(
        "insert", f'{{{required_json}"transaction_type": "trade"{extra_json}}}'
    )


def test_insert_defaults_omitted_fields_and_preserves_explicit_nulls(
    spark, tmp_path, out
):
    audit_log = [
        insert(amount="123456789012.123456785"),
        insert(amount='"1"'),
        insert(
            ', "status": null, "is_flagged": null, "confirmations": 2.5, "transaction_id": 1'
        ),
        insert(', "status": "", "deep": {"confirmations": "many"}', amount="-5e-9"),
    ]
    source_dir = write_source(
        tmp_path, audit_log=audit_log, src_transactions=[{"transaction_id": 41}]
    )
    inserted_df = requests.insert_with_defaults(spark, source_dir, out_dir=out)
    columns = (
        "transaction_id",
        "amount",
        "status",
        "is_flagged",
        "confirmations",
        "created_at",
    )
    assert collect_by_key(inserted_df, "log_id", *columns) == {
        1: (42, Decimal("123456789012.12345679"), "pending", False, 0, AS_OF),
        3: (43, 1, None, None, 3, AS_OF),
        4: (44, Decimal("-0.00000001"), "", False, 0, AS_OF),
    }
    stored_df = Table(spark, f"{out}/inserts/transactions", TRANSACTIONS.schema).read()
    assert_frames_equal(
        stored_df.filter("transaction_id = 41"),
        Source(spark, source_dir).snapshot(TRANSACTIONS),
    )
    assert_frames_equal(
        stored_df.filter("transaction_id > 41").select(*columns),
        inserted_df.select(*columns),
    )
    rejected_df = read_published(spark, f"{out}/inserts/refused")
    assert collect_rows(rejected_df, "new_values", "verdict") == [
        (audit_log[1]["new_values"], "domain")
    ]


def test_insert_validation_reports_first_failed_check(spark, tmp_path, out):
    valid_json = insert()["new_values"]
    cases = [
        *(
            (make_write_request("insert", payload), "malformed")
            for payload in (None, "", "null", f"[{valid_json}]")
        ),
        (make_write_request("insert", valid_json + "}"), "malformed"),
        (make_write_request("insert", f"{valid_json}, {valid_json}"), "malformed"),
        (make_write_request("insert", valid_json + ', "more": 1'), "malformed"),
        (make_write_request("insert", valid_json.replace('"', "'")), "malformed"),
        (make_write_request("insert", "{}"), "missing"),
        (insert(', "user_id": "x"', amount="null"), "missing"),
        (insert(', "user_id": 9223372036854775808'), "domain"),
        (insert(', "user_id": 7, "risk_score": 999.995'), "domain"),
        (insert(amount="1e999"), "domain"),
        (insert(amount="true"), "domain"),
        (insert(name="🙂" * 101), "domain"),
        (insert(name="🙂" * 100), "ok"),
        (insert(', "from_wallet_id": 7'), "orphan"),
        (insert(', "user_id": 1, "risk_score": 999.994, "fee": "ignored"'), "ok"),
        (make_write_request("insert", f" \n{valid_json}\n"), "duplicate"),
        (insert(name="transaction_hash-1"), "duplicate"),
        (insert(name="NEW"), "ok"),
    ]
    audit_log = [row for row, _ in cases]
    source_dir = write_source(
        tmp_path, audit_log=audit_log, src_transactions=[{}], src_users=[{}]
    )
    verdicts_df = requests.check_insert_requests(spark, source_dir, out_dir=out)
    assert collect_by_key(verdicts_df, "log_id", "verdict") == {
        log_id: case[1] for log_id, case in enumerate(cases, 1)
    }
    assert (
        read_published(spark, f"{out}/insert_checks/refused").count() == len(cases) - 3
    )


def test_updates_apply_in_order_and_set_update_timestamp(spark, tmp_path, out):
    audit_log = [
        make_write_request(
            "update",
            '{"status": "failed", "risk_score": 5, "is_flagged": true}',
            record_id=1,
        ),
        make_write_request(
            "update", '{"status": null, "risk_score": 12.345}', record_id=1
        ),
        make_write_request(
            "update", '{"status": "skipped whole", "is_flagged": 1}', record_id=1
        ),
        make_write_request("update", "{}", record_id=2),
        make_write_request("update", "[]", record_id=3),
        make_write_request("update", "{}", record_id=9),
        make_write_request("UPDATE", "{}", record_id=3),
    ]
    existing = [
        {"status": "pending", "flag_reason": "kept", "user_agent": "kept too"}
    ] * 3
    source_dir = write_source(tmp_path, audit_log=audit_log, src_transactions=existing)
    assert sorted(
        collect_rows(requests.apply_updates(spark, source_dir, out_dir=out))
    ) == [
        (1, None, Decimal("12.35"), True, "kept", AS_OF, 2),
        (2, "pending", None, None, "kept", AS_OF, 1),
        (3, "pending", None, None, "kept", START, 0),
    ]
    stored_df = read_published(spark, f"{out}/updates/transactions")
    rejected_df = read_published(spark, f"{out}/updates/refused")
    assert collect_rows(stored_df, "user_agent") == [("kept too",)] * 3
    assert collect_by_key(rejected_df, "log_id", "verdict") == {
        3: "domain",
        5: "malformed",
        6: "unmatched",
    }


def test_user_delete_cascades_to_wallets_without_creating_orphans(
    large_spark, tmp_path, out
):
    source_dir = write_source(
        tmp_path,
        src_users=[{}] * 6,
        src_wallets=[{"user_id": user_id} for user_id in (1, 1, 2, 6, None, 9)],
        src_transactions=[{"user_id": 3, "from_wallet_id": 3, "to_wallet_id": 1}],
        src_alerts=[{"user_id": 4}],
        audit_log=[
            {"action": "close_account", "user_id": n}
            for n in (1, 1, 2, 3, 4, 5, 9, None)
        ],
    )
    outcomes_df = requests.delete_users_cascade(large_spark, source_dir, out_dir=out)
    assert collect_by_key(outcomes_df, "user_id", "outcome", "wallets_deleted") == {
        1: ("deleted", 2),
        2: ("blocked", 0),
        3: ("blocked", 0),
        4: ("blocked", 0),
        5: ("deleted", 0),
        9: ("unknown", 0),
    }
    users_df, wallets_df = Source(large_spark, source_dir).snapshots(USERS, WALLETS)
    remaining_dfs = [
        read_published(large_spark, f"{out}/closures/{name}")
        for name in ("users", "wallets")
    ]
    assert_frames_equal(remaining_dfs[0], users_df.filter("user_id NOT IN (1, 5)"))
    assert_frames_equal(remaining_dfs[1], wallets_df.filter("wallet_id > 2"))


def test_insert_preserves_decimal_precision_in_any_notation(spark, tmp_path):
    expected_amounts = {
        "1.2345678901212345678e11": Decimal("123456789012.12345678"),
        "9.9999999999999999999e11": Decimal("999999999999.99999999"),
        "123456789012.12345678" + "4" * 30: Decimal("123456789012.12345678"),
        "1e-999999999": 0,
    }
    overflow_amounts = ["9.99999999999999999995e11", "1e12", "1e999999999"]
    audit_log = [
        insert(amount=literal) for literal in (*expected_amounts, *overflow_amounts)
    ]
    inserted_df = requests.insert_with_defaults(
        spark, write_source(tmp_path, audit_log=audit_log)
    )
    assert collect_by_key(inserted_df, "log_id", "amount") == dict(
        enumerate(expected_amounts.values(), 1)
    )
