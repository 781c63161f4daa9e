"""Tests for cleaning source rows and rejecting those that do not fit the analytic schema."""

from decimal import Decimal

import numpy as np
import pytest

from coinsift.functions.cleaning import clean_columns, clean_column
from coinsift.model import ALERTS, REPLICATED_ENTITIES, TRANSACTIONS
from coinsift.operators.quality import split_valid_and_rejected
from coinsift.sources.exchange import MissingColumnsError, Source
from tests.support import (
    make_arrow_table,
    assert_frames_equal,
    at,
    collect_by_key,
    append_source_file,
    make_df,
    collect_rows,
    transactions,
)


def test_default_replaces_only_null_and_empty_strings(spark):
    tx_df = transactions(
        spark, [{"status": status} for status in (None, "", " ", "Failed")]
    )
    assert collect_rows(tx_df, clean_column("status")) == [
        ("pending",),
        ("pending",),
        (" ",),
        ("Failed",),
    ]


def test_preserves_decimal_precision_and_truncates_timestamps_to_milliseconds(spark):
    row = {"amount": "123456789012.12345678", "created_at": at(microseconds=1_999)}
    columns = (
        "amount",
        "usd_amount",
        "block_number",
        "is_flagged",
        "created_at",
        "completed_at",
    )
    assert collect_rows(transactions(spark, [row]), *clean_columns(*columns)) == [
        (Decimal("123456789012.12345678"), 0, None, 0, at(milliseconds=1), None)
    ]


def test_every_risk_score_casts_to_nearest_float(spark):
    scores_df = spark.range(-99_999, 100_000).selectExpr(
        "cast(id * 0.01 AS decimal(5,2)) risk_score"
    )
    pairs = collect_rows(
        scores_df, "risk_score", clean_column("risk_score").alias("narrowed")
    )
    assert all(float_score == np.float32(str(score)) for score, float_score in pairs)


@pytest.mark.parametrize("entity", REPLICATED_ENTITIES, ids=lambda entity: entity.name)
def test_cleaning_produces_analytic_schema_and_is_idempotent(
    spark, awkward_source, entity
):
    cleaned_df = (
        Source(spark, awkward_source)
        .snapshot(entity)
        .select(clean_columns(entity=entity))
    )
    assert cleaned_df.schema.simpleString() == entity.analytic_schema.simpleString()
    assert_frames_equal(cleaned_df.select(clean_columns(entity=entity)), cleaned_df)


def test_rejected_rows_keep_original_values_and_list_all_reasons(spark):
    rows = [
        {"ip_address": "10.0.0.255", "confirmations": 65_535, "country_code": "É"},
        {"reviewed_by": -1, "ip_address": "", "status": "x" * 500},
        {"ip_address": "2001:db8::1"},
        {"ip_address": "10.0.0.01"},
        {"ip_address": "10.0.0.1\n"},
        {
            "confirmations": 70_000,
            "created_at": None,
            "to_wallet_id": -1,
            "country_code": "ÉS",
        },
    ]
    valid_df, rejected_df = split_valid_and_rejected(
        transactions(spark, rows), TRANSACTIONS
    )
    assert collect_by_key(valid_df, "transaction_id", "ip_address") == {
        1: "10.0.0.255",
        2: "0.0.0.0",
    }
    assert collect_by_key(rejected_df, "transaction_id", "ip_address", "reasons") == {
        3: ("2001:db8::1", "ip_address:ipv4"),
        4: ("10.0.0.01", "ip_address:ipv4"),
        5: ("10.0.0.1\n", "ip_address:ipv4"),
        6: (
            None,
            "created_at:null,to_wallet_id:negative,confirmations:range,country_code:length",
        ),
    }


def test_alert_validation_rejects_null_user_id_but_allows_unknown_user(spark):
    valid_df, rejected_df = split_valid_and_rejected(
        make_df(spark, ALERTS, [{"user_id": None}, {"user_id": 99}]), ALERTS
    )
    assert collect_by_key(rejected_df, "alert_id", "reasons") == {1: "user_id:null"}
    assert collect_by_key(valid_df, "alert_id", "severity", "status") == {
        2: ("low", "open")
    }


def test_strict_read_ignores_extra_columns_and_fails_on_missing_columns(
    spark, tmp_path
):
    table = make_arrow_table(TRANSACTIONS, [{}])
    append_source_file(
        tmp_path / "wide", "src_transactions", table.append_column("note", [["extra"]])
    )
    append_source_file(
        tmp_path / "narrow", "src_transactions", table.drop_columns("fee")
    )
    wide_source, narrow_source = (
        Source(spark, str(tmp_path / name), strict=True) for name in ("wide", "narrow")
    )
    assert wide_source.snapshot(TRANSACTIONS).columns == TRANSACTIONS.columns
    with pytest.raises(MissingColumnsError, match="fee"):
        narrow_source.snapshot(TRANSACTIONS)


def test_feed_without_files_is_empty(spark, tmp_path):
    (tmp_path / "transaction_feed.parquet").mkdir()
    assert Source(spark, str(tmp_path), strict=True).feed(TRANSACTIONS).isEmpty()
