"""Tests for the CLI, from source ingestion through warehouse maintenance."""

from datetime import timedelta

import pytest

from coinsift import admin
from coinsift.catalog import get_jobs
from coinsift.cli import build_parser, main
from coinsift.model import RECEIVED_AT
from coinsift.sources.published import read_published
from tests.support import START, at, collect_by_key, collect_rows, write_source


def test_options_are_parsed_by_type():
    command = (
        "velocity_last_hour in --now 2025-01-31T13:00+01:00 --window 1.5h --min-count 3"
    )
    args = build_parser().parse_args(command.split())
    assert (args.now, args.window, args.min_count) == (START, timedelta(minutes=90), 3)
    assert args.function is get_jobs()["velocity_last_hour"]


def test_follow_interval_defaults_to_one_minute():
    assert build_parser().parse_args(["follow", "out", "in"]).interval == timedelta(
        seconds=60
    )


@pytest.mark.parametrize(
    "words", ["expire out", "expire out --keep 45", "no_such_job in"]
)
def test_invalid_commands_are_rejected(words):
    with pytest.raises(SystemExit):
        build_parser().parse_args(words.split())


def test_job_accepts_rule_options_and_saves_result(spark, tmp_path, out, capsys):
    rows = [{"country_code": code} for code in ("RU", "NZ", "IS")]
    source_dir = write_source(tmp_path, src_transactions=rows)
    command = f"geographic_anomalies {source_dir} --countries NZ IS --save {out} --save-as csv"
    main(command.split(), spark)
    assert sorted(collect_rows(read_published(spark, out), "transaction_id")) == [
        (2,),
        (3,),
    ]
    assert "geographic" in capsys.readouterr().out


def test_warehouse_sync_compact_expire_and_query(spark, tmp_path, out, capsys):
    base_row = {RECEIVED_AT: at(days=1)}
    feed = [
        {**base_row, "created_at": at(days=days), "usd_amount": 7}
        for days in (-60, -1, 0, 40)
    ]
    source_dir = write_source(
        tmp_path, transaction_feed=[*feed, {**base_row, "user_id": -1}]
    )
    main(["cycle", out, source_dir, "--no-count-keys"], spark)
    main(["compact", out], spark)
    main(f"expire {out} --keep 12h --now 2025-02-01".split(), spark)
    status_df = admin.status(spark, out).filter("table_name = 'transactions'")
    assert collect_rows(status_df, "stored_rows", "rejected_rows", "cycles") == [
        (2, 1, 1)
    ]
    capsys.readouterr()
    query = "SELECT sum(usd_amount) FROM transactions LEFT JOIN users USING (user_id)"
    main(["sql", out, query, "--period", "2025-03-01", "2025-04-01"], spark)
    assert "|7.00 " in capsys.readouterr().out
    assert (
        collect_by_key(admin.cycle(spark, out, source_dir), "table_name", "new_keys")[
            "transactions"
        ]
        == 0
    )
