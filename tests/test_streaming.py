"""Test that streams match batch results regardless of micro-batch boundaries or restarts."""

from datetime import timedelta

import pytest

from coinsift import admin
from coinsift.catalog import get_jobs
from coinsift.model import ENTITIES, RECEIVED_AT, TRANSACTIONS
from coinsift.plans.detection import alert_stream, velocity_stream
from coinsift.sync.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    at,
    append_source_file,
    read_table,
    collect_rows,
    create_session,
    write_source,
)

FEEDS = [entity.feed for entity in ENTITIES.values() if entity.feed]


def split_into_three_batches(table):
    """Split a table into three batches. Feed batches overlap to simulate duplicate delivery."""
    if RECEIVED_AT not in table.column_names:
        return table[:200], table[200:400], table[400:]
    batch_size = len(table) // 3
    return (
        table[: batch_size + 5],
        table[batch_size : 2 * batch_size + 5],
        table[2 * batch_size :],
    )


def fail_once_after_second_batch(original, failed_jobs):
    """Wrap `foreachBatch` to fail once per job between the second batch's write and its commit."""

    def for_each_batch(writer, handler):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            job = batch_df.sparkSession.conf.get("test.job")
            if batch_id == 1 and job not in failed_jobs:
                failed_jobs.add(job)
                raise OSError("the power failed")

        return original(writer, process_then_fail)

    return for_each_batch


def test_alert_uses_earliest_version_when_files_arrive_out_of_order(
    spark, tmp_path, out
):
    flagged_row = {"transaction_id": 1, "is_flagged": True}
    for minutes, score in ((2, 95), (3, 85), (1, 10)):
        row = {**flagged_row, RECEIVED_AT: at(minutes=minutes), "risk_score": score}
        append_source_file(
            tmp_path, "transaction_feed", make_arrow_table(TRANSACTIONS, [row])
        )
    alerts = alert_stream(spark, str(tmp_path), out_dir=out, max_files=1)
    assert collect_rows(alerts, "raised_at", "severity") == [(at(minutes=1), "medium")]


def test_velocity_stream_drops_only_rows_beyond_allowed_lateness(spark, tmp_path, out):
    def make_burst(user, hours):
        row = {"user_id": user, "created_at": at(hours=hours), RECEIVED_AT: at(days=1)}
        return [{**row, "transaction_id": user * 10 + n} for n in range(5)]

    for rows in (
        make_burst(1, 10),
        make_burst(2, 10),
        make_burst(3, 9.5) + make_burst(4, 0),
    ):
        append_source_file(
            tmp_path, "transaction_feed", make_arrow_table(TRANSACTIONS, rows)
        )
    session = create_session(spark, partitions=1)
    allowed_lateness = timedelta(hours=1)
    velocity_df = velocity_stream(
        session, str(tmp_path), out_dir=out, lateness=allowed_lateness, max_files=1
    )
    assert sorted(collect_rows(velocity_df.groupBy("user_id").count())) == [
        (1, 12),
        (2, 12),
        (3, 12),
    ]
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def stop_streams_after(callback):
    """Return a `wait_for` stub that runs `callback` and then stops the streaming queries."""

    def wait(*queries):
        try:
            callback(*queries)
        finally:
            for query in queries:
                query.stop()

    return wait


def test_sync_service_ingests_new_files_while_running(spark, tmp_path, monkeypatch):
    def append_file_and_wait(*queries):
        append_source_file(
            tmp_path,
            "transaction_feed",
            make_arrow_table(TRANSACTIONS, [{RECEIVED_AT: at()}]),
        )
        for query in queries:
            query.processAllAvailable()

    monkeypatch.setattr(admin, "wait_for", stop_streams_after(append_file_and_wait))
    admin.follow(
        spark,
        f"{tmp_path}/out",
        write_source(tmp_path),
        interval=timedelta(seconds=0.2),
    )
    assert Warehouse(spark, f"{tmp_path}/out")["transactions"].read().count() == 1
