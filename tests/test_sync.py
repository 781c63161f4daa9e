"""Test replication with reruns, duplicates, late-arriving rows and failures."""

import re
from datetime import timedelta

import pytest

from coinsift.catalog import get_jobs
from coinsift.functions.times import to_epoch_micros
from coinsift.model import ALERTS, MERCHANTS, RECEIVED_AT, TRANSACTIONS, USERS
from coinsift.operators import extraction, skew
from coinsift.operators.rollups import HOURLY
from coinsift.plans import replication
from coinsift.sources.exchange import Source
from coinsift.sources.scratch import ScratchSpace
from coinsift.sync.cycle import (
    SyncCycleError,
    run_feed_cycle,
    run_poll_cycle,
    sync_feed,
)
from coinsift.sync.history import HistoryTable
from coinsift.sync.rollups import StandaloneRollup, RollupTable
from coinsift.sync.warehouse import ROLLUPS, Replica, Warehouse
from tests.support import (
    START,
    assert_frames_equal,
    at,
    collect_by_key,
    with_read_counter,
    list_parquet_files,
    make_df,
    get_physical_plan,
    collect_rows,
    transactions,
    write_source,
)


def with_received_at(minutes, **row):
    return {RECEIVED_AT: at(minutes=minutes), **row}


def broken(*_):
    raise OSError("the disk is full")


def test_initial_load_and_merge_are_idempotent(spark, awkward_source, out):
    first_result = replication.initial_load(spark, awkward_source, out_dir=out)
    files_before = list_parquet_files(out)
    assert_frames_equal(
        replication.initial_load(spark, awkward_source, out_dir=out), first_result
    )
    assert list_parquet_files(out) == files_before
    replication.sync_transactions(spark, awkward_source, out_dir=out)
    files_before = list_parquet_files(out)
    replication.sync_transactions(spark, awkward_source, out_dir=out)
    assert list_parquet_files(out) == files_before


def test_load_retry_after_failed_cursor_commit_creates_no_duplicates(
    spark, out, monkeypatch
):
    snapshot = transactions(
        spark, [{}, {"confirmations": -1, "updated_at": at(microseconds=7)}]
    )
    interrupted, resumed = (Replica(spark, out, TRANSACTIONS) for _ in range(2))
    monkeypatch.setattr(interrupted, "record", broken)
    with pytest.raises(OSError, match="full"):
        interrupted.load(snapshot)
    assert resumed.progress().cursor is None
    resumed.load(snapshot)
    assert (resumed.read().count(), resumed.quarantine.read().count()) == (1, 1)
    assert resumed.progress().cursor == (at(microseconds=7), 2)


@pytest.mark.parametrize("failing_step", ["append", "record"])
def test_failed_cycle_preserves_synced_tables_and_recovers_on_retry(
    spark, tmp_path, out, monkeypatch, failing_step
):
    feeds = {
        name: [with_received_at(1)]
        for name in ("user_feed", "wallet_feed", "alert_feed")
    }
    source = Source(spark, write_source(tmp_path, **feeds))
    warehouse = Warehouse(spark, out)
    monkeypatch.setattr(warehouse["wallets"], failing_step, broken)
    with pytest.raises(SyncCycleError) as exc_info:
        run_feed_cycle(warehouse, source.feed)
    assert [table.table_name for table in exc_info.value.synced] == ["users"]
    assert exc_info.value.failed == "wallets"
    assert exc_info.value.skipped == ["merchants", "transactions", "alerts"]
    assert warehouse["wallets"].progress().cursor is None
    assert warehouse["alerts"].read().isEmpty()
    retry_results = run_feed_cycle(Warehouse(spark, out), source.feed)
    assert [
        (table.fetched_rows, table.new_keys, table.target_keys)
        for table in retry_results
    ] == [
        (0, 0, 1),
        (1, 1, 1),
        (0, 0, 0),
        (0, 0, 0),
        (1, 1, 1),
    ]


def test_snapshot_can_be_loaded_after_first_cycle(spark, tmp_path, out):
    feed = [
        with_received_at(
            1, transaction_id=1, status="completed", updated_at=at(seconds=1)
        )
    ]
    source = Source(
        spark, write_source(tmp_path, src_transactions=[{}, {}], transaction_feed=feed)
    )
    warehouse = Warehouse(spark, out)
    run_feed_cycle(warehouse, source.feed)
    replica = warehouse["transactions"]
    replica.load(source.snapshot(TRANSACTIONS))
    assert collect_by_key(replica.read(), "transaction_id", "status") == {
        1: "completed",
        2: "pending",
    }
    assert replica.progress().cursor == (at(seconds=1), 1)


def test_polling_does_not_skip_changes_after_future_dated_row(spark, out):
    source_rows = {TRANSACTIONS: [{"updated_at": at(days=400)}]}
    warehouse = Warehouse(spark, out)

    def read_table(entity):
        return make_df(spark, entity, source_rows.get(entity, []))

    run_poll_cycle(warehouse, read_table, now=START)
    source_rows[TRANSACTIONS].append({"updated_at": at(seconds=30)})
    run_poll_cycle(warehouse, read_table, now=at(minutes=1))
    assert warehouse["transactions"].read().count() == 2


def make_live_table_reader(spark, source_rows):
    return lambda entity: make_df(spark, entity, source_rows.get(entity, []))


def test_batch_split_across_cycles_loses_no_rows(spark, out):
    first = [with_received_at(1, transaction_id=1)]
    second = [
        with_received_at(1, transaction_id=2),
        with_received_at(1, transaction_id=-3),
    ]
    replica = Replica(spark, out, TRANSACTIONS)
    history = HistoryTable(spark, f"{out}/all", TRANSACTIONS)
    fetched_counts = []
    for rows in (first, first + second, first + second):
        fetched_counts.append(
            sync_feed(replica, transactions(spark, rows)).fetched_rows
        )
        history.load(transactions(spark, rows))
    assert fetched_counts == [1, 2, 0]
    for stored_df in (replica.read(), history.versions.read()):
        assert sorted(collect_rows(stored_df, "transaction_id")) == [(1,), (2,)]
    assert history.quarantine.read().count() == 1


@pytest.mark.parametrize(("session", "scans"), [("spark", 1), ("large_spark", 2)])
def test_resumed_feed_skips_only_ingested_rows(request, session, scans):
    spark = request.getfixturevalue(session)
    key = TRANSACTIONS.key
    old_rows = [
        with_received_at(1, transaction_id=3),
        {RECEIVED_AT: None},
        *[with_received_at(2, transaction_id=1)] * 2,
    ]
    new_rows = [with_received_at(2, transaction_id=tx_id) for tx_id in (2, 2, None)]
    new_rows += [with_received_at(3, transaction_id=tx_id) for tx_id in (1, None)]
    ingested = [with_received_at(2, transaction_id=tx_id) for tx_id in (1, 1, None)]
    ingested = transactions(spark, [with_received_at(1, transaction_id=2), *ingested])
    feed, rows_read = with_read_counter(transactions(spark, old_rows + new_rows))
    batch = extraction.get_arrivals_since(
        feed, to_epoch_micros(at(minutes=2)), ingested, key
    )
    assert_frames_equal(batch, transactions(spark, new_rows))
    assert rows_read.value == scans * len(old_rows + new_rows)


def test_sync_detects_empty_batch_from_summary_in_one_scan(spark, out, monkeypatch):
    replica = Replica(spark, out, TRANSACTIONS)
    monkeypatch.setattr(replica, "append", broken)
    feed, rows_read = with_read_counter(transactions(spark, [with_received_at(2)]))
    assert sync_feed(replica, feed, until=at(minutes=1)).fetched_rows == 0
    assert rows_read.value == 1
    assert not list_parquet_files(out)


def test_polling_an_unchanged_source_writes_nothing(spark, out):
    rows = {MERCHANTS: [{}, {"created_at": None}], ALERTS: [{}, {"user_id": None}]}
    read_table = make_live_table_reader(spark, rows)
    run_poll_cycle(Warehouse(spark, out), read_table, now=at(minutes=1))
    files_before = list_parquet_files(out)
    rerun_results = run_poll_cycle(Warehouse(spark, out), read_table, now=at(minutes=2))
    assert not any(table.fetched_rows for table in rerun_results)
    assert list_parquet_files(out) == files_before


def test_reconciliation_does_not_shuffle_full_rows(large_spark, out):
    updated = {"status": "failed", "updated_at": at(seconds=2)}
    invalid = {"confirmations": -1}
    replica = Replica(large_spark, out, TRANSACTIONS)
    replica.load(transactions(large_spark, [{}, {}, invalid, {}]))
    for row in (
        with_received_at(1, updated_at=at(seconds=1)),
        with_received_at(2, **updated),
    ):
        replica.append(transactions(large_spark, [row]))
    with ScratchSpace(large_spark) as scratch:
        source_df = scratch.hold(
            transactions(large_spark, [updated, updated, invalid, {}, {}, invalid])
        )
        unknown_keys_df = replica.unknown_keys(source_df)
        diff_df = replica.reconcile(source_df)
        assert sorted(collect_rows(unknown_keys_df)) == [(2,), (5,), (6,)]
        assert collect_rows(diff_df, "missing_keys", "extra_keys", "changed_keys") == [
            (1, 0, 1)
        ]
        for result_df in (unknown_keys_df, diff_df):
            shuffle_inputs = re.findall(
                r"\) Exchange\nInput (.*)", get_physical_plan(result_df)
            )
            assert shuffle_inputs
            assert not any("transaction_hash" in columns for columns in shuffle_inputs)


def test_first_poll_materializes_rows_once_and_leaves_no_deltas(
    spark, out, monkeypatch
):
    materialized_columns = []
    original_hold = ScratchSpace.hold

    def spy_hold(scratch, df):
        materialized_columns.extend(df.columns)
        return original_hold(scratch, df)

    monkeypatch.setattr(ScratchSpace, "hold", spy_hold)
    rows = [
        {"usd_amount": 5},
        {"user_id": 2},
        {"confirmations": -1},
        {"transaction_id": None},
    ]
    warehouse = Warehouse(spark, out)
    *_, tx_result, _ = run_poll_cycle(
        warehouse, make_live_table_reader(spark, {TRANSACTIONS: rows}), now=START
    )
    replica = warehouse["transactions"]
    assert (tx_result.fetched_rows, tx_result.rejected_rows, tx_result.target_keys) == (
        3,
        1,
        2,
    )
    for rollup in ROLLUPS:
        assert_frames_equal(
            replica.rollups.stored(rollup).read(), rollup.of(replica.read())
        )
    assert materialized_columns.count("transaction_hash") == 1
    assert not replica.table.recent.folders()


def test_first_batch_with_duplicate_keys_keeps_latest_version(spark, out):
    replica = Replica(spark, out, USERS)
    rows = [
        with_received_at(2, user_id=1, kyc_level="full"),
        with_received_at(1, user_id=1),
    ] * 2
    replica.append(make_df(spark, USERS, rows))
    assert collect_by_key(replica.read(), "user_id", "kyc_level") == {1: "full"}


def test_interrupted_poll_resumes_after_last_committed_page(spark, out, monkeypatch):
    read_table = make_live_table_reader(
        spark, {USERS: [{}] * 5 + [{"updated_at": None}]}
    )
    interrupted = Warehouse(spark, out)
    append_fns = iter([interrupted["users"].append, broken])
    monkeypatch.setattr(interrupted["users"], "append", lambda df: next(append_fns)(df))
    with pytest.raises(SyncCycleError):
        run_poll_cycle(interrupted, read_table, page_size=2)
    assert interrupted["users"].progress().poll_from(timedelta(days=1)) == (START, 2)
    users_result, *_ = run_poll_cycle(
        Warehouse(spark, out), read_table, page_size=2, verify=False
    )
    assert (users_result.fetched_rows, users_result.target_keys) == (3, 5)
    assert interrupted["users"].quarantine.read().count() == 1


def test_summary_rerun_preserves_initial_totals(spark, tmp_path, out):
    feed = [with_received_at(1, transaction_id=2)]
    source_dir = write_source(tmp_path, src_transactions=[{}], transaction_feed=feed)
    for _ in range(2):
        summaries = replication.sync_and_summarize(spark, source_dir, out_dir=out)
        assert collect_by_key(summaries, "stage", "total_tx") == {
            "initial": 1,
            "current": 2,
        }


def test_rollups_match_full_rebuild_after_interrupted_cycle_and_expiry(
    large_spark, out, monkeypatch
):
    def make_version(number, **row):
        return with_received_at(
            number, transaction_id=1, updated_at=at(seconds=number), **row
        )

    def assert_rollups_match_replica(expected_source):
        for rollup in ROLLUPS:
            view_df = warehouse.sql(f"SELECT * EXCEPT (ym) FROM {rollup.name}")
            assert_frames_equal(view_df, rollup.of(replica.read()))
            assert {rollup.name in file for file in view_df.inputFiles()} == {
                expected_source == "stored"
            }

    warehouse = Warehouse(large_spark, out)
    replica = warehouse["transactions"]
    replica.load(
        transactions(large_spark, [{"user_id": 1}, {"created_at": at(days=-40)}])
    )
    replica.rollups.build()
    feed = [
        make_version(1, user_id=2, created_at=at(days=3)),
        make_version(2, created_at=at(hours=1)),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="full"):
        patch.setattr(RollupTable, "put", broken)
        sync_feed(replica, transactions(large_spark, feed[:1]))
    assert_rollups_match_replica("computed")
    sync_feed(replica, transactions(large_spark, feed))
    assert_rollups_match_replica("stored")
    replica.expire(timedelta(days=1), START)
    assert replica.read().count() == 1
    assert_rollups_match_replica("stored")


def test_warehouse_reports_count_rescored_transaction_once(spark, tmp_path, out):
    source_dir = write_source(
        tmp_path,
        src_transactions=[{"risk_score": 90, "usd_amount": 5}, {"risk_score": 80}],
        transaction_feed=[
            with_received_at(
                1,
                transaction_id=1,
                risk_score=10,
                usd_amount=7,
                updated_at=at(seconds=1),
            ),
            with_received_at(2, transaction_id=1, risk_score=95),
            with_received_at(
                2, transaction_id=2, updated_at=at(seconds=1), ip_address="::1"
            ),
            with_received_at(
                3, transaction_id=3, risk_score=75, updated_at=at(days=-3)
            ),
        ],
    )
    replication.sync_cycle(spark, source_dir, out_dir=out, cutoffs=())
    high_risk_df = get_jobs()["high_risk_transactions"](spark, out)
    assert collect_rows(high_risk_df, "transaction_id", "risk_score") == [
        (2, 80),
        (3, 75),
    ]
    assert collect_rows(
        get_jobs()["overall_summary"](spark, out), "total_tx", "total_volume"
    ) == [(3, 7)]


def test_history_load_recovers_from_partial_write_with_new_arrivals(
    spark, out, monkeypatch
):
    initial_rows = [with_received_at(1, transaction_id=1)] * 2 + [
        with_received_at(1, transaction_id=-2)
    ]
    new_rows = [
        with_received_at(2, transaction_id=1),
        with_received_at(20_000, transaction_id=-2),
    ]
    interrupted, resumed = (HistoryTable(spark, out, TRANSACTIONS) for _ in range(2))
    monkeypatch.setattr(interrupted.quarantine, "mark", broken)
    with pytest.raises(OSError, match="full"):
        interrupted.load(transactions(spark, initial_rows))
    resumed.load(transactions(spark, initial_rows + new_rows))
    assert sorted(collect_rows(resumed.versions.read(), RECEIVED_AT)) == [
        (at(minutes=1),),
        (at(minutes=2),),
    ]
    assert resumed.quarantine.read().count() == 2
    assert resumed.pending(transactions(spark, initial_rows + new_rows)) == []


def test_refresh_rewrites_only_affected_hours_and_is_idempotent(
    spark, out, monkeypatch
):
    rollup = StandaloneRollup(spark, out, HOURLY)
    rollup.build(
        transactions(spark, [{"created_at": at(hours=hour)} for hour in (0, 1, 2, 2)])
    )
    newer = {"updated_at": at(days=1)}
    changes = [
        with_received_at(1, transaction_id=2, created_at=at(days=40), **newer),
        with_received_at(
            1, transaction_id=3, created_at=at(hours=2), usd_amount=9, **newer
        ),
        with_received_at(1, transaction_id=1, usd_amount=5, updated_at=at(days=-1)),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="full"):
        patch.setattr(rollup.facts, "upsert", broken)
        rollup.refresh(transactions(spark, changes))
    rollup.refresh(transactions(spark, changes))
    assert collect_by_key(
        rollup.read(), "hour", "total_transactions", "total_volume_usd"
    ) == {
        START: (1, 0),
        at(hours=2): (2, 9),
        at(days=40): (1, 0),
    }
    assert (START,) not in collect_rows(rollup.groups.table.recent.read(), "hour")
    files_before = list_parquet_files(out)
    rollup.refresh(transactions(spark, changes))
    assert list_parquet_files(out) == files_before


def test_rollup_upsert_computes_groups_once_without_reading_stored_groups(
    large_spark, out
):
    rollup_table = RollupTable(large_spark, out, HOURLY)
    rollup_table.load(
        HOURLY.of(transactions(large_spark, [{}, {"created_at": at(days=40)}]))
    )
    original_contents = {path: path.read_bytes() for path in list_parquet_files(out)}
    # Corrupt the existing files so that the write fails if it reads any of them.
    for path, content in original_contents.items():
        path.write_bytes(b"x" * len(content))
    for count in (3, 2):
        groups, rows_read = with_read_counter(
            HOURLY.of(transactions(large_spark, [{}] * count))
        )
        rollup_table.put(groups)
        assert rows_read.value == 1
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_by_key(rollup_table.read(), "hour", "total_transactions") == {
        START: 2,
        at(days=40): 1,
    }
    rollup_table.table.settle()
    assert collect_by_key(rollup_table.read(), "hour", "total_transactions") == {
        START: 2,
        at(days=40): 1,
    }


def test_rollups_share_one_hot_key_detection_pass(large_spark, out, monkeypatch):
    calls, original_hot_keys_by = [], skew.hot_keys_by

    def spy_hot_keys_by(df, *keys):
        calls.append((get_physical_plan(df), original_hot_keys_by(df, *keys)))
        return calls[-1][1]

    for module in ("coinsift.operators.skew", "coinsift.sync.rollups"):
        monkeypatch.setattr(f"{module}.hot_keys_by", spy_hot_keys_by, raising=False)
    edge_case_rows = [
        {"created_at": at(days=-40)},
        *[{"transaction_id": 2, "usd_amount": 3}] * 2,
    ]
    replica = Replica(large_spark, out, TRANSACTIONS)
    replica.load(
        transactions(
            large_spark, edge_case_rows + [{"user_id": 7, "usd_amount": 1}] * 200
        )
    )
    replica.rollups.build()
    reassigned_row = with_received_at(
        1, transaction_id=1, user_id=7, updated_at=at(seconds=1)
    )
    feed = [
        reassigned_row,
        reassigned_row,
        with_received_at(1, transaction_id=999),
        with_received_at(1, transaction_id=None),
    ]
    replica.append(transactions(large_spark, feed))
    for rollup in ROLLUPS:
        assert_frames_equal(
            replica.rollups.stored(rollup).read(), rollup.of(replica.read())
        )
    [(plan, hot_keys)] = calls
    assert "Exchange" not in plan
    assert list(map(bool, hot_keys)) == [True, True]


def test_pagination_loses_no_rows_with_tied_timestamps(large_spark):
    times = [at(microseconds=i % 2) for i in range(1_100)]
    tx = transactions(large_spark, [{"updated_at": time} for time in [*times, None]])
    changes = extraction.get_changes_after(
        tx, TRANSACTIONS, extraction.Cursor(START, 0)
    )
    pages = extraction.paginate(changes, TRANSACTIONS)
    assert collect_by_key(pages.groupBy("page_no").count(), "page_no", "count") == {
        1: 1_000,
        2: 100,
    }
    cursors = collect_by_key(
        pages.filter("is_cursor"), "page_no", "updated_at", "transaction_id"
    )
    remaining_df = extraction.get_changes_after(
        tx, TRANSACTIONS, extraction.Cursor(*cursors[1])
    )
    assert_frames_equal(remaining_df, pages.filter("page_no = 2").select(tx.columns))
    assert cursors[2] == extraction.get_next_cursor(tx, TRANSACTIONS)


def test_first_page_of_large_table_breaks_ties_by_id(large_spark):
    times = [None, at(seconds=1), START, at(seconds=1), at(seconds=1), at(seconds=2)]
    tx = transactions(large_spark, [{"created_at": time} for time in times])

    def get_first_page_ids(size):
        return [
            row[0]
            for row in collect_rows(extraction.get_first_page(tx, TRANSACTIONS, size))
        ]

    assert get_first_page_ids(3) == [3, 2, 4]
    assert get_first_page_ids(6) == [3, 2, 4, 5, 6, 1]


def test_late_row_recovery_is_idempotent(spark, tmp_path, out):
    day = timedelta(days=1)
    source_dir = write_source(
        tmp_path,
        src_transactions=[{}],
        transaction_feed=[
            with_received_at(1, transaction_id=1, updated_at=START),
            with_received_at(2, transaction_id=1, updated_at=at(microseconds=-1)),
            with_received_at(2, transaction_id=2, updated_at=START - day),
            with_received_at(2, transaction_id=3, updated_at=at(microseconds=-1) - day),
            with_received_at(2, transaction_id=4, updated_at=at(microseconds=1)),
        ],
    )
    recovered_df = replication.recover_late_rows(spark, source_dir, out_dir=out)
    assert collect_by_key(recovered_df, "transaction_id", "kind") == {
        1: "missed_version",
        2: "missed_row",
    }
    assert replication.recover_late_rows(spark, source_dir, out_dir=out).isEmpty()
