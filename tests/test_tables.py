"""Tests for tables and published results: file layout, failure safety, compaction and retention."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, raise_error

from coinsift import admin
from coinsift.frames import from_rows
from coinsift.inputs import read_transactions
from coinsift.model import TRANSACTIONS
from coinsift.plans.detection import derive_alerts
from coinsift.plans.features import transaction_features
from coinsift.plans.reports import adhoc_sql_period
from coinsift.plans.storage import compact_tables
from coinsift.runtime import shared_dir
from coinsift.sources import files, keyed_table
from coinsift.sources.keyed_table import KeyedTable
from coinsift.sources.pruning import prune_to_batch_ranges
from coinsift.sources.published import (
    FORMATS,
    current_version_dir,
    publish,
    read_published,
)
from coinsift.sources.scratch import ScratchSpace
from coinsift.sources.table import ConcurrentWriteError, Table
from coinsift.sources.views import run_sql
from coinsift.sync.maintenance import compact, expire, store_by_month
from tests.support import (
    START,
    assert_frames_equal,
    at,
    collect_by_key,
    with_read_counter,
    list_parquet_files,
    get_physical_plan,
    collect_rows,
    run_in_duckdb,
    transactions,
    write_source,
)

VERSIONED_SCHEMA = "id bigint, version int, at timestamp"
JANUARY = START
FEBRUARY = at(days=10)
MARCH = at(days=40)


def inject_failure(df):
    return df.filter(raise_error("the executor was lost").isNull())


def get_input_paths(df):
    return {Path(uri.removeprefix("file://")) for uri in df.inputFiles()}


def create_keyed_table(spark, path):
    return KeyedTable(spark, path, VERSIONED_SCHEMA, ["id"], ["version"], month_of="at")


def test_month_partitions_split_at_midnight_utc(spark, out):
    timestamps = [at(hours=12, microseconds=-1), at(hours=12), None]
    table = store_by_month(
        transactions(spark, [{"created_at": ts} for ts in timestamps]), out
    )
    assert collect_by_key(table.scan(), "transaction_id", "ym") == {
        1: 202501,
        2: 202502,
        3: 0,
    }


def test_clustered_files_are_compressed_sorted_and_do_not_overlap(
    large_spark, awkward_source, out
):
    tx_df = read_transactions(large_spark, awkward_source).dropna(subset="created_at")
    table = store_by_month(tx_df, out, cluster_users=True)
    key_ranges = []
    for path in get_input_paths(table.read([202502])):
        file = pq.ParquetFile(path)
        sort_keys = [
            tuple(row.values()) for row in file.read(TRANSACTIONS.sort_by).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
        key_ranges.append((sort_keys[0], sort_keys[-1]))
    assert len(key_ranges) > 1
    assert all(earlier[1] < later[0] for earlier, later in pairwise(sorted(key_ranges)))


@pytest.mark.parametrize("month_of", [None, "at"])
@pytest.mark.parametrize("batch", [None, "id % 2"])
def test_appended_files_are_sorted(spark, out, month_of, batch):
    df = from_rows(
        spark, [(n * 37 % 101, 1, at(hours=n)) for n in range(100)], VERSIONED_SCHEMA
    )
    Table(spark, out, VERSIONED_SCHEMA, ["id"], month_of).append(
        df, batch=batch and expr(batch)
    )
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in list_parquet_files(out)
    ]
    assert sum(map(len, ids_per_file)) == 100
    assert all(ids == sorted(ids) for ids in ids_per_file)


def test_sql_with_period_prunes_other_month_partitions(spark, out):
    rows = [{"created_at": ts} for ts in (JANUARY, FEBRUARY, MARCH)]
    table = store_by_month(transactions(spark, rows), out)
    # Deliberately corrupt the other partitions so the query fails if it opens any of their files.
    for path in get_input_paths(table.read([202501, 202503])):
        path.write_bytes(b"x" * path.stat().st_size)
    period = datetime(2025, 2, 1, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC)
    query = "SELECT transaction_id FROM months WHERE created_at >= :start AND created_at < :end"
    assert collect_rows(run_sql(spark, query, {"months": table.scan()}, period)) == [
        (2,)
    ]


def test_sql_without_period_reads_all_rows(spark, tmp_path):
    source_dir = write_source(
        tmp_path, src_transactions=[{"created_at": ts} for ts in (MARCH, None)]
    )
    count_df = adhoc_sql_period(
        spark, source_dir, statement="SELECT count(*) FROM transactions"
    )
    assert collect_rows(count_df) == [(2,)]


def test_append_matches_columns_by_name_and_skips_empty_batches(spark, out):
    table = Table(spark, out, "a bigint, b string")
    table.create()
    table.append(from_rows(spark, [("x", 1, True)], "b string, a int, extra boolean"))
    paths_before = set(Path(out).rglob("*"))
    table.append(from_rows(spark, [], table.schema))
    table.create()
    assert collect_rows(table.read()) == [(1, "x")]
    assert set(Path(out).rglob("*")) == paths_before


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_append_missing_inserts_only_new_keys_using_null_safe_equality(
    request, session, out
):
    spark = request.getfixturevalue(session)
    table = Table(spark, out, VERSIONED_SCHEMA)
    first = [(1, 1, None), (1, 1, JANUARY), (1, 1, JANUARY), (2, 1, MARCH)]
    second = [
        (1, 2, None),
        (2, 2, None),
        (1, 2, JANUARY),
        (1, 2, FEBRUARY),
        (2, 2, MARCH),
    ]
    for rows in (first, second, second[:2]):
        table.append_missing(from_rows(spark, rows, VERSIONED_SCHEMA), ["at", "id"])
    assert_frames_equal(
        table.read(), from_rows(spark, {*first, second[1], second[3]}, VERSIONED_SCHEMA)
    )


def test_derive_alerts_is_idempotent(spark, awkward_source, out):
    first_run_df = derive_alerts(spark, awkward_source, out_dir=out)
    assert_frames_equal(derive_alerts(spark, awkward_source, out_dir=out), first_run_df)


def test_failed_write_preserves_existing_rows(spark, out):
    table = Table(spark, f"{out}/table", "id bigint")
    table.replace(spark.range(2))
    publish(spark.range(2), f"{out}/result")
    for write in (table.replace, table.append, lambda df: publish(df, f"{out}/result")):
        with pytest.raises(PySparkException):
            write(inject_failure(spark.range(5)))
    assert table.read().count() == read_published(spark, f"{out}/result").count() == 2


@pytest.mark.parametrize("file_format", FORMATS)
def test_publish_round_trip_is_lossless(spark, out, file_format):
    texts = [
        None,
        "",
        " ",
        " a ",
        "null",
        "\\N",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "#",
        "\t",
        "Ünï🙂",
    ]
    texts += ["a\nb", "a\r\nb", "\r", "\n", " ", "﻿", "a\x00b", "x" * 5_000]
    amount = Decimal("-123456789012.12345678")
    rows = [(text, amount, 92.3, at(microseconds=1)) for text in texts]
    rows += [(None, Decimal("0.00000001"), 0.01, None)]
    input_df = from_rows(
        spark, rows, "text string, amount decimal(20,8), score float, at timestamp"
    )
    assert_frames_equal(publish(input_df, out, file_format), input_df)


def test_publish_overwrites_previous_result(spark, out):
    publish(spark.range(5), out)
    assert collect_rows(publish(spark.range(1), out)) == [(0,)]
    assert list_parquet_files(out) == list_parquet_files(
        current_version_dir(spark, out)
    )


def test_external_reader_sees_only_latest_export_after_two_runs(
    spark, out, monkeypatch
):
    publish(spark.range(5), f"{out}/export")
    first_version_dir = current_version_dir(spark, f"{out}/export")
    monkeypatch.setattr(files, "_created", set())
    publish(spark.range(2), f"{out}/export")
    [(export_dir,)] = collect_rows(admin.exports(spark, out))
    assert len(pq.read_table(export_dir)) == spark.read.parquet(export_dir).count() == 2
    assert collect_rows(admin.leftovers(spark, out)) == [(f"file:{first_version_dir}",)]


def test_publishing_job_cleans_up_scratch_dirs(large_spark, small_source, out):
    def list_scratch_dirs():
        return set(Path(shared_dir(large_spark)).glob("coinsift/scratch-*"))

    dirs_before = list_scratch_dirs()
    assert not transaction_features(large_spark, small_source, out_dir=out).isEmpty()
    assert list_scratch_dirs() <= dirs_before


def test_cleanup_deletes_only_paths_created_by_current_run(spark, out):
    table = Table(spark, out, "id bigint")
    other_run_dir = Path(out) / f"load={'0' * 32}"
    other_run_dir.mkdir(parents=True)
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert table.purge() == [str(other_run_dir)]
    assert not files.discard(spark, out)
    assert other_run_dir.exists()
    assert list_parquet_files(out) == get_input_paths(table.read())


def test_scratch_files_are_deleted_after_use(spark):
    with ScratchSpace(spark) as scratch:
        first_paths = get_input_paths(scratch.hold(spark.range(1), "state"))
        second_paths = get_input_paths(scratch.hold(spark.range(2), "state"))
        assert not any(map(Path.exists, first_paths))
        assert all(map(Path.exists, second_paths))
    assert not any(map(Path.exists, second_paths))


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_merge_rewrites_only_partitions_with_superseded_rows(request, session, out):
    spark = request.getfixturevalue(session)
    table = create_keyed_table(spark, out)
    table.load(
        from_rows(
            spark, [(1, 1, JANUARY), (2, 5, FEBRUARY), (3, 1, MARCH)], VERSIONED_SCHEMA
        )
    )
    table.merge(from_rows(spark, [(5, 1, None), (6, 1, None)], VERSIONED_SCHEMA))
    unaffected_paths = get_input_paths(table.settled.read([202502, 202503]))
    updates = [
        (1, 2, MARCH),
        (1, 2, MARCH),
        (2, 4, MARCH),
        (4, None, MARCH),
        (5, 2, MARCH),
    ]
    table.merge(from_rows(spark, updates, VERSIONED_SCHEMA))
    assert collect_by_key(table.scan(), "id", "version", "ym") == {
        1: (2, 202503),
        2: (5, 202502),
        3: (1, 202503),
        4: (None, 202503),
        5: (2, 202503),
        6: (1, 0),
    }
    assert unaffected_paths < get_input_paths(table.read())
    revision = table.settled.revision()
    table.merge(from_rows(spark, updates, VERSIONED_SCHEMA))
    assert table.settled.revision() == revision


@pytest.mark.parametrize(("settle_share", "settled_rows"), [(0, 4), (1_000, 1)])
def test_upserted_batches_are_auto_compacted(
    spark, out, monkeypatch, settle_share, settled_rows
):
    monkeypatch.setattr("coinsift.sources.table.TIDY_EVERY", 3)
    monkeypatch.setattr(keyed_table, "SETTLE_SHARE", settle_share)
    table = create_keyed_table(spark, out)
    table.load(from_rows(spark, [(0, 0, JANUARY)], VERSIONED_SCHEMA))
    for row_id, version in enumerate([2, 9, 4, 1], 1):
        table.upsert(
            from_rows(
                spark, [(0, version, MARCH), (row_id, 1, MARCH)], VERSIONED_SCHEMA
            )
        )
    assert collect_by_key(table.read(), "id", "version") == {
        0: 9,
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }
    assert table.count() == 5
    assert len(table.recent.folders()) < 3
    assert table.settled.read().count() == settled_rows


def test_files_stay_clustered_after_merge(large_spark, out):
    table = KeyedTable(
        large_spark, out, VERSIONED_SCHEMA, ["id"], ["version"], ["at"], "at"
    )
    for version, ids in enumerate([range(300), range(0, 400, 7)]):
        rows = [(n, version, at(days=10, minutes=n * 37 % 401)) for n in ids]
        table.load(from_rows(large_spark, rows, VERSIONED_SCHEMA))
    arrow_tables = (
        pq.ParquetFile(path).read() for path in get_input_paths(table.read())
    )
    timestamps_per_file = sorted(
        arrow_table["at"].to_pylist() for arrow_table in arrow_tables
    )
    assert len(timestamps_per_file) > 1
    assert all(
        max(earlier) < min(later) for earlier, later in pairwise(timestamps_per_file)
    )


def test_range_pruning_reads_only_rows_in_batch_key_ranges(large_spark, out):
    table = Table(large_spark, out, "id bigint")
    table.append(large_spark.range(100_000))
    batch_df = from_rows(
        large_spark, [(5,), (99_990,), (99_999,), (None,)], "id bigint"
    )
    pruned_df = prune_to_batch_ranges(table.read(), batch_df, "id")
    actual_ids = {row[0] for row in collect_rows(pruned_df)}
    assert {5, 99_990, 99_999} <= actual_ids <= {5, *range(99_990, 100_000)}
    assert "PushedFilters: [Or(" in get_physical_plan(pruned_df)
    assert prune_to_batch_ranges(table.read(), batch_df.limit(0), "id").isEmpty()


def test_range_pruning_scans_batch_once(large_spark):
    ids = [-(2**63), -1, 0, 0, 2**53 + 1, 2**63 - 1, None]
    batch_df, read_counter = with_read_counter(
        from_rows(large_spark, zip(ids), "id bigint")
    )
    target_df = from_rows(large_spark, zip([*ids, 2**62]), "id bigint")
    assert collect_rows(prune_to_batch_ranges(target_df, batch_df, "id")) == list(
        zip(ids)
    )
    assert read_counter.value == len(ids)
    assert collect_rows(
        prune_to_batch_ranges(target_df, batch_df.filter("id IS NULL"), "id")
    ) == [(None,)]


def test_large_merge_scans_batch_twice_even_with_duplicate_and_null_keys(
    large_spark, out
):
    table = create_keyed_table(large_spark, out)
    existing = [
        (1, 1, JANUARY),
        (1, 1, JANUARY),
        (2, 5, None),
        (3, 1, None),
        (None, 1, MARCH),
    ]
    table.load(from_rows(large_spark, existing, VERSIONED_SCHEMA))
    updates = [
        (1, 2, MARCH),
        (1, 2, MARCH),
        (2, 4, MARCH),
        (3, 2, None),
        (None, 2, MARCH),
    ]
    batch_df, read_counter = with_read_counter(
        from_rows(large_spark, updates, VERSIONED_SCHEMA)
    )
    table.merge(batch_df)
    expected = [*updates[:2], existing[2], updates[3], existing[4], updates[4]]
    assert_frames_equal(
        table.read(), from_rows(large_spark, expected, VERSIONED_SCHEMA)
    )
    assert read_counter.value == 2 * len(updates)


@pytest.mark.parametrize(("size", "is_sent"), [(10, True), (10_000, False)])
def test_keys_are_broadcast_only_for_small_batches(middling_spark, out, size, is_sent):
    table = KeyedTable(
        middling_spark, out, "id bigint, version int", ["id"], ["version"]
    )
    table.load(middling_spark.range(100_000).selectExpr("id", "1 AS version"))
    batch_df = middling_spark.range(size).selectExpr(
        "id * 7 AS id", "1 + id % 2 AS version"
    )
    newer_df = table.newer(batch_df, table.scan())
    assert newer_df.count() == size // 2
    plan = get_physical_plan(newer_df)
    assert ("LeftSemi" in plan) == ("BroadcastHashJoin LeftSemi" in plan) == is_sent


def test_append_does_not_rescan_output_even_if_first_file_is_empty(
    spark, out, monkeypatch
):
    table = Table(spark, out, "id bigint")
    with monkeypatch.context() as patch:
        patch.setattr(
            table, "scan_folders", lambda _: pytest.fail("the write was read back")
        )
        for min_id in (3, 4):
            table.append(spark.range(0, 4, 1, 4).filter(col("id") >= min_id))
    assert collect_rows(table.read()) == [(3,)]
    assert len(table.folders()) == 1


def test_small_upsert_skips_data_outside_batch_key_ranges(large_spark, out):
    table = KeyedTable(large_spark, out, "id bigint, version int", ["id"], ["version"])
    table.load(large_spark.range(8_000).selectExpr("id", "1 AS version"))
    _, *middle_paths, _ = sorted(get_input_paths(table.read()))
    # Deliberately corrupt these files so that reading more than the footer fails.
    for path in middle_paths:
        path.with_name(f".{path.name}.crc").unlink()
        path.write_bytes(b"PAR1" + b"x" * 100 + path.read_bytes()[104:])
    table.upsert(
        from_rows(large_spark, [(3, 0), (7_999, 2), (8_001, 1)], table.settled.schema)
    )
    assert middle_paths
    assert sorted(collect_rows(table.recent.read())) == [(7_999, 2), (8_001, 1)]


def test_compaction_preserves_concurrent_upsert(spark, out, monkeypatch):
    table = create_keyed_table(spark, out)
    other_writer = create_keyed_table(spark, out)
    table.load(from_rows(spark, [(1, 1, JANUARY), (2, 1, FEBRUARY)], VERSIONED_SCHEMA))
    table.upsert(from_rows(spark, [(1, 3, MARCH)], VERSIONED_SCHEMA))
    original_replace = table.settled.replace_clustered

    def upsert_then_replace(*args):
        other_writer.upsert(
            from_rows(
                spark, [(1, 2, JANUARY), (2, 2, MARCH), (3, 1, MARCH)], VERSIONED_SCHEMA
            )
        )
        original_replace(*args)
        assert collect_by_key(other_writer.read(), "id", "version") == {
            1: 3,
            2: 2,
            3: 1,
        }

    monkeypatch.setattr(table.settled, "replace_clustered", upsert_then_replace)
    table.settle()
    assert collect_by_key(table.read(), "id", "version") == {1: 3, 2: 2, 3: 1}


def test_conflicting_replace_raises_concurrent_write_error(spark, out):
    table = Table(spark, out, "id bigint")
    table.append(spark.range(2))
    stale_folders = table.folders()
    table.replace(spark.range(3))
    with pytest.raises(ConcurrentWriteError):
        table.replace(spark.range(1), stale_folders)
    assert table.read().count() == 3


def test_auto_compaction_merges_small_files_and_skips_large_files(
    spark, out, monkeypatch
):
    monkeypatch.setattr("coinsift.sources.table.TIDY_EVERY", 4)
    monkeypatch.setattr("coinsift.sources.table.TARGET_FILE_BYTES", 20_000)
    table = Table(spark, out, "id bigint")
    table.append(spark.range(50_000))
    large_file_paths = get_input_paths(table.read())
    for end_id in range(50_001, 50_005):
        table.append_missing(spark.range(49_990, end_id), ["id"])
    assert table.read().count() == table.read().distinct().count() == 50_004
    assert len(table.folders()) == 3
    assert large_file_paths < get_input_paths(table.read())


def test_compaction_deduplicates_wallets_and_keeps_all_transactions(
    spark, awkward_source, out
):
    expected_sql = """
        WITH w AS (FROM src_wallets UNION ALL BY NAME FROM wallet_feed),
             t AS (FROM src_transactions UNION ALL BY NAME FROM transaction_feed)
        SELECT 'wallets' AS table_name, (SELECT count(*) FROM w) AS rows_before,
               count(*) AS rows_after, count(*) AS keys_after, sum(balance) AS total_after
        FROM (SELECT DISTINCT ON (wallet_id) * FROM w
              ORDER BY date_trunc('millisecond', updated_at) DESC, received_at DESC)
        UNION ALL
        SELECT 'transactions', count(*), count(*), count(DISTINCT transaction_id),
               sum(usd_amount)::DECIMAL(38, 8)
        FROM t
    """
    report_df = compact_tables(spark, awkward_source, out_dir=out)
    counts_df = report_df.drop("files_before", "files_after")
    assert_frames_equal(counts_df, run_in_duckdb(expected_sql, awkward_source))
    file_counts = collect_rows(report_df, "files_before", "files_after")
    assert all(after < before for before, after in file_counts)
    assert len(list_parquet_files(out)) == sum(after for _, after in file_counts)


def test_compacting_one_partition_preserves_rows_and_other_partitions(spark, out):
    table = Table(spark, out, VERSIONED_SCHEMA, ["id"], "at")
    for row_id in range(3):
        table.append(
            from_rows(
                spark, [(row_id, 1, JANUARY), (row_id, 1, MARCH)], VERSIONED_SCHEMA
            )
        )
    rows_before = table.read().toArrow()
    march_paths = get_input_paths(table.read([202503]))
    compact(table, months=[202501])
    assert_frames_equal(table.read(), rows_before)
    assert len(get_input_paths(table.read([202501]))) == 1
    assert get_input_paths(table.read([202503])) == march_paths


def test_retention_deletes_expired_rows_without_rewriting_later_partitions(spark, out):
    cutoff = FEBRUARY
    timestamps = [JANUARY, cutoff - timedelta(milliseconds=1), cutoff, MARCH, None]
    table = store_by_month(
        transactions(spark, [{"created_at": ts} for ts in timestamps]), out
    )
    unaffected_paths = get_input_paths(table.read([0, 202503]))
    expire(table, keep=MARCH - cutoff, now=MARCH)
    assert sorted(collect_rows(table.read(), "transaction_id")) == [(3,), (4,), (5,)]
    assert unaffected_paths < get_input_paths(table.read()) == list_parquet_files(out)
    revision = table.revision()
    expire(table, keep=MARCH - cutoff, now=MARCH)
    assert table.revision() == revision
