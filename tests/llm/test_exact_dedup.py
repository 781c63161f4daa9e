"""Test that exact deduplication matches a simple group-by, regardless of partition boundaries."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from coinsift.llm import exact_dedup, jobs
from coinsift.llm.columns import count_at_most
from coinsift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    run_reference_sql,
)
from tests.support import (
    assert_frames_equal,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    create_session,
)


def reference_exact_dedup(rows):
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    for content, members in groups.items():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0] or 0))
        digest = sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            expected[doc_id, members[0][0], len(members), rank == 0, digest] += 1
    return expected


def test_job_matches_reference_sql(spark, source):
    assert_frames_equal(
        jobs.exact_dedup(spark, source), run_reference_sql("exact_dedup", source)
    )


def test_handles_edge_cases_and_groups_spanning_partitions(spark):
    duplicates = [
        (n, ["cop y", "c o p y", "co\npy", "other", f"copy{n}"][n % 5])
        for n in range(300)
    ]
    near_duplicates = [
        (400, LONG_TEXT + "!"),
        (401, LONG_TEXT + "\n"),
        (402, "🙂 🙂"),
        (403, "🙂\u00a0🙂"),
    ]
    rows = [*EDGE_CASE_ROWS, *duplicates, *near_duplicates]
    actual = find_exact_duplicates(
        documents(create_session(spark, False, partitions=23), rows)
    )
    assert collect_multiset(actual) == reference_exact_dedup(rows)


def test_keeps_one_complete_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    dropped_rows = {(901, None), (902, ""), (None, "one")}
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - dropped_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "hot", ["'one text'", "concat(repeat('one opening ', 50), id)"]
)
def test_hot_key_or_shared_prefix_does_not_skew_partitions(spark, hot):
    ids_df = create_session(spark, broadcasts=False, partitions=16).range(30_000)
    docs = ids_df.selectExpr(
        "id AS doc_id", f"if(id % 3 = 0, {hot}, md5(string(id))) AS text"
    )
    partitioned = exact_dedup._partition_by_range(docs)
    assert max_partition_fraction(partitioned) < 2 / 16
    plan = get_physical_plan(exact_dedup._label_duplicate_runs(partitioned))
    assert plan.count(") Exchange") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize("bounds", [[], [3], [1, 3, 3, 4], [0, 1, 2, 5, 7]])
def test_binary_search_matches_linear_scan(spark, bounds):
    actual = collect_rows(
        spark.range(-1, 9), count_at_most(bounds, "bigint", col("id"))
    )
    assert actual == [
        (sum(bound <= value for bound in bounds),) for value in range(-1, 9)
    ]
