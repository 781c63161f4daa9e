"""Test that every job with a SQL equivalent matches the result of that SQL in DuckDB."""

import pytest

from coinsift.catalog import get_jobs, get_sql_statements
from tests.support import assert_frames_equal, run_in_duckdb, side_by_side

STATEMENTS = get_sql_statements()

# Reports whose row order must also match.
ORDERED_STATEMENTS = {
    "busiest_users",
    "country_volumes",
    "high_risk_transactions",
    "hourly_today",
    "large_transactions",
    "table_counts",
    "velocity_last_hour",
}


@pytest.fixture(scope="class")
def folder(request):
    return request.getfixturevalue(request.cls.tables)


@pytest.fixture(scope="class")
def results(request, folder):
    session = request.getfixturevalue(request.cls.session)
    jobs = get_jobs()
    with side_by_side(
        request, lambda name: jobs[name](session, folder).toArrow()
    ) as futures:
        yield futures


class SqlParityBase:
    """Subclasses set `session` and `tables` to SparkSession and source directory fixture names."""

    @pytest.mark.parametrize("name", sorted(STATEMENTS))
    def test_job(self, name, results, folder):
        expected = run_in_duckdb(STATEMENTS[name], folder)
        assert_frames_equal(
            results[name].result(), expected, ordered=name in ORDERED_STATEMENTS
        )


class TestSampleTables(SqlParityBase):
    session, tables = "spark", "source"


class TestAwkwardTablesPlannedAsLarge(SqlParityBase):
    session, tables = "large_spark", "awkward_source"


class TestLargeTablesWithSmallAggregates(SqlParityBase):
    session, tables = "middling_spark", "source"

    @pytest.mark.parametrize(
        "name",
        [
            "duplicate_keys",
            "flagged_without_alert",
            "sync_wallets",
            "transaction_features",
        ],
    )
    def test_job(self, name, results, folder):
        super().test_job(name, results, folder)


class TestEmptyTables(SqlParityBase):
    session, tables = "spark", "empty_source"

    @pytest.mark.parametrize("name", sorted(set(get_jobs()) - set(STATEMENTS)))
    def test_job_without_statement(self, name, results):
        one_row_per_table = {"compact_tables": 2, "seed_database": 4}
        assert len(results[name].result()) == one_row_per_table.get(name, 0)


def test_every_sql_statement_has_a_matching_job():
    assert set(STATEMENTS) <= set(get_jobs())
