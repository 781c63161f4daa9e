"""Helpers for building small test tables and comparing results. All generated rows are synthetic."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from coinsift.model import ENTITIES, RECEIVED_AT, TEXT, TRANSACTIONS

START = datetime(2025, 1, 31, 12, tzinfo=UTC)


def at(**offset):
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def _fill_row_defaults(entity, row_number, row):
    key = row.get(entity.key, row_number)
    values = {}
    for field in entity.fields:
        if field.stamped:
            values[field.name] = START
        elif field.required and field.type == TEXT:
            values[field.name] = field.fill or f"{field.name}-{key}"
        elif field.required or field.needs_value:
            values[field.name] = 1
    values = {**values, entity.key: key, **row}
    for field in entity.fields:
        if isinstance(field.type, DecimalType) and values.get(field.name) is not None:
            values[field.name] = Decimal(str(values[field.name]))
    return values


def make_arrow_table(entity, rows, feed=False):
    """Build an Arrow table from dicts, filling in missing keys (from 1) and required columns."""
    rows = list(rows)
    feed = feed or any(RECEIVED_AT in row for row in rows)
    schema = to_arrow_schema(entity.feed_schema if feed else entity.schema)
    filled_rows = [
        _fill_row_defaults(entity, row_number, row)
        for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(filled_rows, schema)


def make_df(spark, entity, rows, feed=False):
    return spark.createDataFrame(make_arrow_table(entity, rows, feed))


def transactions(spark, rows, feed=False):
    return make_df(spark, TRANSACTIONS, rows, feed)


def write_source(folder, **tables):
    """Write a source directory from rows keyed by table name. All other tables are empty."""
    folder = Path(folder)
    for entity in ENTITIES.values():
        for name in filter(None, (entity.snapshot, entity.feed)):
            append_source_file(
                folder,
                name,
                make_arrow_table(entity, tables.get(name, []), name == entity.feed),
            )
    return str(folder)


def append_source_file(folder, name, table):
    """Add a Parquet file to a source table, with a later modification time than existing files."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(table, table_dir / f"part-{file_index}.parquet")
    os.utime(
        table_dir / f"part-{file_index}.parquet", (START.timestamp() + file_index,) * 2
    )


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet")


def run_in_duckdb(query, folder):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for entity in ENTITIES.values():
        for name in filter(None, (entity.snapshot, entity.feed)):
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
    return pa.table(connection.sql(query))


def _cast_to_utc(table):
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table):
    return list(
        zip(
            *(column.to_pylist() for column in _cast_to_utc(table).columns), strict=True
        )
    )


def _row_sort_key(row):
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return str(non_floats), [value for value in row if isinstance(value, float)]


def collect_rows(df, *columns):
    """Collect rows as tuples in DataFrame order, with timestamps in UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df, key, *columns):
    """Return a dict mapping the unique `key` to one column's value, or to a tuple for several."""
    rows = collect_rows(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def assert_frames_equal(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables have the same column names, types and rows."""

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    tables = [
        frame if isinstance(frame, pa.Table) else frame.toArrow()
        for frame in (actual, expected)
    ]
    assert _cast_to_utc(tables[0]).schema == _cast_to_utc(tables[1]).schema
    actual_rows, expected_rows = (
        _to_tuples(t) if ordered else sorted(_to_tuples(t), key=_row_sort_key)
        for t in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not all(map(values_match, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_read_counter(df):
    """Return an instrumented `df` and an accumulator counting the rows read from it by all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def list_parquet_files(folder):
    """Recursively find the Parquet part files under `folder`."""
    return set(Path(folder).rglob("part-*.parquet"))


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def area_under_roc(scores, labels):
    """Compute ROC AUC from pandas Series of scores and binary labels."""
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def create_session(spark, broadcasts=True, partitions=8):
    """Create an isolated session. With `broadcasts=False`, plans treat every table as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    if not broadcasts:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@contextmanager
def side_by_side(request, run):
    """Run `run(name)` concurrently for the class's selected tests; yield futures keyed by `name`."""
    tests = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run, name) for name in names}
    pool.shutdown(cancel_futures=True)
