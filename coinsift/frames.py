"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows.

    Converting through Arrow produces a local relation, so Catalyst knows its size and reading it
    does not start a Python worker.
    """
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of `df` to match `schema`."""
    casts = [
        f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return df.selectExpr(*casts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def labelled(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns to `df` to identify its rows in a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")
