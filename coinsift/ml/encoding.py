"""Encode numeric and categorical columns as feature vectors.

The category vocabulary is stored in a lookup table and joined to the input, so cardinality is
unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
)

from coinsift.operators.ordering import with_row_number
from coinsift.operators.skew import HotKeys, hot_keys_by, join_dimension
from coinsift.sizes import reads_little
from coinsift.sources import files
from coinsift.sources.published import create_writer

# Model features for the labelled export. The risk score is excluded to avoid label leakage.
NUMERIC = ("user_id", "usd_amount")
CATEGORICAL = ("country_code", "transaction_type")

_ENTRIES_SCHEMA = "position int, name string, category string, value string"


@dataclass(frozen=True)
class FeatureEncoding:
    """Feature vector layout: unscaled numeric features, then one-hot categorical features.

    Attributes:
        entries: Vocabulary table mapping each `category` and `value` to its feature `name` and
            zero-based `position` in the vector.
    """

    numeric: list[str]
    categorical: list[str]
    length: int
    entries: DataFrame

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = NUMERIC,
        categorical: Sequence[str] = CATEGORICAL,
    ) -> FeatureEncoding:
        """Fit a vocabulary on the `categorical` string columns, indexing values in byte order."""
        pairs = df.select(posexplode(array(*categorical)).alias("number", "value"))
        indexed = with_row_number(
            pairs.dropna().distinct(), pairs.columns, "position", len(numeric)
        )
        category = lit(list(categorical))[col("number")]
        entries = indexed.select(
            col("position").cast("int"),
            concat_ws("=", category, "value").alias("name"),
            category.alias("category"),
            "value",
        )
        return cls(
            list(numeric), list(categorical), len(numeric) + entries.count(), entries
        )

    @property
    def positions(self) -> list[Column]:
        """The vector index columns added by `with_positions`."""
        return [col(f"{name}_position") for name in self.categorical]

    def with_positions(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add the vector index of each categorical value, or null for unseen values.

        `row_key` uniquely identifies each row.
        """
        join_keys = [[name] for name in self.categorical]
        is_small = reads_little(self.entries)
        for hot_keys in (
            map(HotKeys, join_keys) if is_small else hot_keys_by(df, *join_keys)
        ):
            name = hot_keys.key[0]
            vocab = self.entries.filter(col("category") == name).select(
                "value", "position"
            )
            df = join_dimension(
                df,
                vocab.toDF(name, f"{name}_position"),
                [name],
                row_key,
                probe=hot_keys,
            )
        return df

    def with_vector(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add the `features` vector column. Unseen categorical values are encoded as all zeros."""
        parts = [array(*(col(name).cast("double") for name in self.numeric))]
        offset = lit(len(self.numeric))
        for position in self.positions:
            one_hot = array_append(array_repeat(lit(0.0), position - offset), 1.0)
            parts.append(coalesce(one_hot, array()))
            offset = coalesce(position + 1, offset)
        vector = concat(*parts, array_repeat(lit(0.0), self.length - offset))
        return self.with_positions(df, row_key).select(
            *df.columns, vector.alias("features")
        )

    def save(self, directory: str) -> None:
        """Save the encoding to `directory`."""
        metadata = {
            "numeric": self.numeric,
            "categorical": self.categorical,
            "length": self.length,
        }
        create_writer(self.entries).save(f"{directory}/entries")
        files.write_json(
            self.entries.sparkSession, f"{directory}/encoding.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> FeatureEncoding:
        """Load the encoding from `directory`."""
        entries = spark.read.schema(_ENTRIES_SCHEMA).parquet(f"{directory}/entries")
        return cls(
            **files.read_json(spark, f"{directory}/encoding.json"), entries=entries
        )
