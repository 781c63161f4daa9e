"""Join keys for matching decisions back to their documents when ids may be duplicated or null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, to_json, xxhash64

from coinsift.llm.columns import doc_id


def document_key() -> Column:
    """Build the `key` column from the id and a text hash. Using a struct makes joins null-safe."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def non_text_columns() -> Column:
    """Serialise the non-text fields of `row` to JSON so they are sortable regardless of type."""
    return to_json(col("row").dropFields("text"))


def join_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each of the distinct `keys` to its document, added as the struct `row`.

    Rows with the same id and text are deduplicated, with the other columns as the tie-breaker. Each
    task deduplicates locally first, so a heavily duplicated row is shuffled only once per task.
    """
    keyed = docs.select(document_key(), struct("*").alias("row"))
    key_window = Window.partitionBy("key").orderBy(non_text_columns())
    deduplicated = keyed.withColumn("repeat", row_number().over(key_window)).filter(
        "repeat = 1"
    )
    return deduplicated.drop("repeat").join(keys, "key")


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `key` that `decisions` marks as `kept`."""
    return join_documents_by_key(
        docs, decisions.filter("kept").select("key").distinct()
    ).select("row.*")
