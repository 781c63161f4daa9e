"""Jobs that apply each corpus operator to a full table stored at `<folder>/<table>.parquet`."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from coinsift.frames import from_rows
from coinsift.llm.backoff import compute_backoff_scores
from coinsift.llm.columns import doc_id, text_or_empty
from coinsift.llm.exact_dedup import find_exact_duplicates
from coinsift.llm.licence_catalogue import licence_catalogue
from coinsift.llm.licences import scan_licences
from coinsift.llm.near_dedup import find_near_duplicates
from coinsift.llm.neighbours import VectorIndex
from coinsift.llm.packing import pack_documents
from coinsift.llm.segmentation import encode_n_best
from coinsift.llm.sharding import assign_shards
from coinsift.llm.toxicity import fit_toxicity, with_toxicity
from coinsift.llm.url_aliases import apply_url_rules

# Default crawl policy, as (verdict, host, path) rules.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_sql_statement(job: str) -> str:
    """Return the job's equivalent DuckDB query. Only jobs expressible in SQL have one."""
    return resources.files(__package__).joinpath("sql", f"{job}.sql").read_text("utf-8")


def url_verdicts(
    spark: SparkSession,
    folder: str,
    rules: tuple[tuple[str, str, str], ...] = URL_RULES,
) -> DataFrame:
    """Allow or block each row of `pages` by its own URL rule, falling back to its aliases' rules."""
    policy = from_rows(spark, rules, "verdict string, host string, path string")
    return apply_url_rules(read_table(spark, folder, "pages"), policy)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences in each document, as a full-text match or an embedded notice."""
    return scan_licences(
        read_table(spark, folder, "documents"), licence_catalogue(spark)
    )


def best_segmentations(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Encode each document's `n` most likely segmentations and check that each round-trips."""
    return encode_n_best(read_table(spark, folder, "documents"), n)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(
    spark: SparkSession, folder: str, capacity: int = 2048
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum."""
    chunks = pack_documents(read_table(spark, folder, "documents"), capacity=capacity)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest `embeddings` to each vector whose id is a multiple of `query_every`."""
    vectors = read_table(spark, folder, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score all documents with a toxicity model trained without the `held_out` third of labels."""
    docs = read_table(spark, folder, "documents").select(doc_id(), "text")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_dedup(spark: SparkSession, folder: str, shingle_words: int = 4) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8."""
    return find_near_duplicates(read_table(spark, folder, "documents"), shingle_words)


def language_model_scores(
    spark: SparkSession, folder: str, order: int = 3
) -> DataFrame:
    """Score each document with a leave-one-out n-gram language model."""
    return compute_backoff_scores(read_table(spark, folder, "documents"), order=order)


def balanced_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    sharded = assign_shards(
        read_table(spark, folder, "documents").select(doc_id(), "text"), shards
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
