"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from coinsift.frames import from_rows
from coinsift.llm.jobs import get_sql_statement
from tests.support import collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bin block content digest group kept key label node part position range rank repeat row score "
    "shard size slot"
).split()


def random_text(seed, num_words, vocab_size=5_000):
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


LONG_TEXT = random_text("long", 60_000)

# Nulls, blanks, a very long text, ties, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, LONG_TEXT),
    (905, "Ünï 🙂 ÀB\u00a0c 漢字 a\x00b"),
    (906, "one"),
    (907, "the same row twice over"),
    (907, "the same row twice over"),
    (908, "one id with a first text"),
    (908, "and with quite another one"),
    (None, "no id at all"),
    (None, "one"),
    (-(2**63), "x" * 3_000),
]


def documents(spark, rows, add_conflicts=True):
    """Build a (doc_id, text) DataFrame, adding `CONFLICTING_COLUMN_NAMES` columns by default."""
    docs = from_rows(spark, rows, "doc_id bigint, text string")
    return (
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
        if add_conflicts
        else docs
    )


def collect_multiset(df, *columns):
    """Collect rows into a Counter of tuples for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def run_reference_sql(job_name, source_dir):
    """Run a job's reference SQL in DuckDB and return the result as an Arrow table."""
    conn = duckdb.connect()
    conn.read_parquet(str(Path(source_dir) / "documents.parquet")).create_view(
        "documents"
    )
    return pa.table(conn.sql(get_sql_statement(job_name)))
