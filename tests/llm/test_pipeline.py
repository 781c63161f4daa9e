"""Test the corpus pipeline stages in order. A nonsense word stands in for toxic content."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coinsift.llm.jobs import read_table
from coinsift.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, random_text

CLEAN = [(n, random_text(n, 150)) for n in range(200)]
TOXIC = [
    (n, f"{random_text(n, 60)} grobble, you grobble! {random_text(-n, 60)}")
    for n in range(200, 260)
]
DUPLICATES = [(300, CLEAN[0][1]), (301, CLEAN[1][1].replace(" ", "", 3))]
NEAR_DUPLICATES = [
    (310, f"{CLEAN[2][1]} and a few more words"),
    (311, CLEAN[3][1].upper()),
]


def write_corpus(spark, directory, rows):
    labels = [{"doc_id": n, "toxic": int(n >= 200)} for n in range(0, 260, 2)]
    pq.write_table(pa.Table.from_pylist(labels), directory / "labels.parquet")
    pq.write_table(documents(spark, rows).toArrow(), directory / "documents.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows = CLEAN + TOXIC + DUPLICATES + NEAR_DUPLICATES + EDGE_CASE_ROWS
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_drops_only_expected_rows(spark, corpus):
    edge_case_duplicates = [
        (901, None),
        (902, ""),
        (907, "the same row twice over"),
        (None, "one"),
    ]
    expected_drops = {
        "toxicity": TOXIC,
        "exact_dedup": DUPLICATES + edge_case_duplicates,
        "near_dedup": NEAR_DUPLICATES,
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [*expected_drops, "packing"]
    docs = read_table(spark, corpus, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = materialize(stage(spark, docs, corpus))
        assert filtered.dtypes == docs.dtypes
        assert set(
            collect_multiset(docs, "doc_id", "text")
            - collect_multiset(filtered, "doc_id", "text")
        ) == set(expected_drops[name])
        docs = filtered


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
