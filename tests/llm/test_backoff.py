"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from coinsift.llm import jobs
from coinsift.llm.arrays import PUNCTUATION
from coinsift.llm.backoff import compute_backoff_scores
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, run_reference_sql
from tests.support import assert_frames_equal, collect_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "The same, ROW! -- twice"),
    *((n, random_text(n, n, 12)) for n in range(2, 60)),
]


def terms(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return tuple(word.strip(PUNCTUATION) or word for word in words)


def reference_ngram_counts(texts, order):
    """Count all n-grams up to `order`. The empty n-gram maps to the total word count."""
    return Counter(
        words[end - n : end]
        for words in map(terms, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def reference_score(doc_id, text, order, get_count):
    def score(ngram):
        if not ngram:
            return 1 / (get_count(()) + 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score(ngram[1:])
        )

    words = terms(text)
    ngrams = [words[max(0, end - order) : end] for end in range(1, len(words) + 1)]
    log_score = math.fsum(math.log(score(ngram)) for ngram in ngrams)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "full_matches": sum(
            len(ngram) == order and get_count(ngram) > 0 for ngram in ngrams
        ),
        "log_score": log_score,
        "perplexity": math.exp(-log_score / len(words)) if words else None,
    }


def test_job_matches_reference_sql(spark, source):
    assert_frames_equal(
        jobs.language_model_scores(spark, source),
        run_reference_sql("language_model_scores", source),
    )


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(large_spark, order):
    counts = reference_ngram_counts((text for _, text in ROWS), order)
    expected = []
    for doc_id, text in ROWS:
        doc_counts = reference_ngram_counts([text], order)
        counts.subtract(doc_counts)
        expected.append(reference_score(doc_id, text, order, counts.__getitem__))
        counts.update(doc_counts)
    actual = compute_backoff_scores(documents(large_spark, ROWS), order=order)
    assert_frames_equal(actual, pa.Table.from_pylist(expected))


@pytest.mark.parametrize("corpus", [ROWS[-20:], []], ids=["some", "none"])
def test_scores_rows_against_separate_corpus(spark, corpus):
    counts = reference_ngram_counts((text for _, text in corpus), 3)
    expected = [reference_score(*row, 3, counts.__getitem__) for row in ROWS]
    actual = compute_backoff_scores(documents(spark, ROWS), documents(spark, corpus))
    assert_frames_equal(actual, pa.Table.from_pylist(expected))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_rows(compute_backoff_scores(documents(spark, rows))) == [
        (1, 0, 0, 0.0, None)
    ] * len(rows)
