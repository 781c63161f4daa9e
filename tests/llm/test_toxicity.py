"""Tests for the toxicity model on held-out rows. The toxic phrases are made-up nonsense."""

import math
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coinsift.frames import from_rows
from coinsift.llm import jobs
from coinsift.llm.ftrl import FtrlOptimizer
from coinsift.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, with_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, random_text
from tests.support import (
    area_under_roc,
    assert_frames_equal,
    collect_by_key,
    read_table,
    collect_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_ftrl_matches_published_update_rule():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.8, l2=0.1)
    rng = np.random.default_rng(0)
    examples = [
        (np.array([0, 1 + n % 5]), rng.random(2), n % 5 < 2, 1) for n in range(60)
    ]
    examples.append((np.array([6]), np.ones(1), 1, 1))
    z, n = [0.0] * 7, [0.0] * 7

    def compute_weight(i):
        thresholded = math.copysign(max(abs(z[i]) - 0.8, 0), z[i])
        return -thresholded / ((1.0 + math.sqrt(n[i])) / 0.5 + 0.1)

    for indices, values, label, _ in examples:
        features = list(zip(indices, values, strict=True))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in features))) - label
        )
        for i, x in features:
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.5
            z[i], n[i] = (
                z[i] + error * x - sigma * compute_weight(i),
                n[i] + (error * x) ** 2,
            )
    actual = dict(zip(*optimizer.fit(examples, 7), strict=True))
    assert actual == pytest.approx(
        {i: compute_weight(i) for i in range(7) if compute_weight(i)}, rel=1e-4
    )
    assert 6 not in actual


def test_job_detects_held_out_toxic_documents(spark, source):
    scored = jobs.toxicity_scores(spark, source).toArrow().to_pandas()
    assert len(scored) == len(read_table(source, "documents"))
    assert list(scored.held_out) == list(map(is_held_out, scored.doc_id))
    assert (scored.predicted == (scored.score >= 0.7)).all()
    held_out = scored[scored.held_out].merge(read_table(source, "labels").to_pandas())
    assert area_under_roc(held_out.score, held_out.toxic) > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.93


def test_held_out_labels_do_not_affect_scores(spark, small_source, tmp_path):
    labels = read_table(small_source, "labels").to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{small_source}/documents.parquet", tmp_path)
    assert_frames_equal(
        *(
            jobs.toxicity_scores(spark, source_dir)
            for source_dir in (str(tmp_path), small_source)
        )
    )


def test_averaged_model_learns_unigrams_bigrams_and_skip_grams(large_spark, out):
    toxic_phrases = ["Grobble!", "mud weasel", "soggy {} turnip"]
    benign_phrases = ["fine", "weasel mud", "turnip {} soggy"]

    def make_text(doc_id):
        phrase = random.Random(doc_id).choice(
            toxic_phrases if doc_id % 4 == 0 else benign_phrases
        )
        return f"{random_text(doc_id, 8)} {phrase.format(doc_id)} {random_text(-doc_id, 8)}"

    docs_df = documents(
        large_spark, [(doc_id, make_text(doc_id)) for doc_id in range(3_400)]
    )
    labels_df = from_rows(
        large_spark, [(n, int(n % 4 == 0)) for n in range(3_000)], LABELS_SCHEMA
    )
    fit_toxicity(docs_df, labels_df, max_examples=2_900, learner_bytes=150_000).save(
        large_spark, out
    )
    model = ToxicityModel.load(large_spark, out)
    filtered_df = drop_toxic(docs_df.where("doc_id >= 3000"), model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(collect_rows(filtered_df, "doc_id")) == [
        (n,) for n in range(3_000, 3_400) if n % 4
    ]
    assert len(model.weights) < 1_000


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels = [(doc_id, 0) for doc_id in (901, 904, 905, 907, 908)]
    labels += [(907, 1), (906, None), (None, 1), (5, 1)]
    scored_df = with_toxicity(
        docs_df, fit_toxicity(docs_df, from_rows(spark, labels, LABELS_SCHEMA))
    )
    assert collect_multiset(
        scored_df.where("score BETWEEN 0 AND 1"), "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)
    scores = collect_by_key(
        scored_df.where("doc_id < 908").distinct(), "doc_id", "score"
    )
    assert scores[901] == scores[902] == scores[903] < scores[907]


def test_score_is_one_half_without_training_examples(spark):
    model = fit_toxicity(documents(spark, []), from_rows(spark, [], LABELS_SCHEMA))
    assert with_toxicity(documents(spark, []), model).isEmpty()
    assert collect_rows(
        with_toxicity(documents(spark, [(1, "any text")]), model), "score"
    ) == [(0.5,)]
