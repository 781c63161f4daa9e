"""Test nearest-neighbour search against brute force, and the estimator's bias and error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coinsift.frames import from_rows
from coinsift.llm import jobs
from coinsift.llm.bit_codes import BinaryCodes, random_rotation
from coinsift.llm.neighbours import VectorIndex, prune_candidates, rerank
from tests.support import get_physical_plan, read_table, collect_rows


def make_vectors_df(spark, rows):
    vectors = from_rows(spark, rows, "vec_id bigint, embedding array<double>")
    return vectors.withColumns(
        {name: lit(name) for name in ("cell", "row", "score", "rank")}
    )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_recall(results, matrix, query_ids, k):
    """Assert that scores are exact and return recall@k. Vector ids are row indices in `matrix`."""
    unit_vectors = l2_normalize(matrix.astype(float))
    rows = sorted(collect_rows(results))
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    assert all(
        math.isclose(score, unit_vectors[q] @ unit_vectors[v], rel_tol=1e-12)
        for q, _, v, score in rows
    )
    ground_truth = {
        (q, v)
        for q in query_ids
        for v in np.argsort(-unit_vectors @ unit_vectors[q])[1 : k + 1]
    }
    return len(ground_truth & {(row[0], row[2]) for row in rows}) / len(ground_truth)


def test_estimates_are_unbiased_and_mostly_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors, queries = (
        l2_normalize(rng.standard_normal((n, 48)) + 0.3) for n in (2_000, 50)
    )
    centroid = vectors.mean(axis=0)
    rotation = random_rotation(48)
    codes = BinaryCodes.of(vectors - centroid, rotation)
    estimates, errors = codes.estimate(queries, centroid, rotation)
    z_scores = (estimates - queries @ vectors.T) / errors
    assert codes.bits.shape == (2_000, 32)
    assert abs(z_scores.mean()) < 0.05
    assert 0.98 < (abs(z_scores) <= 2.5).mean() < 0.999


def test_rerank_skips_vectors_with_upper_bound_below_best_score():
    vectors = np.array([[0.5], [0.6], [0.9]])
    estimates = np.array([0.7, 0.45, 0.3])
    assert rerank(np.ones(1), vectors, estimates, np.full(3, 0.1), k=1)[0].tolist() == [
        1
    ]


def test_job_meets_recall_target(spark, source):
    table = read_table(source, "embeddings").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    results = jobs.nearest_neighbours(spark, source)
    assert compute_recall(results, matrix, range(0, len(table), 50), 5) >= 0.9


@pytest.mark.parametrize(
    ("spread", "most_visits"), [(0.3, 6), (30, 21)], ids=["tight", "uniform"]
)
def test_queries_probe_only_enough_cells_to_meet_recall(
    large_spark, spread, most_visits
):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 32))[rng.integers(40, size=4_000)]
    matrix = centres + spread * rng.standard_normal(centres.shape)
    vectors = make_vectors_df(large_spark, enumerate(matrix.tolist()))
    index = VectorIndex.build(vectors, sample_size=2_000, cell_vectors=200)
    results = index.search(vectors.filter("vec_id % 20 = 0"), 10, tile_vectors=100)
    assert index.entries.count() == 4_000
    assert np.quantile(index.visits_needed, 0.98) <= most_visits
    assert compute_recall(results, matrix, range(0, 4_000, 20), 10) >= 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (4, [1e200]),
        (3, [1e-200, 0.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
    ]
    vectors = make_vectors_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    results = VectorIndex.build(vectors).search(
        vectors.filter("vec_id NOT IN (2, 3, 4)"), 5
    )
    assert sorted(collect_rows(results)) == [
        (1, 1, 3, 1.0),
        (1, 2, 4, 1.0),
        (1, 3, 2, 0.0),
    ]


def test_search_handles_skew_from_duplicate_vectors(large_spark):
    matrix = np.random.default_rng(3).standard_normal((1_500, 8))
    matrix[::3] = matrix[0]
    vectors = make_vectors_df(large_spark, enumerate(matrix.tolist()))
    index = VectorIndex.build(vectors, cell_vectors=100)
    results = index.search(vectors.filter("vec_id IN (3, 300)"), 3, tile_vectors=50)
    assert [row[2] for row in sorted(collect_rows(results))] == [0, 6, 9, 0, 3, 6]
    candidates = prune_candidates(index.entries, 3)
    assert (index.entries.count(), candidates.count()) == (1_500, 1_000 + 4)
    assert "4, Partial" in get_physical_plan(candidates)


def test_reloaded_index_returns_same_results(spark, out):
    matrix = np.random.default_rng(4).standard_normal((300, 8))
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    original_index = VectorIndex.build(vectors, cell_vectors=50)
    original_index.save(out)
    expected, actual = (
        index.search(vectors, 2)
        for index in (original_index, VectorIndex.load(spark, out))
    )
    assert expected.count() == 600
    assert sorted(collect_rows(expected)) == sorted(collect_rows(actual))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = make_vectors_df(spark, rows)
    assert VectorIndex.build(vectors).search(vectors, 5).isEmpty()
