"""Test near-duplicate clusters against an all-pairs comparison, and HyperMinHash accuracy."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from coinsift.llm import hyperminhash, jobs
from coinsift.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from coinsift.llm.tiles import find_component_roots
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    random_text,
    run_reference_sql,
)
from tests.support import assert_frames_equal


def reference_near_dedup(rows, shingle_size):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(1, len(words) - shingle_size + 1))
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    min_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    labelled_rows = zip(rows, shingle_sets, min_ids, strict=True)
    return Counter(
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in labelled_rows
    )


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def random_sketches(*sizes):
    hashes = np.random.default_rng(0).integers(2**64, size=sum(sizes), dtype=np.uint64)
    return hyperminhash.compute_sketches(hashes, np.cumsum([0, *sizes]))


def test_job_matches_reference_sql(spark, source):
    assert_frames_equal(
        jobs.near_dedup(spark, source), run_reference_sql("near_dedup", source)
    )


def test_clusters_spanning_many_tiles_stay_connected(large_spark):
    base_text = random_text("base", 120)
    prefix = random_text("passage", 60)
    words = random_text("strand", 900).split()
    texts = [apply_random_edits(base_text, n, n % 5) for n in range(90)]
    texts += [f"{prefix} {random_text(n, n % 25)}" for n in range(75)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 400, 10)]
    rows = list(enumerate(texts))
    actual = find_near_duplicates(documents(large_spark, rows), block_members=12)
    assert collect_multiset(actual) == reference_near_dedup(rows, 5)


def test_handles_edge_cases_and_pairs_near_threshold(spark):
    words = random_text("edge", 104).split()
    boundary_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84]).upper()),
        (3, " ".join(words[21:])),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (4, f"A new opening. {LONG_TEXT}"),
        (5, LONG_TEXT[:200_000]),
    ]
    rows += [(6, "É"), (7, "é"), (8, "a b c d e f g h"), (9, "a b c d e f g h i")]
    expected = reference_near_dedup(rows, 5)
    assert {(2, 80, 1, False), (3, 79, 3, True), (9, 5, 8, False)} <= set(expected)
    assert collect_multiset(find_near_duplicates(documents(spark, rows))) == expected


def test_keeps_one_complete_row_per_cluster(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS) - {(None, "one")}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_fully_connected_component_resolves_in_one_pass():
    calls = []

    def is_linked(node, candidates):
        calls.append(node)
        return np.ones(len(candidates), bool)

    assert not find_component_roots(1_000, is_linked).any()
    assert calls == [0]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b001_1000000001_1 << 38
    sketch = hyperminhash.compute_sketches(
        np.array([min_hash + 2**50, min_hash], np.uint64), np.array([0, 2])
    )[0]
    assert sketch[3] == (2 + 1) << 10 | 0b1000000001
    assert np.count_nonzero(sketch) == 1


def test_disjoint_sets_collide_at_expected_rate():
    sketches = random_sketches(*[3_000] * 400)
    collisions = np.mean([(a == b).sum() for a, b in combinations(sketches, 2)])
    expected = hyperminhash.expected_collisions(3_000, np.array([3_000]))[0]
    assert collisions == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize("union", [10, 100, 5_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(union):
    band_width = hyperminhash.choose_band_width(0.8)
    size = union * 9 // 10
    for hashes in np.random.default_rng(1).integers(
        2**64, size=(300, union), dtype=np.uint64
    ):
        sketches = hyperminhash.compute_sketches(
            np.r_[hashes[:size], hashes[-size:]], np.arange(3) * size
        )
        assert np.equal(*hyperminhash.band_keys(sketches, band_width)).any()
        lower_bound = hyperminhash.estimate_lower_bound(0.8)
        sizes = np.array([size])
        assert hyperminhash.meets_jaccard_threshold(
            lower_bound, sketches[0], size, sketches[1:], sizes
        ).all()


def test_empty_buckets_do_not_cause_band_collisions_for_short_texts():
    keys = hyperminhash.band_keys(random_sketches(*[6] * 50), 6)
    assert len(np.unique(keys)) == keys.size
