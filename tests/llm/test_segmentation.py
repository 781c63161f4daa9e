"""Test n-best segmentation against exhaustive search, and lossless encode/decode round trips."""

import random
import struct
from collections import Counter
from functools import cache
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from coinsift.frames import from_rows
from coinsift.llm import jobs
from coinsift.llm.piece_lattice import SCORE_UNIT, Vocabulary, find_n_best
from coinsift.llm.segmentation import MODEL_FILE, decode_pieces, encode_n_best
from coinsift.llm.tokenizing import read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents
from tests.support import collect_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(MODEL_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_vocabulary(MODEL_FILE))


def all_segmentations(processor, text):
    @cache
    def segment(suffix):
        if not suffix:
            return [()]
        prefixes = [
            ((processor.piece_to_id(suffix[:end]),), end)
            for end in range(1, len(suffix) + 1)
        ]
        if prefixes[0][0] == (processor.unk_id(),):
            prefixes[0] = (
                tuple(
                    processor.piece_to_id(f"<0x{b:02X}>") for b in suffix[0].encode()
                ),
                1,
            )
        known_prefixes = (
            prefix for prefix in prefixes if prefix[0] != (processor.unk_id(),)
        )
        return [
            ids + tail for ids, end in known_prefixes for tail in segment(suffix[end:])
        ]

    return segment(processor.normalize(text))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("thein a.é\n漢𝄞", max_size=12), min_size=1, max_size=3),
    st.integers(1, 40),
)
@example(["the the the"], 30)
def test_n_best_matches_exhaustive_search(library, vocabulary, texts, n):
    results = list(find_n_best(vocabulary, texts, n))
    for i, text in enumerate(texts):
        segmentations = all_segmentations(library, text)
        scores = {
            ids: vocabulary.scores[list(ids)].sum() * SCORE_UNIT
            for ids in segmentations
        }
        paths = {
            tuple(ids.tolist()): score
            for row_index, _, score, ids in results
            if row_index == i
        }
        assert list(paths.values()) == sorted(scores.values(), reverse=True)[:n]
        assert paths.items() <= scores.items()


def unigram_model():
    """Build a synthetic SentencePiece model protobuf containing all short pieces of a, b and c."""

    def serialize_piece(piece, score, piece_type):
        encoded = piece.encode()
        body = struct.pack(
            f"<BB{len(encoded)}sBfBB",
            0x0A,
            len(encoded),
            encoded,
            0x15,
            score,
            0x18,
            piece_type,
        )
        return bytes([0x0A, len(body)]) + body

    rng = random.Random(0)
    normal_type = 1
    unknown_type = 2
    pieces = [
        "".join(letters)
        for suffix_len in range(3)
        for letters in product("▁abc", *["abc"] * suffix_len)
    ]
    entries = (
        serialize_piece(piece, -rng.uniform(1, 9), normal_type) for piece in pieces
    )
    return b"".join([serialize_piece("<unk>", 0, unknown_type), *entries])


@pytest.mark.parametrize(
    "text", ["a", "abcab", "cab  ba c", "abzca", "bacca abbc acb caba bbac"]
)
def test_unigram_n_best_matches_sentencepiece(text):
    model = unigram_model()
    expected = SentencePieceProcessor(model_proto=model).nbest_encode_as_ids(text, 12)
    assert [
        ids.tolist() for *_, ids in find_n_best(Vocabulary(model), [text], 12)
    ] == expected


def test_search_terminates_with_many_tied_paths(vocabulary):
    paths = [tuple(ids) for *_, ids in find_n_best(vocabulary, ["a" * 20_001], 5)]
    assert len(set(paths)) == 5


def test_sentencepiece_decodes_job_output_to_original_text(
    spark, small_source, library
):
    texts = dict(
        collect_rows(
            jobs.read_table(spark, small_source, "documents"), "doc_id", "text"
        )
    )
    results = collect_rows(jobs.best_segmentations(spark, small_source).drop("score"))
    assert sorted(row[:2] for row in results) == [
        (d, r) for d in sorted(texts) for r in (1, 2, 3, 4)
    ]
    assert all(
        lossless and library.decode(ids) == texts[doc_id]
        for doc_id, _, ids, lossless in results
    )


def test_edge_case_rows_round_trip(spark):
    decoded = decode_pieces(encode_n_best(documents(spark, EDGE_CASE_ROWS), 2))
    expected = [(doc_id, text or "", 1) for doc_id, text in EDGE_CASE_ROWS]
    expected += [(doc_id, text, 2) for doc_id, text in EDGE_CASE_ROWS if text]
    assert collect_multiset(
        decoded.filter("lossless"), "doc_id", "text", "rank"
    ) == Counter(expected)


def test_literal_whitespace_marker_is_flagged_as_lossy(spark):
    assert collect_rows(
        encode_n_best(documents(spark, [(1, "a▁b")]), 1), "lossless"
    ) == [(False,)]


def test_decodes_edge_case_token_ids(spark):
    cases = [
        (None, None),
        ([], ""),
        ([1, 2], ""),
        ([262, 10**6, None], "in ⁇  ⁇ "),
        ([258], "�"),
    ]
    decoded = decode_pieces(from_rows(spark, cases, "ids array<int>, expected string"))
    assert decoded.filter("NOT text <=> expected").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_n_best(documents(spark, []))).isEmpty()
