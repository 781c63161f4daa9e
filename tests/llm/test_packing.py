"""Test that sequence packing preserves token ids exactly and adds little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinsift.llm import jobs
from coinsift.llm.differencing import karmarkar_karp_partition, fit_windows
from coinsift.llm.packing import assemble_sequences, pack_documents
from coinsift.llm.tokenizing import WordEncoder, create_encoder, read_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents
from tests.support import max_partition_fraction, read_table, collect_rows


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary("word_bpe_49k.json").decode()


@pytest.fixture(scope="module")
def encoder(definition):
    return create_encoder(definition)


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_contiguous_and_full(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(chunks, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sum(sequence_lengths.values()) >= 0.97 * capacity * (
        len(sequence_lengths) - 1
    )


def test_karmarkar_karp_matches_textbook_examples():
    assert sorted(
        total for total, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        total for total, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


@pytest.mark.parametrize("count", [1, 2, 7, 40, 90])
def test_karmarkar_karp_matches_naive_implementation(count):
    sizes = random.Random(count).sample(range(1, 10**9), 80)
    partitions = [[size] + [0] * (count - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: max(totals) - min(totals))
        ascending, descending = sorted(partitions.pop()), sorted(
            partitions.pop(), reverse=True
        )
        partitions.append([a + b for a, b in zip(ascending, descending, strict=True)])
    windows = karmarkar_karp_partition(sizes, count)
    assert sorted(total for total, _ in windows) == sorted(filter(None, partitions[0]))
    assert all(total == sum(sizes[item] for item in items) for total, items in windows)


def test_window_count_increases_until_all_items_fit():
    assert sorted(fit_windows([6, 6, 6], capacity=10, most=3)) == [[0], [1], [2]]
    assert fit_windows([6, 6, 6], capacity=10, most=2) is None


EDGE_CASE_FRAGMENTS = [
    *"aZ'sÉßÿ×1.<| \n\x1f\x85\u00a0\u0301\u0338İΣ漢🙂",
    "'ll",
    "<|endoftext|>",
    "</w>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert isinstance(encoder, WordEncoder)
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert list(map(unpacked, encoded)) == list(map(plain_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    definition = read_vocabulary("byte_bpe_50k.json").decode()
    ids = unpacked(
        create_encoder(definition).encode(pa.array(["Two  Words\n"]))[0].as_py()
    )
    assert Tokenizer.from_str(definition).decode(ids) == "Two  Words\n"


def test_job_packs_every_token_exactly_once(spark, source, plain_ids):
    chunks = jobs.packed_sequences(spark, source).cache()
    assert_contiguous_and_full(chunks, 2048)
    rows = read_table(source, "documents").to_pylist()
    ids = {row["doc_id"]: plain_ids(row["text"]) + [1] for row in rows}
    packed_counts = Counter()
    columns = "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    for doc_id, start, length, checksum, doc_tokens in sorted(
        collect_rows(chunks, *columns)
    ):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, plain_ids):
    docs = documents(spark, EDGE_CASE_ROWS)
    chunks = pack_documents(docs, capacity=64).cache()
    assert_contiguous_and_full(chunks, 64)
    assert collect_multiset(
        pack_documents(docs.repartition(3), capacity=64)
    ) == collect_multiset(chunks)
    sequences = {
        row[0]: unpacked(row[1]) for row in collect_rows(assemble_sequences(chunks, 64))
    }
    assert set(map(len, sequences.values())) == {64}
    actual = Counter(
        (chunk.doc_id, chunk.start + i, sequences[chunk.sequence_id][chunk.offset + i])
        for chunk in chunks.collect()
        for i in range(chunk.length)
    )
    expected = (
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_ROWS
        for indexed_token in enumerate(plain_ids(text) + [1])
    )
    assert actual == Counter(expected)


def test_splits_documents_just_over_half_capacity_to_avoid_padding(spark):
    docs = documents(spark, [(n, "a " * 32) for n in range(200)])
    assert_contiguous_and_full(pack_documents(docs, capacity=64), 64)


def test_duplicate_rows_do_not_skew_partitions(large_spark):
    docs = large_spark.range(8_000).selectExpr("1 AS doc_id", "'the same' AS text")
    assert max_partition_fraction(pack_documents(docs, bin_bytes=2**18)) < 0.2


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
