"""Pack tokenised documents into training sequences using Karmarkar-Karp differencing.

Each document is split into full-length pieces and a remainder. A single shuffle hash-partitions the
pieces into bins of a fixed expected size, regardless of corpus or document size. Each bin is then
packed independently: differencing balances its context windows, and the number of windows is
increased until the largest fits the capacity.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from coinsift.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    segment_ids,
    positions_in_segment,
    split_text_batches,
    to_binary,
)
from coinsift.llm.columns import doc_id, text_or_empty
from coinsift.llm.differencing import fit_windows
from coinsift.llm.steps import repartition_by_id
from coinsift.llm.tokenizing import TOKEN, create_encoder, read_vocabulary

# Target text size per bin, including an overhead of `_DOCUMENT_BYTES` per document.
BIN_BYTES = 8 * 2**20
_DOCUMENT_BYTES = 256

# Each distinct word is looked up once per block, so larger blocks need fewer lookups.
_ENCODED_BYTES = 8 * 2**20

_PIECE_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"


def _split_pieces(pieces: pa.Table, max_length: np.ndarray | int) -> pa.Table:
    """Split each piece's `ids` into chunks of at most `max_length` tokens, updating `start`."""
    ids, offsets = from_binary(pieces["ids"], TOKEN)
    max_length = np.broadcast_to(max_length, len(pieces))
    chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // max_length))
    source_rows = segment_ids(chunk_offsets)
    relative_starts = positions_in_segment(chunk_offsets) * max_length[source_rows]
    return (
        pieces.drop_columns(["start", "ids"])
        .take(source_rows)
        .add_column(
            1,
            "start",
            pa.array(pieces["start"].to_numpy()[source_rows] + relative_starts),
        )
        .add_column(
            3,
            "ids",
            to_binary(ids, np.append(offsets[source_rows] + relative_starts, len(ids))),
        )
    )


def _token_counts(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(ids).to_numpy().astype(np.int64) // TOKEN.itemsize


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise `texts` into pieces. `repeat` numbers duplicate (id, text) rows within a task."""
    tokenizer_json = texts.sparkSession.sparkContext.broadcast(
        read_vocabulary(tokenizer_file).decode()
    )
    eos_bytes = np.array(eos_id, TOKEN).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = create_encoder(tokenizer_json.value)
        hash_counts = Counter()
        for block in split_text_batches(batches, _ENCODED_BYTES):
            ids = pc.binary_join_element_wise(
                encoder.encode(block["text"]), eos_bytes, b""
            )
            duplicate_indices = []
            for row_hash in block["row_hash"].to_pylist():
                duplicate_indices.append(hash_counts[row_hash])
                hash_counts[row_hash] += 1
            doc_columns = {
                "doc_id": block["doc_id"],
                "start": np.zeros(len(block), np.int64),
                "doc_tokens": _token_counts(ids),
                "ids": ids,
                "repeat": duplicate_indices,
            }
            yield from _split_pieces(pa.table(doc_columns), capacity).to_batches(1000)

    hashed_texts = texts.withColumn("row_hash", xxhash64("doc_id", "text"))
    return hashed_texts.mapInArrow(tokenize, f"{_PIECE_SCHEMA}, repeat bigint")


def pack_bin(pieces: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    """Pack one bin, adding each piece's `length`, zero-based `window` and `offset` in that window.

    Some length distributions cannot be packed well, e.g. all just over half a window. If padding
    would exceed `max_padding`, the length limit is halved and the remainders are split to fit it.
    """
    lengths = _token_counts(pieces["ids"])
    max_windows = math.ceil(lengths.sum() / capacity / (1 - max_padding))
    max_length = capacity
    while (windows := fit_windows(lengths.tolist(), capacity, max_windows)) is None:
        max_length //= 2
        pieces = _split_pieces(
            pieces, np.where(lengths == capacity, capacity, max_length)
        )
        lengths = _token_counts(pieces["ids"])
    order = np.fromiter(chain.from_iterable(map(sorted, windows)), np.int64)
    window_offsets = lengths_to_offsets([len(window) for window in windows])
    window_ids = segment_ids(window_offsets)
    token_offsets = lengths_to_offsets(lengths[order])
    return (
        pieces.take(order)
        .append_column("length", pa.array(lengths[order]))
        .append_column("window", pa.array(window_ids))
        .append_column(
            "offset",
            pa.array(token_offsets[:-1] - token_offsets[window_offsets[window_ids]]),
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str = "word_bpe_49k.json",
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.03,
    bin_bytes: int = BIN_BYTES,
) -> DataFrame:
    """Tokenise `docs`, append `eos_id` to each, and assign every token to exactly one sequence.

    Returns one row per piece: `doc_id`, `start` within the document's `doc_tokens`, `length`, the
    `ids` as little-endian unsigned 32-bit integers, `sequence_id`, and `offset` in that sequence.

    Null or empty text produces only the EOS token, and long text is split into as many pieces as
    needed. Duplicate rows and null ids are packed like any other row. Pieces of equal length are
    ordered by id, so the result is deterministic. Other columns are ignored, and empty input
    returns no rows.

    Args:
        max_padding: The maximum fraction of padding per bin, excluding one partial sequence.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive, and the padding a share below 1"
        )
    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    doc_bytes = octet_length(text_or_empty()) + _DOCUMENT_BYTES
    num_bins = (docs.agg(F.sum(doc_bytes)).first()[0] or 0) // bin_bytes + 1
    pieces = _tokenize_into_pieces(texts, tokenizer_file, capacity, eos_id)
    binned = pieces.withColumn("bin", pmod(F.hash(*pieces.columns), num_bins)).drop(
        "repeat"
    )

    def pack(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(
            [(name, "ascending") for name in table.column_names]
        )
        return pack_bin(sorted_table, capacity, max_padding)

    packed = (
        repartition_by_id(binned, "bin", num_bins)
        .groupBy("bin")
        .applyInArrow(
            pack,
            f"{_PIECE_SCHEMA}, bin int, length bigint, window bigint, offset bigint",
        )
    )
    sequence_id = (col("window") * num_bins + col("bin")).alias("sequence_id")
    return packed.select(
        "doc_id", "start", "length", "ids", "doc_tokens", sequence_id, "offset"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with `ids` padded to `capacity` and the piece `lengths`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array(pad_id, TOKEN).tobytes())
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        rpad(ids, capacity * TOKEN.itemsize, padding).alias("ids"),
        col("pieces.length").alias("lengths"),
    )
