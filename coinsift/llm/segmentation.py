"""SentencePiece n-best encoding (for subword regularisation) and decoding.

Both are narrow transformations that use a broadcast vocabulary and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from coinsift.llm.arrays import BLOCK_BYTES, lengths_to_offsets, split_text_batches
from coinsift.llm.columns import doc_id, text_or_empty
from coinsift.llm.piece_lattice import Vocabulary, find_n_best
from coinsift.llm.tokenizing import read_vocabulary

MODEL_FILE = "piece_bpe_32k.model"


def encode_n_best(
    docs: DataFrame, n: int = 4, model_file: str = MODEL_FILE
) -> DataFrame:
    """Encode each row's full text into its `n` most likely segmentations, or all if fewer exist.

    Returns `doc_id`, a one-based `rank`, the log-probability as `score`, the piece `ids`, and
    whether decoding them is `lossless`. Decoding is lossless unless the model's normalisation
    changes the text, the text contains the whitespace marker, or the model cannot encode a
    character.

    Tie-breaking between equal scores depends only on the text. Null or empty text has one
    segmentation, with no ids and score 0. Duplicate rows and null ids are encoded like any other
    row. Other columns are ignored, and empty input returns no rows.
    """
    if n < 1:
        raise ValueError("At least one segmentation must be asked for")
    model = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model.value)
        # Keep blocks small: the lattice and results are many times larger than the input text.
        for block in split_text_batches(batches, 2 * BLOCK_BYTES // max(n, 4)):
            segmentations = find_n_best(vocabulary, block["text"].to_pylist(), n)
            rows, ranks, scores, paths = map(list, zip(*segmentations, strict=True))
            ids = pa.ListArray.from_arrays(
                lengths_to_offsets([*map(len, paths)]), np.concatenate(paths)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "rank": pa.array(ranks, pa.int32()),
                    "score": scores,
                    "ids": ids,
                    "lossless": pc.equal(
                        vocabulary.decode(ids), block["text"].take(rows)
                    ),
                }
            )

    texts = docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    schema = "doc_id bigint, rank int, score double, ids array<int>, lossless boolean"
    return texts.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str = MODEL_FILE) -> DataFrame:
    """Decode each row's `ids` into a `text` column, replacing any existing one.

    A null array decodes to null. Control ids produce no text, and a null or unknown id decodes to
    " ⁇ ". Byte pieces that form invalid UTF-8 decode to the replacement character.
    """
    model = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Vocabulary(model.value).decode, batches)

    return encoded.withColumn("text", make_valid_utf8(decode_ids("ids").cast("string")))
