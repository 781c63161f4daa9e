"""Arrow and NumPy helpers for the work inside a task. None of them loops over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task works on about so much text at a time, which bounds its memory.
BLOCK_BYTES = 4 * 2**20

# What an empty row counts for, so that a block's rows are bounded too.
_ROW_BYTES = 64

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Stripped from both ends of a word to give its term.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’‚“”„–—…"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def _split_by_runs(
    batch: pa.RecordBatch, values: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (batch[start:end] for start, end in pairwise(run_offsets(values).tolist()))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into even slices of up to about `limit` bytes of `text`. No text is cut."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        offsets = lengths_to_offsets(sizes)
        yield from _split_by_runs(
            batch, offsets[:-1] * -(-offsets[-1] // limit) // offsets[-1]
        )


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each value of the integer column `key`, by which the batches are sorted."""
    parts = (
        part
        for batch in batches
        for part in _split_by_runs(batch, batch[key].to_numpy())
    )
    for _, same in groupby(parts, lambda part: part[key][0].as_py()):
        yield pa.concat_batches(list(same))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of `values`, holding its bytes."""
    buffers = [(np.asarray(offsets) * values.itemsize).astype(np.int32), values.ravel()]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of `to_binary`: the values of all rows, and the offsets of the rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset :][
        : len(column) + 1
    ].astype(np.int64)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit of the result depends on all of the input."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The hash of a sequence, from the hashes of its start and of its last element."""
    return earlier * _GOLDEN_GAMMA + later


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: `codes` point into `vocabulary`, and `offsets` into `codes`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split at ASCII white space. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        blanks = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        offsets = lists.offsets.to_numpy()
        offsets = offsets - blanks.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(codes, blanks), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def prefixes(self, letters: int) -> pa.Array:
        """The first so many letters of each word of the vocabulary."""
        return pc.utf8_slice_codeunits(self.vocabulary, 0, letters)

    def terms(self) -> TokenizedTexts:
        """The words in lower case and without punctuation at their ends, unless that is all."""
        lowered = pc.utf8_lower(self.vocabulary)
        stripped = pc.utf8_trim(lowered, PUNCTUATION)
        terms = pc.if_else(
            pc.equal(stripped, ""), lowered, stripped
        ).dictionary_encode()
        return TokenizedTexts(
            terms.dictionary, terms.indices.to_numpy()[self.codes], self.offsets
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """For each element, how many precede it in its stretch."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """For each word, a hash of the `n` words that end with it, or of all if its text has fewer."""
    firsts = offsets[:-1][np.diff(offsets) > 0]
    grams = hashes
    for _ in range(n - 1):
        earlier = np.roll(grams, 1)
        earlier[firsts] = 0
        grams = combine_hashes(earlier, hashes)
    return grams
