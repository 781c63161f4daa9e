"""Tokenize text with `tokenizers`, encoding only each batch's distinct words where possible."""

from __future__ import annotations

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from coinsift.llm.arrays import TokenizedTexts, from_binary, to_binary

# Ids are stored as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

# Config of a lowercasing BPE tokenizer that drops whitespace and uses an end-of-word suffix.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Matches a run of Latin-1 letters that ends the word or is followed by an ASCII non-letter.
_STEM_SUFFIX_PATTERN = r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-@\[-`{-~].*)?$"

_ENCODE_BATCH_SIZE = 256
_STEM_CACHE_SIZE = 500_000


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against `TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", "."), path).read_bytes()


def _supports_word_encoding(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and bool(config["model"].get("end_of_word_suffix"))
        and all(
            token.startswith("<") and len(token.split()) == 1 for token in added_tokens
        )
    )


class Encoder:
    """Encodes each text independently, without adding special tokens. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed into a binary value with dtype `TOKEN`."""
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts.to_pylist(), _ENCODE_BATCH_SIZE)
        )
        return pa.array(
            (np.array(encoding.ids, TOKEN).tobytes() for encoding in encodings),
            pa.binary(),
        )


class WordEncoder(Encoder):
    """Produces the same ids several times faster when a word's ids are context-independent.

    Each distinct word is encoded once. Most are a letters-only stem, which the normalizer would
    only lowercase and the pre-tokenizer would not split, so stems go directly to the BPE model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        model = self._tokenizer.model
        self._bare = Tokenizer(model)
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocab = self._bare.get_vocab()
        suffix = model.end_of_word_suffix
        self._word_ends = [vocab[token] for token in vocab if token.endswith(suffix)]
        # Byte-level form of each Latin-1 character. A lookup is cheaper than the pre-tokenizer.
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = [
            byte_level.pre_tokenize_str(chr(code))[0][0] for code in range(256)
        ]
        self._spelling[ord(" ")] = " "
        self._stems = pa.array([], pa.string())
        self._stem_ids = pa.array([], pa.binary())

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        batches = batched(stems.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE)
        lines = (" ".join(batch).translate(self._spelling) for batch in batches)
        encodings = (self._bare.encode_batch_fast([line])[0].ids for line in lines)
        ids = np.fromiter(chain.from_iterable(encodings), TOKEN)
        return to_binary(
            ids, np.flatnonzero(np.append(True, np.isin(ids, self._word_ends)))
        )

    def _recall_stems(self, stems: pa.Array) -> pa.Array:
        """Encode stems with `_encode_stems`, reusing cached results within and across batches."""
        num_cached = len(self._stems)
        dict_encoded = pa.concat_arrays([self._stems, stems]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._stem_ids, self._encode_stems(dict_encoded.dictionary[num_cached:])]
        )
        self._stems, self._stem_ids = (
            dict_encoded.dictionary[:_STEM_CACHE_SIZE],
            ids[:_STEM_CACHE_SIZE],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        stems, suffixes = pc.extract_regex(words, _STEM_SUFFIX_PATTERN).flatten()
        suffixes = pc.coalesce(suffixes, words).dictionary_encode()
        stem_ids = self._recall_stems(pc.utf8_lower(stems)).fill_null(b"")
        suffix_ids = super().encode(suffixes.dictionary).take(suffixes.indices)
        return pc.binary_join_element_wise(stem_ids, suffix_ids, b"")

    def encode(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts.cast(pa.string()))
        ids, offsets = from_binary(
            self._encode_words(words.vocabulary).take(words.codes), TOKEN
        )
        return to_binary(ids, offsets[words.offsets])


def create_encoder(tokenizer_json: str) -> Encoder:
    """Create the fastest encoder that exactly reproduces the given tokenizer's output."""
    encoder_cls = (
        WordEncoder if _supports_word_encoding(json.loads(tokenizer_json)) else Encoder
    )
    return encoder_cls(tokenizer_json)
