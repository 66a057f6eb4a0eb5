"""Tokenize text with a ``tokenizers`` vocabulary file, caching the token ids of repeated words."""

from __future__ import annotations

import codecs
import json
import os
import string
from array import array
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wireloom.llm.batches import (
    to_binary_array,
    offsets_from_counts,
    to_utf8_buffer,
    concat_ranges,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 24
# Characters that never merge with a preceding letter, excluding those commonly used in special tokens.
_WORD_END_CHARS = frozenset(
    string.whitespace + string.punctuation + string.digits
) - frozenset("<|>_")


def _byte_class(*byte_values: int) -> np.ndarray:
    return np.isin(np.arange(256), byte_values)


_LETTERS = _byte_class(*string.ascii_letters.encode())
_MARKS = _byte_class(*map(ord, _WORD_END_CHARS))
# First bytes of characters that are never whitespace: ASCII letters and digits, and most UTF-8 lead bytes.
_WORD_START_BYTES = _LETTERS | _byte_class(
    *string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)
)


def _byte_alphabet() -> str:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, count(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


_BYTE_ALPHABET = _byte_alphabet()


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether words can be encoded independently, as with plain byte-level BPE.

    This holds if no token crosses a word boundary: the word's leading space or a delimiter after it.
    """
    config = json.loads(tokenizer.to_str())
    splitter = config["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    has_conflicting_token = any(
        _WORD_END_CHARS & set(token["content"])
        or token["rstrip"]
        or _WORD_START_BYTES[token["content"].encode()[0]]
        for token in config["added_tokens"]
    )
    return is_plain and not has_conflicting_token and config["normalizer"] is None


def _encode_word(tokenizer: Tokenizer, word: bytes, byte_level: bool) -> list[int]:
    text = word.decode(errors="replace")
    if byte_level and text.removeprefix(" ").isalpha():
        # The pre-tokenizer would not split these letters, and calling the model directly is three times as fast.
        return [
            token.id
            for token in tokenizer.model.tokenize(
                codecs.charmap_decode(word, None, _BYTE_ALPHABET)[0]
            )
        ]
    return tokenizer.encode(text, add_special_tokens=False).ids


class Vocabulary:
    """A broadcast tokenizer for use in Spark tasks. Only the driver reads ``path``.

    ``path`` defaults to DEFAULT_VOCABULARY in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._word_by_word = _encodes_word_by_word(tokenizer)
        # Each worker deserializes a broadcast once, so its word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def spellings(self) -> list[str]:
        """Return the decoded text of each token, indexed by id."""
        tokenizer, _ = self._shared.value
        return [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text.

        No special tokens are added. Nulls are treated as empty strings.
        """
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._word_by_word:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            delimiters = np.flatnonzero(_MARKS[data])
            is_boundary[spaces[_WORD_START_BYTES[data[spaces + 1]]]] = True
            is_boundary[delimiters[_LETTERS[data[delimiters - 1]]]] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        indices = words.indices.to_numpy()
        return (
            ids[concat_ranges(offsets_from_counts(sizes)[indices], sizes[indices])],
            offsets_from_counts(sizes[indices])[boundaries.searchsorted(text_offsets)],
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        tokenizer, cache = self._shared.value
        encoded = list(map(cache.get, words))
        for index, ids in enumerate(encoded):
            if ids is None:
                word = words[index]
                encoded[index] = array(
                    "I", _encode_word(tokenizer, word, self._word_by_word)
                ).tobytes()
                if (
                    len(cache) < _WORD_CACHE_SIZE
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    cache[word] = encoded[index]
        return encoded
