"""Vectorized 64-bit hashing of words and byte windows over batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wireloom.llm.batches import offsets_from_counts, to_utf8_buffer, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
_WHITESPACE = string.whitespace.encode()
_PUNCTUATION = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and byte not in _WHITESPACE
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into an n-gram hash."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def _read_lanes(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(_LANE_BYTES), strides=1)


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` bytes by repeatedly doubling the hashed width."""
    hashed_width = min(width, _LANE_BYTES)
    hashes = _read_lanes(data.tobytes())[: max(len(data) - hashed_width + 1, 0)]
    hashes = mix64((hashes & _LOW_BYTE_MASKS[hashed_width]) + GOLDEN_RATIO_64)
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        hashed_width += step
    return hashes


def _span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    lanes = _read_lanes(data)
    hashes = mix64(
        (lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _LANE_BYTES)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > _LANE_BYTES)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // _LANE_BYTES
        span_idx = np.repeat(long_spans, counts)
        offsets = concat_ranges(np.ones_like(counts), counts) * _LANE_BYTES
        tails = (
            lanes[starts[span_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, _LANE_BYTES)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tails - offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            offsets_from_counts(counts)[:-1],
        )
        hashes[long_spans] = mix64(hashes[long_spans])
    return hashes


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer that splits text on ``separators`` and treats each run of ``marks`` as a separate token."""

    separators: bytes
    marks: bytes = b""
    lower_case: bool = True

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token hashes for all texts, and the offsets delimiting each text within it."""
        data, text_offsets = to_utf8_buffer(texts, self.separators[:1])
        raw = data.tobytes()
        class_table = bytes(
            0 if byte in self.separators else 1 + (byte in self.marks)
            for byte in range(256)
        )
        byte_classes = np.frombuffer(b"\0" + raw.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
        start_idx = np.flatnonzero(byte_classes[1:][boundaries])
        starts = boundaries[start_idx]
        hashes = _span_hashes(
            raw.lower() if self.lower_case else raw,
            starts,
            boundaries[start_idx + 1] - starts,
        )
        return hashes, np.searchsorted(starts, text_offsets)


WHITESPACE_TOKENIZER = WordTokenizer(_WHITESPACE)
ALPHANUMERIC_TOKENIZER = WordTokenizer(_WHITESPACE + _PUNCTUATION)
WORD_PUNCT_TOKENIZER = WordTokenizer(_WHITESPACE, _PUNCTUATION, lower_case=False)
