"""MinHash signatures of word shingles, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012) on one-byte minwise hashes (Li and König, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wireloom.llm.hashing import (
    WHITESPACE_TOKENIZER,
    GOLDEN_RATIO_64,
    ngram_hashes,
    mix64,
    sorted_distinct,
)

# Each band holds eight one-byte hashes, so a signature is an array of 64-bit band keys.
BAND_ROWS = 8
_COLLISION_PROBABILITY = 1 / 256
_SHINGLE_BATCH_SIZE = 256
_POSTERIOR_GRID = (np.arange(2000) + 0.5) / 2000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.

    ``miss_probability`` bounds the false-negative risk of each filter: LSH banding for a pair exactly at the
    threshold, and the Bayesian test for any pair it prunes. The test runs after every ``batch_bands`` bands.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    batch_bands: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must lie between 0 and 100, and miss_probability between 0 and 1"
            )
        if min(self.shingle_words, self.batch_bands) < 1:
            raise ValueError("shingle_words and batch_bands must be positive")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((self.percent / 100) ** BAND_ROWS))
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text.

        A text with fewer than ``shingle_words`` words has a single shingle, or none if it has no words.
        """
        word_hashes, offsets = WHITESPACE_TOKENIZER.hashes(texts)
        shingles = ngram_hashes(word_hashes, self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.shingle_words:
                yield sorted_distinct(shingles[start : end - self.shingle_words + 1])
            else:
                yield ngram_hashes(word_hashes[start:end], max(end - start, 1))

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, returning one row of band keys per shingle set."""
        seeds = (
            np.arange(1, self.bands * BAND_ROWS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        multipliers = mix64(seeds).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            # Multiplying by an odd number permutes the odd numbers modulo 2**32.
            odd_hashes = shingles.astype(np.uint32) | np.uint32(1)
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (
                        odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None]
                        * multipliers
                    ).min(axis=0),
                    out=row,
                )
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8).view("<i8")

    def fewest_matches(self) -> list[tuple[int, int]]:
        """Return the cumulative (hashes compared, minimum matches required) pruning threshold for each batch.

        With fewer matches, the posterior probability of reaching the similarity threshold, under a uniform prior,
        is below ``miss_probability`` divided by the number of batches.
        """
        num_hashes = self.bands * BAND_ROWS
        batch_size = self.batch_bands * BAND_ROWS
        match_prob = _POSTERIOR_GRID + (1 - _POSTERIOR_GRID) * _COLLISION_PROBABILITY
        batch_ends = [*range(batch_size, num_hashes, batch_size), num_hashes]
        thresholds = []
        for num_compared in batch_ends:
            matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            weights = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = weights[:, _POSTERIOR_GRID >= self.percent / 100].sum(
                axis=1
            ) / weights.sum(axis=1)
            thresholds.append(
                (
                    num_compared,
                    int(
                        np.argmax(posterior >= self.miss_probability / len(batch_ends))
                    ),
                )
            )
        return thresholds


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    match_thresholds: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass the sequential test. Later batches are skipped once a pair is pruned."""
    hashes = signatures.view(np.uint8)
    matches, start = np.zeros(len(left), np.int64), 0
    for end, min_matches in match_thresholds:
        if not len(left):
            break
        matches += np.count_nonzero(
            hashes[left, start:end] == hashes[right, start:end], axis=1
        )
        is_candidate, start = matches >= min_matches, end
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right
