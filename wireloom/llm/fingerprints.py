"""FracMinHash (scaled MinHash) text sketches (Irber et al., 2022).

A sketch samples every shingle hash in the lowest ``1 / scale`` of the hash range. Its size grows with the text, and a
given shingle is sampled either in all texts or in none. The sketch of a union is therefore the union of the sketches.
Unlike fixed-size sketches, this supports estimating the containment of a short text in a very long one.

A short text may have no sampled shingles, so each sketch also includes a full-text hash to distinguish different texts.
This hash is negative, so it cannot collide with a shingle hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.batches import to_list_array, to_utf8_buffer, iter_chunks
from wireloom.llm.corpus import let
from wireloom.llm.hashing import window_hashes
from wireloom.operators.joins import join_lookup

# Shingle hashes use 63 bits so that they sort identically as signed and unsigned integers.
_HASH_RANGE = 2**63
_BATCH_BYTES = 2**15
_BYTES_PER_SORT = 2**17


@dataclass(frozen=True)
class Sketcher:
    """Build sketches by sampling about one in ``scale`` shingles of ``shingle_bytes`` consecutive UTF-8 bytes."""

    shingle_bytes: int = 16
    scale: int = 8

    def __post_init__(self) -> None:
        if min(self.shingle_bytes, self.scale) < 1:
            raise ValueError("shingle_bytes and scale must be positive")

    @property
    def greatest_hash(self) -> int:
        return _HASH_RANGE // self.scale - 1

    def sketch(self, text: Column | str) -> Column:
        """Return the full-text hash and sampled shingle hashes, ascending. Null or empty text gives an empty array."""
        text_hash = F.when(
            F.octet_length(text) > 0, F.array(F.xxhash64(text).bitwiseOR(-_HASH_RANGE))
        ).otherwise(F.array())
        return F.concat(
            text_hash,
            F.arrow_udf(lambda texts: self._samples(texts), "array<bigint>")(text),
        )

    def coarsened(self, sketch: Column) -> Column:
        """Downsample a sketch to this scale. The input must use the same shingle size and a smaller scale."""
        return F.filter(sketch, lambda hash_value: hash_value <= self.greatest_hash)

    def _samples(self, texts: pa.Array) -> pa.Array:
        text_chunks = [
            chunk["text"]
            for chunk in iter_chunks(
                [pa.record_batch({"text": texts})], _BYTES_PER_SORT
            )
        ]
        return pa.concat_arrays(
            [self._kept_hashes(text_chunk) for text_chunk in text_chunks or [texts]]
        )

    def _kept_hashes(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(texts)
        position_batches = [np.empty(0, np.int64)]
        sample_batches = [np.empty(0, np.uint64)]
        for start in range(0, len(data), _BATCH_BYTES):
            chunk = data[start : start + _BATCH_BYTES + self.shingle_bytes - 1]
            hashes = window_hashes(chunk, self.shingle_bytes) >> np.uint64(1)
            sampled_idx = np.flatnonzero(hashes <= np.uint64(self.greatest_hash))
            position_batches.append(start + sampled_idx)
            sample_batches.append(hashes[sampled_idx])
        positions = np.concatenate(position_batches)
        samples = np.concatenate(sample_batches).astype(np.int64)
        text_idx = offsets.searchsorted(positions, "right") - 1
        order = np.lexsort((samples, text_idx))
        order = order[
            positions[order] + self.shingle_bytes <= offsets[text_idx[order] + 1]
        ]
        text_idx = text_idx[order]
        samples = samples[order]
        is_first = (np.diff(text_idx, prepend=-1) != 0) | (
            np.diff(samples, prepend=-1) != 0
        )
        return to_list_array(
            samples[is_first], text_idx[is_first].searchsorted(np.arange(len(offsets)))
        )


def with_sketch(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add or replace the ``sketch`` column, computed per row without a shuffle.

    Identical texts get identical sketches, null or empty texts get an empty sketch, and long texts are not truncated.
    Duplicate rows, null IDs and all other columns are preserved. Empty input produces empty output.
    """
    return docs.withColumn("sketch", sketcher.sketch("text"))


def fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as a string of dot-separated hexadecimal hashes."""
    return F.array_join(F.transform(sketch, lambda hash_value: F.hex(hash_value)), ".")


def parse_fingerprint(text: Column) -> Column:
    """Parse the output of :func:`fingerprint` back into a sketch."""
    return F.transform(
        F.array_remove(F.split(text, r"\."), ""),
        lambda digits: F.conv(digits, 16, -10).cast("long"),
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def _shingle_count(sketch: Column) -> Column:
    return F.array_size(sketch) - F.array_size(
        F.filter(sketch, lambda hash_value: hash_value < 0)
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    If ``query`` has no sampled shingles, the result is 1 when its full-text hash matches and null (unknown) otherwise.
    """

    def estimate_containment(intersection: Column) -> Column:
        estimate = F.try_divide(_shingle_count(intersection), _shingle_count(query))
        return F.coalesce(estimate, F.when(F.array_size(intersection) > 0, 1.0))

    return let(F.array_intersect(query, reference), estimate_containment)


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Only identical texts, including empty ones, score 1.

    Different texts with the same sampled shingles are treated as differing by one additional shingle.
    """

    def estimate_jaccard(union_size: Column) -> Column:
        intersection_size = _shingle_count(left) + _shingle_count(right) - union_size
        return let(
            intersection_size,
            lambda n_shared: n_shared / F.greatest(union_size, n_shared + 1),
        )

    return F.when(left == right, 1.0).otherwise(
        let(let(F.array_union(left, right), _shingle_count), estimate_jaccard)
    )


def build_collection_sketch(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge all sketches, optionally grouped by ``keys``. Returns one row per ``hash`` to support any sketch size."""
    return sketches.select(*keys, F.explode("sketch").alias("hash")).distinct()


def containment_in_collection(sketches: DataFrame, collection: DataFrame) -> DataFrame:
    """Estimate the fraction of each document's shingles found in the output of :func:`build_collection_sketch`.

    Returns ``doc_id`` and ``containment``. A text with no sampled shingles scores 1 if the collection contains an
    identical text, and null otherwise.
    """
    hashes = sketches.select("doc_id", F.explode_outer("sketch").alias("hash"))
    collection_hashes = (
        collection.select("hash").distinct().withColumn("known", F.lit(True))
    )
    is_shingle = F.col("hash") >= 0
    estimate = F.try_divide(
        F.count_if(is_shingle & F.col("known")), F.count_if(is_shingle)
    )
    score = F.coalesce(estimate, F.when(F.count("known") > 0, 1.0))
    return (
        join_lookup(hashes, collection_hashes, ["hash"], "left")
        .groupBy("doc_id")
        .agg(score.alias("containment"))
    )
