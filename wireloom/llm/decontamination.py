"""Detect benchmark contamination using suffix arrays built over the training documents.

Each partition of the corpus is split locally into shards of whole documents. A word-level suffix array is built for
each shard, and every suffix of every benchmark item is looked up by binary search. Occurrences of consecutive suffixes
are merged into maximal verbatim matches. No document text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    slice_by_size,
    concat_ranges,
)
from wireloom.llm.corpus import distinct_documents, exclude_documents
from wireloom.llm.hashing import ALPHANUMERIC_TOKENIZER
from wireloom.llm.suffix_array import find_matching_ranges, build_suffix_array
from wireloom.operators.joins import assign_salt
from wireloom.workspace import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2**22
BENCHMARK_BLOCK_BYTES = 2**23

_MATCH_SCHEMA = "doc_id bigint, n_words bigint, item_id string, item_start bigint, start bigint, length bigint"
_OCCURRENCE_BATCH_SIZE = 2**20
# Sentinels: _DOCUMENT_END terminates a document; _NO_WORD terminates an item or marks a word missing from the shard.
_DOCUMENT_END, _NO_WORD = 0, -1


def _append_terminators(
    tokens: np.ndarray, offsets: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``terminator`` after each text and return the tokens with the updated start offsets."""
    return np.insert(tokens, offsets[1:], terminator), offsets[:-1] + np.arange(
        len(offsets) - 1
    )


def _find_maximal_matches(
    doc_tokens: np.ndarray,
    item_tokens: np.ndarray,
    suffix_starts: np.ndarray,
    min_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start in ``doc_tokens``, start in ``item_tokens`` and length of each maximal match.

    A match is maximal if it cannot be extended in either direction. It must contain the first ``min_lengths`` words of
    one of the benchmark suffixes at ``suffix_starts``.
    """
    suffix_array = build_suffix_array(doc_tokens)
    low, high = find_matching_ranges(
        doc_tokens, suffix_array, item_tokens, suffix_starts, min_lengths
    )
    starts = [np.empty((2, 0), np.int64)]
    ends = [np.empty((2, 0), np.int64)]
    for batch in slice_by_size(high - low, _OCCURRENCE_BATCH_SIZE):
        counts = high[batch] - low[batch]
        hits = np.stack(
            [
                suffix_array[concat_ranges(low[batch], counts)],
                np.repeat(suffix_starts[batch], counts),
            ]
        )
        hit_ends = hits + np.repeat(min_lengths[batch], counts)
        starts.append(hits[:, doc_tokens[hits[0] - 1] != item_tokens[hits[1] - 1]])
        ends.append(hit_ends[:, doc_tokens[hit_ends[0]] != item_tokens[hit_ends[1]]])

    def sort_by_diagonal(position_batches: list[np.ndarray]) -> np.ndarray:
        positions = np.concatenate(position_batches, axis=1)
        return positions[:, np.lexsort((positions[0], positions[0] - positions[1]))]

    # Starts and ends alternate along each diagonal, so sorting both the same way pairs them up.
    start = sort_by_diagonal(starts)
    end = sort_by_diagonal(ends)
    return start[0], start[1], end[0] - start[0]


def _search_shards(
    benchmark: Broadcast,
    window: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    item_ids, item_hashes, item_offsets = benchmark.value
    min_lengths = np.minimum(np.diff(item_offsets), window)
    suffix_counts = np.where(
        min_lengths > 0, np.diff(item_offsets) - min_lengths + 1, 0
    )
    for shard in iter_chunks(batches, shard_bytes):
        doc_hashes, doc_offsets = ALPHANUMERIC_TOKENIZER.hashes(shard["text"])
        doc_codes, vocabulary = pd.factorize(doc_hashes)
        item_codes = pd.Index(vocabulary).get_indexer(item_hashes)
        doc_tokens, doc_starts = _append_terminators(
            doc_codes + 1, doc_offsets, _DOCUMENT_END
        )
        item_tokens, item_starts = _append_terminators(
            np.where(item_codes >= 0, item_codes + 1, _NO_WORD), item_offsets, _NO_WORD
        )
        doc_pos, item_pos, lengths = _find_maximal_matches(
            doc_tokens,
            item_tokens,
            concat_ranges(item_starts, suffix_counts),
            np.repeat(min_lengths, suffix_counts),
        )
        doc_idx = doc_starts.searchsorted(doc_pos, "right") - 1
        item_idx = item_starts.searchsorted(item_pos, "right") - 1
        matches = {
            "item_id": item_ids.take(item_idx),
            "item_start": item_pos - item_starts[item_idx],
            "start": doc_pos - doc_starts[doc_idx],
            "length": lengths,
        }
        unmatched_idx = np.setdiff1d(np.arange(len(shard)), doc_idx)
        for indices, columns in (
            (doc_idx, matches),
            (unmatched_idx, dict.fromkeys(matches, pa.nulls(len(unmatched_idx)))),
        ):
            yield {
                "doc_id": shard["doc_id"].take(indices),
                "n_words": np.diff(doc_offsets)[indices],
            } | columns


def find_verbatim_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find maximal matches between documents and benchmark items that span at least ``window`` words or a whole item.

    Returns ``doc_id``, ``n_words``, ``item_id`` as a string, and ``item_start``, ``start`` and ``length`` in words.
    An unmatched document produces one row with null match columns. The benchmark is broadcast in blocks of about
    ``block_bytes``, each of which requires one pass over the corpus.

    A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Null and empty texts have no
    words and never match; long texts are not truncated. A null ``item_id`` becomes an empty string, and items are
    deduplicated. Null and duplicate document IDs are handled by :func:`distinct_documents`. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = distinct_documents(docs.select(F.col("doc_id").cast("bigint"), "text"))
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    items = items.dropna().distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("item_id") + F.octet_length("text"))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_results = []
    for block_id in range(n_blocks):
        block = items.where(
            assign_salt(n_blocks, "item_id", "text") == block_id
        ).toArrow()
        item_ids, item_texts = (column.combine_chunks() for column in block.columns)
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (item_ids, *ALPHANUMERIC_TOKENIZER.hashes(item_texts))
        )
        block_matches = map_batches(
            texts,
            partial(_search_shards, broadcast, window, shard_bytes),
            _MATCH_SCHEMA,
        )
        block_results.append(materialize(block_matches, "benchmark-matches"))
        broadcast.destroy()
    if n_blocks == 1:
        return block_results[0]
    matches = (
        reduce(DataFrame.union, block_results).dropna(subset="length").drop("n_words")
    )
    return (
        block_results[0]
        .select("doc_id", "n_words")
        .distinct()
        .join(matches, "doc_id", "left")
    )


def _covered_length(spans: Column) -> Column:
    """Return the total length of the union of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added_length = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["count"] + added_length).alias("count"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans,
        F.struct(zero.alias("count"), zero.alias("reach")),
        merge_span,
        lambda acc: acc["count"],
    )


def summarise_contamination(matches: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_verbatim_matches` by document.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted ``item_ids``, ``longest_match``
    and ``contaminated``.
    """
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    return matches.groupBy("doc_id", "n_words").agg(
        _covered_length(
            F.array_sort(F.collect_set(F.when(F.col("length") > 0, span)))
        ).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.coalesce(F.max("length"), F.lit(0)).alias("longest_match"),
        (F.count("length") > 0).alias("contaminated"),
    )


def summarise_leaked_items(matches: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_verbatim_matches` by benchmark item.

    Returns the length and location of each item's longest match across all shards, and the number of matching
    ``documents``.
    """
    longest_match = F.min_by(
        F.struct("length", "item_start", "doc_id", "start"),
        F.struct(-F.col("length"), "doc_id", "start", "item_start"),
    )
    per_item = matches.dropna(subset="length").groupBy("item_id")
    return per_item.agg(
        longest_match.alias("longest"), F.count_distinct("doc_id").alias("documents")
    ).select("item_id", "longest.*", "documents")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents for which :func:`find_verbatim_matches` finds a match, preserving all columns."""
    docs = distinct_documents(docs)
    return exclude_documents(
        docs, find_verbatim_matches(docs, benchmark, window).dropna(subset="length")
    )
