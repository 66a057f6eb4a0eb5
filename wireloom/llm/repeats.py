"""Remove long duplicate substrings from a corpus using collection Burrows-Wheeler transforms (BWT).

A single BWT of the whole corpus would need one full scan per byte of the longest document. Instead, documents are
first split into short overlapping *fragments*, such that identical windows are assigned to the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed shorter length. A fragment is a run
   of windows with the same anchor. If the anchor is unique, none of these windows can be a duplicate.
2. Identical fragments are deduplicated and marked as repeated in full.
3. Fragments are sharded by anchor, and each shard's BWT and longest common prefixes are built column by column.
   After each pass of columns, all shards are checkpointed to the shared directory and read back sequentially.
4. Fragments of an anchor too large for one shard are split again with longer anchors, up to the full window length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.llm.batches import (
    Columns,
    to_binary_array,
    to_list_array,
    offsets_from_counts,
    to_utf8_buffer,
    map_batches,
    map_chunks,
    to_numpy,
    concat_ranges,
    iter_groups,
)
from wireloom.llm.collection_bwt import FILE_SCHEMA, CollectionBwt
from wireloom.llm.corpus import distinct_documents
from wireloom.llm.hashing import window_hashes
from wireloom.operators.joins import join_lookup, assign_salt
from wireloom.workspace import ScratchSpace, materialize, get_partition_count

_FRAGMENT_SCHEMA = "doc_id bigint, origin int, start int, length int, anchor bigint, digest bigint, periodic boolean"
_SHARD_SCHEMA = f"doc_ids array<bigint>, starts array<int>, {FILE_SCHEMA}"
_SPAN_SCHEMA = "doc_id bigint, start int, end int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
# Each row holds a whole shard, so row groups are limited to a few rows. Dictionary encoding and statistics would not help.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "8",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}
_POSITION_BITS = 16
_WINDOW_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    ``window`` is the minimum duplicate length in bytes; the other settings affect only performance. ``shard_bytes`` is
    the target shard size, anchors with more than ``max_anchor_bytes`` of text are split again, and shards are
    checkpointed every ``columns_per_pass`` columns.
    """

    window: int = 200
    shard_bytes: int = 2**17
    max_anchor_bytes: int = 2**20
    columns_per_pass: int = 160

    def __post_init__(self) -> None:
        if not 1 <= self.window <= min(_WINDOW_BATCH_SIZE, self.max_anchor_bytes):
            raise ValueError(
                f"window must lie between 1 and {_WINDOW_BATCH_SIZE}, and within max_anchor_bytes"
            )
        if min(self.shard_bytes, self.columns_per_pass) < 1:
            raise ValueError("shard_bytes and columns_per_pass must be positive")

    @property
    def anchor_lengths(self) -> list[int]:
        return sorted(
            {math.ceil(self.window * fraction) for fraction in (0.32, 0.8, 1)}
        )


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, with each new anchor's position and hash."""
    n_candidates = window - anchor_length + 1
    results = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = window_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1],
            anchor_length,
        ).view(np.int64)
        minima = hashes << _POSITION_BITS | np.arange(len(hashes))
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minima = np.minimum(minima[:-step], minima[step:])
            n_covered = n_covered + step
        changes = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        positions = minima[changes] & (2**_POSITION_BITS - 1)
        results.append(
            np.stack(
                [batch_start + changes, batch_start + positions, hashes[positions]]
            )
        )
    return tuple(np.concatenate(results, axis=1))


def _split_into_fragments(
    window: int, anchor_length: int, pieces: pa.RecordBatch
) -> Columns:
    """Split texts so that each window belongs to one fragment. A fragment is ``periodic`` if its anchor repeats in it."""
    data, offsets = to_utf8_buffer(pieces["text"])
    changes, positions, hashes = _find_anchor_changes(data, window, anchor_length)
    starts = np.union1d(changes, offsets[:-1])
    piece_idx = offsets[:-1].searchsorted(starts, "right") - 1
    in_bounds = starts + window <= offsets[piece_idx + 1]
    starts, piece_idx = starts[in_bounds], piece_idx[in_bounds]
    change_idx = changes.searchsorted(starts, "right") - 1
    positions = positions[change_idx]
    hashes = hashes[change_idx]

    # In periodic text, the anchor position advances with every period. Merge these runs, up to a bounded length.
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (piece_idx[1:] != piece_idx[:-1]) | (hashes[1:] != hashes[:-1])
    is_run_start |= (
        np.diff(
            (starts - np.maximum.accumulate(starts * is_run_start))
            // (window - anchor_length + 1),
            prepend=0,
        )
        != 0
    )
    is_periodic = positions[is_run_start] != positions[np.roll(is_run_start, -1)]
    starts, piece_idx = starts[is_run_start], piece_idx[is_run_start]
    ends = np.minimum(
        np.append(starts, len(data))[1:] + window - 1, offsets[piece_idx + 1]
    )

    view = memoryview(data)
    origins = to_numpy(pieces["origin"])[piece_idx]
    digests = [
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        "doc_id": pieces["doc_id"].take(piece_idx),
        "origin": origins,
        "start": origins + starts - offsets[piece_idx],
        "length": ends - starts,
        "anchor": hashes[is_run_start],
        "digest": np.array(digests, np.uint64).view(np.int64),
        "periodic": is_periodic,
    }


def _filter_shared_anchors(fragments: DataFrame) -> DataFrame:
    anchor_counts = fragments.groupBy("anchor").agg(
        F.sum(1 + F.col("periodic").cast("int")).alias("sightings")
    )
    shared_anchors = anchor_counts.filter("sightings > 1").select("anchor")
    return join_lookup(fragments.drop("periodic"), shared_anchors, ["anchor"], "semi")


def _get_fragments_to_compare(
    distinct_fragments: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Return ``text`` and ``anchor_bytes`` for each distinct fragment whose anchor has a fragment that occurs only once."""
    anchor_stats = distinct_fragments.groupBy("anchor").agg(
        F.sum("length").alias("anchor_bytes"), F.min("copies").alias("fewest")
    )
    candidates = (
        join_lookup(distinct_fragments, anchor_stats.filter("fewest = 1"), ["anchor"])
        .groupBy("doc_id", "origin")
        .agg(
            F.collect_list(F.struct("start", "length", "anchor", "anchor_bytes")).alias(
                "wanted"
            )
        )
    )
    with_text = pieces.join(candidates, ["doc_id", "origin"]).select(
        "doc_id", "origin", "text", F.inline("wanted")
    )
    text = F.substring("text", F.col("start") - F.col("origin") + 1, F.col("length"))
    return with_text.select(
        "doc_id", "start", "length", "anchor", "anchor_bytes", text.alias("text")
    )


def _transpose_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in iter_groups(batches, "shard"):
        list_offsets = np.array([0, len(shard)])
        locations = {
            "doc_ids": to_list_array(shard["doc_id"], list_offsets),
            "starts": to_list_array(shard["start"], list_offsets),
        }
        yield locations | CollectionBwt.start(
            *to_utf8_buffer(shard["text"]), window
        ).save()


def _advance_bwt(
    window: int, columns: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, CollectionBwt]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            row = batch.slice(row_idx, 1)
            bwt = CollectionBwt.load(row, window)
            bwt.insert_columns(columns.start, columns.stop)
            yield row, bwt


def _run_bwt_pass(
    window: int, columns: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row, bwt in _advance_bwt(window, columns, batches):
        yield {"doc_ids": row["doc_ids"], "starts": row["starts"]} | bwt.save()


def _run_final_bwt_pass(
    window: int, columns: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row, bwt in _advance_bwt(window, columns, batches):
        fragment_idx, edges = np.nonzero(
            np.diff(bwt.repeated_starts(), prepend=False, append=False)
        )
        starts = to_numpy(row["starts"].flatten())[fragment_idx[::2]]
        doc_ids = row["doc_ids"].flatten().take(fragment_idx[::2])
        yield {
            "doc_id": doc_ids,
            "start": starts + edges[::2],
            "end": starts + edges[1::2] + window - 1,
        }


def _find_common_prefix_spans(
    fragments: DataFrame, config: SubstringDedupConfig, scratch: ScratchSpace
) -> DataFrame:
    """Shard the fragments by anchor, build each shard's BWT, and return the spans of repeated windows."""
    total_bytes, max_length = fragments.agg(F.sum("length"), F.max("length")).first()
    shard_id = assign_salt(math.ceil((total_bytes or 1) / config.shard_bytes), "anchor")
    sharded = fragments.withColumn("shard", shard_id).repartition(
        get_partition_count(fragments.sparkSession), "shard"
    )
    shards = map_batches(
        sharded.sortWithinPartitions("shard", "length"),
        partial(_transpose_shards, config.window),
        _SHARD_SCHEMA,
    )
    step = config.columns_per_pass
    previous_checkpoints = []
    for start in reversed(range(step, max_length or 0, step)):
        updated_shards = map_batches(
            shards,
            partial(_run_bwt_pass, config.window, range(start, start + step)),
            _SHARD_SCHEMA,
        )
        shards = scratch.keep(updated_shards, _SHARD_WRITE_OPTIONS)
        scratch.discard(*previous_checkpoints)
        previous_checkpoints = [shards]
    return map_batches(
        shards, partial(_run_final_bwt_pass, config.window, range(step)), _SPAN_SCHEMA
    )


def _find_repeated_spans(
    texts: DataFrame, config: SubstringDedupConfig, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``doc_id``, ``start`` and ``end`` whose union covers exactly the repeated windows."""
    pieces = texts.withColumn("origin", F.lit(0))
    for anchor_length in config.anchor_lengths:
        fragments = scratch.keep(
            map_chunks(
                pieces,
                partial(_split_into_fragments, config.window, anchor_length),
                _FRAGMENT_SCHEMA,
            )
        )
        candidates = scratch.keep(_filter_shared_anchors(fragments))
        scratch.discard(fragments)
        dedup_keys = ["anchor", "digest", "length"]
        fragment_counts = candidates.groupBy(*dedup_keys).agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc_id", "origin", "start")).alias("first"),
        )
        distinct_fragments = scratch.keep(
            fragment_counts.select(*dedup_keys, "copies", "first.*")
        )
        duplicates = candidates.join(
            distinct_fragments.filter("copies > 1"), dedup_keys, "semi"
        )
        yield duplicates.select(
            "doc_id", "start", (F.col("start") + F.col("length")).alias("end")
        )

        fragments_to_compare = scratch.keep(
            _get_fragments_to_compare(distinct_fragments, pieces)
        )
        within_limit = F.col("anchor_bytes") <= config.max_anchor_bytes
        yield _find_common_prefix_spans(
            fragments_to_compare.filter(within_limit), config, scratch
        )
        pieces = fragments_to_compare.filter(~within_limit).select(
            "doc_id", "text", F.col("start").alias("origin")
        )
        if pieces.isEmpty():
            return


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    data, offsets = to_utf8_buffer(docs["text"])
    doc_idx = np.repeat(
        np.arange(len(docs)), to_numpy(docs["spans"].value_lengths().fill_null(0))
    )
    # Leave a one-byte gap after each document so that adjacent spans are never merged across documents.
    shifts = offsets[:-1] + np.arange(len(docs))
    starts, ends = (
        to_numpy(endpoints) + shifts[doc_idx]
        for endpoints in docs["spans"].flatten().flatten()
    )
    running_max_end = np.maximum.accumulate(ends)
    is_run_start = starts > np.append(-1, running_max_end)[:-1]
    doc_idx = doc_idx[is_run_start]
    starts = starts[is_run_start] - shifts[doc_idx]
    ends = running_max_end[np.roll(is_run_start, -1)] - shifts[doc_idx]
    span_offsets = doc_idx.searchsorted(np.arange(len(offsets)))
    remaining_bytes = np.delete(
        data, concat_ranges(starts + offsets[doc_idx], ends - starts)
    )
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
        "kept": to_binary_array(
            remaining_bytes, offsets - offsets_from_counts(ends - starts)[span_offsets]
        ),
    }


def remove_repeated_strings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, maximal removed ``spans``, and remaining UTF-8 bytes (``kept``).

    A byte is removed if it is in a window that also occurs elsewhere in the input, including in the same document or
    at an overlapping offset. All occurrences are removed, and a span boundary may split a multi-byte character. Matches
    never cross document boundaries.

    Null texts are treated as empty, and long texts are not truncated. Null and duplicate ids are handled by
    :func:`distinct_documents`, so a duplicated row does not match itself. Other columns are ignored.
    """
    texts = distinct_documents(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    )
    with ScratchSpace(docs.sparkSession, "repeats") as scratch:
        all_spans = reduce(
            DataFrame.union, _find_repeated_spans(texts, config, scratch)
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        spans = materialize(
            all_spans.groupBy("doc_id").agg(sorted_spans.alias("spans")),
            "repeated-spans",
        )
    return map_chunks(
        texts.join(spans, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA
    )
