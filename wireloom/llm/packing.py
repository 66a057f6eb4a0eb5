"""Pack documents into fixed-length training sequences, preserving document order.

Documents are concatenated into one token stream. Dynamic programming selects the cut points that minimize padding
plus truncation penalties. A monotonic queue tracks the feasible previous cuts, so the search runs in linear time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.llm.batches import (
    Columns,
    to_binary_array,
    offsets_from_counts,
    iter_chunks,
    map_batches,
    concat_ranges,
)
from wireloom.llm.corpus import block_index, get_block_starts, distinct_documents
from wireloom.llm.tokens import Vocabulary
from wireloom.workspace import get_partition_count

# The first set ends a sentence only when followed by whitespace; the second always does.
_SENTENCE_TERMINATORS = (".", "!", "?", "…")
_UNCONDITIONAL_TERMINATORS = ("\n", "。", "！", "？")

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
_SEQUENCE_BITS = 32
_INNER_CUT_STRIDE = 16


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``window`` tokens, with ``end_id`` appended to every document.

    Penalties are measured in padding tokens. A cut between documents is free, and one between sentences costs
    ``sentence_penalty``. A mid-sentence cut costs ``inner_penalty`` and is allowed only in sentences longer than
    ``inner_penalty`` or ``window``.

    Each block of ``documents_per_block`` consecutive documents is packed independently, ``horizon`` tokens at a time.
    """

    window: int = 1024
    end_id: int = 0
    sentence_penalty: int = 4
    inner_penalty: int = 48
    documents_per_block: int = 2048
    horizon: int = 2**22

    def __post_init__(self) -> None:
        if min(self.window, self.documents_per_block, self.horizon) < 1:
            raise ValueError("window, documents_per_block and horizon must be positive")


@dataclass(frozen=True)
class _SentenceBoundaryDetector:
    """Detect sentence boundaries using lookup tables indexed by token id."""

    stops: np.ndarray
    final_stops: np.ndarray
    spaced: np.ndarray

    @classmethod
    def of(cls, token_strings: Sequence[str]) -> _SentenceBoundaryDetector:
        return cls(
            np.array([text.endswith(_SENTENCE_TERMINATORS) for text in token_strings]),
            np.array(
                [text.endswith(_UNCONDITIONAL_TERMINATORS) for text in token_strings]
            ),
            np.array([text[:1].isspace() for text in token_strings]),
        )

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return self.final_stops[ids] | (self.stops[ids] & self.spaced[np.roll(ids, -1)])


@dataclass(frozen=True)
class _TokenisedDocument:
    block: int
    doc_id: int
    ids: np.ndarray
    ends_sentence: np.ndarray


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts, from 0 to the last of ``positions``, that minimize padding plus penalties.

    ``positions`` must be ascending, with gaps of at most ``window``. If cost(i) is the minimum cost up to a cut at i,
    then cost(j) + j = min(cost(i) + i) + window + penalty(j) over the positions i within a window before j.
    """
    queue = deque([(0, 0)])
    previous_cut = {}
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - window:
            queue.popleft()
        min_cost, previous_cut[position] = queue[0]
        total_cost = min_cost + window + penalty
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position))
    cuts = [positions[-1]]
    while cuts[-1]:
        cuts.append(previous_cut[cuts[-1]])
    return cuts[::-1]


def _find_allowed_cuts(
    ends_sentence: np.ndarray, doc_offsets: np.ndarray, rules: PackingConfig
) -> tuple[list, list]:
    """Return the allowed cut positions in the token stream and their penalties."""
    penalty = np.full(len(ends_sentence) + 1, -1, np.int32)
    penalty[1:][ends_sentence] = rules.sentence_penalty
    penalty[doc_offsets] = 0
    boundaries = np.flatnonzero(penalty >= 0)
    lengths = np.diff(boundaries)
    stride = min(_INNER_CUT_STRIDE, rules.window)
    inner_cut_counts = np.where(
        lengths > min(rules.inner_penalty, rules.window), (lengths - 1) // stride, 0
    )
    penalty[
        np.repeat(boundaries[:-1], inner_cut_counts)
        + concat_ranges(np.ones_like(inner_cut_counts), inner_cut_counts) * stride
    ] = rules.inner_penalty
    positions = np.flatnonzero(penalty >= 0)[1:]
    return positions.tolist(), penalty[positions].tolist()


def _build_pieces(
    docs: list[_TokenisedDocument], first_sequence_id: int, rules: PackingConfig
) -> Columns:
    token_stream = np.concatenate([doc.ids for doc in docs]).astype("<u4", copy=False)
    doc_offsets = offsets_from_counts([len(doc.ids) for doc in docs])
    ends_sentence = np.concatenate([doc.ends_sentence for doc in docs])
    cuts = np.array(
        find_optimal_cuts(
            *_find_allowed_cuts(ends_sentence, doc_offsets, rules), rules.window
        )
    )
    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_indices = doc_offsets.searchsorted(starts, "right") - 1
    sequence_indices = cuts.searchsorted(starts, "right") - 1
    return {
        "doc_id": np.array([doc.doc_id for doc in docs])[doc_indices],
        "start": starts - doc_offsets[doc_indices],
        "length": np.diff(piece_offsets),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
        "token_ids": to_binary_array(token_stream, piece_offsets),
    }


def _tokenise_documents(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    marks: _SentenceBoundaryDetector,
    end_id: int,
) -> Iterator[_TokenisedDocument]:
    for chunk in iter_chunks(batches):
        ids, offsets = vocabulary.encode(chunk["text"])
        ends_sentence = marks.ends(ids)
        # Keep each document's last sentence together with its end-of-document token.
        ends_sentence[offsets[offsets > 0] - 1] = False
        ids = np.insert(ids, offsets[1:], end_id)
        ends_sentence = np.insert(ends_sentence, offsets[1:], False)
        spans = pairwise((offsets + np.arange(len(offsets))).tolist())
        for block, doc_id, (start, end) in zip(
            chunk["block"].to_pylist(), chunk["doc_id"].to_pylist(), spans
        ):
            yield _TokenisedDocument(
                block, doc_id, ids[start:end], ends_sentence[start:end]
            )


def _batch_by_horizon(
    docs: Iterable[_TokenisedDocument], horizon: int
) -> Iterator[list[_TokenisedDocument]]:
    doc_batch, token_count = [], 0
    for doc in docs:
        doc_batch.append(doc)
        token_count += len(doc.ids)
        if token_count >= horizon:
            yield doc_batch
            doc_batch, token_count = [], 0
    if doc_batch:
        yield doc_batch


def _pack_partition(
    vocabulary: Vocabulary,
    marks: _SentenceBoundaryDetector,
    rules: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for block, docs in groupby(
        _tokenise_documents(batches, vocabulary, marks, rules.end_id),
        attrgetter("block"),
    ):
        next_sequence_id = block << _SEQUENCE_BITS
        for doc_batch in _batch_by_horizon(docs, rules.horizon):
            pieces = _build_pieces(doc_batch, next_sequence_id, rules)
            next_sequence_id = pieces["sequence_id"][-1] + 1
            yield pieces


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, rules: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (the part of a document within one sequence).

    Columns: ``doc_id``; ``start``, the token offset in the document; ``length``; ``doc_tokens``; ``sequence_id``;
    ``offset`` in the sequence; ``token_ids`` as little-endian unsigned 32-bit integers. Sorting the pieces by
    ``sequence_id`` and ``offset`` reconstructs all documents in ``doc_id`` order. Sequence ids are not contiguous
    across blocks. The result does not depend on how the input is partitioned.

    A null or empty text produces only the end-of-document token, and a long text spans as many sequences as needed.
    Null and duplicate ids are handled by :func:`distinct_documents`, and other columns are ignored.
    """
    texts = distinct_documents(docs.select(F.col("doc_id").cast("bigint"), "text"))
    block_starts = get_block_starts(texts, rules.documents_per_block)
    num_partitions = max(
        1, min(len(block_starts), get_partition_count(docs.sparkSession))
    )
    sorted_docs = (
        texts.withColumn("block", block_index(block_starts))
        .repartitionById(num_partitions, "block")
        .sortWithinPartitions("doc_id")
    )
    return map_batches(
        sorted_docs,
        partial(
            _pack_partition,
            vocabulary,
            _SentenceBoundaryDetector.of(vocabulary.spellings()),
            rules,
        ),
        _PIECE_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = PackingConfig.window
) -> DataFrame:
    """Return ``piece_lengths`` (for attention masks) and zero-padded ``token_ids`` for each ``sequence_id``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    concatenated_ids = F.aggregate(
        sorted_pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["length"].alias("piece_lengths"),
        F.rpad(concatenated_ids, 4 * window, F.lit(b"\0")).alias("token_ids"),
    )
