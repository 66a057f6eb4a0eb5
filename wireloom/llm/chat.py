"""Render conversations with typed content parts as training text.

A turn is rendered as ``<|im_start|>role``, a newline, its parts in order, ``<|im_end|>`` and a newline. Images, audio
and documents become placeholders such as ``<|image_1|>``, numbered within the turn. Text is escaped by adding a
backslash wherever ``<`` and ``|`` are separated by zero or more backslashes. This prevents special token injection and
is reversed by removing that backslash. Roles are percent-encoded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.batches import Columns, map_batches
from wireloom.llm.tokens import Vocabulary
from wireloom.workspace import get_partition_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PARTS_SCHEMA = "array<struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
TURNS_PER_SECTION = 256
MAX_PIECE_CHARS = 2**20

_RENDERED_SCHEMA = (
    "conv_id bigint, section bigint, piece int, formatted string, loss_spans array<struct<start: int, end: int>>, "
    "attachments array<struct<turn: bigint, kind: string, uri: string, start: int, tokens: bigint>>, n_tokens bigint"
)
# The start token, end token and two newlines of each turn.
_TURN_OVERHEAD_TOKENS = 4
_TURN_BATCH_SIZE = 1024
_PIECE_BATCH_SIZE = 64
_ESCAPE_PATTERN = re.compile(r"<(?=\\*\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in rendered text, keeping attachment placeholders."""
    for turn_text in formatted.split(TURN_START)[1:]:
        role, _, content = turn_text.removesuffix(f"{TURN_END}\n").partition("\n")
        yield unquote(role), unescape(content)


def text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain text turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text")))


@dataclass(frozen=True)
class ChatTemplate:
    """Configuration for the role to compute loss on and the token cost of each attachment type."""

    trained_role: str = "assistant"
    image_patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    document_tokens_per_page: int = 256


@dataclass
class _Turn:
    """A rendered turn. Offsets are in code points from the start of the turn."""

    section: tuple
    formatted: str
    texts: list[str]
    loss_spans: list[tuple[int, int]]
    attachments: list[dict]
    n_tokens: int = 0


def _sanitize_size(value: float | None) -> float:
    return value if value is not None and 0 < value < 2**31 else 0


class _TurnFlattener:
    """Visitor that renders the parts of one turn in order. Add a ``visit_`` method to support a new part type."""

    def __init__(self, template: ChatTemplate, row: Mapping) -> None:
        self._template, self._row = template, row
        role = quote(row["role"] or "")
        self._output = [f"{TURN_START}{role}\n"]
        self._length = len(self._output[0])
        self._pending: list[str] = []
        self._turn = _Turn((row["conv_id"], row["section"]), "", [role], [], [])

    def flatten(self) -> _Turn:
        for part in filter(None, self._row["parts"] or ()):
            getattr(self, f"visit_{part.get('kind') or 'text'}", self.visit_unknown)(
                part
            )
        self._write_pending_text()
        self._turn.formatted = "".join([*self._output, TURN_END, "\n"])
        return self._turn

    def visit_text(self, part: Mapping) -> None:
        # Escape adjacent text parts together, since their concatenation could form a special token.
        self._pending.append(part.get("text") or "")

    def visit_image(self, part: Mapping) -> None:
        dimensions = (_sanitize_size(part.get(key)) for key in ("width", "height"))
        patch_counts = (
            math.ceil(pixels / self._template.image_patch_pixels)
            for pixels in dimensions
        )
        self._attach("image", part, math.prod(patch_counts))

    def visit_audio(self, part: Mapping) -> None:
        self._attach(
            "audio",
            part,
            math.ceil(
                _sanitize_size(part.get("seconds"))
                * self._template.audio_tokens_per_second
            ),
        )

    def visit_document(self, part: Mapping) -> None:
        self._attach(
            "document",
            part,
            _sanitize_size(part.get("pages")) * self._template.document_tokens_per_page,
        )

    def visit_unknown(self, part: Mapping) -> None:
        self._attach("unknown", part, 0)

    def _attach(self, kind: str, part: Mapping, n_tokens: int) -> None:
        self._write_pending_text()
        attachment = {"turn": self._row["turn"], "kind": kind, "uri": part.get("uri")}
        self._turn.attachments.append(
            attachment | {"start": self._length, "tokens": max(n_tokens, 1)}
        )
        self._write(f"<|{kind}_{len(self._turn.attachments)}|>")

    def _write_pending_text(self) -> None:
        text, self._pending = escape("".join(self._pending)), []
        if text and self._row["role"] == self._template.trained_role:
            self._turn.loss_spans.append((self._length, self._length + len(text)))
        self._turn.texts.append(text)
        self._write(text)

    def _write(self, text: str) -> None:
        self._output.append(text)
        self._length += len(text)


@dataclass
class _Piece:
    """Consecutive turns from one conversation section that form a single output row."""

    length: int = 0
    n_tokens: int = 0
    texts: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def add(self, turn: _Turn) -> None:
        self.texts.append(turn.formatted)
        self.loss_spans += [
            (self.length + start, self.length + end) for start, end in turn.loss_spans
        ]
        self.attachments += [
            attachment | {"start": self.length + attachment["start"]}
            for attachment in turn.attachments
        ]
        self.length += len(turn.formatted)
        self.n_tokens += turn.n_tokens


def _render_turns(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, vocabulary: Vocabulary
) -> Iterator[_Turn]:
    for batch in batches:
        for start in range(0, len(batch), _TURN_BATCH_SIZE):
            turns = [
                _TurnFlattener(template, row).flatten()
                for row in batch.slice(start, _TURN_BATCH_SIZE).to_pylist()
            ]
            _, offsets = vocabulary.encode(
                pa.array(chain.from_iterable(turn.texts for turn in turns), pa.string())
            )
            token_counts = iter(np.diff(offsets).tolist())
            for turn in turns:
                attachment_tokens = sum(
                    attachment["tokens"] for attachment in turn.attachments
                )
                turn.n_tokens = (
                    _TURN_OVERHEAD_TOKENS
                    + sum(islice(token_counts, len(turn.texts)))
                    + attachment_tokens
                )
                yield turn


def _group_into_pieces(turns: Iterable[_Turn], max_chars: int) -> Iterator[_Piece]:
    piece = _Piece()
    for turn in turns:
        if piece.texts and piece.length + len(turn.formatted) > max_chars:
            yield piece
            piece = _Piece()
        piece.add(turn)
    yield piece


def _render_batches(
    template: ChatTemplate,
    vocabulary: Vocabulary,
    max_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    column_names = (
        "conv_id",
        "section",
        "piece",
        "formatted",
        "loss_spans",
        "attachments",
        "n_tokens",
    )
    rows = (
        (
            *section_key,
            piece_index,
            "".join(piece.texts),
            piece.loss_spans,
            piece.attachments,
            piece.n_tokens,
        )
        for section_key, turns in groupby(
            _render_turns(batches, template, vocabulary), attrgetter("section")
        )
        for piece_index, piece in enumerate(_group_into_pieces(turns, max_chars))
    )
    while batch_rows := list(islice(rows, _PIECE_BATCH_SIZE)):
        yield dict(zip(column_names, zip(*batch_rows)))


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
    max_piece_chars: int = MAX_PIECE_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (with a subset of the PARTS_SCHEMA fields) as text.

    Returns ``conv_id``, ``section``, ``piece``, the ``formatted`` text, ``loss_spans`` for the trained role's text,
    ``attachments`` with their references, offsets and expanded ``tokens``, and the total ``n_tokens``. Offsets are in
    code points from the start of the row's text.

    A typical conversation produces one row. Very long conversations are distributed across tasks in sections of
    ``turns_per_section`` turn numbers, and each section is split at turn boundaries into pieces of about
    ``max_piece_chars``. To reassemble a conversation, sort its rows by ``section`` (nulls last) and ``piece``.

    Every input row is a turn; duplicates are kept. Turns are ordered by number (nulls last), then by role and parts.
    Null roles, parts and texts are treated as empty, a part without a kind defaults to text, and rows with a null
    ``conv_id`` form one conversation. An attachment of unknown kind or size counts as one token. Other columns are
    ignored.
    """
    turn = F.col("turn").cast("bigint")
    section = F.call_function("div", turn, F.lit(turns_per_section))
    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("bigint"),
            section.alias("section"),
            turn,
            "role",
            "parts",
        )
        .repartition(get_partition_count(turns.sparkSession), "conv_id", "section")
        .sortWithinPartitions(
            "conv_id", F.asc_nulls_last("turn"), F.asc_nulls_last("role"), "parts"
        )
    )
    return map_batches(
        sorted_turns,
        partial(_render_batches, template, vocabulary, max_piece_chars),
        _RENDERED_SCHEMA,
    )
