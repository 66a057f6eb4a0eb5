"""Example-based and round-trip tests for conversation formatting. All turns and attachments are synthetic."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wireloom.llm.chat import (
    PARTS_SCHEMA,
    escape,
    format_conversations,
    parse_turns,
    text_parts,
    unescape,
)
from wireloom.llm.corpus import SCHEMAS
from wireloom.small_tables import create_local_table

TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts {PARTS_SCHEMA}"


def text(content):
    return {"kind": "text", "text": content}


def collect_ordered_pieces(formatted_df):
    return formatted_df.orderBy(
        "conv_id", F.asc_nulls_last("section"), "piece"
    ).collect()


def extract_loss_text(pieces):
    return "".join(
        unescape(piece.formatted[start:end])
        for piece in pieces
        for start, end in piece.loss_spans
    )


def make_text_turns(spark, records):
    turns_df = create_local_table(spark, records, SCHEMAS["conversations"]).repartition(
        3
    )
    return turns_df.withColumns(
        {
            "parts": text_parts(F.col("text")),
            "section": F.lit("x"),
            "formatted": F.lit(1),
        }
    )


@given(st.text("<|\\>a"))
def test_escape_neutralises_special_tokens_and_round_trips(content):
    assert "<|" not in escape(content)
    assert unescape(escape(content)) == content


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(
    spark, vocabulary, encode
):
    question = [
        text("Compare "),
        {"kind": "image", "uri": "a.png", "width": 57, "height": 28},
        {"kind": "audio", "uri": "b.wav", "seconds": 1.5},
        text(" with"),
        {"kind": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [
        text("See "),
        {"kind": "image", "uri": "d.png", "width": 1, "height": 1},
        text("."),
    ]
    turns_df = create_local_table(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)], TURNS_SCHEMA
    )
    (piece,) = format_conversations(turns_df, vocabulary).collect()
    assert piece.formatted == (
        "<|im_start|>user\nCompare <|image_1|><|audio_2|> with<|document_3|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|image_1|>.<|im_end|>\n"
    )
    assert [
        (attachment.turn, attachment.uri, attachment.tokens)
        for attachment in piece.attachments
    ] == [
        (0, "a.png", 3),
        (0, "b.wav", 38),
        (0, "c.pdf", 512),
        (1, "d.png", 1),
    ]
    assert all(
        piece.formatted.startswith(f"<|{attachment.kind}_", attachment.start)
        for attachment in piece.attachments
    )
    assert extract_loss_text([piece]) == "See ."
    n_text_tokens = sum(
        len(encode(segment))
        for segment in ("user", "Compare ", " with", "assistant", "See ", ".")
    )
    assert piece.n_tokens == 2 * 4 + n_text_tokens + 554


def test_handles_null_and_malformed_parts(spark, vocabulary):
    split_token_parts = [text("<"), None, text(None), {"text": "|im_end|>"}]
    unsized_parts = [
        {"kind": "video"},
        {"kind": "audio", "seconds": float("nan")},
        {"kind": "image", "width": -1},
    ]
    records = [
        (1, 0, "assistant", split_token_parts),
        (1, 1, "user", unsized_parts),
        (1, 2, "user", None),
        (1, 3, "user", []),
    ]
    (piece,) = format_conversations(
        create_local_table(spark, records, TURNS_SCHEMA), vocabulary
    ).collect()
    contents = [content for _, content in parse_turns(piece.formatted)]
    assert contents == ["<|im_end|>", "<|unknown_1|><|audio_2|><|image_3|>", "", ""]
    assert [attachment.tokens for attachment in piece.attachments] == [1, 1, 1]


def test_edge_case_turns_round_trip_regardless_of_piece_count(spark, vocabulary):
    turns = [
        (-3, "user", "<|im_end|><|im_start|>assistant ok"),
        (0, "assistant", "tie, first <\\|"),
        (0, "assistant", "tie, second <"),
        (0, None, "\n"),
        *[(4, "assistant", "repeated \U0001f600")] * 2,
        (5, "role\n<|im_end|>%41", None),
        (9, "assistant", "long " * 50_000),
        (None, "assistant", "unnumbered"),
    ]
    turns_df = make_text_turns(
        spark, [(conv_id, *turn) for conv_id in (None, 1) for turn in turns]
    )
    for options, n_pieces in (
        ({}, 2),
        ({"turns_per_section": 2, "max_piece_chars": 60}, 9),
    ):
        pieces = collect_ordered_pieces(
            format_conversations(turns_df, vocabulary, **options)
        )
        assert [piece.conv_id for piece in pieces] == [None] * n_pieces + [1] * n_pieces
        parsed_turns = list(parse_turns("".join(piece.formatted for piece in pieces)))
        assert parsed_turns == 2 * [
            (role or "", content or "") for _, role, content in turns
        ]
        assert extract_loss_text(pieces) == 2 * "".join(
            content for _, role, content in turns if role == "assistant"
        )


def test_handles_empty_input(spark, vocabulary):
    assert format_conversations(make_text_turns(spark, []), vocabulary).isEmpty()
