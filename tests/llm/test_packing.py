"""Test that sequence packing round-trips and that its cut costs match a naive dynamic programming solution."""

from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    deduplicate_texts_by_id,
)
from wireloom.llm import queries
from wireloom.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)

FRAGMENTS = [
    *"  \n\u00a0\u2003\u00ad\u0301.!'éà文\U0001f600",
    "word",
    "'s",
    "42",
    "<|endoftext|>",
]


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode(text) for text in texts
    ]


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=30)
)
def test_cuts_minimise_total_cost(steps):
    penalties = dict(
        zip(accumulate(step for step, _ in steps), (penalty for _, penalty in steps))
    )

    def segment_cost(start, end):
        return (
            10 - (end - start) + penalties[end] if end - start <= 10 else float("inf")
        )

    min_costs = {0: 0}
    for end in penalties:
        min_costs[end] = min(
            prefix_cost + segment_cost(start, end)
            for start, prefix_cost in min_costs.items()
        )
    cuts = find_optimal_cuts(list(penalties), list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, max(penalties))
    assert (
        sum(segment_cost(start, end) for start, end in pairwise(cuts))
        == min_costs[max(penalties)]
    )


@pytest.mark.parametrize(
    "rules",
    [PackingConfig(), PackingConfig(window=12, documents_per_block=7, horizon=500)],
)
def test_pieces_reconstruct_all_documents_in_order(spark, vocabulary, encode, rules):
    records = [
        *((n, generate_prose(n, n * 7 % 300)) for n in range(60)),
        (70, "unbroken" * 2000),
        *make_edge_case_rows(),
    ]
    packed_df = pack_documents(make_documents_df(spark, records), vocabulary, rules)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    expected = {
        doc_id: [*encode(text), 0]
        for doc_id, text in deduplicate_texts_by_id(records).items()
    }
    assert [doc_id for doc_id, _ in groupby(piece.doc_id for piece in pieces)] == list(
        expected
    )
    expected_tokens = [token for ids in expected.values() for token in ids]
    assert (
        decode_token_ids(b"".join(piece.token_ids for piece in pieces))
        == expected_tokens
    )
    for piece in pieces:
        assert (
            decode_token_ids(piece.token_ids)
            == expected[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])]
            and sum(lengths) <= rules.window
        )
    assert collect_rows(
        pack_documents(make_documents_df(spark, records).coalesce(1), vocabulary, rules)
    ) == collect_rows(packed_df)


def test_sentence_penalty_controls_padding_versus_splitting(spark, vocabulary, encode):
    docs = make_documents_df(spark, enumerate(["One two. Three four."] * 3))
    doc_token_ids = [*encode("One two. Three four."), 0]

    def pack_sequences(penalty):
        packed_df = pack_documents(
            docs, vocabulary, PackingConfig(window=11, sentence_penalty=penalty)
        )
        return [
            (lengths, decode_token_ids(ids))
            for _, lengths, ids in collect_rows(build_padded_sequences(packed_df, 11))
        ]

    assert [lengths for lengths, _ in pack_sequences(penalty=4)] == [[7, 3], [4, 7]]
    assert pack_sequences(penalty=12) == [([7], doc_token_ids + [0] * 4)] * 3


def test_query_has_high_packing_efficiency(spark, data_dir):
    packed_df = queries.packed_pieces(spark, data_dir)
    n_tokens, n_sequences = packed_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert n_tokens / (1024 * n_sequences) >= 0.97


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []
