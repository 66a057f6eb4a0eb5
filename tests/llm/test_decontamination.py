"""Test suffix arrays against a naive sort and benchmark matching against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_rows
from tests.llm.texts import (
    assert_matches_sql,
    assert_other_columns_untouched,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    deduplicate_texts_by_id,
)
from wireloom.llm import queries, queries_sql
from wireloom.llm.corpus import SCHEMAS
from wireloom.llm.decontamination import (
    summarise_contamination,
    drop_contaminated,
    summarise_leaked_items,
    find_verbatim_matches,
)
from wireloom.llm.suffix_array import build_suffix_array
from wireloom.small_tables import create_local_table


def make_benchmark_df(spark, items):
    return create_local_table(spark, items, SCHEMAS["benchmark"])


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, ngram_size):
    doc_words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        width = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), len(hit_positions), sorted(matched_ids), bool(hit_positions)


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 500]), max_size=60))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 70_000}])
def test_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(4)
    random_texts = [
        " ".join(rng.choices(["a", "B,", "é", "d-"], k=rng.randint(0, 40)))
        for _ in range(70)
    ]
    edge_case_items = [
        (50, None),
        (51, "?!"),
        (None, "GREATEST"),
        (52, "x"),
        (52, "x"),
        (53, "a " * 9),
    ]
    edge_case_items.append((54, generate_prose("long", 30_000)))
    items = [*enumerate(random_texts[:12]), *edge_case_items]
    records = [*enumerate([*random_texts[10:], "a " * 30]), *make_edge_case_rows()]
    summary_df = summarise_contamination(
        find_verbatim_matches(
            make_documents_df(spark, records),
            make_benchmark_df(spark, items),
            6,
            **sizes,
        )
    )
    expected = [
        (doc_id, *reference_contamination(text, items, 6))
        for doc_id, text in deduplicate_texts_by_id(records).items()
    ]
    assert (
        collect_rows(
            summary_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_locates_longest_matches_and_drops_contaminated_documents(spark):
    item_words = generate_prose("item", 40).split()
    words_per_doc = [
        ["intro", *item_words[3:15]],
        [*item_words[:10], "gap", *item_words[20:]],
        item_words[:9],
        item_words[9:14],
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, words_per_doc)))
    benchmark_df = make_benchmark_df(spark, [(7, " ".join(item_words))])
    matches_df = find_verbatim_matches(docs, benchmark_df)
    match_spans = collect_rows(
        matches_df.dropna(), "doc_id", "item_start", "start", "length"
    )
    assert match_spans == [(0, 3, 1, 12), (1, 0, 0, 10), (1, 20, 11, 20)]
    assert collect_rows(summarise_leaked_items(matches_df)) == [("7", 20, 20, 1, 11, 2)]
    clean_df = drop_contaminated(docs, benchmark_df)
    assert collect_rows(clean_df, "doc_id") == [(2,), (3,)]
    assert_other_columns_untouched(clean_df)


def test_handles_empty_inputs(spark):
    assert find_verbatim_matches(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    summary_df = summarise_contamination(
        find_verbatim_matches(
            make_documents_df(spark, [(1, "a"), (2, None)]),
            make_benchmark_df(spark, []),
        )
    )
    assert collect_rows(summary_df) == [
        (1, 1, 0, [], 0, False),
        (2, 0, 0, [], 0, False),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        data_dir,
        queries_sql.BENCHMARK_CONTAMINATION,
    )
