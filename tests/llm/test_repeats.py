"""Test the column-wise BWT against sorted suffixes, and substring deduplication against brute-force window counts."""

import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    deduplicate_texts_by_id,
)
from wireloom.llm import queries
from wireloom.llm.batches import to_utf8_buffer
from wireloom.llm.collection_bwt import CollectionBwt
from wireloom.llm.corpus import read_table
from wireloom.llm.repeats import SubstringDedupConfig, remove_repeated_strings

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=14).map(bytes),
    min_size=1,
    max_size=7,
)


def reference_repeat_removal(texts, window):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        hash(data[offset : offset + window])
        for data in encoded.values()
        for offset in range(len(data) - window + 1)
    )
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if window_counts[hash(data[offset : offset + window])] > 1:
                removal_mask[offset : offset + window] = b"\1" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


@settings(deadline=None, max_examples=300)
@given(STRINGS, st.sampled_from([1, 3, 300]), st.integers(0, 14))
def test_bwt_and_lcp_match_sorted_suffixes(strings, max_lcp, checkpoint_column):
    strings.sort(key=len)
    transform = CollectionBwt.start(*to_utf8_buffer(pa.array(strings)), max_lcp)
    transform.insert_columns(checkpoint_column, 14)
    transform = CollectionBwt.load(pa.record_batch(transform.save()), max_lcp)
    transform.insert_columns(0, checkpoint_column)
    suffixes = sorted(
        (data[offset:], n, offset)
        for n, data in enumerate(strings)
        for offset in range(len(data) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix([previous[0], current[0]]))
        for previous, current in pairwise(suffixes)
    ]
    assert transform.bwt.tolist() == [
        strings[n][offset - 1] if offset else 0 for _, n, offset in suffixes
    ]
    assert transform.lcp.tolist() == [
        0,
        *(min(length, max_lcp) for length in lcp_lengths),
    ]


@pytest.mark.parametrize(
    "rules",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(
            window=24, shard_bytes=4000, max_anchor_bytes=120, columns_per_pass=20
        ),
    ],
)
def test_removed_bytes_match_brute_force_reference(spark, rules):
    rng = random.Random(9)
    passage = generate_prose("passage", 200)
    window = rules.window
    overlapping_texts = [
        generate_prose(n, rng.randint(0, 30))
        + passage[rng.randrange(300) :][: rng.randrange(3 * window)]
        + "|"
        for n in range(120)
    ]
    exact, short = (
        generate_prose(seed, 99).replace("é", "e") for seed in ("exact", "short")
    )
    boundary_texts = [
        f"{delimiter}{exact[:window]}{delimiter}{short[: window - 1]}{delimiter}"
        for delimiter in "12"
    ]
    periodic_texts = [
        "y" * window,
        "z" * (window + 1),
        "ab" * 40_000,
        "wé " * window + "!",
        generate_prose("own", 80) * 3,
    ]
    split_window_texts = [
        generate_prose("across", 90)[: window // 2],
        generate_prose("across", 90)[window // 2 : window],
        generate_prose("across", 90),
    ]
    records = [
        *enumerate(
            [
                *overlapping_texts,
                *boundary_texts,
                *periodic_texts,
                *split_window_texts,
                overlapping_texts[5],
            ]
        ),
        *make_edge_case_rows(),
    ]
    assert collect_rows(
        remove_repeated_strings(make_documents_df(spark, records), rules)
    ) == list(reference_repeat_removal(deduplicate_texts_by_id(records), window))


def test_empty_table(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_reference(spark, data_dir):
    texts = dict(
        collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    assert collect_rows(queries.repeated_strings(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_repeat_removal(texts, 200)
    ]
