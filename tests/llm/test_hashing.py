"""Test that hashes are equal if and only if the underlying words or bytes are equal."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wireloom.llm.batches import iter_chunks, iter_groups
from wireloom.llm.hashing import (
    WHITESPACE_TOKENIZER,
    ALPHANUMERIC_TOKENIZER,
    window_hashes,
)

TEXTS = st.lists(
    st.none() | st.text("aaaaAÉé1_.\x00\x0b\x1c\u00a0 \n", max_size=40), max_size=6
)


def assert_hashes_match_values(hashes, values):
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(hashes.tolist()))
        == len(set(values))
    )


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (WHITESPACE_TOKENIZER, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TOKENIZER, rb"[0-9a-z\x80-\xff]+"),
    ],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_tokenizer_matches_reference_regex(rule, pattern, texts):
    words_per_text = [
        re.findall(pattern, (text or "").encode().lower()) for text in texts
    ]
    hashes, offsets = rule.hashes(pa.array(["sliced off", *texts], pa.string())[1:])
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    assert_hashes_match_values(
        hashes, [word for words in words_per_text for word in words]
    )


@settings(deadline=None)
@given(st.text("\x00\x00\x00a", max_size=80), st.integers(1, 30))
def test_window_hashes_match_substrings_for_any_width(text, width):
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    assert_hashes_match_values(
        window_hashes(np.frombuffer(text.encode(), np.uint8), width), windows
    )


def test_iter_chunks_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["ab", None, "cdefgh", "i", "", "j"]})
    assert [chunk["text"].to_pylist() for chunk in iter_chunks([batch], 4)] == [
        ["ab", None, "cdefgh"],
        ["i", "", "j"],
    ]


def test_iter_groups_merges_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3])
    ]
    assert [group["key"].to_pylist() for group in iter_groups(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]
