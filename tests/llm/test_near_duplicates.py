"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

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
from wireloom.llm.hashing import mix64
from wireloom.llm.minhash import SimilarityConfig, filter_candidate_pairs
from wireloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def reference_duplicate_groups(texts, config):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        width = config.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    group_by_doc = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        if n_common and 100 * n_common >= config.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        ):
            min_id, max_id = sorted((group_by_doc[left], group_by_doc[right]))
            group_by_doc = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_by_doc.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in group_by_doc.items()
    ]


def generate_near_duplicates(seed, count):
    """Generate texts by replacing a few words in earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(seed, 120).split()]
    for index in range(count):
        words = list(rng.choice(texts))
        for position in rng.sample(range(len(words)), rng.randint(0, 5)):
            words[position] = f"changed{index}"
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("similarity", "block"),
    [(SimilarityConfig(3, 85), 2**13), (SimilarityConfig(), 2**18)],
)
def test_groups_match_brute_force(spark, similarity, block):
    short_texts = ["One two", "one\tTWO", "one two three", "É", "é", "x"]
    records = [
        *enumerate(
            [
                *generate_near_duplicates(1, 150),
                *generate_near_duplicates(2, 30),
                *short_texts,
            ]
        ),
        *make_edge_case_rows(),
    ]
    expected = reference_duplicate_groups(deduplicate_texts_by_id(records), similarity)
    assert 40 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert (
        collect_rows(
            find_near_duplicate_groups(
                make_documents_df(spark, records), similarity, block
            )
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_prose("at", 104).split()
    below_threshold = generate_prose("below", 104).split()
    records = enumerate(
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    )
    deduped_df = drop_near_duplicates(make_documents_df(spark, records))
    assert collect_rows(deduped_df, "doc_id") == [(0,), (2,), (3,)]
    assert_other_columns_untouched(deduped_df)


@pytest.mark.parametrize(("common", "survivors"), [(800, 300), (600, 0)])
def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    common, survivors
):
    config = SimilarityConfig()
    n_exclusive = (1000 - common) // 2
    union_hashes = mix64(np.arange(1, 300_001, dtype=np.uint64)).reshape(300, 1000)
    signatures = config.signatures(
        [*union_hashes[:, n_exclusive:], *union_hashes[:, :-n_exclusive]]
    )
    left, _ = filter_candidate_pairs(
        signatures, np.arange(300), np.arange(300, 600), config.fewest_matches()
    )
    assert len(left) == survivors


def test_lower_miss_probability_uses_more_bands_and_prunes_less():
    low_recall = SimilarityConfig(miss_probability=0.01)
    high_recall = SimilarityConfig(miss_probability=1e-7)
    assert low_recall.bands < high_recall.bands
    assert low_recall.fewest_matches()[0][1] > high_recall.fewest_matches()[0][1]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
