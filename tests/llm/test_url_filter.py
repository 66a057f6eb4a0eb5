"""Test URL rules on handwritten cases, and character models against a reference implementation and held-out URLs.

All URLs are synthetic.
"""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.texts import assert_matches_sql
from wireloom.llm import queries, queries_sql
from wireloom.llm.markov import fit_markov_model
from wireloom.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlClassifier, classify_urls
from wireloom.small_tables import create_local_table


def make_pages_df(spark, records):
    pages_df = create_local_table(spark, records, "page_id bigint, url string")
    return pages_df.withColumns(
        {name: F.lit("clash") for name in ("host", "rule", "verdict", "score", "text")}
    )


def witten_bell_log_prob(train_texts, text, order):
    def extract_ngrams(line):
        padded = "^" * order + line + "$"
        ends = range(order, len(padded))
        return [
            [
                (padded[end - context_len : end], padded[end])
                for context_len in range(order + 1)
            ]
            for end in ends
        ]

    def probability(context, symbol):
        def backoff_probability(next_symbol):
            return probability(context[1:], next_symbol) if context else 1 / 257

        counts = counts_by_context[context]
        denominator = counts.total() + len(counts)
        retained_counts = {char: count for char, count in counts.items() if count >= 2}
        if not retained_counts:
            return backoff_probability(symbol)
        backoff_weight = 1 - sum(retained_counts.values()) / denominator
        gain = sum(
            n
            * math.log(
                (n - 1) / (denominator - 1) / backoff_probability(char) + backoff_weight
            )
            for char, n in counts.items()
        )
        if gain <= math.log(counts_by_context[""].total()):
            return backoff_probability(symbol)
        return retained_counts.get(
            symbol, 0
        ) / denominator + backoff_weight * backoff_probability(symbol)

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram
        for line in train_texts
        for ngrams in extract_ngrams(line)
        for ngram in ngrams
    ):
        counts_by_context[context][symbol] += 1
    return sum(
        math.log(probability(*ngrams[-1])) for ngrams in extract_ngrams(text)
    ) / (len(text) + 1)


def generate_labelled_urls(seed, count):
    """Yield (url, verdict) pairs with 10% label noise."""
    rng = random.Random(seed)
    words_by_label = {
        ALLOW: ["library", "science", "garden", "history"],
        BLOCK: ["casino", "pills", "xxx", "winbig"],
    }
    for _ in range(count):
        label, flipped_label = rng.sample(list(words_by_label), 2)
        url = f"https://{'-'.join(rng.choices(words_by_label[label], k=2))}.test/{rng.randrange(10**6)}"
        yield url, flipped_label if rng.random() < 0.1 else label


def test_likelihoods_match_reference_model(spark):
    train_texts = ["abracadabra", "abrasive", "cadence"] * 9 + ["abrade", "brace", ""]
    test_texts = ["abracadence", "", "zzz"]
    model = fit_markov_model(
        create_local_table(spark, zip(train_texts), "text string"), order=3
    )
    expected = [witten_bell_log_prob(train_texts, text, 3) for text in test_texts]
    assert model.mean_log_likelihood(pa.array(test_texts)).tolist() == pytest.approx(
        expected
    )
    assert expected[0] > witten_bell_log_prob(train_texts, test_texts[0], 0)


def test_ngram_seen_twice_is_not_pruned_from_large_input(spark):
    train_df = create_local_table(
        spark, zip(["ab" * 500] * 400 + ["abababc"] * 2), "text string"
    )
    seen, unseen = fit_markov_model(train_df).mean_log_likelihood(
        pa.array(["abababc", "abababd"])
    )
    assert seen > unseen


def test_model_too_large_to_broadcast_matches_reference(spark):
    train_texts = ["abracadabra", "abrasive", "cadence"] * 9 + ["abrade", "brace", ""]
    test_texts = ["abracadence", "", "zzz", "zzz", None]
    model = fit_markov_model(
        create_local_table(spark, zip(train_texts), "text string"),
        order=3,
        max_local_grams=0,
    )
    assert model.shares.columns == ["gram", "share"]
    scored_df = model.with_likelihood(
        create_local_table(spark, enumerate(test_texts), "place int, url string"),
        "url",
        "likelihood",
    )
    expected = [witten_bell_log_prob(train_texts, text or "", 3) for text in test_texts]
    assert [
        likelihood for _, likelihood in collect_rows(scored_df, "place", "likelihood")
    ] == pytest.approx(expected)


def test_classifier_is_accurate_and_calibrated_on_held_out_urls(spark):
    classifier = UrlClassifier.fit(
        create_local_table(
            spark, generate_labelled_urls(1, 6000), "url string, verdict string"
        )
    )
    urls, labels = zip(*generate_labelled_urls(2, 2000))
    predictions = collect_rows(
        classify_urls(make_pages_df(spark, enumerate(urls)), [], classifier),
        "page_id",
        "verdict",
        "block_probability",
    )
    assert (
        sum(verdict == labels[page_id] for page_id, verdict, _ in predictions)
        / len(predictions)
        >= 0.87
    )
    blocked = [
        (probability, labels[page_id] == BLOCK)
        for page_id, verdict, probability in predictions
        if verdict == BLOCK
    ]
    predicted_rate, observed_rate = (
        sum(values) / len(blocked) for values in zip(*blocked)
    )
    assert predicted_rate == pytest.approx(observed_rate, abs=0.04)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "x://com/de/://org/": ("com", "/de/://org/", "com/de/", BLOCK),
        "http://É.org?q=/": ("É.org", "", None),
        "http://telecom/fr/" + "y" * 600_000: ("telecom", "/fr/" + "y" * 600_000, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    classified_rows = collect_rows(
        classify_urls(
            make_pages_df(spark, [*enumerate(cases), (None, None), (None, None)]),
            queries.URL_RULES,
        )
    )
    assert len(classified_rows) == len(cases) + 2
    for row, expected in zip(classified_rows, cases.values()):
        assert row[1 : 1 + len(expected)] == expected
    assert all(row[4] in (ALLOW, BLOCK) and 0 <= row[6] <= 1 for row in classified_rows)


def test_allows_urls_when_there_is_no_training_data(spark):
    assert collect_rows(
        classify_urls(make_pages_df(spark, [(1, "http://a.test/")]), []),
        "verdict",
        "block_probability",
    ) == [(ALLOW, 0.5)]
    assert (
        classify_urls(make_pages_df(spark, []), [UrlRule(BLOCK, "test")]).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), data_dir, queries_sql.URL_RULE_MATCHES
    )
