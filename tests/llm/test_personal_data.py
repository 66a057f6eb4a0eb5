"""Test PII detection against reference regexes and disclosure against hand-computed values. All PII is synthetic."""

import math
import random
import re
from hashlib import sha256

import pytest

from tests.helpers import collect_rows
from tests.llm.texts import (
    assert_other_columns_untouched,
    make_documents_df,
    make_edge_case_rows,
    deduplicate_texts_by_id,
)
from wireloom.llm import queries
from wireloom.llm.corpus import read_table
from wireloom.llm.personal_data import (
    TERM,
    DisclosureConfig,
    find_entity_mentions,
    find_personal_data,
    find_revealing_terms,
    redact_personal_data,
    document_frequencies,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_staff_notes():
    email_notes = [
        f"{verb} Zorblatt at Marwick: zq@mail.test"
        for verb in ("Ask", "Tell", "Call", "Ask  ")
    ]
    duplicate_notes = ["Quillon is at 10.1.2.3"] * 5
    return list(
        enumerate(
            [
                *email_notes,
                *duplicate_notes,
                *(f"Ask or tell or call at the market, {n}" for n in range(90)),
            ]
        )
    )


def test_entities_match_reference_regexes(spark):
    rng = random.Random(10)
    fragments = [
        "a@b.c",
        *"_@.- +(",
        "1.2",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 555",
        "\U0001f600",
        "\n",
    ]
    records = [
        *((n, "".join(rng.choices(fragments, k=30))) for n in range(900)),
        *make_edge_case_rows(),
    ]
    rows = find_personal_data(make_documents_df(spark, records)).collect()
    entities = {
        row.doc_id: [tuple(span[:3]) for span in row.spans if span.kind != TERM]
        for row in rows
    }
    assert entities == {
        doc_id: reference_pii_spans(text)
        for doc_id, text in deduplicate_texts_by_id(records).items()
    }
    assert {kind for spans in entities.values() for kind, *_ in spans} == set(
        REFERENCE_PII_RULES
    )


def test_long_character_runs_do_not_overflow_or_hang(spark):
    texts = ["7" * 300_000 + ". 1.2.3.4", "a" * 300_000 + " a@" + "b." * 100_000 + "c"]
    actual = collect_rows(
        find_personal_data(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "spans.start",
        "spans.end",
    )
    assert actual == [(0, [300_002], [300_009]), (1, [300_001], [500_004])]


def test_disclosure_is_mutual_information_over_information_content(spark):
    docs = make_documents_df(spark, [*make_staff_notes(), (99, "Marwick alone")])
    config = DisclosureConfig(max_disclosure=0.5, min_texts=3)
    terms_df = find_revealing_terms(
        docs, find_entity_mentions(docs), document_frequencies(docs), 100, config
    )
    expected_disclosure = math.log((4 / 100) / (4 / 100 * 5 / 100)) / math.log(100 / 4)
    assert collect_rows(terms_df) == [
        ("marwick", pytest.approx(expected_disclosure), "mar…"),
        ("zorblatt", 1.0, "[REMOVED]"),
    ]


def test_redacts_revealing_terms_in_all_documents_and_preserves_other_terms(spark):
    extra_records = [
        (100, "\U0001f600 MARWICK, not Marwicks"),
        (101, "+4111 1111 1117 x"),
        (102, None),
        (103, ""),
    ]
    docs = make_documents_df(spark, [*make_staff_notes(), *extra_records])
    redacted_df = redact_personal_data(
        docs.withColumn("spans", docs.doc_id),
        DisclosureConfig(max_disclosure=0.9, min_texts=3),
    )
    texts = dict(collect_rows(redacted_df, "doc_id", "text"))
    assert texts[0] == "Ask [REMOVED] at mar…: [EMAIL]"
    assert texts[4] == "Quillon is at [IP]"
    assert all(texts[doc_id] == text for doc_id, text in make_staff_notes()[9:])
    assert [texts[doc_id] for doc_id, _ in extra_records] == [
        "\U0001f600 mar…, not Marwicks",
        "[PHONE] x",
        None,
        "",
    ]
    assert_other_columns_untouched(redacted_df)


def test_redacts_single_occurrence_names_by_default(spark):
    docs = make_documents_df(
        spark,
        enumerate(
            [
                "Ask Quillon at 10.1.2.3",
                "Ask at the quilt shop",
                "Ask at the quilt fair",
            ]
        ),
    )
    assert collect_rows(redact_personal_data(docs), "doc_id", "text")[:2] == [
        (0, "Ask qui… at [IP]"),
        (1, "Ask at the quilt shop"),
    ]


def test_counts_term_entity_cooccurrence_at_document_level(spark):
    filler = "and so on " * 20
    texts = [
        f"Zorblatt {'Marwick ' * (n >= 7)}{filler}{'Marwick ' * (n < 7)}quillon@mail.test {n}"
        for n in range(10)
    ]
    texts[0] = f"Quillon {texts[0]}"
    docs = make_documents_df(spark, enumerate([*texts, *[filler] * 90]))
    terms_df = find_revealing_terms(
        docs, find_entity_mentions(docs), document_frequencies(docs), 100
    )
    assert collect_rows(terms_df, "term", "disclosure") == [
        ("marwick", 1.0),
        ("quillon", 1.0),
        ("zorblatt", 1.0),
    ]


def test_redacts_single_document_names_near_entity_despite_intervening_numbers(spark):
    filler = "and so on " * 20
    docs = make_documents_df(
        spark,
        enumerate(
            [
                f"Faraway {filler}Zorblatt 42 and 4111 1111 1111 1111 on 12/30 Quillon",
                filler,
            ]
        ),
    )
    expected = f"Faraway {filler}[REMOVED] 42 and [CARD] on 12/30 [REMOVED]"
    assert collect_rows(redact_personal_data(docs), "doc_id", "text") == [
        (0, expected),
        (1, filler),
    ]


def test_handles_empty_input(spark):
    assert redact_personal_data(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_regexes(spark, data_dir):
    texts = dict(
        collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    actual = collect_rows(queries.personal_data_spans(spark, data_dir))
    assert [doc_id for doc_id, *_ in actual] == list(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = [
            "{}:{}:{}".format(*span) for span in reference_pii_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_PII_RULES
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))
    has_entity_flags = [any(counts) for _, *counts, _, spans in actual if TERM in spans]
    assert has_entity_flags.count(True) > 10 and has_entity_flags.count(False) <= 2
