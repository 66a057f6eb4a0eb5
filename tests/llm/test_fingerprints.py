"""Test scaled sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.texts import (
    assert_other_columns_untouched,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from wireloom.llm.fingerprints import (
    Sketcher,
    build_collection_sketch,
    containment,
    containment_in_collection,
    fingerprint,
    merge_sketches,
    parse_fingerprint,
    resemblance,
    with_sketch,
)
from wireloom.small_tables import create_local_table


def shingles(text):
    data = (text or "").encode()
    return {data[start : start + 16] for start in range(len(data) - 15)}


def sketched_pairs(spark, pairs, sketcher=Sketcher()):
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_local_table(
        spark, indexed_pairs, "place int, one string, other string"
    )
    return pairs_df.withColumns(
        {name: sketcher.sketch(name) for name in ("one", "other")}
    )


def test_scale_one_keeps_all_shingles(spark):
    sketched_df = with_sketch(
        make_documents_df(spark, make_edge_case_rows()).withColumn(
            "sketch", F.lit("clash")
        ),
        Sketcher(scale=1),
    )
    actual = collect_rows(sketched_df, "text", F.array_size("sketch"))
    assert len(actual) == len(make_edge_case_rows()) and all(
        size == len(shingles(text)) + bool(text) for text, size in actual
    )
    assert_other_columns_untouched(sketched_df)


def test_downsampling_matches_coarse_sketch_and_fingerprint_round_trips(spark):
    fine = Sketcher(scale=2).sketch("text")
    coarse = Sketcher().sketch("text")
    sketches_match = (Sketcher().coarsened(fine) == coarse) & (
        parse_fingerprint(fingerprint(coarse)) == coarse
    )
    assert set(
        collect_rows(make_documents_df(spark, make_edge_case_rows()), sketches_match)
    ) == {(True,)}


def test_containment_detects_excerpt_in_100x_longer_text(spark):
    long_text = generate_prose("book", 100_000)
    excerpt = long_text[5000:11_000]
    half_copied_text = long_text[5000:8000] + generate_prose("own", 500)
    pairs_df = sketched_pairs(
        spark,
        [
            (excerpt, long_text),
            (half_copied_text, long_text),
            (excerpt, half_copied_text),
            (None, ""),
        ],
    )
    actual = collect_rows(
        pairs_df,
        "place",
        containment(F.col("one"), F.col("other")),
        resemblance(F.col("one"), F.col("other")),
    )
    jaccard = len(shingles(excerpt) & shingles(half_copied_text)) / len(
        shingles(excerpt) | shingles(half_copied_text)
    )
    assert actual[0][1:] == (1.0, pytest.approx(0.01, abs=0.003))
    assert actual[1][1] == pytest.approx(0.5, abs=0.1)
    assert actual[2][2] == pytest.approx(jaccard, abs=0.08)
    assert actual[3][1:] == (None, 1.0)


def test_short_text_sketches_match_only_when_texts_are_equal(spark):
    texts = [generate_prose(length, 60)[:length] for length in range(1, 200)]
    pairs = [
        (text, variant) for text in texts for variant in (text, "", text[:-1] + "#")
    ]
    left, right = F.col("one"), F.col("other")
    match_exprs = (
        resemblance(left, right) == 1,
        fingerprint(left) == fingerprint(right),
    )
    actual = collect_rows(sketched_pairs(spark, pairs), "place", *match_exprs)
    assert actual == [(index, a == b, a == b) for index, (a, b) in enumerate(pairs)]


def test_short_excerpt_containment_is_one_or_rarely_null(spark):
    long_text = generate_prose("book", 1500)
    pairs_df = sketched_pairs(
        spark,
        [(long_text[start : start + 40], long_text) for start in range(0, 8000, 40)],
    )
    scores = [
        score
        for _, score in collect_rows(
            pairs_df, "place", containment(F.col("one"), F.col("other"))
        )
    ]
    assert set(scores) <= {1.0, None} and scores.count(1.0) >= 0.9 * len(scores)


def test_text_shorter_than_shingle_matches_identical_text(spark):
    pairs_df = sketched_pairs(spark, [("Yes.", "Yes."), ("Yes.", "No.")])
    left, right = F.col("one"), F.col("other")
    assert collect_rows(
        pairs_df, "place", containment(left, right), resemblance(left, right)
    ) == [(0, 1.0, 1.0), (1, None, 0.0)]
    query_df = with_sketch(make_documents_df(spark, enumerate(["Yes.", "No."])))
    collection_df = build_collection_sketch(query_df.filter("doc_id = 0"))
    assert collect_rows(containment_in_collection(query_df, collection_df)) == [
        (0, 1.0),
        (1, None),
    ]


def test_merged_sketches_match_collection_sketch(spark):
    left = generate_prose(1, 400)
    right = generate_prose(2, 400)
    collection_df = build_collection_sketch(
        with_sketch(make_documents_df(spark, enumerate([left, right, left])))
    )
    ((merged_sketch,),) = collect_rows(
        sketched_pairs(spark, [(left, right)]),
        merge_sketches(F.col("one"), F.col("other")),
    )
    assert [(hash_value,) for hash_value in merged_sketch] == collect_rows(
        collection_df
    )
    query_df = with_sketch(
        make_documents_df(
            spark, enumerate([left[100:900], generate_prose(3, 400), None])
        )
    )
    assert collect_rows(containment_in_collection(query_df, collection_df)) == [
        (0, 1.0),
        (1, 0.0),
        (2, None),
    ]


def test_handles_empty_input(spark):
    assert with_sketch(make_documents_df(spark, [])).collect() == []
