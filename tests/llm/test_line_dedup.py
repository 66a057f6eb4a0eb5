"""Test the edit-distance join against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.texts import (
    assert_other_columns_untouched,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    deduplicate_texts_by_id,
)
from wireloom.llm import line_dedup
from wireloom.llm.edit_distance import bounded_edit_distance
from wireloom.llm.line_dedup import (
    LineDedupConfig,
    drop_repeated_lines,
    remove_repeated_lines,
)
from wireloom.small_tables import create_local_table


def apply_random_edits(rng, line, n_edits, alphabet="abé\U0001f600"):
    for _ in range(n_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_diff = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    edit_steps = ((1, 1), (1, 0), (0, 1))
    return first_diff is None or any(
        is_within_edit_distance(
            left[first_diff + a :], right[first_diff + b :], max_edits - 1
        )
        for a, b in edit_steps
    )


def allowed_edits(left, right, config):
    return (
        min(len(left), len(right), config.min_chars)
        * config.max_edits
        // config.min_chars
    )


def reference_line_dedup(texts, config):
    seen_lines = set()
    for doc_id, text in texts.items():
        output_lines = []
        n_lines = 0
        n_exact = 0
        n_near = 0
        for line in (text or "").split("\n"):
            if not line.encode().strip():
                output_lines.append(line)
                continue
            if line in seen_lines:
                n_exact += 1
            elif any(
                is_within_edit_distance(line, other, allowed_edits(line, other, config))
                for other in seen_lines
            ):
                n_near += 1
            else:
                output_lines.append(line)
            seen_lines.add(line)
            n_lines += 1
        yield doc_id, (
            None if text is None else "\n".join(output_lines)
        ), n_lines, n_exact, n_near


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    lines = [
        "".join(rng.choices("aab\U0001f600", k=rng.choice([0, 1, 3, 9, 30, 130])))
        for _ in range(3000)
    ]
    pairs = [
        (line, apply_random_edits(rng, line, rng.randint(0, limit + 3)))
        for line in lines
    ]
    pairs_df = create_local_table(
        spark,
        [*pairs, *zip(lines, lines[1:300]), (None, "a")],
        "one string, other string",
    )
    distance = bounded_edit_distance(F.col("one"), F.col("other"), limit)
    assert (
        collect_rows(
            pairs_df.filter(
                ~distance.eqNullSafe(
                    F.least(F.levenshtein("one", "other"), F.lit(limit + 1))
                )
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "rules",
    [
        LineDedupConfig(),
        LineDedupConfig(3, 20, crowd=1),
        LineDedupConfig(1, 40, crowd=1000),
    ],
)
def test_line_dedup_matches_brute_force(spark, rules):
    rng = random.Random(7)
    # Cover both sides of the minimum-length threshold and of the length band boundaries.
    base_lines = [
        generate_prose(length, 40)[:length]
        for length in (3, 8, 15, 16, 20, 31, 32, 33, 40, 63, 64, 65, 96, 150)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 4))
        for _ in range(700)
    ] + ["", " \r"] * 10
    rng.shuffle(lines)
    long_text = generate_prose("long", 30_000)
    texts = [
        "\n".join(lines[start : start + 9]) for start in range(0, len(lines), 9)
    ] + [f"<{long_text[:-1]}"]
    records = [*enumerate(texts), *make_edge_case_rows()]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, records).withColumn("n_lines", F.lit("clash")), rules
    )
    expected = list(reference_line_dedup(deduplicate_texts_by_id(records), rules))
    assert sum(n_near for *_, n_near in expected) > 60
    assert (
        collect_rows(
            deduped_df, "doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats"
        )
        == expected
    )
    assert_other_columns_untouched(deduped_df)


def test_edit_threshold_scales_with_length_for_short_lines(spark):
    originals = [
        "Copyright 2019 Example Inc.",
        "Subscribe to our newsletter now!",
        "Read more",
        "Next page",
        "Yes",
    ]
    near_duplicates = [
        "Copyright 2020 Example Inc.",
        "Subscribe to our newsletter now",
        "Read more.",
    ]
    distinct_lines = ["Next game", "Yet"]
    docs = make_documents_df(
        spark,
        enumerate(["\n".join(originals), "\n".join(near_duplicates + distinct_lines)]),
    )
    actual = collect_rows(
        remove_repeated_lines(docs), "doc_id", "text", "n_near_repeats"
    )
    assert actual == [(0, "\n".join(originals), 0), (1, "\n".join(distinct_lines), 3)]


def test_skips_verification_of_lines_sharing_only_a_suffix(spark, monkeypatch):
    lines = [
        generate_prose(seed, 20)[:26] + " and so on, as before." for seed in range(1500)
    ]

    def fail_on_dissimilar_pairs(line, earlier_line, limit):
        should_be_pruned = (earlier_line != lines[0]) & (
            F.levenshtein(line, earlier_line) > 12
        )
        return F.when(should_be_pruned, F.raise_error("unlike lines")).otherwise(
            bounded_edit_distance(line, earlier_line, limit)
        )

    monkeypatch.setattr(line_dedup, "bounded_edit_distance", fail_on_dissimilar_pairs)
    # Only the suffix is unchanged, so these can only be matched through the oversized bucket for that suffix.
    near_duplicates = [f"#{line[1:20]}#{line[21:]}" for line in lines[100:150]]
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, enumerate(lines + near_duplicates))
    )
    assert collect_rows(deduped_df, "doc_id", "text") == list(enumerate(lines))


def test_candidate_buckets_stay_small_with_many_short_lines(spark, monkeypatch):
    rng = random.Random(3)
    # Double each digit so that every pair of lines has an edit distance of at least two.
    lines = [
        "No." + "".join(2 * digit for digit in f"{number:06}")
        for number in rng.sample(range(10**6), 2000)
    ]
    near_duplicates = [lines[7] + "!", lines[8][1:], lines[9][:-1] + "\U0001f600"]
    original_shared_entries = line_dedup._shared_entries
    max_bucket_sizes = []

    def record_max_bucket_size(*args):
        entries_df = original_shared_entries(*args)
        max_bucket_sizes.append(entries_df.agg(F.max("size")).first()[0])
        return entries_df

    monkeypatch.setattr(line_dedup, "_shared_entries", record_max_bucket_size)
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, enumerate(lines + near_duplicates))
    )
    assert collect_rows(deduped_df, "doc_id", "text") == list(enumerate(lines))
    assert max_bucket_sizes[-1] <= 3


def test_drops_documents_only_when_all_lines_are_duplicates(spark):
    boilerplate = "This notice stands under every single page."
    docs = make_documents_df(
        spark,
        enumerate(
            [boilerplate, f"News.\n\n{boilerplate}!", f"{boilerplate}\n", "", None]
        ),
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (0, boilerplate),
        (1, "News.\n"),
        (3, ""),
        (4, None),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
