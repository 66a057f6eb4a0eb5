"""Test importance resampling against held-out labels and the expected sampling distribution."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.texts import (
    assert_other_columns_untouched,
    make_documents_df,
    make_edge_case_rows,
    deduplicate_texts_by_id,
)
from wireloom.llm.corpus import SCHEMAS, read_table
from wireloom.llm.quality import (
    gumbel_top_k,
    compute_importance_weights,
    filter_by_quality,
    resample_by_quality,
)
from wireloom.small_tables import create_local_table


def test_resampling_selects_high_quality_held_out_documents(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    is_held_out = F.xxhash64("doc_id", F.lit("fold")) > 0
    selection_df = resample_by_quality(
        read_table(spark, data_dir, "documents"), labels_df.filter(~is_held_out)
    )
    by_quality = selection_df.join(labels_df.filter(is_held_out), "doc_id").groupBy(
        "quality"
    )
    selection_rates = dict(
        collect_rows(by_quality.agg(F.avg(F.col("selected").cast("int"))))
    )
    assert selection_rates[1] >= 0.97 and selection_rates[0] <= 0.25


def test_importance_weight_is_target_to_raw_likelihood_ratio(spark):
    # Raw counts: a 2, b 1, start-a 2, a-b 1. The target has a and start-a once, and a third as many n-grams.
    weights_df = compute_importance_weights(
        make_documents_df(spark, [(1, "a"), (2, "a b")]),
        make_documents_df(spark, [(1, "a")]),
    )
    in_target = math.log(6 / (2 / 3 + 5))
    not_in_target = math.log(5 / (1 / 3 + 5))
    assert collect_rows(weights_df) == [
        (1, 1, pytest.approx(2 * in_target)),
        (2, 2, pytest.approx(2 * (in_target + not_in_target))),
    ]


def test_sampling_is_proportional_to_weights_and_deterministic(spark):
    weights_df = (
        spark.range(60_000)
        .select("id", F.log(1 + 2 * (F.col("id") % 2)))
        .toDF("doc_id", "log_weight")
    )
    sampled_rows = collect_rows(
        gumbel_top_k(weights_df, 2000).filter("selected"), "doc_id"
    )
    assert len(sampled_rows) == 2000
    assert sum(doc_id % 2 for (doc_id,) in sampled_rows) / 2000 == pytest.approx(
        0.75, abs=0.03
    )
    assert (
        collect_rows(
            gumbel_top_k(weights_df.repartition(5), 2000).filter("selected"), "doc_id"
        )
        == sampled_rows
    )
    assert (
        collect_rows(
            gumbel_top_k(weights_df, 2000, seed=1).filter("selected"), "doc_id"
        )
        != sampled_rows
    )


def test_keeps_all_non_blank_documents_when_target_is_empty(spark):
    unusable_labels = [
        (1003, None, 0),
        (None, 1, 0),
        (1004, 1, 1),
        (1005, 1, None),
        (1005, 0, None),
        (7, 1, 0),
    ]
    filtered_df = filter_by_quality(
        make_documents_df(spark, make_edge_case_rows()),
        create_local_table(spark, unusable_labels, SCHEMAS["labels"]),
    )
    assert collect_rows(filtered_df, "doc_id", "text") == [
        row
        for row in deduplicate_texts_by_id(make_edge_case_rows()).items()
        if (row[1] or "").strip()
    ]
    assert_other_columns_untouched(filtered_df)


def test_selects_exactly_k_from_identical_documents(spark):
    labels_df = create_local_table(spark, [(0, 1, 0)] * 2, SCHEMAS["labels"])
    assert (
        filter_by_quality(
            make_documents_df(spark, enumerate(["the same"] * 20)), labels_df, k=7
        ).count()
        == 7
    )


def test_empty_tables(spark):
    assert resample_by_quality(
        make_documents_df(spark, []), create_local_table(spark, [], SCHEMAS["labels"])
    ).isEmpty()
