"""Tests for model accuracy on held-out days and agreement with NumPy reference implementations."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    utc_time,
    collect_rows,
    site_table,
    run_duckdb_query,
)
from wireloom.functions.times import TimeRange
from wireloom.models.day_classifier import DayClassifier
from wireloom.models.day_shapes import reconstruction_residuals
from wireloom.models.flow_classifier import fit_flow_model, score_flows
from wireloom.models.load_forecast import forecast_load
from wireloom.models.typical_days import to_day_vectors
from wireloom.operators.samples import with_vectors
from wireloom.plans import learning, site, vectors
from wireloom.plans.common_sql import ENTITY_FLOWS, SITE_FLOWS
from wireloom.plans.inputs import build_sparse_cohort_samples
from wireloom.plans.records_sql import FLOW_RECORDS
from wireloom.plans.training_sql import COHORT_SLOTS, DISCOVERED_SLOTS
from wireloom.plans.vectors_sql import BACKFILLED_VECTORS
from wireloom.small_tables import create_local_table
from wireloom.workspace import checkpointed


def roc_auc(scored_df):
    labels, scores = map(
        np.array, zip(*collect_rows(scored_df, "is_abnormal", "score"))
    )
    assert ((scores >= 0) & (scores <= 1)).all()
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def hourly_counts(data_dir, keys, least):
    counts_sql = f"SELECT {keys}, hour(start_time), count(*) FROM {ENTITY_FLOWS} WHERE start_time IS NOT NULL GROUP BY ALL"
    counts = defaultdict(lambda: np.zeros(24))
    for *key, hour, flow_count in run_duckdb_query(data_dir, counts_sql)[1]:
        counts[tuple(key)][hour] = flow_count
    return {key: by_hour for key, by_hour in counts.items() if by_hour.sum() >= least}


@pytest.fixture(scope="module")
def samples(spark, data_dir):
    return checkpointed(with_vectors(build_sparse_cohort_samples(spark, data_dir)))


def test_day_classifier_accuracy_on_held_out_days(samples):
    classifier = DayClassifier(samples, site.COHORT_SPEC.features)
    predictions = collect_rows(
        classifier.identities(), "entity_index", "predicted_index"
    )
    assert (
        len(predictions) == 24
        and np.mean([label == predicted for label, predicted in predictions]) >= 0.75
    )
    assert roc_auc(classifier.abnormality("abnormal")) >= 0.9


def test_day_classifier_ignores_test_labels_and_predicts_only_training_classes(samples):
    is_test = F.col("split_name") == "test"
    subset_df = samples.filter(is_test | F.col("entity_index").isin(2, 5, 9))
    relabelled_df = subset_df.withColumn(
        "entity_index", F.when(is_test, 0).otherwise(F.col("entity_index"))
    )
    predictions = [
        collect_rows(
            DayClassifier(df, site.COHORT_SPEC.features)
            .identities()
            .drop("entity_index")
        )
        for df in (subset_df, relabelled_df)
    ]
    assert_same_rows(*predictions)
    assert {index for _, _, index, _ in predictions[0]} == {2, 5, 9}


def test_abnormal_flows_score_higher_on_held_out_days(spark, data_dir):
    assert roc_auc(learning.abnormal_flow_classifier(spark, data_dir)) >= 0.8


def test_flows_are_scored_with_single_class_or_empty_training_data(spark):
    flows_df = site_table(spark, "site_flows", [{}, {"byte_send": -1}]).withColumn(
        "odd", F.lit(False)
    )
    assert (
        collect_rows(score_flows(fit_flow_model(flows_df, "odd"), flows_df), "score")
        == [(0.0,)] * 2
    )
    assert (
        collect_rows(
            score_flows(fit_flow_model(flows_df.limit(0), "odd"), flows_df), "score"
        )
        == [(0.5,)] * 2
    )


def test_clusters_are_compact_and_centroid_distances_match_numpy(spark, any_dir):
    counts = hourly_counts(any_dir, "entity", least=20)
    entities, flow_counts, clusters, distances = zip(
        *collect_rows(learning.hourly_profile_clusters(spark, any_dir))
    )
    assert list(zip(entities, flow_counts)) == [
        (entity, by_hour.sum()) for (entity,), by_hour in counts.items()
    ]
    profiles = np.array([by_hour / by_hour.sum() for by_hour in counts.values()])
    centroids = np.array(
        [profiles[np.array(clusters) == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(profiles)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.95
    assert (
        np.square(distances).sum()
        <= 0.8 * np.square(profiles - profiles.mean(axis=0)).sum()
    )


def test_similar_profile_hosts_top_five_recall(spark, any_dir):
    unit_vectors = {
        entity: by_hour / np.linalg.norm(by_hour)
        for (entity,), by_hour in hourly_counts(any_dir, "entity", 20).items()
    }
    top_five_cutoffs = {
        entity: np.sort(np.array(list(unit_vectors.values())) @ vector)[-6]
        for entity, vector in unit_vectors.items()
    }
    neighbours = collect_rows(learning.similar_profile_hosts(spark, any_dir))
    assert len(neighbours) == 5 * len(unit_vectors)
    assert (
        np.mean(
            [
                cosine >= top_five_cutoffs[entity] - 1e-9
                for entity, _, _, cosine in neighbours
            ]
        )
        >= 0.93
    )


def test_reconstruction_residuals_match_numpy_svd(spark, any_dir):
    counts = hourly_counts(any_dir, "entity, start_time::DATE", least=10)
    test_mask = np.array([day in site.DISCOVERY_SPEC.test_days for _, day in counts])
    profiles = np.array([by_hour / by_hour.sum() for by_hour in counts.values()])
    centred = profiles - profiles[~test_mask].mean(axis=0)
    components = np.linalg.svd(centred[~test_mask], full_matrices=False).Vh[:3]
    residuals = np.square(centred - centred @ components.T @ components).sum(axis=1)
    expected = [
        (*key, counts[key].sum(), float(r))
        for key, r, is_test in zip(counts, residuals, test_mask)
        if is_test
    ]
    assert_same_rows(
        collect_rows(learning.reconstruction_outliers(spark, any_dir)), expected
    )


def test_residual_is_null_with_too_few_samples_for_three_components(spark):
    profiles_df = create_local_table(
        spark, enumerate(np.eye(24)[:4].tolist()), "n int, profile array<double>"
    )
    assert collect_rows(reconstruction_residuals(profiles_df, F.col("n") == 0)) == [
        (0, None)
    ]


def test_forecast_outperforms_application_mean_baseline(spark, data_dir):
    baseline_sql = f"""
        SELECT application, count(*) / 288 FROM {SITE_FLOWS}
        WHERE application IS NOT NULL AND start_time >= '2019-10-18' AND start_time < '2019-10-30' GROUP BY ALL
    """
    means = dict(run_duckdb_query(data_dir, baseline_sql)[1])
    forecast_rows = collect_rows(learning.network_load_forecast(spark, data_dir))
    assert len(forecast_rows) == 48 * len(means)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in forecast_rows)
    assert error <= 0.9 * sum(
        abs(actual - means[application]) for application, _, actual, _ in forecast_rows
    )


def test_forecast_does_not_leak_future_data(spark):
    flow_starts = [
        ("dns", "09:30:00"),
        ("dns", "2020-07-01 10:00"),
        ("new", "2020-07-01 10:00"),
        (None, "09:30:00"),
    ]
    flows_df = site_table(
        spark,
        "site_flows",
        [
            {"application": name, "start_time": utc_time(time)}
            for name, time in flow_starts
        ],
    )
    forecast_rows = collect_rows(
        forecast_load(
            flows_df,
            TimeRange(utc_time("00:00:00"), utc_time("2020-07-01")),
            timedelta(days=1),
        )
    )
    assert len(forecast_rows) == 24
    assert [(row[1].hour, *row[2:]) for row in forecast_rows if any(row[2:])] == [
        (9, 0, 1.0),
        (10, 1, 0.0),
    ]


def test_per_host_typical_day_outperforms_site_baseline(spark, data_dir):
    model_df = learning.conditional_day_model(spark, data_dir)
    typical, site_typical, held_out = np.array(
        collect_rows(model_df.dropna(), "typical", "site_typical", "held_out")
    ).T
    assert (
        np.square(typical - held_out).mean()
        < 0.9 * np.square(site_typical - held_out).mean()
    )
    day_vectors = np.array(
        [vector for (vector,) in collect_rows(to_day_vectors(model_df), "vector")]
    )
    assert (
        day_vectors.shape == (2 * len(typical) // 24, 1440)
        and 0 <= day_vectors.min()
        and day_vectors.max() <= 1
    )


def test_every_test_day_is_classified_on_edge_case_data(spark, odd_dir):
    classifier = DayClassifier(
        with_vectors(build_sparse_cohort_samples(spark, odd_dir)),
        site.COHORT_SPEC.features,
    )
    test_days_sql = f"SELECT entity, sample_day, max(scaled) FROM {COHORT_SLOTS} WHERE split_name = 'test' GROUP BY ALL"
    _, expected = run_duckdb_query(odd_dir, test_days_sql)
    for result_df in (classifier.identities(), classifier.abnormality("abnormal")):
        predictions = {
            row[:2]: row[2:]
            for row in collect_rows(
                result_df.drop("entity_index", "is_abnormal").dropna()
            )
        }
        assert list(predictions) == [row[:2] for row in expected]
        assert (
            len(
                {predictions[entity, day] for entity, day, peak in expected if not peak}
            )
            == 1
        )


def test_every_test_flow_is_scored_on_edge_case_data(spark, odd_dir):
    test_flows_sql = f"""
        SELECT folder, file_name, line_no FROM ({FLOW_RECORDS}) WHERE folder <> 'other' AND file_name = 'a_11_28.csv'
    """
    scored_df = learning.abnormal_flow_classifier(spark, odd_dir).filter(
        F.col("score").between(0, 1)
    )
    assert (
        collect_rows(scored_df, "folder", "file_name", "line_no")
        == run_duckdb_query(odd_dir, test_flows_sql)[1]
    )


def test_forecasts_are_valid_and_actuals_match_sql_on_edge_case_data(spark, odd_dir):
    actual_counts_sql = f"""
        SELECT application, date_trunc('hour', start_time), count(*) FROM {SITE_FLOWS}
        WHERE start_time >= '2019-10-30' AND start_time < '2019-11-01' AND application IN (
            SELECT application FROM {SITE_FLOWS} WHERE start_time >= '2019-10-18' AND start_time < '2019-10-30'
        ) GROUP BY ALL
    """
    forecast_rows = collect_rows(learning.network_load_forecast(spark, odd_dir))
    assert [row[:3] for row in forecast_rows if row[2]] == run_duckdb_query(
        odd_dir, actual_counts_sql
    )[1]
    assert all(0 <= forecast < np.inf for *_, forecast in forecast_rows)


def test_typical_days_lie_between_host_and_site_means_on_edge_case_data(spark, odd_dir):
    host_means_sql = f"""
        SELECT entity, if(isodow(sample_day) > 5, 'weekend', 'workday'), slot // 60, avg(scaled)
        FROM {DISCOVERED_SLOTS} WHERE split_name = 'train' GROUP BY ALL
    """
    model_df = learning.conditional_day_model(spark, odd_dir)
    hourly_rows = collect_rows(
        model_df, "entity", "day_kind", "hour_of_day", "typical", "site_typical"
    )
    for (*key, typical, site_mean), (*expected_key, host_mean) in zip(
        hourly_rows, run_duckdb_query(odd_dir, host_means_sql)[1], strict=True
    ):
        assert (
            key == expected_key
            and min(host_mean, site_mean) - 1e-12
            <= typical
            <= max(host_mean, site_mean) + 1e-12
        )


def test_vector_scores_match_reference_z_scores_on_edge_case_data(spark, odd_dir):
    features_sql = f"""
        SELECT range_start, address, [active, active - counts, active - received, active - sent, sent - received]
        FROM (
            SELECT range_start, address, ln(1 + count(*) FILTER (feature = 'appearance' AND scaled <> 0)) AS active,
                   ln(1 + sum(scaled) FILTER (feature = 'appearance')) AS counts,
                   ln(1 + sum(scaled) FILTER (feature = 'bytes_received')) AS received,
                   ln(1 + sum(scaled) FILTER (feature = 'bytes_sent')) AS sent
            FROM ({BACKFILLED_VECTORS}) WHERE log_type = 'traffic' GROUP BY ALL
        )
    """
    _, feature_rows = run_duckdb_query(odd_dir, features_sql)

    def compute_rms_z_score(start, features):
        history = np.array(
            [
                row_features
                for row_start, _, row_features in feature_rows
                if start - timedelta(days=7) <= row_start < start
            ]
        )
        if not len(history):
            return None
        return float(
            np.sqrt(
                np.mean(
                    ((features - history.mean(axis=0)) / history.std(axis=0).clip(0.05))
                    ** 2
                )
            )
        )

    scores = collect_rows(
        vectors.stream_vector_scoring(spark, odd_dir), "range_start", "address", "score"
    )
    assert_same_rows(
        scores,
        [
            (start, address, compute_rms_z_score(start, features))
            for start, address, features in feature_rows
        ],
    )
