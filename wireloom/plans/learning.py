"""Models trained on the site's flows and training sets, applied to the held-out days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.analytics.neighbours import nearest_neighbours
from wireloom.analytics.rhythms import cohort_means, hourly_profiles
from wireloom.models.day_classifier import DayClassifier
from wireloom.models.day_shapes import reconstruction_residuals, cluster_profiles
from wireloom.models.flow_classifier import fit_flow_model, score_flows
from wireloom.models.load_forecast import forecast_load
from wireloom.models.typical_days import to_day_vectors, estimate_typical_days
from wireloom.operators.flows import DatedFiles, parse_flows
from wireloom.operators.samples import ABNORMAL, NORMAL, with_vectors
from wireloom.plans import site
from wireloom.plans.inputs import (
    build_sparse_cohort_samples,
    build_sparse_discovered_samples,
)
from wireloom.sources.storage import write_new_table
from wireloom.sources.tables import read_table
from wireloom.workspace import new_scratch_path

# Below these flow counts, a host's 24-hour profile is dominated by sampling noise.
MIN_FLOWS_PER_HOST = 20
MIN_FLOWS_PER_DAY = 10


def _build_host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = hourly_profiles(read_table(spark, data_dir, "site_flows"), per_day=False)
    return profiles.filter(F.col("flows") >= MIN_FLOWS_PER_HOST)


def _build_day_classifier(spark: SparkSession, data_dir: str) -> DayClassifier:
    return DayClassifier(
        with_vectors(build_sparse_cohort_samples(spark, data_dir)),
        site.COHORT_SPEC.features,
    )


def cohort_rhythm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean hourly activity of the abnormal and normal cohorts in the training split."""
    train = build_sparse_cohort_samples(spark, data_dir).filter(
        F.col("split_name") == "train"
    )
    return cohort_means(with_vectors(train), [ABNORMAL.name, NORMAL.name])


def entity_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which machine produced each held-out day, using only its feature vectors."""
    return _build_day_classifier(spark, data_dir).identities()


def abnormal_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each held-out day comes from an abnormal machine, using only its feature vectors."""
    return _build_day_classifier(spark, data_dir).abnormality(ABNORMAL.name)


def abnormal_flow_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow in the held-out files by how likely it is to come from an abnormal machine."""
    config, folder = site.COHORT_SPEC, F.col("folder")
    lines = read_table(spark, data_dir, "flow_lines").filter(
        folder.isin(ABNORMAL.name, NORMAL.name)
    )
    dated_lines = DatedFiles(lines, config.calendar).rows_of(lines)
    flows = parse_flows(dated_lines).withColumn("is_abnormal", folder == ABNORMAL.name)
    is_test_day = F.col("file_day").isin(*config.test_days)
    scored = score_flows(
        fit_flow_model(flows.filter(~is_test_day), "is_abnormal"),
        flows.filter(is_test_day),
    )
    return scored.select("folder", "file_name", "line_no", "is_abnormal", "score")


def hourly_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group local hosts into four clusters by hourly activity profile."""
    return cluster_profiles(_build_host_profiles(spark, data_dir))


def similar_profile_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active host's five nearest neighbours by hourly activity profile."""
    return nearest_neighbours(_build_host_profiles(spark, data_dir))


def reconstruction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reconstruction error of each host's hourly activity profile on the held-out days."""
    profiles = hourly_profiles(read_table(spark, data_dir, "site_flows"), per_day=True)
    is_test_day = F.col("flow_day").isin(*site.DISCOVERY_SPEC.test_days)
    return reconstruction_residuals(
        profiles.filter(F.col("flows") >= MIN_FLOWS_PER_DAY), is_test_day
    )


def network_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual flow counts per application for every hour of the held-out days."""
    return forecast_load(
        read_table(spark, data_dir, "site_flows"),
        site.FORECAST_HISTORY,
        site.FORECAST_HORIZON,
    )


def conditional_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each host's typical weekday and weekend day from a label-conditioned model; return the hourly estimates."""
    hourly_estimates = estimate_typical_days(
        build_sparse_discovered_samples(spark, data_dir)
    )
    write_new_table(
        to_day_vectors(hourly_estimates), new_scratch_path(spark, "typical_days")
    )
    return hourly_estimates
