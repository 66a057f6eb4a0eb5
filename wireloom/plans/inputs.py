"""Sparse training samples for the site, used as input by several named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.operators.entities import build_index
from wireloom.operators.flows import DatedFiles, file_minute_totals
from wireloom.operators.samples import (
    build_cohort_samples,
    build_discovered_samples,
    distinct_entities,
)
from wireloom.plans import site
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpointed


def build_sparse_cohort_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse samples for the roster's machines from the cohorts' raw flow lines."""
    return build_cohort_samples(
        read_table(spark, data_dir, "flow_lines"), site.COHORT_SPEC
    )


def aggregate_site_flows_by_file_minute(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute and checkpoint per-file minute totals so that the discovered dataset scans the site's flows only once."""
    return checkpointed(
        file_minute_totals(
            read_table(spark, data_dir, "site_flows"), site.DISCOVERY_SPEC.features
        )
    )


def build_sparse_discovered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse samples for all local hosts in the site's flows. The label dictionary is not saved."""
    config = site.DISCOVERY_SPEC
    minute_totals = aggregate_site_flows_by_file_minute(spark, data_dir)
    dated_files = DatedFiles(minute_totals, config.calendar)
    return build_discovered_samples(
        dated_files.rows_of(minute_totals),
        build_index(distinct_entities(minute_totals)),
        dated_files.days(),
        config,
    )
