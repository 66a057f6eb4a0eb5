"""Queries for training sets, their label dictionaries and data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.arrays import one_hot_index, nonzero_count, value_sum
from wireloom.functions.times import MINUTES_PER_DAY
from wireloom.jobs.dictionaries import Dictionary
from wireloom.jobs.training_sets import CohortSet, build_discovered_set
from wireloom.operators import audits, entities, flows, samples
from wireloom.operators.projection import with_pinned_column
from wireloom.operators.series import explode_slots, explode_sparse_slots
from wireloom.plans import site
from wireloom.plans.inputs import (
    aggregate_site_flows_by_file_minute,
    build_sparse_discovered_samples,
)
from wireloom.sources.storage import write_new_table
from wireloom.sources.tables import read_table
from wireloom.workspace import checkpointed, new_scratch_path

_SLOT_COLUMNS = (
    "feature",
    "entity",
    "sample_day",
    "slot",
    "split_name",
    "entity_index",
    "scaled",
)


def cohort_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test sets for the roster of normal and abnormal hosts and return their nonzero slots."""
    training_set = CohortSet(
        spark, new_scratch_path(spark, "cohort_set"), site.COHORT_SPEC
    )
    training_set.build(read_table(spark, data_dir, "flow_lines"))
    stored_samples = training_set.read()
    training_set.report_gaps(stored_samples)
    return explode_slots(stored_samples, "scaled").select(*_SLOT_COLUMNS)


def cohort_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected and missing train and test days for each host in the roster."""
    roster = samples.build_roster(spark, samples.DEFAULT_COHORTS)
    dated_files = flows.DatedFiles(
        read_table(spark, data_dir, "flow_lines"), site.COHORT_SPEC.calendar
    )
    return samples.day_coverage(
        samples.build_cohort_grid(dated_files, roster), roster, site.COHORT_SPEC
    )


def training_set_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort set incrementally and return summary statistics per sample.

    The initial load uses the first file per folder and day before the test period. The second adds all other files.
    """
    lines = read_table(spark, data_dir, "flow_lines")
    config = site.COHORT_SPEC
    training_set = CohortSet(spark, new_scratch_path(spark, "cohort_set"), config)
    cohort_lines = lines.filter(
        F.col("folder").isin(*(cohort.name for cohort in training_set.cohorts))
    )
    files = flows.DatedFiles(cohort_lines, config.calendar).files
    pre_test_groups = files.filter(F.col("file_day") < min(config.test_days)).groupBy(
        "folder", "file_day"
    )
    initial_files = flows.DatedFiles(
        pre_test_groups.agg(F.min("file_name").alias("file_name")),
        config.calendar,
        F.lit(True),
    )
    training_set.build(lines, 1, initial_files)
    new_files = files.join(initial_files.files, ["folder", "file_name"], "left_anti")
    training_set.build(lines, 2, training_set.touched(files, new_files))
    return training_set.read().select(
        "feature",
        "entity",
        "sample_day",
        "split_name",
        "load_no",
        nonzero_count(F.col("vector")).alias("nonzero_slots"),
        value_sum(F.col("vector")).alias("value_sum"),
    )


def discovered_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train and test sets for every local host in the flow files and return their nonzero slots."""
    minute_totals = aggregate_site_flows_by_file_minute(spark, data_dir)
    output_dir = new_scratch_path(spark, "discovered_set")
    dictionary = Dictionary(spark, f"{output_dir}/dictionaries", "entity").rebuild(
        samples.distinct_entities(minute_totals)
    )
    stored_samples = build_discovered_set(
        minute_totals, dictionary, f"{output_dir}/samples", site.DISCOVERY_SPEC
    )
    return explode_sparse_slots(stored_samples, "scaled", MINUTES_PER_DAY).select(
        *_SLOT_COLUMNS
    )


def training_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and empty samples in each split of the discovered-host set."""
    return samples.size_report(build_sparse_discovered_samples(spark, data_dir))


def dated_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flow files a training run would use or skip, with the number of flows it would drop from each."""
    return flows.file_inventory(
        read_table(spark, data_dir, "site_flows"), site.DISCOVERY_SPEC.calendar
    )


def entity_minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all flow metrics per local host and minute, attributing internal flows to both endpoints."""
    return flows.entity_minute_sums(
        read_table(spark, data_dir, "site_flows"), site.DISCOVERY_SPEC.calendar
    )


def local_entity_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a dictionary of all local hosts, with consecutive indices in name order."""
    local_hosts = entities.local_entities(read_table(spark, data_dir, "site_flows"))
    return (
        Dictionary(spark, new_scratch_path(spark, "dictionaries"), "entity")
        .rebuild(local_hosts)
        .drop("load_no")
    )


def external_peer_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a dictionary of all external endpoints, with consecutive indices in name order."""
    peers = entities.external_peers(read_table(spark, data_dir, "site_flows"))
    return (
        Dictionary(spark, new_scratch_path(spark, "dictionaries"), "peer")
        .rebuild(peers)
        .drop("load_no")
    )


def capped_entity_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dictionary of the 1,000 most active local hosts."""
    return entities.top_entities(read_table(spark, data_dir, "site_flows"))


def entity_dictionary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend a saved host dictionary over three incremental loads, preserving existing indices."""
    dictionary = Dictionary(spark, new_scratch_path(spark, "dictionaries"), "entity")
    file_day = site.DISCOVERY_SPEC.calendar.file_day()
    cutoffs = site.DICTIONARY_LOAD_ENDS
    final_load_no = len(cutoffs) + 1
    load_no_expr = F.coalesce(
        *(
            F.when(file_day <= cutoff, load_no)
            for load_no, cutoff in enumerate(cutoffs, 1)
        ),
        F.lit(final_load_no),
    )
    file_entities = flows.explode_entities(
        read_table(spark, data_dir, "site_flows")
    ).select("file_name", "entity")
    entities_by_load = checkpointed(
        with_pinned_column(file_entities.distinct(), "load_no", load_no_expr)
        .drop("file_name")
        .distinct()
    )
    for load_no in range(1, final_load_no + 1):
        dictionary.extend(
            entities_by_load.filter(F.col("load_no") == load_no).select("entity"),
            load_no,
        )
    return dictionary.load()


def feature_view(
    spark: SparkSession,
    data_dir: str,
    feature: str = "appearance",
    split: str = "train",
) -> DataFrame:
    """Write the vectors and labels of one feature and split for training and return summary statistics per sample."""
    filtered_samples = audits.filter_samples(
        read_table(spark, data_dir, "sample_archive"), feature, split
    )
    vector, label = F.col("vector"), F.col("one_hot")
    labeled_vectors = filtered_samples.select("sample_id", "dataset_id", vector, label)
    return write_new_table(
        labeled_vectors, new_scratch_path(spark, "feature_view")
    ).select(
        "sample_id",
        "dataset_id",
        F.array_size(vector).alias("vector_length"),
        value_sum(vector).alias("value_sum"),
        F.array_size(label).alias("label_width"),
        one_hot_index(label).alias("entity_index"),
    )


def sample_vector_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid vectors and labels in the archived training sets."""
    return audits.audit_vectors(read_table(spark, data_dir, "sample_archive"))


def sample_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate samples in the archived training sets."""
    return audits.audit_completeness(read_table(spark, data_dir, "sample_archive"))
