"""Training sets stored as Parquet, partitioned by feature, cohort and day. Each file belongs to exactly one split.

Writes overwrite only the affected day partitions, so repeated or resumed runs create no duplicates.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.layouts import FLOW_FIELDS, Field
from wireloom.operators.flows import DatedFiles
from wireloom.operators.samples import (
    DEFAULT_COHORTS,
    SAMPLE_PARTITIONS,
    Cohort,
    SampleConfig,
    build_cohort_samples,
    day_coverage,
    build_discovered_samples,
    build_roster,
    with_one_hot,
    with_vectors,
)
from wireloom.sources.storage import LARGE_ROW_WRITE_OPTIONS, replace_partitions
from wireloom.workspace import checkpointed

logger = logging.getLogger(__name__)

_SAMPLE_SCHEMA = (
    "entity string, entity_index int, label_width int, vector array<double>, load_no int, "
    "split_name string, feature string, cohort string, sample_day date"
)


def _write(samples: DataFrame, path: str, load_no: int) -> None:
    replace_partitions(
        samples.withColumn("load_no", F.lit(load_no)),
        path,
        *SAMPLE_PARTITIONS,
        options=LARGE_ROW_WRITE_OPTIONS,
    )


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read a cohort or discovered training set, adding ``one_hot`` labels and its path as ``dataset_id``."""
    return with_one_hot(spark.read.schema(_SAMPLE_SCHEMA).parquet(path)).withColumn(
        "dataset_id", F.lit(path)
    )


@dataclass(frozen=True)
class CohortSet:
    """Training set for a fixed roster, built from raw lines with ``folder`` and ``file_name`` columns."""

    spark: SparkSession
    path: str
    spec: SampleConfig
    cohorts: Sequence[Cohort] = DEFAULT_COHORTS
    fields: Sequence[Field] = FLOW_FIELDS

    def build(
        self, lines: DataFrame, load_no: int = 1, dated_files: DatedFiles | None = None
    ) -> None:
        """Write samples for every folder and day that has a file in ``lines``, or in ``dated_files`` if given."""
        samples = with_vectors(
            build_cohort_samples(
                lines, self.spec, self.cohorts, self.fields, dated_files
            )
        )
        _write(with_one_hot(samples), self.path, load_no)

    def touched(self, files: DataFrame, new_files: DataFrame) -> DatedFiles:
        """Select all ``files`` for the cohort days affected by new or late-arriving files.

        Pass the result to :meth:`build` for an incremental update.
        """
        folder = F.col("folder")
        new_cohort_files = new_files.filter(
            folder.isin(*(cohort.name for cohort in self.cohorts))
        )
        # Safe to collect: at most 366 days per cohort.
        affected_days = (
            new_cohort_files.groupBy(folder)
            .agg(F.collect_set(self.spec.calendar.file_day()))
            .collect()
        )
        conditions = (
            (folder == name) & F.col("file_day").isin(days)
            for name, days in affected_days
        )
        return DatedFiles(
            files, self.spec.calendar, reduce(operator.or_, conditions, F.lit(False))
        )

    def read(self) -> DataFrame:
        return read_samples(self.spark, self.path)

    def report_gaps(self, samples: DataFrame) -> None:
        """Log a warning for each host in the roster that is missing train or test days in ``samples``."""
        coverage = day_coverage(
            samples, build_roster(self.spark, self.cohorts), self.spec
        )
        for gap in coverage.filter(F.col("missing_days") > 0).collect():
            logger.warning(
                "%s lacks %d of %d %s days",
                gap.entity,
                gap.missing_days,
                gap.expected_days,
                gap.split_name,
            )


def build_discovered_set(
    minute_totals: DataFrame,
    dictionary: DataFrame,
    path: str,
    config: SampleConfig,
    files: DataFrame | None = None,
) -> DataFrame:
    """Write and validate samples for every entity in ``dictionary``, and return them in sparse form.

    ``minute_totals`` is the stored output of :func:`file_minute_totals`. Sample days come from ``files``, which
    defaults to the files with at least one flow. Labels are stored as index and width because one-hot storage would
    grow quadratically with the number of entities; :func:`read_samples` one-hot encodes them on read.
    """
    dated_files = DatedFiles(
        (minute_totals if files is None else files).select("file_name"), config.calendar
    )
    days = dated_files.days()
    samples = checkpointed(
        build_discovered_samples(
            dated_files.rows_of(minute_totals), dictionary, days, config
        )
    )
    _write(with_vectors(samples), path, load_no=1)
    validate_sample_counts(
        read_samples(minute_totals.sparkSession, path), dictionary.count(), days, config
    )
    return samples


def validate_sample_counts(
    samples: DataFrame, entity_count: int, days: Sequence[date], config: SampleConfig
) -> None:
    """Raise ``RuntimeError`` unless each split has its day count times ``entity_count`` samples for every feature."""
    selected = samples.filter(F.col("sample_day").isin(*days))
    counts = {
        (split, feature): n
        for split, feature, n in selected.groupBy("split_name", "feature")
        .count()
        .collect()
    }
    test_day_count = len(set(days) & set(config.test_days))
    for split, day_count in (
        ("train", len(set(days)) - test_day_count),
        ("test", test_day_count),
    ):
        for feature in config.features:
            count = counts.get((split, feature), 0)
            if count != day_count * entity_count:
                raise RuntimeError(
                    f"{split} has {count} {feature} samples, not {day_count} days x {entity_count} entities"
                )
