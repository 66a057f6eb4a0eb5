"""Training samples: one scaled 1,440-minute vector per entity, day and feature.

Samples are built in sparse form, in a ``series`` column; :func:`with_vectors` converts them to dense vectors.
Each sample is labelled by its entity: ``entity_index`` is the class index and ``label_width`` the class count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.arrays import validate_vector, one_hot
from wireloom.functions.measures import null_to_zero, total
from wireloom.functions.times import MINUTES_PER_DAY, minute_of_day
from wireloom.layouts import FLOW_FIELDS, FLOW_MEASURES, Field
from wireloom.operators.flows import (
    DatedFiles,
    FileCalendar,
    explode_endpoints,
    clip_to_file_day,
    measure_sums,
    parse_flows,
)
from wireloom.operators.series import (
    explode_features,
    to_dense_vector,
    count_nonzero_slots,
    scaled_series,
    zero_series,
)
from wireloom.small_tables import create_local_table
from wireloom.workspace import get_partition_count

# Default daily file name patterns for the two dataset types, e.g. tap00_11_28.csv and flows_tap00_10-30.csv.
COHORT_FILE_PATTERN = r".*_(\d+_\d+).*"
DISCOVERY_FILE_PATTERN = r".*_.*_(\d+-\d+).*"

# Default cohort for discovered entities, which have no cohort of their own.
WHOLE_SITE = "site"

# The split is derived from the day and is not a partition column, so a reassigned day cannot end up in both splits.
SAMPLE_PARTITIONS = ("feature", "cohort", "sample_day")


@dataclass(frozen=True)
class SampleConfig:
    """Settings for building samples: how file dates are parsed, which measures to use, and which days to hold out."""

    calendar: FileCalendar
    features: tuple[str, ...]
    test_days: tuple[date, ...]

    def __post_init__(self) -> None:
        if not self.features or len(set(self.features) & set(FLOW_MEASURES)) < len(
            self.features
        ):
            raise ValueError(
                f"features must be distinct and among {FLOW_MEASURES}, not {self.features}"
            )

    def needed_of(self, fields: Sequence[Field]) -> list[Field]:
        """Return the flow layout fields required to build the samples; the rest need not be parsed."""
        return [
            field
            for field in fields
            if field.name in ("source_ip", "dest_ip", "start_time", *self.features)
        ]

    def split_name(self, day: Column) -> Column:
        """Assign the split deterministically: ``test`` for held-out days and ``train`` otherwise."""
        return F.when(day.isin(*self.test_days), "test").otherwise("train")


@dataclass(frozen=True)
class Cohort:
    """A group of machines, ``<prefix>1`` to ``<prefix><size>``, whose flow files are in the folder ``name``."""

    name: str
    prefix: str
    size: int


ABNORMAL = Cohort("abnormal", "user", 4)
NORMAL = Cohort("normal", "nuser", 8)
DEFAULT_COHORTS = (ABNORMAL, NORMAL)


def build_roster(spark: SparkSession, cohorts: Sequence[Cohort]) -> DataFrame:
    """Build a table of the cohorts' machines, indexed from 0 in the order given."""
    machines = [
        (c.name, f"{c.prefix}{number}")
        for c in cohorts
        for number in range(1, c.size + 1)
    ]
    rows = [(*machine, index, len(machines)) for index, machine in enumerate(machines)]
    return create_local_table(
        spark, rows, "cohort string, entity string, entity_index int, label_width int"
    )


def _day_and_slot() -> list[Column]:
    return [
        F.col("file_day").alias("sample_day"),
        minute_of_day("start_time").alias("slot"),
    ]


def _fill_grid(
    grid: DataFrame, points: DataFrame, entity_col: str, config: SampleConfig
) -> DataFrame:
    """Build one sample per feature for each entity and day in the grid, using a zero series if it has no flows."""
    keys = [entity_col, "sample_day"]
    series = scaled_series(points, keys, config.features, MINUTES_PER_DAY)
    features = F.struct(
        *(
            F.coalesce(feature, zero_series()).alias(feature)
            for feature in config.features
        )
    )
    return grid.join(series, keys, "left").select(
        config.split_name(F.col("sample_day")).alias("split_name"),
        *grid.columns,
        explode_features(features, config.features, "series"),
    )


def build_cohort_grid(dated_files: DatedFiles, roster: DataFrame) -> DataFrame:
    """Return one row per roster machine and ``sample_day`` for which its cohort's folder has a file."""
    return (
        dated_files.files.select("folder", "file_day")
        .distinct()
        .toDF("cohort", "sample_day")
        .join(roster, "cohort")
    )


def build_cohort_samples(
    lines: DataFrame,
    config: SampleConfig,
    cohorts: Sequence[Cohort] = DEFAULT_COHORTS,
    fields: Sequence[Field] = FLOW_FIELDS,
    dated_files: DatedFiles | None = None,
) -> DataFrame:
    """Build samples for a fixed roster from raw lines with ``folder`` and ``file_name`` columns.

    Each machine is matched only to flows in its cohort's folder, and gets samples for each day with a file there.
    Pass ``dated_files`` to process only a subset of the files.
    """
    roster = build_roster(lines.sparkSession, cohorts)
    dated_files = dated_files or DatedFiles(lines, config.calendar)
    flows = clip_to_file_day(
        parse_flows(dated_files.rows_of(lines), config.needed_of(fields))
    )
    entity_flows = (
        explode_endpoints(flows, "entity")
        .withColumnRenamed("folder", "cohort")
        .join(roster, ["cohort", "entity"])
    )
    points = entity_flows.groupBy("entity_index", *_day_and_slot()).agg(
        *measure_sums(config.features)
    )
    return _fill_grid(
        build_cohort_grid(dated_files, roster), points, "entity_index", config
    )


def distinct_entities(minute_totals: DataFrame) -> DataFrame:
    """Return the distinct non-null entities in the output of :func:`file_minute_totals`."""
    return minute_totals.select("entity").dropna().distinct()


def build_discovered_samples(
    minute_totals: DataFrame,
    dictionary: DataFrame,
    days: Sequence[date],
    config: SampleConfig,
) -> DataFrame:
    """Build samples for each dictionary entity and given day from :func:`file_minute_totals` rows with ``file_day``."""
    cohort_days = F.transform(
        F.lit(list(days)).cast("array<date>"),
        lambda day: F.struct(
            F.lit(WHOLE_SITE).alias("cohort"), day.alias("sample_day")
        ),
    )
    grid = dictionary.select(
        F.inline(cohort_days),
        "entity",
        "entity_index",
        F.lit(dictionary.count()).alias("label_width"),
    )
    # Partition by the series keys so that merging a day's files and building the series share one shuffle.
    file_points = clip_to_file_day(minute_totals).select(
        "entity", *_day_and_slot(), *config.features
    )
    grouped_by_slot = file_points.repartition("entity", "sample_day").groupBy(
        "entity", "sample_day", "slot"
    )
    return _fill_grid(
        grid,
        grouped_by_slot.agg(*(total(name).alias(name) for name in config.features)),
        "entity",
        config,
    )


def with_vectors(samples: DataFrame) -> DataFrame:
    """Replace the sparse ``series`` column with a validated dense ``vector`` column.

    Samples are range-partitioned and sorted in storage order while they are still sparse. This balances the
    vectors across tasks and means that each task writes to only a few output partitions.
    """
    sort_keys = (*SAMPLE_PARTITIONS, "entity_index")
    return (
        samples.repartitionByRange(
            get_partition_count(samples.sparkSession), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .withColumn("vector", to_dense_vector(F.col("series"), MINUTES_PER_DAY))
        .withColumn("vector", validate_vector(F.col("vector"), MINUTES_PER_DAY))
        .drop("series")
    )


def with_one_hot(samples: DataFrame) -> DataFrame:
    """Add a ``one_hot`` column with each sample's one-hot encoded label."""
    return samples.withColumn(
        "one_hot", one_hot(F.col("entity_index"), F.col("label_width"))
    )


def size_report(samples: DataFrame) -> DataFrame:
    """Count the entities, days, samples, all-zero samples and nonzero slots in each split of sparse samples."""
    nonzero = F.col("nonzero")
    with_counts = samples.withColumn(
        "nonzero", count_nonzero_slots(F.col("series"), MINUTES_PER_DAY)
    )
    return with_counts.groupBy("split_name").agg(
        F.count_distinct("entity_index").alias("entities"),
        F.count_distinct("sample_day").alias("days"),
        F.count("*").alias("samples"),
        F.count_if(nonzero == 0).alias("zero_samples"),
        F.sum(nonzero).alias("nonzero_slots"),
    )


def day_coverage(
    samples: DataFrame, roster: DataFrame, config: SampleConfig
) -> DataFrame:
    """Count the expected and missing sample days per roster machine and split.

    The expected days are the held-out days plus every day for which any machine has a sample.
    """
    entity_days = samples.select("entity_index", "sample_day").distinct()
    entity_days = entity_days.withColumn(
        "split_name", config.split_name(F.col("sample_day"))
    )
    train_day_count = (
        entity_days.filter(F.col("split_name") == "train")
        .select("sample_day")
        .distinct()
        .count()
    )
    days_per_split = F.create_map(
        F.lit("train"),
        F.lit(train_day_count),
        F.lit("test"),
        F.lit(len(set(config.test_days))),
    )
    expected = roster.select(
        "cohort",
        "entity",
        "entity_index",
        F.explode(days_per_split).alias("split_name", "days"),
    )
    actual = entity_days.groupBy("entity_index", "split_name").count()
    return expected.join(actual, ["entity_index", "split_name"], "left").select(
        "cohort",
        "entity",
        "entity_index",
        "split_name",
        F.col("days").cast("bigint").alias("expected_days"),
        (F.col("days") - null_to_zero("count")).alias("missing_days"),
    )
