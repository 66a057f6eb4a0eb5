"""Commands that build, extend and validate training sets."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.cli import options
from wireloom.cli.options import Option, command, deliver
from wireloom.jobs.dictionaries import Dictionary
from wireloom.jobs.training_sets import CohortSet, build_discovered_set, read_samples
from wireloom.layouts import FLOW_MEASURES
from wireloom.operators import audits, entities, samples
from wireloom.operators.flows import (
    DatedFiles,
    FileCalendar,
    file_minute_totals,
    parse_flows,
)
from wireloom.operators.samples import (
    ABNORMAL,
    COHORT_FILE_PATTERN,
    DISCOVERY_FILE_PATTERN,
    NORMAL,
    Cohort,
    SampleConfig,
)
from wireloom.small_tables import create_local_table
from wireloom.sources.files import FlowFiles
from wireloom.workspace import checkpointed

_FLOW_FOLDER = Option("--input", "folder of daily flow files", required=True)
_SAMPLES = Option("--samples", "folder of the training set", required=True)
_DICTIONARY = (
    Option("--dictionaries", "folder of the saved dictionaries", required=True),
    Option(
        "--dictionary",
        "number all names afresh, use the saved ones, or add new names to them",
        choices=["rebuild", "load", "extend"],
        default="rebuild",
    ),
)
_LOAD_NO = Option(
    "--load-no", "number by which to remember this load", type=int, default=1
)


def _spec_options(default_pattern: str, *default_features: str) -> tuple[Option, ...]:
    return (
        Option("--year", "year of the days in the file names", type=int, required=True),
        Option(
            "--test-days",
            "ISO dates to hold out",
            type=date.fromisoformat,
            nargs="*",
            required=True,
        ),
        Option(
            "--features",
            "measures to make vectors of",
            nargs="+",
            choices=FLOW_MEASURES,
            default=default_features,
        ),
        Option(
            "--file-pattern",
            "pattern whose first group captures month and day",
            default=default_pattern,
        ),
        options.HEADER,
    )


def _cohort_options(cohort: Cohort) -> tuple[Option, ...]:
    return (
        Option(
            f"--{cohort.name}",
            f"folder of the {cohort.name} machines' daily flow files",
            required=True,
        ),
        Option(
            f"--{cohort.name}-prefix",
            "name of these machines, without the number",
            default=cohort.prefix,
        ),
        Option(
            f"--{cohort.name}-count",
            "number of these machines",
            type=int,
            default=cohort.size,
        ),
    )


def _get_sample_spec(args: Namespace) -> SampleConfig:
    return SampleConfig(
        FileCalendar(args.file_pattern, args.year),
        tuple(args.features),
        tuple(args.test_days),
    )


def _get_dictionary(names: DataFrame, args: Namespace) -> DataFrame:
    """Load, extend or rebuild the dictionary. ``names`` is lazily evaluated, so loading does not scan the flows."""
    store = Dictionary(names.sparkSession, args.dictionaries, names.columns[0])
    if args.dictionary == "load":
        return store.load()
    return (
        store.extend(names, args.load_no)
        if args.dictionary == "extend"
        else store.rebuild(names)
    )


@command(
    *_cohort_options(ABNORMAL),
    *_cohort_options(NORMAL),
    _SAMPLES,
    *_spec_options(COHORT_FILE_PATTERN, "appearance", "byte_receive", "byte_send"),
    Option(
        "--new-files",
        "rebuild only the days of these files, like normal/NAME",
        nargs="+",
        type=PurePosixPath,
    ),
    _LOAD_NO,
)
def cohort_set(spark: SparkSession, args: Namespace) -> None:
    """Build or update the train and test sets for the abnormal and normal host cohorts."""
    cohorts = (
        Cohort(ABNORMAL.name, args.abnormal_prefix, args.abnormal_count),
        Cohort(NORMAL.name, args.normal_prefix, args.normal_count),
    )
    files = FlowFiles.listed(
        spark, {ABNORMAL.name: args.abnormal, NORMAL.name: args.normal}
    )
    training_set = CohortSet(
        spark,
        args.samples,
        _get_sample_spec(args),
        cohorts,
        options.get_flow_fields(spark, args),
    )
    if args.new_files:
        new_files = [(path.parent.name, path.name) for path in args.new_files]
        dated_files = training_set.touched(
            files.names(),
            create_local_table(spark, new_files, "folder string, file_name string"),
        )
    else:
        dated_files = DatedFiles(files.names(), training_set.spec.calendar)
    training_set.build(files.only(dated_files.files).lines(), args.load_no, dated_files)
    training_set.report_gaps(training_set.read())


@command(
    _FLOW_FOLDER,
    _SAMPLES,
    options.MARKER,
    Option(
        "--busiest", "take only this many hosts, those with the most flows", type=int
    ),
    *_spec_options(DISCOVERY_FILE_PATTERN, "appearance"),
    *_DICTIONARY,
    _LOAD_NO,
)
def discovered_set(spark: SparkSession, args: Namespace) -> None:
    """Build the train and test sets for every local host found in the flow files."""
    config = _get_sample_spec(args)
    files = FlowFiles.listed(spark, {"site": args.input})
    flows = parse_flows(
        files.lines(), config.needed_of(options.get_flow_fields(spark, args))
    )
    minute_totals = checkpointed(
        file_minute_totals(
            flows, list(dict.fromkeys(["appearance", *config.features])), args.marker
        )
    )
    if args.busiest:
        host_activity = (
            minute_totals.dropna(subset="entity")
            .groupBy("entity")
            .agg((-F.sum("appearance")).alias("rank"))
        )
        names = host_activity.orderBy("rank", "entity").limit(args.busiest)
    else:
        names = samples.distinct_entities(minute_totals)
    build_discovered_set(
        minute_totals, _get_dictionary(names, args), args.samples, config, files.names()
    )


@command(
    _FLOW_FOLDER,
    Option(
        "--peers",
        "list the outside endpoints instead of the local hosts",
        action="store_true",
    ),
    options.MARKER,
    options.HEADER,
    *_DICTIONARY,
    _LOAD_NO,
    options.REPORT,
)
def dictionary(spark: SparkSession, args: Namespace) -> None:
    """Build, load or extend the dictionary of local hosts or external endpoints."""
    flows = parse_flows(
        FlowFiles.listed(spark, {"site": args.input}).lines(),
        options.get_flow_fields(spark, args),
    )
    extract_names = entities.external_peers if args.peers else entities.local_entities
    deliver(_get_dictionary(extract_names(flows, args.marker), args), args.output)


@command(
    _SAMPLES,
    Option(
        "--output",
        "new folder for all findings; without it the first of each kind are printed",
    ),
)
def audit(spark: SparkSession, args: Namespace) -> None:
    """Validate a stored training set. If samples are invalid or missing, report them and exit with an error."""
    stored_samples = read_samples(spark, args.samples)
    reports = {
        "vectors": checkpointed(
            audits.audit_vectors(stored_samples).filter(~F.col("passed"))
        ),
        "completeness": checkpointed(
            audits.audit_completeness(stored_samples).filter(~F.col("complete"))
        ),
    }
    findings = {
        name: report for name, report in reports.items() if not report.isEmpty()
    }
    for name, report in findings.items():
        deliver(report.drop("dataset_id"), args.output and f"{args.output}/{name}")
    if findings:
        raise SystemExit(f"{args.samples} has faulty or missing samples")


@command(
    _SAMPLES,
    Option("--feature", "feature to take", required=True, choices=FLOW_MEASURES),
    Option("--split", "split to take", required=True, choices=["train", "test"]),
    options.REPORT,
)
def feature_view(spark: SparkSession, args: Namespace) -> None:
    """Export the vectors and one-hot labels of one feature and split for model training."""
    filtered_samples = audits.filter_samples(
        read_samples(spark, args.samples), args.feature, args.split
    )
    deliver(filtered_samples.select("vector", "one_hot"), args.output)


COMMANDS = (cohort_set, discovered_set, dictionary, audit, feature_view)
