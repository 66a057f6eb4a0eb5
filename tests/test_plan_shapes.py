"""Tests for the physical plan properties that determine job performance at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import utc_time
from wireloom.functions.times import utc_day
from wireloom.layouts import TRAFFIC
from wireloom.operators.changelog import DAY_PARTITION, filter_by_period
from wireloom.operators.firewall import parse_records
from wireloom.operators.joins import join_lookup
from wireloom.operators.ldap_events import parse_events, parse_logins
from wireloom.operators.ldap_sessions import login_attempts
from wireloom.operators.vectors import rolling_vectors
from wireloom.plans import directory, hosts, records, reports, site, training
from wireloom.small_tables import create_local_table
from wireloom.sources.storage import write_new_table
from wireloom.sources.tables import read_table
from wireloom.streaming.counts import trailing_counts

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_as_run(plan_of):
    def execute_and_explain(df):
        df.collect()
        return plan_of(df, "simple").split("Initial Plan")[0]

    return execute_and_explain


def new_session_with_conf(spark, sql_conf):
    session = spark.newSession()
    for name, value in sql_conf.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_filter_is_pushed_down_and_lines_are_split_once(spark, data_dir, plan_of):
    plan = plan_of(records.traffic_minute_sums(spark, data_dir))
    assert (
        "StringContains(line,TRAFFIC)" in plan
        and "ReadSchema: struct<line:string>" in plan
    )
    assert plan.count("split(") == 1 and plan.count("as timestamp)") == 1


def test_record_parser_codegen_fits_jit_method_limit(spark, data_dir, plan_of):
    log_df = read_table(
        new_session_with_conf(spark, {"adaptive.enabled": "false"}),
        data_dir,
        "firewall_log",
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(parse_records(log_df, TRAFFIC), "codegen")
    )
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("ranges", [site.LATEST_RANGE, site.SCHEDULE])
def test_dense_vectors_are_never_shuffled(spark, data_dir, plan_of, ranges):
    vectors_df = rolling_vectors(
        read_table(spark, data_dir, "traffic_changelog"), TRAFFIC.measures, ranges
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(vectors_df))
    assert len(exchange_inputs) == 2 and not any(
        "points" in columns or "features" in columns for columns in exchange_inputs
    )


def test_time_range_filter_prunes_partitions_and_row_groups(
    spark, data_dir, plan_of, tmp_path
):
    changelog_df = read_table(spark, data_dir, "threat_changelog").withColumn(
        DAY_PARTITION, utc_day("window_start")
    )
    partitioned_df = write_new_table(
        changelog_df, str(tmp_path / "table"), DAY_PARTITION
    )
    plan = plan_of(filter_by_period(partitioned_df, "window_start", site.LATEST_RANGE))
    assert (
        re.search(rf"PartitionFilters: .*{DAY_PARTITION}#\d+ >=", plan)
        and "LessThan(window_start" in plan
    )


def test_lookup_join_splits_skewed_partition(spark, plan_of):
    skew_join_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    df = new_session_with_conf(spark, skew_join_conf).range(0, 100_000, numPartitions=8)
    skewed_df = df.withColumn("key", F.least("id", F.lit(100)))
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_top_talkers_limits_rows_before_shuffle_and_scans_once(
    spark, data_dir, plan_of
):
    top_talkers_df = reports.hourly_top_talkers(spark, data_dir)
    top_talkers_df.collect()
    plan = plan_of(top_talkers_df, "simple").split("Initial Plan")[0]
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan) and plan.count("FileScan") == 1
    )


def test_login_attempts_shuffles_once_without_hot_keys(spark, data_dir, plan_as_run):
    log_df = read_table(
        new_session_with_conf(spark, {"autoBroadcastJoinThreshold": "-1"}),
        data_dir,
        "ldap_log",
    )
    attempts_df = login_attempts(
        parse_events(log_df, site.DIRECTORY_LOG),
        parse_logins(log_df, site.DIRECTORY_LOG),
    )
    plan = plan_as_run(attempts_df)
    assert plan.count("Exchange hashpartitioning") == 1 and "source_port" not in plan


def test_trailing_counts_shuffles_before_explode_and_distributes_hot_key(
    spark, plan_as_run
):
    totals = [
        ("busy", utc_time("09:00:00") + timedelta(seconds=100 * n), 1, n)
        for n in range(1000)
    ]
    schema = "host string, second timestamp, flow_count bigint, byte_receive bigint"
    windows_df = trailing_counts(create_local_table(spark, totals, schema))
    plan_nodes = re.findall(
        r"Exchange|Expand|Generate .*window_number", plan_as_run(windows_df)
    )
    assert [node.split()[0] for node in reversed(plan_nodes)] == [
        "Exchange",
        "Generate",
    ]
    partition_sizes = [
        row["count"]
        for row in windows_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2500


def test_beacon_detection_shuffles_once_without_hot_keys(spark, data_dir, plan_as_run):
    beacons_df = hosts.beacon_detection(
        new_session_with_conf(spark, {"autoBroadcastJoinThreshold": "-1"}), data_dir
    )
    assert plan_as_run(beacons_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [
        records.record_messages,
        training.training_set_counts,
        directory.threat_account_attribution,
        directory.ldap_peak_concurrency,
        reports.threat_traffic_context,
        hosts.beacon_detection,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, data_dir, plan_of, query
):
    assert not re.findall(
        "Python|Pandas|NestedLoop|Cartesian|SinglePartition",
        plan_of(query(spark, data_dir)),
    )
