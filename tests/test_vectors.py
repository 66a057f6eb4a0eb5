"""Tests for rolling vectors, the vector store and scoring of the vector feed."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, utc_time, collect_rows, site_table
from wireloom.functions.arrays import validate_vector
from wireloom.functions.times import TimeRange
from wireloom.jobs.vector_store import VectorStore
from wireloom.layouts import TRAFFIC
from wireloom.operators.messages import vector_topic
from wireloom.operators.vectors import Schedule, rolling_vectors
from wireloom.sources.outputs import FileOutput
from wireloom.sources.streams import folder_messages
from wireloom.streaming.runner import StreamingQueryGroup
from wireloom.streaming.scoring import VectorScorer
from wireloom.streaming.vectors import start_vector_feed


def changelog(spark, values_by_host, start="09:00:00"):
    """Build a traffic changelog from each host's per-minute values. A tuple holds zero or more versions of a value."""
    records = [
        {
            "local_address": host,
            "window_start": utc_time(start) + timedelta(minutes=minute),
        }
        | dict.fromkeys(TRAFFIC.measures, value)
        for host, values in values_by_host.items()
        for minute, versions in enumerate(values)
        for value in (versions if isinstance(versions, tuple) else (versions,))
    ]
    return site_table(spark, "traffic_changelog", records)


def make_minute_range(start, minutes):
    return TimeRange(utc_time(start), utc_time(start) + timedelta(minutes=minutes))


def test_vectors_are_zero_filled_before_scaling(spark):
    cases = {
        "gaps": ([(1, 2, 2), (), 1, (), 99], [1, 0, 0.5, 0]),
        "no gaps": ([2, 4, 6, 2], [0, 0.5, 1, 0]),
        "constant": ([7, 7, 7, 7], [0, 0, 0, 0]),
        "negative": ([(), -1, 3], [0.25, 0, 1, 0.25]),
        None: ([None], [0, 0, 0, 0]),
    }
    changelog_df = changelog(
        spark,
        {host: values for host, (values, _) in cases.items()}
        | {"later": [()] * 4 + [1]},
    )
    vectors = rolling_vectors(
        changelog_df, ["appearance"], make_minute_range("09:00:00", 4)
    )
    assert dict(collect_rows(vectors, "address", "features.appearance")) == {
        host: case[1] for host, case in cases.items()
    }


def test_hopping_window_matches_individual_runs(spark):
    changelog_df = changelog(spark, {"a": [1, (), 3, 2, (), 5, 1]})
    window = Schedule(
        span=timedelta(minutes=4), hop=timedelta(minutes=3), offset=timedelta(minutes=1)
    )
    periods = [
        window.range_of_run(utc_time(time))
        for time in ("09:02:40", "09:05:40", "09:08:40")
    ]
    expected = [
        row
        for period in periods
        for row in collect_rows(rolling_vectors(changelog_df, ["appearance"], period))
    ]
    assert (
        collect_rows(rolling_vectors(changelog_df, ["appearance"], window)) == expected
    )


@pytest.mark.parametrize("vector", [[0.0], [0.0, float("nan")], [0.0, None], None])
def test_invalid_vector_fails_the_job(spark, vector):
    with pytest.raises(SparkRuntimeException, match="must hold 2 numbers"):
        spark.range(1).select(
            validate_vector(F.lit(vector).cast("array<double>"), 2)
        ).collect()


def test_rerun_overwrites_only_its_time_range(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path))
    for host, start in (("a", "09:00:00"), ("a", "09:01:00"), ("b", "09:01:00")):
        threats = [
            {
                "local_address": host,
                "receive_time": utc_time("09:01:30"),
                "severity": "medium",
            }
        ]
        store.write_severity(
            site_table(spark, "threat_store", threats), make_minute_range(start, 2)
        )
    assert collect_rows(store.severity(), "address", "start") == [
        ("a", utc_time("09:00:00")),
        ("b", utc_time("09:01:00")),
    ]
    assert collect_rows(
        store.look_up_severity("b", utc_time("09:01:00")), "feature"
    ) == [([0, 1, 0, 0],)]
    assert store.look_up_severity("b", utc_time("09:00:00")).isEmpty()


def test_rerun_with_empty_input_clears_its_time_range(spark, tmp_path):
    store = VectorStore(spark, str(tmp_path))
    threats = site_table(
        spark,
        "threat_store",
        [{"local_address": "a", "receive_time": utc_time("09:01:30")}],
    )
    tables = [changelog(spark, {"a": [1, 2]})] * 2 + [threats]
    for start in ("09:00:00", "09:01:00"):
        store.refresh(*tables, make_minute_range(start, 2))
    store.refresh(
        *(table.limit(0) for table in tables), make_minute_range("09:01:00", 2)
    )
    assert (
        collect_rows(store.severity(), "start")
        == collect_rows(store.rolling(TRAFFIC), "start")
        == [(utc_time("09:00:00"),)]
    )


def test_vector_message_includes_all_fields_when_address_is_null(spark):
    vectors = rolling_vectors(
        changelog(spark, {None: [(), 4]}),
        TRAFFIC.measures,
        make_minute_range("09:00:00", 2),
    )
    assert json.loads(vector_topic(TRAFFIC).encode(vectors).first().msg_value) == {
        "address": None,
        "start": "2020-06-30T09:00:00.000Z",
        "end": "2020-06-30T09:02:00.000Z",
        "features": dict.fromkeys(TRAFFIC.measures, [0, 1]),
    }


def test_feed_is_scored_once_against_earlier_ranges_regardless_of_batching_or_republishing(
    spark, tmp_path
):
    store = VectorStore(spark, str(tmp_path / "vectors"))
    feed = FileOutput(str(tmp_path / "feed"))

    def score_feed(name):
        scorer = VectorScorer(spark, str(tmp_path / name))
        with StreamingQueryGroup(spark, f"{scorer.folder}/checkpoints") as queries:
            scorer.start(
                queries, folder_messages(spark, feed.folder, vector_topic(TRAFFIC).name)
            )
        return collect_rows(
            scorer.scores(), "range_start", "address", "score", "model_vectors"
        )

    baseline = {f"host{n}": [1, 2, 1 + n % 2, 1, 1][: 3 + n % 3] for n in range(12)}
    superseded = dict.fromkeys(baseline, [1, 2, ()] * 20)
    with_outlier = baseline | {"restless": [1, 2, ()] * 20}
    for start, values_by_host in (
        ("09:00:00", superseded),
        ("09:00:00", baseline),
        ("10:00:00", with_outlier),
    ):
        store.write_rolling(
            changelog(spark, values_by_host, start),
            TRAFFIC,
            make_minute_range(start, 60),
        )
        with StreamingQueryGroup(spark, feed.path("checkpoints")) as queries:
            start_vector_feed(queries, store, feed)
        incremental = score_feed("stepwise")

    assert [row[2:] for row in incremental[:12]] == [(None, 0)] * 12
    later_scores = {
        address: score
        for _, address, score, model_vectors in incremental[12:]
        if model_vectors == 12
    }
    assert len(later_scores) == 13 and later_scores.pop("restless") > 3 * max(
        later_scores.values()
    )
    assert_same_rows(score_feed("at_once"), incremental)
