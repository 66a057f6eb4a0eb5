"""End-to-end tests that run the jobs through the CLI on text files."""

import re
import shlex
from datetime import date
from unittest.mock import MagicMock

import pytest

from tests.helpers import (
    utc_time,
    flow_line,
    delete_last_commit,
    collect_rows,
    threat_line,
    traffic_line,
    write_lines,
)
from wireloom.cli.live import open_lines, open_output
from wireloom.cli.main import main
from wireloom.jobs.training_sets import read_samples, validate_sample_counts
from wireloom.jobs.vector_store import VectorStore
from wireloom.layouts import TRAFFIC
from wireloom.operators.samples import SampleConfig
from wireloom.plans import site
from wireloom.sources.outputs import TopicOutput
from wireloom.streaming.vectors import SeveritySnapshots

FIREWALL_LINES = [
    *(traffic_line(start=start) for start in ("09:00:05", "09:00:30", "09:02:00")),
    threat_line(),
]
RUN_TIME_ARGS = "--run-time 2020-06-30T17:04:30+08:00 --span 0.1 --hop 0.05"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)], spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda path: spark.read.parquet(str(tmp_path / path))


def nonzero_slots(vector):
    assert len(vector) == 1440
    return {slot: value for slot, value in enumerate(vector) if value}


def test_batch_and_streaming_records_match(run, stored, tmp_path):
    write_lines(tmp_path / "logs" / "a.log", [*FIREWALL_LINES, "", 'junk,"'])
    run("records --type traffic --input @/logs --output @/batch")
    run("follow-records --type traffic --source @/logs --output @ --checkpoints @/c")
    run("distinct-records --type traffic --source @/logs --output @ --checkpoints @/c")
    run("match-sessions --source @/logs --output @ --checkpoints @/c")
    columns = stored("batch").columns
    assert collect_rows(stored("traffic_records"), *columns) == collect_rows(
        stored("batch")
    )
    assert collect_rows(stored("distinct_traffic_records"), *columns) == collect_rows(
        stored("batch")
    )
    assert stored("threat_sessions").count() == stored("batch").count() == 3


def test_session_matching_preserves_shard_count_on_restart(run, stored, tmp_path):
    for num_shards, lines in (
        (2, [threat_line()]),
        (9, [traffic_line(sent=n) for n in range(40)]),
    ):
        write_lines(tmp_path / "logs" / f"{num_shards}.log", lines)
        run(
            f"match-sessions --source @/logs --traffic-shards {num_shards} --output @ --checkpoints @/c"
        )
    assert stored("threat_sessions").count() == 40


def test_individual_jobs_build_vectors_from_log_lines(spark, run, stored, tmp_path):
    write_lines(tmp_path / "logs" / "a.log", FIREWALL_LINES)
    for log_type in ("traffic", "threat"):
        run(
            f"ingest --type {log_type} --source @/logs --output @/topics --checkpoints @/c"
        )
    run("land --source @/topics --output @/landed --checkpoints @/c")
    run(f"refresh-vectors --landed @/landed --vectors @/vectors {RUN_TIME_ARGS}")
    run("feed --vectors @/vectors --output @/topics --checkpoints @/c")
    run("score --source @/topics --output @/scoring --checkpoints @/c")
    run("severity-snapshots --source @/topics --output @/snapshots --checkpoints @/c")
    run(
        "look-up-severity --vectors @/vectors --address 10.0.0.1 --start 2020-06-30T08:58 --output @/found"
    )
    run(
        "recent-activity --landed @/landed --run-time 2020-06-30T09:10:01 --output @/recent"
    )
    run("compact-changelogs --landed @/landed --output @/compacted")
    assert collect_rows(stored("vectors/traffic"), "features.appearance") == [
        ([0, 0, 1, 0, 0.5, 0],)
    ]
    assert collect_rows(stored("scoring/scores"), "address", "range_start") == [
        ("10.0.0.1", utc_time("08:58:00"))
    ]
    assert (
        collect_rows(
            SeveritySnapshots(spark, f"{tmp_path}/snapshots").read(), "feature"
        )
        == [([0, 0, 1, 0],)] * 2
    )
    assert collect_rows(stored("found"), "high_count") == [(1,)]
    assert collect_rows(stored("recent"), "address", "series.appearance") == [
        ("10.0.0.1", [1])
    ]
    assert stored("compacted").count() == 3


def test_chain_resumes_from_checkpoint(spark, run, tmp_path):
    for name, lines in (("a.log", FIREWALL_LINES[:1]), ("b.log", FIREWALL_LINES[1:])):
        write_lines(tmp_path / "logs" / name, lines)
        run(f"chain --source @/logs --output @/chain {RUN_TIME_ARGS}")
        delete_last_commit(tmp_path / "chain" / "checkpoints")
    store = VectorStore(spark, f"{tmp_path}/chain/vectors")
    assert collect_rows(store.rolling(TRAFFIC), "features.appearance") == [
        ([0, 0, 1, 0, 0.5, 0],)
    ]
    assert collect_rows(store.severity(), "feature") == [([0, 0, 1, 0],)]


def test_streaming_counts(run, stored, tmp_path):
    write_lines(
        tmp_path / "flows" / "a.csv",
        [flow_line(source, "peer", "2020/06/30 09:00:00") for source in "aab"],
    )
    write_lines(tmp_path / "hosts", ["a"])
    run("running-counts --source @/flows --hosts @/hosts --output @ --checkpoints @/c")
    run(
        "trailing-counts --source @/flows --hosts @/hosts --time arrived_at --output @ --checkpoints @/c"
    )
    run(
        "trailing-counts --source @/flows --hosts @/hosts --output @ --checkpoints @/c --windows @/windows"
    )
    run(
        "activity-periods --source @/flows --marker a --output @/activity --periods @/periods"
    )
    assert collect_rows(stored("periods")) == [
        ("a", utc_time("09:00:00"), utc_time("09:00:00"), 2, 4)
    ]
    assert collect_rows(stored("running_counts"), "host", "flow_count") == [
        ("a", 2),
        ("peer", 1),
    ]
    assert (
        collect_rows(stored("trailing_counts"), "host", "flow_count")
        == [("a", 2)] * 10 + [("peer", 1)] * 10
    )
    assert collect_rows(stored("windows"), "host", "flow_count") == collect_rows(
        stored("trailing_counts"), "host", "flow_count"
    )


def test_resumed_sliding_counts_print_every_window(spark, run, tmp_path):
    console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
    captured_stdout = spark._jvm.java.io.ByteArrayOutputStream()
    original_stdout = console.out()
    console.setOutDirect(spark._jvm.java.io.PrintStream(captured_stdout))
    try:
        for name, start in (("a.log", "09:00:05"), ("b.log", "09:05:00")):
            write_lines(tmp_path / "logs" / name, [traffic_line(start=start)])
            run("sliding-counts --source @/logs --output console --checkpoints @/c")
    finally:
        console.setOutDirect(original_stdout)
    resumed_output = captured_stdout.toString().split("Batch: 1")[1]
    windows = re.findall(r"\|10\.0\.0\.1 *\|.*\|(\d+) *\|(\d+) *\|", resumed_output)
    assert sorted(windows) == [
        ("1593507300", "1"),
        ("1593507600", "2"),
        ("1593507900", "1"),
    ]


@pytest.mark.parametrize("zone", ["+08:00", "Asia/Taipei"])
def test_chain_starting_at_newest_builds_six_hour_window_from_local_time_logs(
    spark, run, tmp_path, zone
):
    chain_command = f"chain --source @/logs --output @/chain --time-zone {zone} --run-time 2020-06-30T09:30 --start-at newest"
    for name, host in (("old.log", "10.0.0.1"), ("new.log", "10.0.0.2")):
        write_lines(
            tmp_path / "logs" / name,
            [traffic_line(host, start=start) for start in ("03:29:59", "09:00:05")],
        )
        run(chain_command)
    ((address, start, vector),) = collect_rows(
        VectorStore(spark, f"{tmp_path}/chain/vectors").rolling(TRAFFIC),
        "address",
        "start",
        "features.appearance",
    )
    assert (address, start, vector.index(1), sum(vector)) == (
        "10.0.0.2",
        utc_time("2020-06-29 19:30"),
        330,
        1,
    )


def test_parses_kafka_and_socket_uris(spark):
    """Check the reader options on a mock session; no connection is made."""
    mock_spark = MagicMock()
    open_lines(mock_spark, "kafka://one:9092,two:9092/user_log")
    options = mock_spark.readStream.format("kafka").options.call_args.kwargs
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "one:9092,two:9092",
        "user_log",
    )
    assert (options["failOnDataLoss"], options["startingOffsets"]) == (
        "false",
        "earliest",
    )
    open_lines(mock_spark, "kafka://one:9092/user_log", newest_marker="unused")
    assert (
        mock_spark.readStream.format("kafka").options.call_args.kwargs[
            "startingOffsets"
        ]
        == "latest"
    )
    open_lines(mock_spark, "socket://relay:6666")
    mock_spark.readStream.format.assert_called_with("socket")
    mock_spark.readStream.format().options.assert_called_with(
        host="relay", port=6666, includeTimestamp=True
    )
    assert open_output("kafka://one:9092,two:9092") == TopicOutput("one:9092,two:9092")


def test_network_totals_with_header_file(run, stored, tmp_path, capsys):
    write_lines(tmp_path / "header", ["start time,byte send,byte receive"])
    write_lines(
        tmp_path / "flows" / "a.csv",
        [f"2020/06/30 09:{n:02}:00,{7000 + n}," for n in range(25)],
    )
    run("network-totals --input @/flows --header @/header --output @/totals")
    stdout = capsys.readouterr().out
    assert stdout.index("7000") < stdout.index("7019") and "7020" not in stdout
    assert stored("totals").count() == 25
    run("flow-records --input @/flows --header @/header --output @/typed")
    assert collect_rows(stored("typed"))[-1] == (
        "flows",
        "a.csv",
        25,
        utc_time("09:24:00"),
        7024,
        None,
    )


def test_validate_and_merge_stored_tables(run, stored, data_dir, capsys):
    tables_dir = shlex.quote(data_dir)
    run(
        f"validate --input {tables_dir}/firewall_log.parquet --quarantine @/damaged --output @/counts"
    )
    assert (
        sum(n for _, verdict, n in collect_rows(stored("counts")) if verdict != "ok")
        == stored("damaged").count()
        > 0
    )
    merge_command = f"merge-totals --type threat --delivery {tables_dir}/threat_changelog.parquet --totals @/totals"
    run(merge_command)
    run(merge_command)
    assert collect_rows(stored("totals/version=1")) == collect_rows(
        stored("totals/version=2")
    )
    assert {path.split("/")[-2] for path in capsys.readouterr().out.split()} == {
        "version=1"
    }


def test_build_update_and_read_cohort_set(spark, run, stored, tmp_path, caplog):
    def make_flow_lines(*cases):
        return [
            flow_line(source, destination, f"2018/11/{time}", size)
            for source, destination, time, size in cases
        ]

    test_day_lines = make_flow_lines(
        ("user1", "user2", "28 00:00:10", 10),
        ("user1", "user1", "28 00:02:00", 40),
        ("user1", "peer", "27 23:59:59", 99),
        ("nuser1", "peer", "28 00:05:00", 77),
    )
    write_lines(tmp_path / "bad" / "a b_11_28.csv", test_day_lines)
    write_lines(tmp_path / "bad" / "empty_11_27.csv", [])
    write_lines(
        tmp_path / "good" / "a_11_27.csv",
        make_flow_lines(("nuser1", "peer", "27 00:01:00", 5)),
    )
    build_command = (
        "cohort-set --abnormal @/bad --abnormal-count 2 --normal @/good --normal-count 1 --samples @/set "
        "--year 2018 --test-days 2018-11-28 --features byte_receive"
    )
    run(build_command)
    assert (
        "nuser1 lacks 1 of 1 test days" in caplog.text
        and "train days" not in caplog.text
    )

    write_lines(
        tmp_path / "good" / "late_11_27.csv",
        make_flow_lines(("peer", "nuser1", "27 23:59:00", 10)),
    )
    # Deliberately invalid gzip: the incremental update fails if it reads a file from an unaffected day.
    write_lines(tmp_path / "good" / "broken_11_20.csv.gz", ["made up"])
    for _ in range(2):
        run(f"{build_command} --new-files normal/late_11_27.csv --load-no 2")
    samples = collect_rows(
        stored("set"), "split_name", "entity", "load_no", "one_hot", "vector"
    )
    assert [(*row[:-1], nonzero_slots(row[-1])) for row in samples] == [
        ("test", "user1", 1, [1, 0, 0], {0: 0.25, 2: 1.0}),
        ("test", "user2", 1, [0, 1, 0], {0: 1.0}),
        ("train", "nuser1", 2, [0, 0, 1], {1: 0.5, 1439: 1.0}),
        ("train", "user1", 1, [1, 0, 0], {}),
        ("train", "user2", 1, [0, 1, 0], {}),
    ]
    run(
        "feature-view --samples @/set --feature byte_receive --split test --output @/pairs"
    )
    assert collect_rows(stored("pairs"), "one_hot", "vector") == sorted(
        row[3:] for row in samples[:2]
    )
    with pytest.raises(SystemExit, match="missing samples"):
        run("audit --samples @/set --output @/findings")
    assert collect_rows(
        stored("findings/completeness"), "split_name", "entity_index", "missing_days"
    ) == [("test", 2, 1)]


def test_discovered_set_with_saved_dictionary(spark, run, stored, tmp_path):
    write_lines(
        tmp_path / "flows" / "f_t_10-29.csv",
        [flow_line("lan2", "out", "2019/10/29 00:03:00")],
    )
    write_lines(tmp_path / "flows" / "f_t_10-30.csv", [])
    source_args = "--input @/flows --marker lan --dictionaries @/names"
    run(f"dictionary {source_args} --output @/hosts")
    run(f"dictionary {source_args} --peers --output @/peers")
    assert collect_rows(stored("hosts")) + collect_rows(stored("peers")) == [
        ("lan2", 0, 1),
        ("out", 0, 1),
    ]

    write_lines(
        tmp_path / "flows" / "undated.csv",
        [flow_line("lan1", "out", "2019/10/29 00:04:00")],
    )
    build_command = f"discovered-set {source_args} --samples @/set --year 2019 --test-days 2019-10-30"
    run(f"{build_command} --dictionary load")
    assert collect_rows(stored("set"), "split_name", "entity") == [
        ("test", "lan2"),
        ("train", "lan2"),
    ]
    run(f"{build_command} --dictionary extend")
    samples_df = read_samples(spark, f"{tmp_path}/set")
    assert [
        (*row[:-1], nonzero_slots(row[-1]))
        for row in collect_rows(samples_df, "split_name", "entity", "one_hot", "vector")
    ] == [
        ("test", "lan1", [0, 1], {}),
        ("test", "lan2", [1, 0], {}),
        ("train", "lan1", [0, 1], {}),
        ("train", "lan2", [1, 0], {3: 1.0}),
    ]
    run("audit --samples @/set")
    with pytest.raises(RuntimeError, match="train has 2 appearance samples"):
        validate_sample_counts(samples_df, 3, [date(2019, 10, 29)], site.DISCOVERY_SPEC)


def test_changing_held_out_day_keeps_splits_disjoint(run, stored, tmp_path):
    for day in (29, 30):
        line = flow_line("site_ip_1", "out", f"2019/10/{day} 00:03:00")
        write_lines(tmp_path / "flows" / f"f_t_10-{day}.csv", [line])
    build_command = "discovered-set --input @/flows --dictionaries @/names --samples @/set --year 2019"
    for day in (29, 30):
        run(f"{build_command} --test-days 2019-10-{day}")
    splits = collect_rows(stored("set"), "sample_day", "split_name")
    assert splits == [(date(2019, 10, 29), "train"), (date(2019, 10, 30), "test")]


def test_capped_dictionary_keeps_busiest_hosts(run, stored, tmp_path):
    lines = [
        flow_line(host, "out", "2019/10/29 00:03:00")
        for host in map("site_ip_{}".format, (1, 2, 3, 3))
    ]
    write_lines(tmp_path / "flows" / "f_t_10-29.csv", lines)
    run(
        "discovered-set --input @/flows --dictionaries @/names --samples @/set --year 2019 --test-days --busiest 2"
    )
    assert collect_rows(stored("set"), "entity", "entity_index", "label_width") == [
        ("site_ip_1", 1, 2),
        ("site_ip_3", 0, 2),
    ]


def test_exported_flows_have_stable_pseudonyms_and_load_into_discovered_set(
    run, stored, tmp_path
):
    first_batch = [
        traffic_line("10.0.0.9", more={14: '"a,""b"'}),
        traffic_line("10.0.0.5", logged="never"),
    ]
    second_batch = [
        traffic_line(host, start="2020/07/01 00:02:00")
        for host in ("10.0.0.1", "10.0.0.9")
    ]
    for batch_id, lines in enumerate((first_batch, second_batch, second_batch)):
        write_lines(tmp_path / f"{batch_id}.log", lines)
        run(
            f"export-flows --input @/{batch_id}.log --output @/flows --pseudonyms @/secret --set-aside @/aside{batch_id}"
        )
    assert collect_rows(stored("aside0"), "source_address") == [("10.0.0.5",)]
    run("flow-records --input @/flows --output @/typed")
    assert collect_rows(stored("typed"), "source_ip", "dest_ip", "application") == [
        ("site_ip_1", "ext_ip_1", 'a,"b'),
        ("site_ip_1", "ext_ip_1", "dns"),
        ("site_ip_2", "ext_ip_1", "dns"),
    ]
    run(
        "discovered-set --input @/flows/year=2020 --dictionaries @/names --samples @/set --year 2020 --test-days"
    )
    samples = collect_rows(stored("set"), "sample_day", "entity", "vector")
    assert [nonzero_slots(vector) for *_, vector in samples] == [
        {540: 1},
        {},
        {2: 1},
        {2: 1},
    ]


def test_rejects_unknown_features(run):
    with pytest.raises(SystemExit):
        run(
            "discovered-set --input @ --samples @ --dictionaries @ --year 2019 --test-days --features to_port"
        )
    with pytest.raises(ValueError, match="features"):
        SampleConfig(site.DISCOVERY_SPEC.calendar, ("appearance", "to_port"), ())


def test_runs_named_query(run, stored, data_dir):
    run(
        f"query earliest_network_minutes --tables {shlex.quote(data_dir)} --output @/result"
    )
    assert stored("result").count() == 20
