"""Test in-place table merges and the shared directory for intermediate results."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.helpers import utc_time, collect_rows, site_table
from wireloom.jobs.changelogs import CurrentTotals
from wireloom.jobs.dictionaries import Dictionary
from wireloom.jobs.retention import ExpiringStore
from wireloom.layouts import TRAFFIC
from wireloom.small_tables import create_local_table
from wireloom.sources.storage import list_paths
from wireloom.workspace import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    new_scratch_path,
    get_shared_folder,
)


def delivery(spark, *versions):
    columns = ("stored_at", "window_start", *TRAFFIC.measures)
    records = [
        dict(zip(columns, (utc_time(stored_at), utc_time(minute), *measures)))
        for stored_at, minute, *measures in versions
    ]
    return site_table(spark, "traffic_changelog", records)


def test_merges_are_order_independent_idempotent_and_atomic(spark, tmp_path):
    first_df = delivery(
        spark,
        ("09:01:00", "09:00:00", 5, 10, None),
        ("09:01:00", "2020-06-29 09:00", 1, 1, 1),
    )
    second_df = delivery(spark, ("15:00:00", "09:00:00", 2, 30, None))
    forward_totals, reverse_totals = (
        CurrentTotals(spark, str(tmp_path / name), TRAFFIC)
        for name in ("forwards", "backwards")
    )

    forward_totals.merge(first_df)
    committed_rows = collect_rows(forward_totals.table.read())
    forward_totals.merge(second_df)
    (tmp_path / "forwards" / "version=2" / "_SUCCESS").unlink()
    assert collect_rows(forward_totals.table.read()) == committed_rows
    forward_totals.merge(second_df)
    for batch_df in (second_df, first_df, second_df):
        reverse_totals.merge(batch_df)

    expected = [
        (
            None,
            utc_time("2020-06-29 09:00"),
            1,
            1,
            1,
            utc_time("09:01:00"),
            utc_time("09:01:00"),
        ),
        (
            None,
            utc_time("09:00:00"),
            5,
            30,
            None,
            utc_time("09:01:00"),
            utc_time("15:00:00"),
        ),
    ]
    assert (
        collect_rows(forward_totals.table.read())
        == collect_rows(reverse_totals.table.read())
        == expected
    )
    superseded = [
        path.split("/forwards/")[1] for path in forward_totals.table.superseded_paths()
    ]
    assert superseded == ["version=1/part=2020-06-30", "version=2/part=2020-06-30"]


def test_extending_dictionary_preserves_existing_indices(spark, tmp_path):
    def make_entities_df(*values):
        return create_local_table(
            spark, [(value,) for value in values], "entity string"
        )

    dictionary = Dictionary(spark, str(tmp_path), "entity")
    with pytest.raises(FileNotFoundError):
        dictionary.load()
    dictionary.extend(make_entities_df("m2", "m10"), load_no=1)
    for _ in range(2):
        dictionary.extend(make_entities_df("z", "m2", "a"), load_no=2)
    saved_df = Dictionary(spark, str(tmp_path), "entity").load()
    assert collect_rows(saved_df) == [
        ("a", 2, 2),
        ("m10", 0, 1),
        ("m2", 1, 1),
        ("z", 3, 2),
    ]
    assert collect_rows(dictionary.rebuild(make_entities_df("z"))) == [("z", 0, 1)]
    assert dictionary.rebuild(make_entities_df("z").filter(F.lit(False))).isEmpty()


def test_expiry_is_atomic_and_idempotent(spark, tmp_path):
    store = ExpiringStore(spark, str(tmp_path))
    retention = timedelta(hours=1)
    minutes = ["2020-06-29 09:00", "09:00:00", "09:00:00", "09:30:00", "09:45:00"]
    versions = (
        ("12:00:00", minute, count, None, 1) for count, minute in enumerate(minutes, 1)
    )
    store.add("traffic_changelog", delivery(spark, *versions))

    def collect_archived_and_retained():
        archived = collect_rows(
            store.archive(), "hour_start", "stored_rows", "appearance", "bytes_received"
        )
        return archived, [
            count
            for (count,) in collect_rows(
                store.table("traffic_changelog").read(), "appearance"
            )
        ]

    store.expire(utc_time("10:30:00"), retention)
    (tmp_path / "traffic_changelog" / "version=2" / "_SUCCESS").unlink()
    assert collect_archived_and_retained() == ([], [1, 2, 3, 4, 5])
    for run_time in ("10:30:00", "10:30:00", "10:45:00"):
        store.expire(utc_time(run_time), retention)
    assert collect_archived_and_retained() == (
        [(utc_time("2020-06-29 09:00"), 1, 1, 0), (utc_time("09:00:00"), 3, 7, 0)],
        [5],
    )


def test_scratch_tables_are_deleted_on_job_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark, "doomed") as scratch:
        scratch.discard(scratch.keep(spark.range(1)))
        assert scratch.keep(spark.range(3)).count() == 3
        assert (
            len(list_paths(spark, get_shared_folder(spark), "wireloom/doomed-*/*")) == 1
        )
        raise ZeroDivisionError
    assert list_paths(spark, get_shared_folder(spark), "wireloom/doomed-*") == []


def mock_spark_session(conf, checkpoint_dir=None):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": checkpoint_dir})
    return Mock(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_spark_session({}), "job")


@pytest.mark.parametrize(
    ("in_use", "changes"),
    [(None, 1), ("file:/elsewhere/1", 1), ("hdfs://names/shared/1", 0)],
)
def test_session_config_determines_checkpoint_directory(in_use, changes):
    spark_session = mock_spark_session({CHECKPOINT_SETTING: "hdfs:///shared/"}, in_use)
    assert new_scratch_path(spark_session, "job").startswith(
        "hdfs:///shared/wireloom/job-"
    )
    assert spark_session.sparkContext.setCheckpointDir.call_count == changes
