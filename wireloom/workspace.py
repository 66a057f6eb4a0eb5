"""Utilities for persisting intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any, Self
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = threading.Lock()
_ACTIVE_CLEANUP_SESSIONS: dict[SparkSession, tuple[int, str]] = {}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, applying ``spark.checkpoint.dir`` if it is set.

    If no directory is configured, local mode falls back to a temporary one and a cluster raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        # SparkContext reads this setting only at startup, and the session config may have changed since.
        if not active_dir or not PurePosixPath(
            urlsplit(active_dir).path
        ).is_relative_to(urlsplit(configured_dir).path):
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if not active_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wireloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/wireloom/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and evaluate one aggregate over them."""
    checkpointed_df = checkpointed(rows)
    return checkpointed_df, checkpointed_df.agg(agg_expr).collect()[0][0]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as an action completes, instead of waiting for garbage collection.

    The override is reference-counted per session: the original setting is restored when the last thread exits.
    """
    with _CLEANUP_LOCK:
        ref_count, original_value = _ACTIVE_CLEANUP_SESSIONS.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        )
        _ACTIVE_CLEANUP_SESSIONS[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            ref_count, original_value = _ACTIVE_CLEANUP_SESSIONS.pop(spark)
            if ref_count > 1:
                _ACTIVE_CLEANUP_SESSIONS[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpointed`, but writes Parquet to enable column pruning and accurate planner size estimates."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, prefix))


class ScratchSpace:
    """A temporary directory for intermediate Parquet tables, deleted when the ``with`` block exits.

    A DataFrame used after the block must not depend on these tables; pass it to :func:`materialize` first.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove(self._folder)

    def keep(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        table = _write_and_reload(rows, path, options)
        self._paths[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`keep` to free storage before the block exits."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _remove(self, scratch_path: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, scratch_path)
        file_system.delete(hadoop_path, True)


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE cannot size: streaming queries and row-expanding operations.

    If ``spark.sql.shuffle.partitions`` is unset, use the default parallelism (the core count in local mode).
    On a cluster, executors may still be starting, so Spark's default shuffle partition count is the minimum.
    """
    conf_key = "spark.sql.shuffle.partitions"
    min_partitions = 1 if _is_local(spark) else int(spark.conf.get(conf_key))
    return int(
        spark.conf.get(conf_key, None)
        or max(min_partitions, spark.sparkContext.defaultParallelism)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
