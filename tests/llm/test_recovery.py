"""Losing all shuffle output again and again, as when executors die, changes no result."""

import threading
from contextlib import contextmanager
from functools import partial

from pyspark.sql import functions as F

import corpus_pipeline
from wireloom.llm import queries
from wireloom.llm.chat import format_conversations, text_parts
from wireloom.llm.corpus import read_table
from wireloom.llm.fingerprints import (
    build_collection_sketch,
    containment_in_collection,
    with_sketch,
)
from wireloom.llm.tokens import Vocabulary
from wireloom.workspace import run_concurrently

FAILURE_INTERVAL_SECONDS = 0.05


def formatted_conversations(spark, data_dir):
    turns = read_table(spark, data_dir, "conversations").withColumn(
        "parts", text_parts(F.col("text"))
    )
    return format_conversations(turns, Vocabulary(spark))


def containment_in_benchmark(spark, data_dir):
    docs, items = (
        with_sketch(read_table(spark, data_dir, name))
        for name in ("documents", "benchmark")
    )
    return containment_in_collection(docs, build_collection_sketch(items))


# The pipeline runs five of the operators, and each of the other jobs one more.
JOBS = (
    corpus_pipeline.run,
    queries.url_verdicts,
    queries.repeated_strings,
    queries.personal_data_spans,
    formatted_conversations,
    containment_in_benchmark,
)


@contextmanager
def losing_shuffle_output(spark):
    """Yields the ids of the Spark jobs that were hit. None is hit twice, so none runs out of attempts."""
    status = spark.sparkContext.statusTracker()
    outputs = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    hit, over = set(), threading.Event()

    def lose():
        while not over.wait(FAILURE_INTERVAL_SECONDS):
            if hit.isdisjoint(running := list(status.getActiveJobsIds())):
                hit.update(running)
                # A local session's one executor has this id.
                outputs.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = threading.Thread(target=lose)
    thread.start()
    try:
        yield hit
    finally:
        over.set()
        thread.join()


def count_retried_stages(spark, job_ids):
    status = spark.sparkContext.statusTracker()
    stage_ids = {
        stage
        for job in filter(None, map(status.getJobInfo, job_ids))
        for stage in job.stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in filter(None, map(status.getStageInfo, stage_ids))
    )


def test_results_are_the_same_when_shuffle_output_is_lost(spark, data_dir):
    def result_of(job):
        return sorted(
            row[0]
            for row in job(spark, data_dir).select(F.to_json(F.struct("*"))).collect()
        )

    actions = [partial(result_of, job) for job in JOBS]
    undisturbed = run_concurrently(spark, actions)
    with losing_shuffle_output(spark) as hit:
        disturbed = run_concurrently(spark, actions)
    assert count_retried_stages(spark, hit) > 0
    assert all(undisturbed)
    assert [
        job.__name__
        for job, one, other in zip(JOBS, undisturbed, disturbed)
        if one != other
    ] == []
