"""Tests for handling null and duplicate document ids."""

import pytest

from tests.helpers import collect_rows
from tests.llm.texts import (
    assert_other_columns_untouched,
    make_documents_df,
    make_edge_case_rows,
    deduplicate_texts_by_id,
)
from wireloom.llm import corpus
from wireloom.workspace import materialize


@pytest.mark.parametrize("broadcast_rows", [0, corpus.MAX_BROADCAST_ROWS])
def test_deduplicates_with_and_without_broadcast(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_rows)
    deduped_df = corpus.distinct_documents(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert collect_rows(deduped_df, "doc_id", "text") == list(
        deduplicate_texts_by_id(make_edge_case_rows()).items()
    )
    assert_other_columns_untouched(deduped_df)


def test_result_plan_has_no_shuffle_with_few_duplicates(spark):
    materialized_df = materialize(
        make_documents_df(spark, make_edge_case_rows()).select("text", "doc_id"),
        "documents",
    )
    deduped_df = corpus.distinct_documents(materialized_df)
    assert deduped_df.columns == ["text", "doc_id"]
    assert (
        "Exchange hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
