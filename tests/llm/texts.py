"""Synthetic test documents, including the edge cases that every operator must handle."""

import random

import duckdb

from tests.helpers import assert_same_rows, collect_rows
from wireloom.llm.corpus import SCHEMAS
from wireloom.small_tables import create_local_table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "count",
    "facts",
    "key",
    "length",
    "line",
    "place",
    "row",
    "start",
    "kept",
    "block",
    "term",
    "a.b",
)


def generate_prose(seed, num_words):
    """Generate sentences of random words from the given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows(first_id=1000):
    """Return (doc_id, text) rows covering edge cases.

    Includes null, empty, blank, tiny, non-ASCII and very long texts, a duplicate row,
    and duplicate, null and extreme IDs.
    """
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "Ünï \u00a0çödé 文字 \U0001f600 \x00 end\r\n",
        generate_prose("long", 30_000),
    ]
    duplicate_row = (first_id + 10, generate_prose("repeated", 60))
    return [
        *enumerate(texts, first_id),
        *[duplicate_row] * 2,
        (first_id + 11, "a lesser text"),
        (first_id + 11, "the greatest text"),
        (first_id + 11, None),
        (None, generate_prose("no id", 60)),
        (-(2**63), generate_prose("least id", 60)),
        (2**63 - 1, generate_prose("greatest id", 60)),
    ]


def deduplicate_texts_by_id(records):
    """Map each non-null ID to its lexicographically greatest text, matching how the operators deduplicate."""
    sorted_records = sorted(
        records, key=lambda record: (record[1] is not None, record[1] or "")
    )
    return dict(
        sorted(
            {
                doc_id: text for doc_id, text in sorted_records if doc_id is not None
            }.items()
        )
    )


def make_documents_df(spark, records):
    """Create a multi-partition DataFrame of IDs and texts, plus the CONFLICTING_COLUMNS."""
    schema = ", ".join(
        [
            "doc_id bigint, text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return create_local_table(
        spark, [(*record, *CONFLICTING_COLUMNS) for record in records], schema
    ).repartition(3)


def assert_other_columns_untouched(docs_df):
    assert set(
        collect_rows(docs_df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) == {CONFLICTING_COLUMNS}


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that the DataFrame's leading columns match the DuckDB query result in names and values."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(sql)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            collect_rows(result_df, *expected.columns), sorted(expected.fetchall())
        )
