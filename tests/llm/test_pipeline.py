"""Test the pipeline stages in sequence on synthetic documents, with a targeted case for each stage."""

import numpy as np

import corpus_pipeline
from tests.helpers import collect_rows
from tests.llm.texts import generate_prose
from wireloom.llm.corpus import SCHEMAS, read_table
from wireloom.small_tables import create_local_table
from wireloom.workspace import materialize

BOILERPLATE_LINE = "This notice stands under every single page."


def write_tables(spark, output_dir, **tables):
    for name, records in tables.items():
        create_local_table(spark, records, SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, encode):
    clean_texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(30)}
    benchmark_text = generate_prose("item", 20)
    dirty_texts = {
        40: "buy !!! " * 400,
        41: f"{generate_prose(41, 150)}\n{BOILERPLATE_LINE}",
        42: f"{generate_prose(42, 150)}\n{BOILERPLATE_LINE[:-1]}!",
        43: clean_texts[1],
        44: f"{clean_texts[2]} and a few words more",
        45: f"{generate_prose(45, 150)} {benchmark_text}",
        46: None,
    }
    records = [
        (doc_id, text, None, "web", None)
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    labels = [(doc_id, int(doc_id != 40), 0) for doc_id, *_ in records]
    edge_case_rows = [records[0], (None, "no id", None, None, None)]
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=records + edge_case_rows,
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )

    docs_df, remaining_ids, removed_by_stage = (
        read_table(spark, input_dir, "documents"),
        set(clean_texts | dirty_texts),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        assert docs_df.dtypes == read_table(spark, input_dir, "documents").dtypes
        removed_by_stage.append(
            remaining_ids - {doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")}
        )
        remaining_ids -= removed_by_stage[-1]
    assert removed_by_stage == [{40, 46}, {43}, {44}, {45}]

    expected_texts = [*clean_texts.values(), dirty_texts[41], generate_prose(42, 150)]
    assert [row[1:] for row in collect_rows(docs_df, "doc_id", "text", "n_chars")] == [
        (text, len(text)) for text in expected_texts
    ]
    packed_rows = collect_rows(
        corpus_pipeline.pack(spark, docs_df, input_dir),
        "sequence_id",
        "offset",
        "token_ids",
    )
    token_stream = np.frombuffer(
        b"".join(token_ids for *_, token_ids in packed_rows), "<u4"
    ).tolist()
    assert token_stream == [
        token for text in expected_texts for token in (*encode(text), 0)
    ]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()
