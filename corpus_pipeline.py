"""Convert raw documents into packed training sequences in five stages, each consuming the previous stage's output.

Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id`` (keeping the maximum text), processes long
texts without truncation and returns empty output for empty input. All but the last pass extra columns through. Null and
blank texts are filtered out by the first stage; the others keep them, and packing encodes each as a single EOS token.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.llm.corpus import read_table
from wireloom.llm.decontamination import drop_contaminated
from wireloom.llm.line_dedup import drop_repeated_lines
from wireloom.llm.near_duplicates import drop_near_duplicates
from wireloom.llm.packing import pack_documents
from wireloom.llm.quality import filter_by_quality
from wireloom.llm.tokens import Vocabulary
from wireloom.session import build_session
from wireloom.workspace import ScratchSpace, materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using highly rated documents as the target distribution."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line with up to two edits, and drop documents that lose every line."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them in order into 1,024-token sequences, returning one row per document piece."""
    return pack_documents(docs, Vocabulary(spark))


STAGES = [
    ("quality", select_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    *filter_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark, "corpus-pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
            scratch.discard(*previous_outputs)
            previous_outputs = [docs]
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
