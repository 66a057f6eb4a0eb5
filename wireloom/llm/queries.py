"""Named queries that run each operator on the text tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.llm.corpus import read_table
from wireloom.llm.decontamination import summarise_contamination, find_verbatim_matches
from wireloom.llm.line_dedup import remove_repeated_lines
from wireloom.llm.minhash import SimilarityConfig
from wireloom.llm.near_duplicates import find_near_duplicate_groups
from wireloom.llm.packing import pack_documents
from wireloom.llm.personal_data import ENTITY_KINDS, find_personal_data
from wireloom.llm.quality import resample_by_quality
from wireloom.llm.repeats import remove_repeated_strings
from wireloom.llm.tokens import Vocabulary
from wireloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85 percent similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, using high-quality documents as the target."""
    return resample_by_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that match benchmark text, with a digest of the matched item ids."""
    matches = find_verbatim_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return summarise_contamination(matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using a rule or the models trained on rule-labelled URLs."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that are within two edits of an earlier line."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary(spark)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in repeated 200-byte substrings, with a digest of the remaining bytes."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.array_size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of personal data and revealing terms, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
