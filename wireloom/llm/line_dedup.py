"""Remove exact and near-duplicate lines across a corpus using only Spark SQL functions.

This is a partition-based similarity join (Pass-Join; Li et al., 2011). Each line is indexed by ``max_edits + 1``
disjoint segments, so ``max_edits`` edits leave at least one intact. Each line probes the index with the substrings that
could be a segment of a line of similar length. Candidates are verified by banded bit-parallel edit distance.

Candidate generation shuffles only hashes, and text is fetched only for candidates. Hot buckets are not expanded into
all pairs: their lines are compared with the bucket's first line, and those still unmatched go through a secondary index
that subdivides each hot bucket. Pairs from that index are verified only if their bigram signatures are similar.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.llm.corpus import (
    distinct_documents,
    let,
    text_or_empty,
    filter_and_enrich,
)
from wireloom.llm.edit_distance import MAX_LIMIT, bounded_edit_distance
from wireloom.operators.joins import explode_salts, join_lookup, assign_salt
from wireloom.operators.projection import with_pinned_column
from wireloom.workspace import ScratchSpace, materialize, get_partition_count

# Lines in the same length band are segmented identically. Bands are wider than MAX_LIMIT, so matching lines are always
# in the same or adjacent bands.
_MIN_BAND_WIDTH = 8
_PROBES_PER_SHARD = 512
_MAX_DELETIONS = 32


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Lines of at least ``min_chars`` code points match if within ``max_edits`` edits.

    Shorter lines allow proportionally fewer edits, rounded down, so "Yes" is not treated as a duplicate of "Yet".
    A segment shared by more than ``crowd`` lines is a hot bucket. This threshold affects performance, not results.
    """

    max_edits: int = 2
    min_chars: int = 16
    crowd: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_LIMIT or self.min_chars <= self.max_edits:
            raise ValueError(
                f"max_edits must lie between 0 and {MAX_LIMIT}, and min_chars be greater"
            )

    @property
    def shortest_edited(self) -> int:
        """Minimum line length at which an edit is allowed."""
        return math.ceil(self.min_chars / max(self.max_edits, 1))

    @property
    def short(self) -> int:
        """Length below which a line allows at most one edit and has few enough deletion variants to enumerate."""
        return min(
            math.ceil(2 * self.min_chars / max(self.max_edits, 1)), _MAX_DELETIONS
        )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _not_blank(text: Column) -> Column:
    return F.ltrim(text, F.lit(string.whitespace)) != ""


def _band(length: Column) -> Column:
    """Return the lower bound of a length's band. Shorter lines use narrower bands so segments cover most of a line."""
    width = _MIN_BAND_WIDTH * F.when(length < 64, 1).when(length < 128, 2).otherwise(4)
    return length - length % width


def _segment_keys(
    line: Column, length: Column, band: Column, config: LineDedupConfig
) -> Column:
    """Return a line's segment keys for a length band, followed by the keys for every possible segment shift.

    The first half of the segments is anchored at the start of the line and the rest at the end. In a matching pair,
    some segment i is intact with i edits before it and at most max_edits - i after it, which bounds its shift.
    """
    n_segments = config.max_edits + 1
    segment_length = (
        F.greatest(band, F.lit(config.shortest_edited)) / n_segments
    ).cast("int")
    aligned_keys, shifted_keys = [], []
    for segment in range(n_segments):
        max_shift = min(segment, config.max_edits - segment)
        start = (
            segment * segment_length
            if max_shift == segment
            else length - (n_segments - segment) * segment_length
        )
        for shift in range(-max_shift, max_shift + 1):
            key = F.xxhash64(
                band,
                F.lit(segment),
                F.substring(line, start + shift + 1, segment_length),
            )
            (shifted_keys if shift else aligned_keys).append(key)
    return F.array(*aligned_keys, *shifted_keys)


def _index_and_probe_keys(
    line: Column, length: Column, config: LineDedupConfig
) -> Column:
    """Return a line's ``max_edits + 1`` index keys, followed by its probe-only keys."""
    bands = F.array_distinct(
        F.array(*(_band(length + step * config.max_edits) for step in (0, -1, 1)))
    )
    keys = F.flatten(
        F.transform(bands, lambda band: _segment_keys(line, length, band, config))
    )
    return F.when(length >= config.shortest_edited, keys)


def _projection_keys(code_points: Column, max_edits: int) -> Column:
    """Return blocking keys such that lines within ``max_edits`` edits share at least one, wherever the edits occur.

    Characters are partitioned into 2 * max_edits + 2 classes. Each edit affects at most two classes, so both lines
    have identical character subsequences for at least two classes.
    """
    n_classes = 2 * max_edits + 2

    def hash_class(class_id: Column) -> Column:
        return F.xxhash64(
            class_id,
            F.filter(
                code_points, lambda code_point: code_point % n_classes == class_id
            ),
        )

    def hash_class_pairs(hashes: Column) -> Column:
        return F.array(
            *(
                F.xxhash64(hashes[i], hashes[j])
                for i, j in combinations(range(n_classes), 2)
            )
        )

    return let(F.transform(F.lit(list(range(n_classes))), hash_class), hash_class_pairs)


def _deletion_keys(code_points: Column) -> Column:
    """Hash a line and each of its single-character deletions. Lines within one edit share at least one key."""

    def hash_deletion(deleted_index: Column) -> Column:
        return F.xxhash64(
            F.filter(code_points, lambda _, index: index != deleted_index)
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.array_size(code_points)), hash_deletion)
    )


def _hot_bucket_subkeys(
    code_points: Column, hot_keys: Column, config: LineDedupConfig
) -> Column:
    """Return subkeys that subdivide a line's hot buckets such that matching lines still share a key.

    Short lines use deletion keys because their projections are not selective enough. Lines exactly at the length
    threshold get both kinds of key.
    """

    def combine_with_hot_keys(key: Column) -> Column:
        return F.transform(hot_keys, lambda hot_key: F.xxhash64(hot_key, key))

    length = F.array_size(code_points)
    projections = F.flatten(
        F.transform(
            _projection_keys(code_points, config.max_edits), combine_with_hot_keys
        )
    )
    return F.concat(
        F.when(length <= config.short, _deletion_keys(code_points)).otherwise(
            F.array()
        ),
        F.when(length >= config.short, projections).otherwise(F.array()),
    )


def _bigram_signature(code_points: Column) -> Column:
    """Return a 64-bit signature in which each character bigram flips one bit.

    An edit replaces at most two bigrams, so it changes at most four bits.
    """

    def get_bigram_bit(code_point: Column, index: Column) -> Column:
        bigram_hash = F.hash(code_point, F.get(code_points, index + 1))
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(bigram_hash, 64)
        )

    return F.aggregate(
        F.transform(code_points, get_bigram_bit),
        F.lit(0).cast("bigint"),
        lambda acc, bit: acc.bitwiseXOR(bit),
    )


def _get_first_occurrences(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the position (``place``), ``length`` and ``keys`` of the first occurrence of each distinct line."""
    line = F.col("line")
    lines = texts.select(
        "doc_id", F.posexplode(_split_lines()).alias("line_no", "line")
    ).filter(_not_blank(line))
    hashed_lines = with_pinned_column(lines, "length", F.length(line)).select(
        F.xxhash64(line).alias("digest_high"),
        F.xxhash64("length", line).alias("digest_low"),
        F.struct(
            F.struct("doc_id", "line_no").alias("place"),
            "length",
            _index_and_probe_keys(line, F.col("length"), config).alias("keys"),
        ).alias("occurrence"),
    )
    return (
        hashed_lines.groupBy("digest_high", "digest_low")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _shared_entries(keyed: DataFrame, indexed_keys: int | None = None) -> DataFrame:
    """Return one row per line and key that can yield a candidate pair, with the key's indexed line count as ``size``."""
    is_indexed = F.lit(True) if indexed_keys is None else F.col("rank") < indexed_keys
    entries = keyed.select("place", "length", F.posexplode("keys").alias("rank", "key"))
    entries = entries.select("place", "length", "key", is_indexed.alias("indexed"))
    buckets = entries.groupBy("key").agg(
        F.count("*").alias("visitors"), F.count_if("indexed").alias("size")
    )
    shared_buckets = buckets.filter((F.col("visitors") > 1) & (F.col("size") > 0)).drop(
        "visitors"
    )
    return join_lookup(entries, shared_buckets, ["key"])


def _with_earlier_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*(F.col(name).alias(f"earlier_{name}") for name in columns))


def _is_candidate_pair(config: LineDedupConfig) -> Column:
    has_similar_length = (
        F.abs(F.col("length") - F.col("earlier_length")) <= config.max_edits
    )
    return (
        (F.col("key") == F.col("earlier_key"))
        & (F.col("earlier_place") < F.col("place"))
        & has_similar_length
    )


def _is_near_duplicate(config: LineDedupConfig) -> Column:
    capped_length = F.least(
        F.length("line"), F.length("earlier_line"), F.lit(config.min_chars)
    )
    allowed_edits = capped_length * config.max_edits / config.min_chars
    return (
        bounded_edit_distance(F.col("line"), F.col("earlier_line"), config.max_edits)
        <= allowed_edits
    )


def _find_candidate_pairs(entries: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Pair each line with up to ``crowd`` earlier lines per key: all in a small bucket, or the first in a hot one."""
    indexed = entries.filter("indexed")
    is_hot = F.col("size") > config.crowd
    first_entries = (
        indexed.filter(is_hot)
        .groupBy("key")
        .agg(F.min(F.struct("place", "length")).alias("head"))
    )
    index = (
        indexed.filter(~is_hot)
        .select("key", "place", "length")
        .union(first_entries.select("key", "head.*"))
    )
    pairs = entries.join(
        _with_earlier_prefix(index, "key", "place", "length"),
        _is_candidate_pair(config),
    )
    return pairs.select("place", "earlier_place").distinct()


def _lookup_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each distinct ``place``."""
    positions_by_doc = positions.groupBy("place.doc_id").agg(
        F.collect_set("place").alias("places")
    )
    line_structs = let(
        _split_lines(),
        lambda lines: F.transform(
            "places",
            lambda pos: F.struct(
                pos.alias("place"), lines[pos["line_no"]].alias("line")
            ),
        ),
    )
    return texts.join(positions_by_doc, "doc_id").select(F.inline(line_structs))


def _find_hot_bucket_duplicates(
    lines: DataFrame,
    known_duplicates: DataFrame,
    config: LineDedupConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find lines not in ``known_duplicates`` that match an earlier line in one of their hot buckets.

    The semi join stops at the first match for each probe.
    """
    n_partitions = get_partition_count(lines.sparkSession)
    code_points = F.col("points")
    code_points_expr = F.transform(F.split("line", ""), lambda char: F.ascii(char))
    line_features = with_pinned_column(
        lines.repartition(n_partitions, "place"), "points", code_points_expr
    ).select(
        "place",
        "line",
        F.length("line").alias("length"),
        _bigram_signature(code_points).alias("signature"),
        _hot_bucket_subkeys(code_points, F.col("crowds"), config).alias("keys"),
    )
    keyed = scratch.keep(line_features)
    entries = scratch.keep(
        _shared_entries(keyed).join(keyed.select("place", "line", "signature"), "place")
    )
    n_shards = F.least(F.ceil(F.col("size") / _PROBES_PER_SHARD), F.lit(n_partitions))
    probes = entries.join(known_duplicates, "place", "anti").withColumn(
        "shard", assign_salt(n_shards, "place")
    )
    index = _with_earlier_prefix(
        entries.withColumn("shard", explode_salts(n_shards)), *probes.columns
    )
    hamming_distance = F.bit_count(
        F.col("signature").bitwiseXOR(F.col("earlier_signature"))
    )
    is_candidate = (
        (F.col("shard") == F.col("earlier_shard"))
        & (hamming_distance <= 4 * config.max_edits)
        & _is_candidate_pair(config)
    )
    return (
        probes.repartition(n_partitions, "shard", "key")
        .join(index, is_candidate & _is_near_duplicate(config), "semi")
        .select("place")
    )


def _find_near_duplicate_lines(
    first_occurrences: DataFrame,
    texts: DataFrame,
    config: LineDedupConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the positions of distinct lines that are within the allowed edit distance of an earlier line."""
    entries = scratch.keep(_shared_entries(first_occurrences, config.max_edits + 1))
    candidates = scratch.keep(_find_candidate_pairs(entries, config))
    hot_entries = entries.filter(F.col("size") > config.crowd)
    positions = hot_entries.select("place").union(
        candidates.select(F.explode(F.array("place", "earlier_place")))
    )
    lines = scratch.keep(_lookup_line_text(positions, texts))
    pairs = candidates.join(
        _with_earlier_prefix(lines, "place", "line"), "earlier_place"
    ).join(lines, "place")
    duplicates = scratch.keep(pairs.filter(_is_near_duplicate(config)).select("place"))
    hot_keys = hot_entries.groupBy("place").agg(F.collect_set("key").alias("crowds"))
    return duplicates.union(
        _find_hot_bucket_duplicates(
            lines.join(hot_keys, "place"), duplicates, config, scratch
        )
    )


def _get_retained_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each document's count of first-occurrence lines (``n_distinct``) and retained line numbers (``kept``).

    Documents with no first-occurrence lines are omitted.
    """
    texts = docs.select("doc_id", "text")
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        first_occurrences = scratch.keep(_get_first_occurrences(texts, config))
        near_duplicates = _find_near_duplicate_lines(
            first_occurrences, texts, config, scratch
        )
        flagged_lines = first_occurrences.select(
            "place.*", F.lit(True).alias("first")
        ).union(near_duplicates.select("place.*", F.lit(False)))
        distinct_line_nos, duplicate_line_nos = (
            F.collect_list(F.when(F.col("first") == flag, F.col("line_no")))
            for flag in (True, False)
        )
        per_document = flagged_lines.groupBy("doc_id").agg(
            F.sort_array(F.array_except(distinct_line_nos, duplicate_line_nos)).alias(
                "kept"
            ),
            F.count_if("first").alias("n_distinct"),
        )
        return materialize(per_document, "kept-lines")


def _remaining_text(kept: Column) -> Column:
    """Rebuild a document's text from its blank lines and the line numbers in ``kept``, which must be ascending."""

    def build_mask_segment(line_no: Column, index: Column) -> Column:
        n_skipped = line_no - F.coalesce(F.get(kept, index - 1), F.lit(-1)) - 1
        return F.array_append(F.array_repeat(F.lit(False), n_skipped), True)

    def filter_lines(keep_mask: Column) -> Column:
        return F.filter(
            _split_lines(),
            lambda line, line_no: F.get(keep_mask, line_no) | ~_not_blank(line),
        )

    return F.array_join(
        let(F.flatten(F.transform(kept, build_mask_segment)), filter_lines), "\n"
    )


def _text_and_counts(facts: Column) -> dict[str, Column]:
    n_lines = F.coalesce(F.array_size(F.filter(_split_lines(), _not_blank)), F.lit(0))
    n_distinct = F.coalesce(facts["n_distinct"], F.lit(0))
    n_kept = F.coalesce(F.array_size(facts["kept"]), F.lit(0))
    return {
        "text": _remaining_text(facts["kept"]),
        "n_lines": n_lines.cast("bigint"),
        "n_exact_repeats": n_lines - n_distinct,
        "n_near_repeats": n_distinct - n_kept,
    }


def remove_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id`` and line number, so duplicates within a document are removed
    too. Blank lines are always kept and are not counted. Adds or replaces ``n_lines``, ``n_exact_repeats`` and
    ``n_near_repeats``; all other columns are preserved. Null text stays null, and lines are compared without
    truncation. Null and duplicate IDs are handled by :func:`distinct_documents`.
    """
    docs = distinct_documents(docs)
    return filter_and_enrich(docs, _get_retained_lines(docs, config), _text_and_counts)


def drop_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but omit the counts and drop documents that lose all non-blank lines."""
    docs = distinct_documents(docs)
    return filter_and_enrich(
        docs,
        _get_retained_lines(docs, config),
        lambda facts: {"text": _remaining_text(facts["kept"])},
        keep=lambda facts: (F.array_size(facts["kept"]) > 0)
        | ~_not_blank(text_or_empty()),
    )
