"""Near-duplicate document grouping using MinHash LSH, Bayesian pruning and exact Jaccard verification.

The full list of candidate pairs is never materialized. Candidates are compared within *tiles*, each pairing a bounded
set of ``left`` documents with a bounded set of ``right`` documents, in two rounds:

1. Compare every member of an LSH bucket with the bucket's pivot (its smallest ``doc_id``). This takes linear time
   and merges large groups of duplicates.
2. Compare the remaining members only if they are still in different groups. No edge that would change the connected
   components is skipped, and bucket sizes are not capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.analytics.graph import merge_components
from wireloom.llm.batches import (
    Columns,
    to_list_array,
    offsets_from_counts,
    map_batches,
    map_chunks,
    to_numpy,
    iter_groups,
)
from wireloom.llm.corpus import distinct_documents, exclude_documents
from wireloom.llm.minhash import SimilarityConfig, filter_candidate_pairs
from wireloom.operators.joins import explode_salts, join_lookup, assign_salt
from wireloom.workspace import ScratchSpace, materialize, get_partition_count

SHINGLES_PER_BLOCK = 2**18
# Minimum load a document contributes to a block, which bounds the number of pairs in a tile.
_MIN_LOAD = 1024


def _compute_sketches(similarity: SimilarityConfig, docs: pa.RecordBatch) -> Columns:
    shingle_sets = list(similarity.shingle_sets(docs["text"]))
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": to_list_array(
            similarity.signatures(shingle_sets).ravel(),
            np.arange(len(shingle_sets) + 1) * similarity.bands,
        ),
    }


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return each document that shares an LSH bucket, with the ``buckets`` in which it is not the ``pivot``."""
    band_keys = unique_sketches.select(
        "doc_id", F.posexplode("signature").alias("band", "key")
    )
    buckets = band_keys.groupBy("key", "band").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    shared = join_lookup(
        band_keys, buckets.where(F.col("pivot") < F.col("last")), ["key", "band"]
    )
    non_pivot_bucket = F.when(
        F.col("doc_id") != F.col("pivot"), F.struct("key", "band", "pivot")
    )
    return shared.groupBy("doc_id").agg(
        F.collect_list(non_pivot_bucket).alias("buckets")
    )


def _block_count(load: Column, doc_count: Column, shingles_per_block: int) -> Column:
    return F.least(F.ceil(load / shingles_per_block), doc_count).cast("int")


def _build_pivot_tiles(candidate_docs: DataFrame, shingles_per_block: int) -> DataFrame:
    """Build tiles that compare each pivot with the members of its buckets, one block of members per tile."""
    pivots = F.explode(F.array_union("buckets.pivot", F.array("doc_id"))).alias("pivot")
    members = candidate_docs.select("doc_id", "load", "signature", pivots)
    is_pivot = F.col("doc_id") == F.col("pivot")
    num_blocks = F.col("blocks")
    block_counts = (
        members.where(~is_pivot)
        .groupBy("pivot")
        .agg(_block_count(F.sum("load"), F.count("*"), shingles_per_block))
    )
    all_blocks = F.sequence(F.lit(0), num_blocks - 1)
    assigned_block = F.array(assign_salt(num_blocks, "doc_id"))
    block = F.explode(F.when(is_pivot, all_blocks).otherwise(assigned_block))
    return (
        join_lookup(members, block_counts.toDF("pivot", "blocks"), ["pivot"])
        .withColumn("block", block)
        .select(
            F.xxhash64("pivot", "block").alias("tile"),
            F.lit(0).alias("band"),
            "doc_id",
            F.col("doc_id").alias("leader"),
            is_pivot.alias("left"),
            (~is_pivot).alias("right"),
            "signature",
        )
    )


def _build_remaining_tiles(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, skipping pairs within the bucket's largest group."""
    bucket_cols = ["key", "band"]
    groups = members.groupBy(*bucket_cols, "leader").agg(
        F.sum("load").alias("load"), F.count("*").alias("size")
    )
    main_group = F.max(F.struct("load", "size", "leader"))
    block_counts = groups.groupBy(*bucket_cols).agg(
        main_group["leader"].alias("main"),
        _block_count(main_group["load"], main_group["size"], shingles_per_block).alias(
            "main_blocks"
        ),
        _block_count(
            F.sum("load") - main_group["load"],
            F.sum("size") - main_group["size"],
            shingles_per_block,
        ).alias("other_blocks"),
    )
    in_main = F.col("leader") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(in_main, other_blocks + assign_salt(main_blocks, "doc_id"))
    salted_members = join_lookup(
        members, block_counts.where(other_blocks > 0), bucket_cols
    ).select(
        "*",
        block.otherwise(assign_salt(other_blocks, "doc_id")).alias("block"),
        explode_salts(other_blocks + F.when(in_main, 0).otherwise(main_blocks)).alias(
            "partner"
        ),
    )
    return salted_members.select(
        F.xxhash64(
            *bucket_cols, F.least("block", "partner"), F.greatest("block", "partner")
        ).alias("tile"),
        "band",
        "doc_id",
        "leader",
        (F.col("block") <= F.col("partner")).alias("left"),
        (F.col("block") >= F.col("partner")).alias("right"),
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, signatures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's unique cross-group row pairs, excluding those that collide in an earlier band."""
    leaders = to_numpy(tile["leader"])
    is_left = to_numpy(tile["left"])
    dedup_mask = ~is_left | (leaders[:, None] < leaders)
    left, right = np.nonzero(
        is_left[:, None]
        & to_numpy(tile["right"])
        & (leaders[:, None] != leaders)
        & dedup_mask
    )
    earlier_bands = signatures[:, : tile["band"][0].as_py()]
    is_new_pair = (earlier_bands[left] != earlier_bands[right]).all(axis=1)
    return left[is_new_pair], right[is_new_pair]


def _prune_candidates(
    fewest_matches: list[tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each tile's documents in pairs that pass the Bayesian test. Left documents list their ``partners``."""
    for tile in iter_groups(batches, "tile"):
        signatures = to_numpy(tile["signature"].flatten()).reshape(len(tile), -1)
        left, right = filter_candidate_pairs(
            signatures, *_find_candidate_pairs(tile, signatures), fewest_matches
        )
        if len(left):
            paired_rows = np.union1d(left, right)
            partners = to_list_array(
                to_numpy(tile["doc_id"])[right],
                np.searchsorted(left, np.append(paired_rows, len(tile))),
            )
            yield {
                name: tile[name].take(paired_rows)
                for name in ("tile", "doc_id", "leader")
            } | {"partners": partners}


def _find_tile_edges(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield edges between group leaders, verified by exact Jaccard similarity. Already connected pairs are skipped."""
    shingle_sets = list(similarity.shingle_sets(tile["text"]))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
    codes_by_row = np.split(codes, offsets_from_counts(sizes)[1:-1])
    in_current_doc = np.zeros(len(unique_shingles), bool)
    doc_ids = to_numpy(tile["doc_id"])
    leaders = to_numpy(tile["leader"]).copy()
    for row, partner_ids in enumerate(tile["partners"]):
        in_current_doc[codes_by_row[row]] = True
        for partner in np.searchsorted(doc_ids, to_numpy(partner_ids.values)).tolist():
            if leaders[partner] == leaders[row]:
                continue
            intersection_size = np.count_nonzero(in_current_doc[codes_by_row[partner]])
            if 100 * intersection_size >= similarity.percent * (
                sizes[row] + sizes[partner] - intersection_size
            ):
                yield leaders[row], leaders[partner]
                leaders[leaders == leaders[partner]] = leaders[row]
        in_current_doc[codes_by_row[row]] = False


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for tile in iter_groups(batches, "tile"):
        if edges := list(_find_tile_edges(similarity, tile)):
            yield dict(zip(("one", "other"), zip(*edges)))


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        get_partition_count(df.sparkSession), "tile"
    ).sortWithinPartitions("tile", "doc_id")


def _find_duplicate_edges(
    tiles: DataFrame, candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune pairs by signature and verify the rest. Text is shuffled only to tiles that still have candidate pairs."""
    filtered_candidates = map_batches(
        _repartition_by_tile(tiles),
        partial(_prune_candidates, similarity.fewest_matches()),
        "tile bigint, doc_id bigint, leader bigint, partners array<bigint>",
    )
    candidates_with_text = _repartition_by_tile(
        filtered_candidates.join(candidate_docs.select("doc_id", "text"), "doc_id")
    )
    return map_batches(
        candidates_with_text,
        partial(_verify_candidates, similarity),
        "one bigint, other bigint",
    )


def _find_connected_components(
    texts: DataFrame,
    unique_sketches: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_block: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the component ``leader`` of each document in ``unique_sketches`` that shares an LSH bucket."""
    colliding_docs = unique_sketches.join(
        _find_shared_buckets(unique_sketches), "doc_id"
    ).join(texts, "doc_id")
    candidate_docs = scratch.keep(
        colliding_docs.withColumn("load", F.greatest("n_shingles", F.lit(_MIN_LOAD)))
    )

    def run_merge_round(groups: DataFrame, tiles: DataFrame) -> DataFrame:
        merged = merge_components(
            groups.toDF("node", "leader"),
            _find_duplicate_edges(tiles, candidate_docs, similarity),
        )
        return scratch.keep(merged.toDF("doc_id", "leader"))

    groups = run_merge_round(
        candidate_docs.select("doc_id", "doc_id"),
        _build_pivot_tiles(candidate_docs, shingles_per_block),
    )
    members = candidate_docs.join(groups, "doc_id").select(
        "doc_id", "leader", "load", F.inline("buckets")
    )
    remaining_tiles = _build_remaining_tiles(members, shingles_per_block).join(
        candidate_docs.select("doc_id", "signature"), "doc_id"
    )
    return run_merge_round(groups, remaining_tiles)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Groups are the connected components of the near-duplicate graph. Each is identified by its smallest ``doc_id``,
    which is the document marked ``kept``. Text is tokenized on ASCII whitespace, with A-Z lowercased. Null, empty
    and blank texts have no shingles and never match. Long texts are not truncated. Null and duplicate ids are handled
    by :func:`distinct_documents`, and other columns are ignored.
    """
    texts = distinct_documents(docs.select(F.col("doc_id").cast("bigint"), "text"))
    schema = "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.keep(
            map_chunks(texts, partial(_compute_sketches, similarity), schema)
        )
        digest_groups = sketches.where(F.col("n_shingles") > 0).groupBy(
            "digest", "n_shingles"
        )
        first_per_digest = digest_groups.agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
        )
        unique_sketches = scratch.keep(first_per_digest)
        groups = _find_connected_components(
            texts,
            unique_sketches.drop("digest"),
            similarity,
            shingles_per_block,
            scratch,
        )
        component_ids = groups.groupBy("leader").agg(
            F.min("doc_id").alias("component_id")
        )
        component_by_digest = unique_sketches.join(
            join_lookup(groups, component_ids, ["leader"]), "doc_id", "left"
        ).select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
        component = F.coalesce("component_id", "doc_id")
        result = sketches.join(component_by_digest, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each group from :func:`find_near_duplicate_groups`, preserving all columns."""
    docs = distinct_documents(docs)
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).where(~F.col("kept"))
    )
