"""Approximate nearest neighbour search by cosine similarity, using a two-level inverted file (IVF) index.

Cell centres are hosts sampled by hash, so cells are small where hosts are dense. Of the n cell centres, sqrt(n) also
serve as region centres. Each host is indexed in the nearest cell of its nearest region.

Each host first searches its own cell. The distance to the k-th neighbour found there bounds the search radius,
and the host then probes every region and cell whose boundary lies within a fraction of that distance.

Python workers process a bounded number of hosts at a time and only assign cell IDs. Spark explodes the rows per cell.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from wireloom.operators.joins import explode_salts, assign_salt
from wireloom.operators.ordering import with_global_row_number
from wireloom.small_tables import create_local_table
from wireloom.workspace import (
    checkpointed,
    checkpoint_and_aggregate,
    materialize,
    get_partition_count,
)

logger = logging.getLogger(__name__)

MEMBERS_PER_CELL = 128
MEMBERS_PER_TASK = 4096
QUERIES_PER_TASK = 50_000
_MATMUL_BATCH_ROWS = 512
_NEIGHBOUR_SCHEMA = "entity string, neighbour string, similarity double"
_HOST_COLUMNS = ["entity", "unit", "reach", "to_beat", "home"]
_ASSIGNMENT_SCHEMA = "entity string, unit array<double>, reach double, to_beat double, home bigint, cells array<bigint>"


def _iter_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    return (
        batch
        for batch in table.combine_chunks().to_batches(_MATMUL_BATCH_ROWS)
        if len(batch)
    )


def _unit_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["unit"])
        .to_numpy(zero_copy_only=False)
        .reshape(len(rows), -1)
    )


def _find_probe_cells(
    hosts: pa.Table, centres: np.ndarray, cell_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield hosts with the ``cells`` to probe: the nearest, plus any whose boundary with it is within ``reach``."""
    for batch in _iter_batches(hosts):
        similarities = _unit_vector_matrix(batch) @ centres.T
        nearest = similarities.argmax(axis=1)
        centre_distances = np.sqrt(np.maximum(2 - 2 * centres[nearest] @ centres.T, 0))
        mask = (
            similarities.max(axis=1, keepdims=True) - similarities
            < batch["reach"].to_numpy()[:, None] * centre_distances
        )
        mask[np.arange(len(batch)), nearest] = True
        offsets = pa.array(np.append(0, mask.sum(axis=1).cumsum()), pa.int32())
        cells = pa.ListArray.from_arrays(
            offsets, pa.array(cell_ids[np.nonzero(mask)[1]], pa.int64())
        )
        yield batch.select(_HOST_COLUMNS).append_column("cells", cells)


def _explode_cells(assignments: DataFrame) -> DataFrame:
    return assignments.select(*_HOST_COLUMNS, F.explode("cells").alias("cell"))


def _assign_cells(hosts: pa.Table, centres: pa.Table) -> pa.Table:
    if not len(hosts):
        return pa.table({})
    return pa.Table.from_batches(
        _find_probe_cells(
            hosts, _unit_vector_matrix(centres), centres["home"].to_numpy()
        )
    )


def _search_cell(count: int, queries: pa.Table, members: pa.Table) -> pa.Table:
    """Return each query's most similar members, excluding self-matches and similarities at or below ``to_beat``."""
    if not len(queries) or not len(members):
        return pa.table({})
    member_vectors = _unit_vector_matrix(members)
    results = []
    k = min(count + 1, len(members))
    for batch in _iter_batches(queries):
        similarities = _unit_vector_matrix(batch) @ member_vectors.T
        top_indices = np.argpartition(similarities, -k, axis=1)[:, -k:]
        top_scores = np.take_along_axis(similarities, top_indices, axis=1).clip(max=1.0)
        row_idx, col_idx = np.nonzero(top_scores > batch["to_beat"].to_numpy()[:, None])
        entities = batch["entity"].take(row_idx), members["entity"].take(
            top_indices[row_idx, col_idx]
        )
        pairs = pa.table(
            {
                "entity": entities[0],
                "neighbour": entities[1],
                "similarity": top_scores[row_idx, col_idx],
            }
        )
        results.append(pairs.filter(pc.not_equal(*entities)))
    return pa.concat_tables(results)


def _top_k(candidates: DataFrame, count: int) -> DataFrame:
    window = Window.partitionBy("entity").orderBy(F.desc("similarity"), "neighbour")
    return candidates.withColumn("neighbour_rank", F.row_number().over(window)).where(
        F.col("neighbour_rank") <= count
    )


def _cogroup_tiles(
    queries: DataFrame, members: DataFrame, grid_sizes: DataFrame
) -> PandasCogroupedOps:
    """Cogroup each ``cell``'s queries and members in a salted grid of ``rows`` by ``columns`` from ``grid_sizes``."""
    tile_keys = ["cell", "row", "column"]

    def group_by_tile(df: DataFrame, salt_axis: str, replica_axis: str) -> GroupedData:
        salted = df.join(grid_sizes, "cell").withColumn(
            salt_axis, assign_salt(F.col(f"{salt_axis}s"), "entity")
        )
        replicas = salted.withColumn(
            replica_axis, explode_salts(F.col(f"{replica_axis}s"))
        ).select(*df.columns, *tile_keys[1:])
        # Both sides share the same lineage, so re-alias the columns to avoid ambiguous references.
        return (
            replicas.toDF(*replicas.columns)
            .repartition(get_partition_count(df.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
        )

    return group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(members, "column", "row")
    )


def _assign_regions(hosts: DataFrame, regions: Broadcast) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_probe_cells(
                pa.Table.from_batches([batch]),
                regions.value,
                np.arange(len(regions.value)),
            )

    return _explode_cells(hosts.mapInArrow(assign_batches, _ASSIGNMENT_SCHEMA))


def _route_to_cells(
    hosts: DataFrame, regions: Broadcast, centres: DataFrame, hosts_per_task: int
) -> DataFrame:
    """Return one row per host and ``cell`` within its search radius, considering only the centres in its regions."""
    queries = checkpointed(_assign_regions(hosts, regions))
    grid_sizes = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / hosts_per_task).alias("rows"), F.lit(1).alias("columns")
    )
    return checkpointed(
        _explode_cells(
            _cogroup_tiles(queries, centres, grid_sizes).applyInArrow(
                _assign_cells, _ASSIGNMENT_SCHEMA
            )
        )
    )


def _build_cell_index(
    hosts: DataFrame,
    regions: Broadcast,
    centres: DataFrame,
    min_cell_size: int,
    hosts_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each host to a ``cell``, and return the assignments and the remaining centres.

    A cell with fewer than ``min_cell_size`` hosts cannot bound their search radius, so it is pruned unless its centre
    is also a region centre. Only hosts in pruned cells are reassigned, since all others keep their nearest centre.
    """
    assignments = _route_to_cells(hosts, regions, centres, hosts_per_task)
    cell_sizes = (
        assignments.where(F.col("cell") >= len(regions.value)).groupBy("cell").count()
    )
    pruned = materialize(
        cell_sizes.where(F.col("count") < min_cell_size).select("cell"),
        "dissolved-cells",
    )
    if pruned.isEmpty():
        return assignments, centres
    centres = checkpointed(centres.join(pruned.toDF("home"), "home", "left_anti"))
    reassigned = _route_to_cells(
        assignments.join(pruned, "cell", "left_semi").drop("cell"),
        regions,
        centres,
        hosts_per_task,
    )
    return (
        checkpointed(
            assignments.join(pruned, "cell", "left_anti").unionByName(reassigned)
        ),
        centres,
    )


def _limit_duplicate_profiles(points: DataFrame, count: int) -> DataFrame:
    """Keep at most ``count`` hosts per profile. Duplicates tie in every search, so indexing more adds nothing."""
    duplicate_rank = F.row_number().over(Window.partitionBy("unit").orderBy("entity"))
    return points.withColumn("copy", duplicate_rank).where(F.col("copy") <= count)


def nearest_neighbours(
    profiles: DataFrame,
    count: int = 5,
    thoroughness: float = 0.4,
    members_per_cell: int = MEMBERS_PER_CELL,
    members_per_task: int = MEMBERS_PER_TASK,
    searchers_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return each ``entity``'s ``count`` nearest neighbours by ``profile``, ranked by exact cosine similarity.

    A ``thoroughness`` of 1 gives full recall. Neighbours rarely lie directly across a cell boundary, so the default
    misses only a few percent, regardless of the number of hosts. Large cells are split into blocks of members and
    queries, so that no task exceeds ``members_per_task`` or ``searchers_per_task``.
    """
    spark = profiles.sparkSession
    norm = F.sqrt(F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x * x))
    with_norms = checkpointed(
        profiles.select("entity", "profile", norm.alias("length"))
    )
    initial_state = {
        "reach": F.lit(0.0),
        "to_beat": F.lit(-2.0),
        "home": F.lit(-1).cast("bigint"),
    }
    points = with_norms.select(
        "entity", F.transform("profile", lambda x: x / F.col("length")).alias("unit")
    )
    points = points.withColumns(initial_state)
    indexed, distinct_count = checkpoint_and_aggregate(
        _limit_duplicate_profiles(points, count + 1), F.count_if(F.col("copy") == 1)
    )
    output_columns = ["entity", "neighbour_rank", "neighbour", "similarity"]
    if not distinct_count:
        return _top_k(create_local_table(spark, [], _NEIGHBOUR_SCHEMA), count).select(
            *output_columns
        )

    cell_count = math.ceil(distinct_count / members_per_cell)
    hash_ranked = with_global_row_number(
        indexed.where("copy = 1").drop("copy", "home"),
        [F.xxhash64("entity"), "entity"],
        "home",
    )
    region_centres = hash_ranked.where(F.col("home") < math.sqrt(cell_count))
    regions = spark.sparkContext.broadcast(
        np.array([row.unit for row in region_centres.orderBy("home").collect()])
    )
    other_centres = hash_ranked.where(
        (F.col("home") >= math.sqrt(cell_count)) & (F.col("home") < cell_count)
    )
    centres = checkpointed(
        _assign_regions(other_centres, regions).unionByName(
            region_centres.withColumn("cell", F.col("home"))
        )
    )

    assignments, centres = _build_cell_index(
        points, regions, centres, count + 1, searchers_per_task
    )
    members = assignments.join(indexed, "entity", "left_semi").select(
        "entity", "unit", "cell"
    )

    def search(queries: DataFrame) -> DataFrame:
        sizes = (
            members.groupBy("cell")
            .agg(F.count("*").alias("size"))
            .join(queries.groupBy("cell").count(), "cell")
        )
        sizes, comparisons = checkpoint_and_aggregate(
            sizes, F.sum(F.col("size") * F.col("count"))
        )
        logger.info("comparing %d pairs of hosts", comparisons or 0)
        grid = F.ceil(F.col("count") / searchers_per_task), F.ceil(
            F.col("size") / members_per_task
        )
        tiles = _cogroup_tiles(
            queries,
            members,
            sizes.select("cell", *grid).toDF("cell", "rows", "columns"),
        )
        return tiles.applyInArrow(
            lambda left, right: _search_cell(count, left, right), _NEIGHBOUR_SCHEMA
        )

    initial_neighbours = checkpointed(_top_k(search(assignments), count))
    kth_neighbours = initial_neighbours.where(F.col("neighbour_rank") == count).select(
        "entity", "similarity"
    )
    # The few hosts whose cell is still too small fall back to an exhaustive search.
    search_radius = F.coalesce(
        thoroughness * F.sqrt(2 - 2 * F.col("similarity")), F.lit(2.0)
    )
    bounded_queries = assignments.join(kth_neighbours, "entity", "left").select(
        "entity",
        "unit",
        search_radius.alias("reach"),
        F.nvl("similarity", "to_beat").alias("to_beat"),
        F.col("cell").alias("home"),
    )
    probes = _route_to_cells(
        bounded_queries, regions, centres, searchers_per_task
    ).where(F.col("cell") != F.col("home"))
    return _top_k(
        initial_neighbours.drop("neighbour_rank").union(search(probes)), count
    ).select(*output_columns)
