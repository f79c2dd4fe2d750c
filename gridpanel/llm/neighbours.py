"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard.

A tree built on a bounded sample partitions the space into regions. Each region is one shard, or
several if it is large. A query's neighbours in the sample give an upper bound on the distance to
its true neighbours, so the query is routed only to regions within that distance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gridpanel.llm.common.arrays import TopK, to_list_array
from gridpanel.llm.common.frames import broadcast_if_small
from gridpanel.llm.common.tasks import Shared
from gridpanel.llm.common.vectors import (
    iter_matrices_by_dimension,
    deduplicate_vectors_by_id,
)
from gridpanel.llm.vantage_tree import QUERIES_PER_TRAVERSAL, VantagePointTree
from gridpanel.sources.scratch import materialize, working_tables

RELAXATION = 1.5
MIN_REGIONS = 4
MAX_REGIONS = 2048
SAMPLES_PER_REGION = 32

# Maps (tree, ids, vectors) to (per-vector list offsets, flattened region ids).
type Placement = Callable[
    [VantagePointTree, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = RELAXATION,
    leaf_size: int = 64,
    shard_values: int = 1 << 22,
    block_values: int = 1 << 22,
    sample_values: int = 1 << 22,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows as ``query_id``, ``rank``, id and ``score``.

    A subtree is pruned when ``relaxation`` times its distance lower bound exceeds the distance to
    the current k-th neighbour. A value of 1 gives an exact search; otherwise each result is at most
    ``relaxation`` times as far as the true neighbour of the same rank. The score is the exact
    double-precision distance, ties go to the smaller id, and the row with the query's own integer
    id is excluded.

    Every row is indexed; only the region boundaries are fitted on a sample, of at most
    ``sample_values`` vector components. Each task builds the tree for one shard (up to about
    ``shard_values`` components) and searches it for one query block (up to about ``block_values``).

    Corpus rows and queries are dropped if the id is null, or the vector is null, empty, all zeros
    or has a null or non-finite component. Both are deduplicated by id, keeping the smallest valid
    vector. Only vectors of the same dimension are compared, and other columns are ignored. The
    result is empty if either input is empty.
    """
    if min(k, relaxation, leaf_size) < 1:
        raise ValueError("k, the relaxation and the leaf size must be at least 1")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        top_k = TopK(len(block), k)
        query_ids = block["id"].to_numpy()
        if len(shard) and len(block):
            shard = shard.sort_by("id")
            [(_, points)], [(_, query_vectors)] = iter_matrices_by_dimension(
                shard["vector"]
            ), iter_matrices_by_dimension(block["vector"])
            tree = VantagePointTree(shard["id"].to_numpy(), points, leaf_size)
            tree.search(query_ids, query_vectors, relaxation, top_k)
        query_idx, slot_idx = np.nonzero(np.isfinite(top_k.costs))
        columns = (
            query_ids[query_idx],
            top_k.items[query_idx, slot_idx],
            top_k.costs[query_idx, slot_idx],
        )
        return pa.table(columns, ["query_id", "id", "score"])

    def clean_vectors(df: DataFrame) -> DataFrame:
        return deduplicate_vectors_by_id(df, id_column, vector_column).dropna(
            subset="vector"
        )

    with working_tables() as store:
        points = store(clean_vectors(corpus))
        partitioner = RegionPartitioner(points, shard_values, sample_values)
        assigned_points = partitioner.place(points)
        routed_queries = store(partitioner.route(clean_vectors(queries), k))
        shard_counts = _count_region_partitions(assigned_points, shard_values, "shards")
        grid = shard_counts.join(
            _count_region_partitions(routed_queries, block_values, "blocks"),
            ["length", "region"],
        )
        grid = broadcast_if_small(store(grid))

        group_keys = "length", "region", "shard", "block"
        grouped_points = _replicate_to_grid(
            assigned_points, grid, "shard", "block"
        ).groupBy(*group_keys)
        cogrouped = grouped_points.cogroup(
            _replicate_to_grid(routed_queries, grid, "block", "shard").groupBy(
                *group_keys
            )
        )
        rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
        return materialize(
            cogrouped.applyInArrow(search_shard, "query_id long, id long, score double")
            .select("query_id", rank.alias("rank"), col("id").alias(id_column), "score")
            .filter(col("rank") <= k)
        )


class RegionPartitioner:
    """Partitions the vector space by the leaves of a tree built on a sample.

    There is one tree per vector dimension. Vectors of a dimension missing from the sample are all
    assigned to a single region.
    """

    def __init__(
        self, points: DataFrame, region_values: int, sample_values: int
    ) -> None:
        total_values, max_dim = points.agg(
            F.sum(size("vector")), F.max(size("vector"))
        ).first()
        num_regions = min(
            max(math.ceil((total_values or 0) / region_values), MIN_REGIONS),
            MAX_REGIONS,
        )
        sample_size = min(
            num_regions * SAMPLES_PER_REGION, sample_values // (max_dim or 1)
        )
        sample = (
            points.orderBy(xxhash64("id"), "id")
            .limit(sample_size)
            .toArrow()
            .sort_by("id")
        )
        ids = sample["id"].to_numpy()
        trees = {
            matrix.shape[1]: VantagePointTree(
                ids[positions], matrix, SAMPLES_PER_REGION
            )
            for positions, matrix in iter_matrices_by_dimension(sample["vector"])
        }
        self._trees = Shared(points.sparkSession, trees)

    def place(self, points: DataFrame) -> DataFrame:
        """Add ``regions``, a single-element array holding the region that contains each vector."""
        return self._with_regions(
            points,
            lambda tree, ids, matrix: (np.arange(len(ids) + 1), tree.leaves_of(matrix)),
        )

    def route(self, queries: DataFrame, k: int) -> DataFrame:
        """Add the ``regions`` that may contain any of each query's ``k`` nearest neighbours."""
        return self._with_regions(
            queries, lambda tree, ids, matrix: tree.leaves_near(ids, matrix, k)
        )

    def _with_regions(self, vectors: DataFrame, placement_fn: Placement) -> DataFrame:
        trees = self._trees

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), QUERIES_PER_TRAVERSAL):
                    yield from assign_slice(batch.slice(start, QUERIES_PER_TRAVERSAL))

        def assign_slice(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for positions, matrix in iter_matrices_by_dimension(batch["vector"]):
                rows = batch.take(positions)
                if tree := trees.value.get(matrix.shape[1]):
                    offsets, regions = placement_fn(tree, rows["id"].to_numpy(), matrix)
                else:
                    offsets = np.arange(len(rows) + 1)
                    regions = np.zeros(len(rows), np.int32)
                yield rows.append_column("regions", to_list_array(offsets, regions))

        schema = vectors.selectExpr("*", "array(0) as regions").schema
        return vectors.mapInArrow(assign_batches, schema.toNullable())


def _assign_regions(vectors: DataFrame) -> DataFrame:
    length = size("vector").alias("length")
    region = explode("regions").alias("region")
    return vectors.select("id", "vector", length, region)


def _count_region_partitions(
    vectors: DataFrame, values_per_partition: int, output_column: str
) -> DataFrame:
    """Return the number of partitions needed for each region's vectors."""
    num_partitions = ceil(F.sum("length") / values_per_partition).alias(output_column)
    return _assign_regions(vectors).groupBy("length", "region").agg(num_partitions)


def _replicate_to_grid(
    vectors: DataFrame, grid: DataFrame, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash-partition each region's vectors on one grid axis and replicate them along the other."""
    partition_columns = {
        hash_axis: pmod(xxhash64("id"), col(f"{hash_axis}s")),
        replica_axis: explode(sequence(lit(0), col(f"{replica_axis}s") - 1)),
    }
    replicated = (
        _assign_regions(vectors)
        .join(grid, ["length", "region"])
        .withColumns(partition_columns)
    )
    return replicated.drop("shards", "blocks")
