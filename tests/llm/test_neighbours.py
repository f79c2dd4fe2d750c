import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridpanel.llm import queries, sql
from gridpanel.llm.common.arrays import TopK
from gridpanel.llm.neighbours import (
    RELAXATION,
    RegionPartitioner,
    find_nearest_neighbours,
)
from gridpanel.llm.vantage_tree import VantagePointTree
from gridpanel.operators.rows import create_local_df
from tests.helpers import assert_same_rows, bag
from tests.llm.samples import EDGE_CASE_VECTORS, run_reference_sql, column, embeddings


def brute_force_knn(points, query_id, k):
    distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
    nearest = [
        n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
    ][:k]
    return [(query_id, rank, n, distances[n]) for rank, n in enumerate(nearest, 1)]


@pytest.mark.parametrize("sample_values", [0, 1 << 22])
def test_relaxation_one_is_exact_across_shards_and_blocks_with_many_ties(
    spark, sample_values
):
    points = np.random.default_rng(16).integers(1, 7, (900, 3)).astype(float)
    points[::3] = points[0]
    df = embeddings(spark, points.tolist())
    options = {"leaf_size": 8, "shard_values": 700, "block_values": 100}
    options["sample_values"] = sample_values
    actual = find_nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), 7, relaxation=1, **options
    )
    assert bag(actual) == bag(
        row
        for query_id in range(0, 900, 10)
        for row in brute_force_knn(points, query_id, 7)
    )


def test_clustered_queries_route_to_few_regions_containing_all_neighbours(spark):
    rng = np.random.default_rng(18)
    points = rng.normal(size=(60, 8))[rng.integers(60, size=8000)] + rng.normal(
        0, 0.02, (8000, 8)
    )
    df = embeddings(spark, points.tolist()).toDF("id", "vector")
    partitioner = RegionPartitioner(df, region_values=1000, sample_values=1 << 20)
    region_ids = [
        region_id for (region_id,) in column(partitioner.place(df), "regions")
    ]
    routes = column(partitioner.route(df.filter("id % 50 = 0"), 10), "regions")
    assert len(set(region_ids)) == 64 and np.mean([len(route) for route in routes]) < 10
    for query_id, route in zip(range(0, 8000, 50), routes, strict=True):
        assert len(route) == len(set(route))
        assert {
            region_ids[vec_id]
            for _, _, vec_id, _ in brute_force_knn(points, query_id, 10)
        } <= set(route)


@pytest.mark.parametrize("dimensions", [6, 64])
def test_higher_relaxation_prunes_more_within_approximation_bound(dimensions):
    points = np.random.default_rng(17).normal(size=(6000, dimensions))
    tree = VantagePointTree(np.arange(6000), points, 32)
    query_ids = np.arange(0, 6000, 50)
    ground_truth = np.array(
        [brute_force_knn(points, query_id, 10) for query_id in query_ids]
    )
    search_costs, recall = [], []
    for relaxation in (1, RELAXATION, 8, 30):
        top_k = TopK(len(query_ids), 10)
        search_costs.append(
            tree.search(query_ids, points[query_ids], relaxation, top_k)
        )
        recall.append(
            (top_k.items[:, :, None] == ground_truth[:, None, :, 2]).any(axis=2).mean()
        )
        assert (top_k.costs <= relaxation * ground_truth[:, :, 3]).all()
    assert search_costs[0] >= search_costs[1] > search_costs[2] > search_costs[3]
    assert recall[0] == 1 and recall[1] >= 0.9


def test_handles_edge_case_vectors_few_candidates_duplicate_ids_and_column_collisions(
    spark,
):
    rows = [
        *enumerate(EDGE_CASE_VECTORS),
        (10, [3.0, 0.0]),
        (10, [3.0, 0.0]),
        (11, [0.0, 4.0]),
    ]
    rows += [(None, [3.0, 0.1]), (12, [3.0, 0.0, 0.0])]
    df = create_local_df(spark, rows, "vec_id long, embedding array<float>")
    df = df.withColumns({name: lit("x") for name in ("id", "rank", "score", "shard")})
    assert bag(find_nearest_neighbours(df, df)) == bag(
        [(10, 1, 11, 5.0), (11, 1, 10, 5.0)]
    )
    assert find_nearest_neighbours(df.limit(0), df).collect() == []
    assert find_nearest_neighbours(df, df.limit(0)).collect() == []


def test_exact_search_matches_reference_sql_and_query_meets_recall_target(
    spark, sample_dir
):
    exact = run_reference_sql(sql.EXACT_NEAREST_EMBEDDINGS, sample_dir)
    vectors = queries.read_table(spark, sample_dir, "embeddings")
    assert_same_rows(
        find_nearest_neighbours(
            vectors, vectors.filter("vec_id % 100 = 0"), relaxation=1
        ),
        exact,
    )
    actual = bag(
        queries.nearest_embeddings(spark, sample_dir).select("query_id", "vec_id")
    )
    expected = bag(zip(exact["query_id"].to_pylist(), exact["vec_id"].to_pylist()))
    assert (actual & expected).total() >= 0.9 * expected.total()
