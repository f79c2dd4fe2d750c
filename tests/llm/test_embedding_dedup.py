import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from gridpanel.llm import queries, sql
from gridpanel.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from gridpanel.operators.rows import create_local_df
from tests.helpers import assert_same_rows, bag
from tests.llm.samples import (
    EDGE_CASE_VECTORS,
    run_reference_sql,
    components,
    embeddings,
)


def make_clustered_vectors():
    """Generate noise, a tight cluster, a near-threshold cluster, exact duplicates and a chain."""
    rng = np.random.default_rng(14)
    noise, (tight, loose) = rng.normal(size=(300, 24)), rng.normal(size=(2, 24))
    arc = np.zeros((8, 24))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(8) * 0.4), np.sin(np.arange(8) * 0.4)
    clusters = tight + 0.1 * rng.normal(size=(200, 24)), loose + 0.33 * rng.normal(
        size=(50, 24)
    )
    return rng.permutation(
        np.vstack([noise, *clusters, arc, noise[:20], 3 * noise[:5], clusters[0][:9]])
    )


def test_matches_brute_force_with_buckets_split_into_tiles(spark):
    vectors = make_clustered_vectors()
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    roots, degrees = components(
        len(normalised), np.argwhere(np.triu(normalised @ normalised.T >= 0.9, 1))
    )
    expected = [(n, degrees[n], root, n == root) for n, root in enumerate(roots)]
    actual = find_near_duplicate_vectors(
        embeddings(spark, vectors.tolist()), miss_rate=1e-7, bucket_size=16
    )
    assert bag(actual) == bag(expected)


@pytest.mark.parametrize("buckets", [10, 10**5])
def test_miss_rate_at_similarity_threshold_is_within_bound(buckets):
    rng, num_pairs = np.random.default_rng(15), 4000
    base, orthogonal = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2)))[0].transpose(
        2, 0, 1
    )
    planes = Hyperplanes.sized(buckets, 0.9, 0.02, seed=0)
    sides = (base, 0.9 * base + math.sqrt(0.19) * orthogonal)
    num_matches = 0
    for a, b in zip(
        *(planes.signs(pa.array(side.tolist())).to_pylist() for side in sides)
    ):
        distance = (
            int.from_bytes(a["sketch"]) ^ int.from_bytes(b["sketch"])
        ).bit_count()
        if set(a["buckets"]) & set(b["buckets"]):
            num_matches += distance <= planes.max_sketch_distance
    assert num_matches / num_pairs > 0.97


def test_handles_edge_case_vectors_threshold_tie_duplicate_ids_and_column_collisions(
    spark,
):
    rows = [
        *enumerate(EDGE_CASE_VECTORS * 2),
        (None, [3.0, 1.0, 0.0]),
        (23, [3.0, 1.0]),
        (23, None),
    ]
    rows += [(20, [3.0, 1.0, 0.0])] * 2 + [
        (21, [3.0, 0.0, 1.0]),
        (22, [-3.0, -1.0, 0.0]),
    ]
    rows += [(24, [3e200, 1e200]), (25, [3e-200, 1e-200])]
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    df = df.withColumns({name: lit("x") for name in ("id", "vector", "kept")})
    expected = [(n, 0, n, True) for n in [*range(12), 22]] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    expected += [(n, 2, 23, n == 23) for n in (23, 24, 25)]
    assert bag(find_near_duplicate_vectors(df)) == bag(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tmp_path):
    df = embeddings(spark, [*make_clustered_vectors().tolist(), *EDGE_CASE_VECTORS])
    df = df.withColumn("embedding", col("embedding").cast("array<float>"))
    pq.write_table(df.toArrow(), tmp_path / "embeddings.parquet")
    expected = run_reference_sql(sql.EMBEDDING_DUPLICATES, str(tmp_path))
    assert_same_rows(queries.embedding_duplicates(spark, str(tmp_path)), expected)
