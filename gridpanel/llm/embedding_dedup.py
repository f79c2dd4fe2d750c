"""Find near-duplicate embeddings with random-hyperplane LSH, verified by exact cosine similarity.

Exact duplicates are collapsed first. Each hash table then buckets the vectors by the signs of a
few random projections. Only a 32-byte sketch of additional sign bits is shuffled to every table;
full vectors are sent only to the buckets where their sketch has a close match. Each link is
counted in the first table in which its two vectors collide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from gridpanel.llm.common.arrays import to_list_array, mix64, to_utf8_buffer
from gridpanel.llm.common.components import (
    group_exact_duplicates,
    fingerprint,
    assign_components,
)
from gridpanel.llm.common.frames import flatten_struct, anti_join_frequent_keys
from gridpanel.llm.common.tiles import summarise_clique_links, summarise_tile_links
from gridpanel.llm.common.vectors import (
    iter_matrices_by_dimension,
    deduplicate_vectors_by_id,
)
from gridpanel.sources.scratch import Store, materialize, working_tables

SKETCH_BITS = 256
# Maximum number of dense-group centres sent to the tasks; other groups are compared exhaustively.
MAX_CENTRES = 256


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    bucket_size: int = 256,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each integer id.

    Pairs below ``threshold`` are never linked, and a pair exactly at it is missed with probability
    at most ``miss_rate``, regardless of input size: the bits per table are chosen to leave about
    ``bucket_size`` unrelated vectors per bucket, and the number of tables to meet the miss rate.
    Each component is identified by its smallest id, which is the one kept.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different dimensions. Rows with a null id are dropped, and rows that share
    an id are deduplicated to their minimum valid vector. Other columns are ignored, and empty
    input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold must lie in (0, 1] and the miss rate in (0, 1)")
    block_size = 4 * bucket_size
    with working_tables() as store:
        vectors = store(deduplicate_vectors_by_id(df, id_column, vector_column))
        dedup_key = when(col("vector").isNotNull(), fingerprint("vector"))
        members = group_exact_duplicates(
            vectors.select("id", dedup_key.alias("fingerprint")), store
        )
        representatives = members.filter(
            col("fingerprint").isNotNull() & (col("id") == col("node"))
        )
        planes = Hyperplanes.sized(
            representatives.count() / bucket_size, threshold, miss_rate, seed
        )

        def hash_vectors(vectors: pa.Array) -> pa.Array:
            return planes.signs(vectors)

        distinct_vectors = representatives.join(vectors, "id").select(
            "node", "copies", "vector"
        )
        hash_udf = arrow_udf(hash_vectors, "buckets array<long>, sketch binary")
        hashed = store(flatten_struct(distinct_vectors, hash_udf("vector")))
        entries = hashed.select("node", "sketch", explode("buckets").alias("group"))
        oversized = _find_oversized_buckets(entries, block_size, store)
        nodes = hashed.select(
            "node", "copies", "vector", _assign_clique(hashed, oversized, threshold)
        )
        candidates = store(
            _find_candidate_nodes(entries, oversized, planes).join(nodes, "node")
        )

        bucketed = candidates.withColumns(
            {"group": explode("groups"), "weight": lit(1)}
        )
        tile_links = summarise_tile_links(
            bucketed.drop("groups"), planes.first_links, block_size, store
        )
        labelled = assign_components(
            members, tile_links.union(summarise_clique_links(candidates, store)), store
        )
        is_kept = (col("id") == col("component_id")).alias("kept")
        return materialize(
            labelled.select(
                col("id").alias(id_column), "n_links", "component_id", is_kept
            )
        )


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplanes for LSH: ``bits`` for each of the ``tables``, plus those of the sketch."""

    threshold: float
    tables: int
    bits: int
    max_sketch_distance: int
    seed: int
    _normals: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def sized(
        cls, n_buckets: float, threshold: float, miss_rate: float, seed: int
    ) -> Hyperplanes:
        """Choose LSH parameters, splitting ``miss_rate`` evenly between the tables and sketch."""
        flip_prob = max(math.acos(threshold) / math.pi, 1e-9)
        bits = math.ceil(math.log2(max(n_buckets, 4)))
        tables = math.ceil(
            math.log(miss_rate / 2) / math.log(1 - (1 - flip_prob) ** bits)
        )
        distance_cdf = accumulate(
            math.comb(SKETCH_BITS, flips)
            * flip_prob**flips
            * (1 - flip_prob) ** (SKETCH_BITS - flips)
            for flips in range(SKETCH_BITS + 1)
        )
        max_distance = sum(prob < 1 - miss_rate / 2 for prob in distance_cdf)
        return cls(threshold, tables, bits, max_distance, seed)

    def signs(self, vectors: pa.Array) -> pa.StructArray:
        """Compute each vector's sketch and its bucket in every hash table."""
        buckets = np.empty((len(vectors), self.tables), np.int64)
        sketches = np.empty((len(vectors), SKETCH_BITS // 8), np.uint8)
        for indices, matrix in iter_matrices_by_dimension(vectors):
            buckets[indices], sketches[indices] = self._hash(_rescale_rows(matrix))
        columns = [
            to_list_array(np.arange(len(vectors) + 1) * self.tables, buckets.ravel()),
            pa.array(list(map(bytes, sketches)), pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["buckets", "sketch"])

    def with_close_sketch(self, bucket: pa.Table) -> pa.Table:
        """Return the bucket entries whose sketch is close to another's in Hamming distance."""
        data, _ = to_utf8_buffer(bucket["sketch"].combine_chunks())
        distances = np.zeros((len(bucket), len(bucket)), np.uint16)
        for word in data.reshape(len(bucket), -1).copy().view(np.uint64).T:
            distances += np.bitwise_count(word[:, None] ^ word)
        n_neighbours = (distances <= self.max_sketch_distance).sum(axis=1) - 1
        return bucket.select(["node", "group"]).filter(n_neighbours > 0)

    def first_links(
        self, left: pa.Table, right: pa.Table, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that meet the cosine threshold and collided in no earlier table."""
        if not candidate_mask.any():
            return np.nonzero(candidate_mask)
        lhs, rhs = (
            _rescale_rows(next(iter_matrices_by_dimension(side["vector"]))[1])
            for side in (left, right)
        )
        norms = np.sqrt(np.outer((lhs * lhs).sum(axis=1), (rhs * rhs).sum(axis=1)))
        left_idx, right_idx = np.nonzero(
            candidate_mask & (lhs @ rhs.T / norms >= self.threshold)
        )
        left_buckets = self._hash(lhs)[0].T
        right_buckets = self._hash(rhs)[0].T
        for table in range(
            np.argmax((left_buckets == left["group"][0].as_py()).any(axis=1))
        ):
            no_collision = (
                left_buckets[table][left_idx] != right_buckets[table][right_idx]
            )
            left_idx = left_idx[no_collision]
            right_idx = right_idx[no_collision]
        return left_idx, right_idx

    def _hash(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket keys and sketches. Keys are salted by table and vector dimension."""
        n_rows, dim = matrix.shape
        if dim not in self._normals:
            shape = dim, SKETCH_BITS + self.tables * self.bits
            self._normals[dim] = np.random.default_rng([self.seed, dim]).normal(
                size=shape
            )
        signs = matrix @ self._normals[dim] > 0
        codes = signs[:, SKETCH_BITS:].reshape(n_rows, self.tables, -1) @ (
            1 << np.arange(self.bits)
        )
        table_salts = mix64(
            np.arange(self.tables, dtype=np.uint64) + np.uint64(dim << 32)
        )
        return codes ^ table_salts.view(np.int64), np.packbits(
            signs[:, :SKETCH_BITS], axis=1
        )


def _find_oversized_buckets(
    entries: DataFrame, block_size: int, store: Store
) -> DataFrame:
    """Return the buckets too large for one task, with their ``size`` and a random ``node``."""
    sizes = entries.groupBy("group").agg(
        count("*").alias("size"),
        min_by("node", xxhash64("node", "group")).alias("node"),
    )
    return store(sizes.filter(col("size") > block_size))


def _find_candidate_nodes(
    entries: DataFrame, oversized: DataFrame, planes: Hyperplanes
) -> DataFrame:
    """Return each ``node`` that may have a link, with the buckets (``groups``) to search."""

    def filter_by_sketch(bucket: pa.Table) -> pa.Table:
        return planes.with_close_sketch(bucket)

    small_buckets = anti_join_frequent_keys(
        entries, oversized, "group", "size"
    ).groupBy("group")
    filtered = small_buckets.applyInArrow(filter_by_sketch, "node long, group long")
    unfiltered = entries.join(oversized, "group", "semi").select("node", "group")
    return (
        filtered.union(unfiltered)
        .groupBy("node")
        .agg(collect_list("group").alias("groups"))
    )


def _assign_clique(hashed: DataFrame, oversized: DataFrame, threshold: float) -> Column:
    """Assign each vector to the first centre within half the threshold angle, if any.

    Any two vectors with the same centre are linked, by the triangle inequality for angles.
    """
    centre_nodes = (
        oversized.orderBy(desc("size"), "group").limit(MAX_CENTRES).select("node")
    )
    centre_vectors = (
        hashed.join(broadcast(centre_nodes), "node", "semi")
        .select("node", "vector")
        .toArrow()
    )
    centres_by_dim = {
        m.shape[1]: (ids, _l2_normalise(m))
        for ids, m in iter_matrices_by_dimension(
            centre_vectors.sort_by("node")["vector"]
        )
    }
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    def find_centre(vectors: pa.Array) -> pa.Array:
        cliques = np.full(len(vectors), -1)
        for indices, matrix in iter_matrices_by_dimension(vectors):
            if matrix.shape[1] in centres_by_dim:
                centre_ids, centres = centres_by_dim[matrix.shape[1]]
                is_close = _l2_normalise(matrix) @ centres.T >= min_cosine
                cliques[indices] = np.where(
                    is_close.any(axis=1), centre_ids[is_close.argmax(axis=1)], -1
                )
        return pa.array(cliques, mask=cliques < 0)

    return arrow_udf(find_centre, "long")("vector").alias("clique")


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two, which is exact, to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
