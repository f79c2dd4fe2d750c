"""Find linked pairs within groups of any size, without materialising a row per pair.

Each group is hash-partitioned into blocks of bounded weight, and a task compares a pair of blocks
(a tile) as matrices. It emits one link summary per linked node: the link count and a root node in
the same component. Members of a ``clique`` are known to be linked, so they are counted without
being compared, which keeps the cost of a large group of near-duplicates linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gridpanel.sources.scratch import Store

LINK_SUMMARY_SCHEMA = "node long, root long, links long"

# Takes the rows of two blocks and a mask of candidate pairs; returns the indices of linked pairs.
type Comparison = Callable[
    [pa.Table, pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def summarise_tile_links(
    df: DataFrame, compare: Comparison, block_weight: int, store: Store
) -> DataFrame:
    """Return link summaries for all pairs that share a ``group`` but not a clique.

    ``df`` must have ``node``, ``copies``, an integer ``weight``, a nullable ``clique``, and any
    columns that ``compare`` needs.
    """

    def summarise_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low, high = (part.as_py() for part in key)
        tile = tile.sort_by("node")
        block = tile["block"].to_numpy()
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        clique = tile["clique"].fill_null(0).to_numpy()
        no_clique = tile["clique"].is_null().to_numpy()
        candidate_mask = (
            (clique[left, None] != clique[right])
            | no_clique[left, None]
            | no_clique[right]
        )
        if low == high:
            candidate_mask &= left[:, None] < right
        left_idx, right_idx = compare(tile.take(left), tile.take(right), candidate_mask)
        return _summarise_pairs(tile, left[left_idx], right[right_idx])

    # Repartition explicitly: Spark would reuse a partitioning by group alone, which leaves all
    # tiles of a group in one task.
    tile_keys = "group", "low", "high"
    tiles = (
        _replicate_to_tiles(df, block_weight, store)
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
    )
    return tiles.applyInArrow(summarise_tile, LINK_SUMMARY_SCHEMA)


def summarise_clique_links(df: DataFrame, store: Store) -> DataFrame:
    """Return link summaries for the pairs that share a clique. Expects one row per node."""
    members = df.filter(col("clique").isNotNull()).select("node", "copies", "clique")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    link_count = col("total") - col("copies")
    return members.join(store(cliques), "clique").select(
        "node", "root", link_count.alias("links")
    )


def _replicate_to_tiles(df: DataFrame, block_weight: int, store: Store) -> DataFrame:
    """Assign each row a ``block`` and replicate it to every tile ``(low, high)`` that needs it.

    The heaviest clique of a group fills the last blocks, which are never paired with each other.
    """
    clique_weights = df.groupBy("group", "clique").agg(F.sum("weight").alias("weight"))
    main_clique = F.max(when(col("clique").isNotNull(), struct("weight", "clique")))
    main_weight = coalesce(main_clique["weight"], lit(0))
    block_counts = clique_weights.groupBy("group").agg(
        F.sum("weight").alias("total"),
        main_clique["clique"].alias("main_clique"),
        ceil(main_weight / block_weight).alias("inner"),
        (floor((F.sum("weight") - main_weight) / block_weight) + 1).alias("outer"),
    )
    block_counts = store(block_counts.filter(col("total") > block_weight).drop("total"))

    in_main_clique = col("clique") == col("main_clique")
    node_hash = xxhash64("node")
    block = when(in_main_clique, col("outer") + pmod(node_hash, "inner"))
    n_partners = col("outer") + when(in_main_clique, 0).otherwise(col("inner"))
    return (
        df.join(block_counts, "group", "left")
        .fillna({"inner": 0, "outer": 1})
        .withColumn("block", block.otherwise(pmod(node_hash, "outer")))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("weight", "main_clique", "inner", "outer", "partner")
    )


def _summarise_pairs(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Aggregate linked row pairs into link summaries. The tile must be sorted by node."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.zeros(len(nodes), np.int64)
    np.add.at(links, src, copies[dst])
    np.add.at(links, dst, copies[src])
    roots = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return pa.table({"node": nodes, "root": nodes[roots], "links": links}).filter(
        links > 0
    )
