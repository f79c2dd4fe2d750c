"""Exact-duplicate grouping and connected components over the links between groups."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from gridpanel.sources.scratch import Store


def fingerprint(content: Column | str) -> Column:
    """Return a 128-bit content hash as a struct with fields ``first`` and ``second``."""
    return struct(
        xxhash64(content).alias("first"), xxhash64(lit(1), content).alias("second")
    )


def group_exact_duplicates(df: DataFrame, store: Store) -> DataFrame:
    """Add ``node`` (minimum ``id``) and ``copies`` (row count) for each ``fingerprint`` group.

    A row with a null fingerprint forms its own group.
    """
    groups = df.groupBy("fingerprint").agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    members = df.join(store(groups), "fingerprint", "left")
    return store(
        members.withColumns(
            {"node": coalesce("node", "id"), "copies": coalesce("copies", lit(1))}
        )
    )


def assign_components(
    members: DataFrame,
    edges: DataFrame,
    store: Store,
    node_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and any node attributes to ``group_exact_duplicates`` output.

    Each row of ``edges`` connects ``node`` to ``root`` and adds ``links`` to that node's link
    count. Every node connected to another must appear in the ``node`` column of ``edges``.
    """
    edges = store(edges)
    roots = connected_components(edges.select("node", "root"), store)
    nodes = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    if node_attributes is not None:
        nodes = node_attributes.join(nodes, "node", "left")
    component_columns = {
        "n_links": coalesce("links", lit(0)) + col("copies") - 1,
        "component_id": coalesce("root", "node"),
    }
    return (
        members.join(store(nodes), "node", "left")
        .withColumns(component_columns)
        .drop("links", "root")
    )


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its connected component.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until only stars are left,
    which takes a logarithmic number of steps even on a long chain. Adjacency lists are never
    collected: neighbours are aggregated and joined with a materialised table, so Spark can
    split the skewed partitions caused by high-degree nodes.
    """
    for step in cycle((_large_star, _small_star)):
        endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
            "root"
        )
        edges = store(
            edges.select(*endpoints).filter(col("node") != col("root")).distinct()
        )
        neighbours = edges.union(edges.select("root", "node")).toDF(
            "centre", "neighbour"
        )
        stars = store(
            neighbours.groupBy("centre").agg(
                F.min("neighbour").alias("lowest"), count("*").alias("degree")
            )
        )
        if (
            stars.filter((col("lowest") < col("centre")) & (col("degree") > 1)).count()
            == 0
        ):
            break
        edges = step(edges, stars)
    return edges


def _large_star(edges: DataFrame, stars: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(stars, col("root") == col("centre"))
    return joined.select("node", least("root", "lowest").alias("root"))


def _small_star(edges: DataFrame, stars: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges.join(stars, col("node") == col("centre")).select(
        source.alias("node"), "lowest"
    )
