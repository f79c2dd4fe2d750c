import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from gridpanel.llm.common import frames
from gridpanel.llm.common.arrays import TopK, HashIndex, hash_spans, to_utf8_buffer
from gridpanel.llm.common.components import connected_components
from gridpanel.llm.common.tiles import summarise_tile_links
from gridpanel.operators.rows import create_local_df
from gridpanel.sources.scratch import working_tables
from tests.llm.samples import components


@settings(deadline=None)
@given(st.lists(st.binary(max_size=150)))
def test_span_hashes_match_iff_bytes_match(words):
    words = [*words, *words, *(word + b"\0" for word in words)]
    data, offsets = to_utf8_buffer(pa.array(words, pa.binary()))
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets)).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_hash_index_finds_only_inserted_keys(keys, probe_keys):
    index = HashIndex.of(np.array(keys, np.uint64))
    expected = [keys.index(key) if key in keys else -1 for key in keys + probe_keys]
    assert index.find(np.array(keys + probe_keys, np.uint64)).tolist() == expected


def test_top_k_breaks_ties_by_item_across_batches():
    top_k = TopK(2, 2)
    top_k.offer(np.array([0, 0, 1]), np.array([9, 8, 7]), np.array([1.0, 1.0, 5.0]))
    top_k.offer(np.array([0, 0]), np.array([3, 1]), np.array([1.0, 2.0]))
    assert top_k.items[0].tolist() == [3, 8]
    assert top_k.costs.tolist() == [[1.0, 1.0], [5.0, np.inf]]


def test_connected_components_handles_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 70),
    ] * 2
    with working_tables() as materialise:
        edges_df = create_local_df(spark, edges, "a long, b long")
        actual = dict(connected_components(edges_df, materialise).collect())
    roots, _ = components(200, edges)
    assert actual == {node: root for node, root in enumerate(roots) if node != root}


def test_tiles_compare_each_candidate_pair_once_and_skip_intra_clique_block_pairs(
    spark,
):
    def link_all_candidates(left, right, candidate_mask):
        assert len(left) <= 60 and len(right) <= 60
        assert not len(left) or left["clique"].null_count
        return np.nonzero(candidate_mask)

    nodes = spark.range(400).selectExpr(
        "id node", "0L group", "1L copies", "1 weight", "if(id < 350, 7L, null) clique"
    )
    with working_tables() as materialise:
        summary = summarise_tile_links(nodes, link_all_candidates, 30, materialise)
        degrees = dict(summary.groupBy("node").agg(F.sum("links")).collect())
    assert degrees == {node: 50 if node < 350 else 399 for node in range(400)}


def test_single_group_tiles_spread_across_partitions_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = session.range(200).selectExpr(
        "id node", "id div 200 group", "1L copies", "1 weight"
    )
    with working_tables() as materialise:
        nodes = materialise(nodes.withColumn("clique", lit(None).cast("long")))
        summary = summarise_tile_links(
            nodes, lambda left, right, mask: np.nonzero(mask), 20, materialise
        )
        assert summary.select(spark_partition_id()).distinct().count() == 8


def test_only_small_tables_are_marked_for_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 3)
    small_df = spark.range(3)
    large_df = spark.range(4)
    assert frames.broadcast_if_small(small_df) is not small_df
    assert frames.broadcast_if_small(large_df) is large_df
