"""An exact similarity self-join on word shingles, using vertical partitioning.

Shingles are ordered globally by document frequency, and that order is split into fragments
(following Rong et al., 2017). A pair's overlap is counted separately in each fragment, with a
strategy suited to the fragment, and the partial overlaps are summed:

* Shingles unique to one document add no overlap. They are used to prune most documents early.
* The rare fragments, with document frequencies up to 2, 4, 8 ..., are counted from their short
  posting lists.
* The last fragment holds the common shingles, whose posting lists would yield too many pairs. It
  is intersected only for the pairs that the other fragments have not pruned.

Documents that consist almost entirely of common shingles can link without sharing a rare one. They
form candidate groups, whose partial overlaps are summed inside tasks, without a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    array_sort,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    log2,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gridpanel.llm.common.components import (
    connected_components,
    group_exact_duplicates,
    fingerprint,
    assign_components,
)
from gridpanel.llm.common.frames import (
    broadcast_if_small,
    sanitise_text,
    anti_join_frequent_keys,
)
from gridpanel.llm.common.tiles import summarise_clique_links, summarise_tile_links
from gridpanel.llm.shingles import HAS_WORD_PATTERN, build_shingle_sets
from gridpanel.sources.scratch import Store, materialize, working_tables

# The prefilter samples this multiple of the fraction of shingles allowed to go unmatched.
PREFILTER_SLACK_FACTOR = 1.5
BLOCK_SHINGLES = 1 << 19
FRAGMENT_SHINGLES = 2048


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    max_rare_doc_freq: int = 32,
    block_docs: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each integer id.

    Two documents link if the Jaccard similarity of their shingle sets is at least ``threshold``
    (inclusive), and each component is identified by its smallest id. The result is exact apart
    from 64-bit hash collisions; ``max_rare_doc_freq`` and ``block_docs`` only affect performance.

    A text that is null or has no words has no shingles and is never linked. Rows with a null id
    are dropped, and rows that share an id count as one document, with one of their texts chosen
    deterministically. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and shingle_words > 0):
        raise ValueError("the threshold must lie in (0, 1] and a shingle needs a word")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitise_text(text_column).alias("text"),
    ).dropna(subset="id")
    with working_tables() as store:
        fingerprints_by_id = texts.select(
            "id", _text_fingerprint(col("text")).alias("fingerprint")
        ).groupBy("id")
        members = group_exact_duplicates(
            store(fingerprints_by_id.agg(F.min("fingerprint").alias("fingerprint"))),
            store,
        )
        representatives = members.filter(
            col("fingerprint").isNotNull() & (col("id") == col("node"))
        )

        nodes = representatives.select(
            "node", "copies", col("fingerprint.first").alias("hash")
        )
        nodes = store(
            nodes.join(
                _find_isolated_texts(texts, shingle_words, min_similarity),
                "hash",
                "left",
            )
        )
        sets = store(
            build_shingle_sets(
                _get_node_texts(nodes.filter("size is null"), texts), shingle_words
            )
        )
        link_summaries = _summarise_links(
            sets, min_similarity, max_rare_doc_freq, block_docs, store
        )

        sizes = nodes.select("node", "size").dropna().union(sets.select("node", "size"))
        labelled = assign_components(members, link_summaries, store, sizes)
        n_shingles = coalesce("size", lit(0)).alias("n_shingles")
        return materialize(
            labelled.select(
                col("id").alias(id_column), n_shingles, "component_id", "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component of ``jaccard_join``.

    All columns are preserved. Rows that share an id are deduplicated to one with the text that was
    compared. Rows with a null id and texts without words are kept without being compared.
    """
    components = jaccard_join(
        docs, threshold, shingle_words, id_column=id_column, text_column=text_column
    )
    ids_to_drop = components.filter(col(id_column) != col("component_id")).select(
        id_column
    )
    result = docs.join(broadcast_if_small(ids_to_drop), id_column, "anti")
    id_counts = (
        docs.select(id_column).dropna().groupBy(id_column).agg(count("*").alias("rows"))
    )
    repeated_ids = materialize(id_counts.filter(col("rows") > 1).select(id_column))
    if not repeated_ids.isEmpty():
        repeated_ids = broadcast_if_small(repeated_ids)
        dedup_key = _text_fingerprint(sanitise_text(text_column))
        compared_row = min_by(struct("*"), struct(dedup_key.isNull(), dedup_key)).alias(
            "row"
        )
        deduplicated = (
            result.join(repeated_ids, id_column, "semi")
            .groupBy(id_column)
            .agg(compared_row)
        )
        result = result.join(repeated_ids, id_column, "anti").unionByName(
            deduplicated.select("row.*")
        )
    return result.select(*(result[f"`{name}`"] for name in docs.columns))


def _text_fingerprint(text: Column) -> Column:
    return when(text.rlike(HAS_WORD_PATTERN), fingerprint(text))


def _meets_threshold[Counts: (Column, np.ndarray)](
    overlap: Counts, size_sum: Counts, least: Fraction
) -> Counts:
    """Check whether two sets with this overlap and size sum reach Jaccard similarity ``least``."""
    return overlap * (least.numerator + least.denominator) >= size_sum * least.numerator


def _find_isolated_texts(
    texts: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return the ``hash`` and ``size`` of texts with too many unique shingles to have any link.

    A sample of the hash range is enough to prove this for most of them, so only that sample is
    shuffled. The rest go through the join like any other text.
    """
    hashed = texts.select(xxhash64("text").alias("hash"), "text")
    sets = build_shingle_sets(
        hashed, shingle_words, float(PREFILTER_SLACK_FACTOR * (1 - least))
    )
    postings = sets.select("hash", "size", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("hash").alias("hash"),
        F.max("hash").alias("last"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_stats.filter(col("hash") == col("last")).groupBy("hash", "size").count()
    )
    scaled_max_overlap = (col("size") - col("count")) * least.denominator
    return unique_counts.filter(
        scaled_max_overlap < col("size") * least.numerator
    ).select("hash", "size")


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row of ``node``, ``copies`` and ``text`` for each given node."""
    node_lookup = broadcast_if_small(nodes.select("node", "copies", "hash"))
    keyed_texts = texts.select(
        col("id").alias("node"), xxhash64("text").alias("hash"), "text"
    )
    return (
        keyed_texts.join(node_lookup, ["node", "hash"])
        .drop("hash")
        .dropDuplicates(["node"])
    )


def _summarise_links(
    sets: DataFrame,
    least: Fraction,
    max_rare_doc_freq: int,
    block_docs: int,
    store: Store,
) -> DataFrame:
    """Summarise all links between the shingle sets, counting each once at both endpoints."""
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(count("*").alias("holders"))
    common_shingles = store(doc_freqs.filter(col("holders") > max_rare_doc_freq))
    sorted_shingles = array_sort(collect_list(struct("holders", "shingle")))["shingle"]
    tails = store(
        postings.join(broadcast_if_small(common_shingles), "shingle")
        .groupBy("node", "size")
        .agg(
            sorted_shingles.alias("tail"),
            (F.sum("holders") / col("size")).alias("typicality"),
        )
    )
    candidate_groups = _build_candidate_groups(tails, least, store)
    nodes = store(
        sets.select("node", "copies")
        .join(tails.select("node", size("tail").alias("tail_size")), "node", "left")
        .join(candidate_groups.select("node", "group"), "node", "left")
        .fillna({"tail_size": 0})
    )
    overlaps = _count_rare_overlaps(
        anti_join_frequent_keys(postings, common_shingles, "shingle", "holders"), least
    )
    pair_links = _summarise_pair_links(overlaps, nodes, tails, least)

    weight = greatest(size("difference"), lit(BLOCK_SHINGLES // block_docs))
    diffs = store(
        _diff_against_centres(sets, candidate_groups, least, store).withColumn(
            "weight", weight
        )
    )
    tile_links = summarise_tile_links(
        diffs, partial(_find_tile_links, least), BLOCK_SHINGLES, store
    )
    return pair_links.union(tile_links).union(summarise_clique_links(diffs, store))


def _count_rare_overlaps(postings: DataFrame, least: Fraction) -> DataFrame:
    """Return the ``overlap`` of nodes ``a`` and ``b`` per rare ``fragment``, with summed ``sizes``.

    Shingles with identical posting lists are counted together, and a length filter avoids
    generating pairs whose sizes differ too much.
    """
    posting_lists = postings.groupBy("shingle").agg(
        collect_list(struct("size", "node")).alias("list")
    )
    list_counts = (
        posting_lists.filter(size("list") > 1)
        .groupBy(sort_array("list").alias("list"))
        .count()
    )
    later_postings = F.slice("list", col("place") + 2, size("list"))
    candidates = F.filter(
        later_postings,
        lambda b: b["size"] * least.numerator <= col("a.size") * least.denominator,
    )
    return (
        list_counts.select("*", posexplode("list").alias("place", "a"))
        .withColumn("b", explode(candidates))
        .groupBy(
            col("a.node").alias("a"),
            col("b.node").alias("b"),
            (col("a.size") + col("b.size")).alias("sizes"),
            ceil(log2(size("list"))).alias("fragment"),
        )
        .agg(F.sum("count").alias("overlap"))
    )


def _summarise_pair_links(
    overlaps: DataFrame, nodes: DataFrame, tails: DataFrame, least: Fraction
) -> DataFrame:
    """Return link summaries for pairs that do not share a candidate group.

    Each pair's overlap is summed over all fragments, with the common fragment added last.
    """

    def join_endpoints(pairs: DataFrame, node_attrs: DataFrame, how: str) -> DataFrame:
        for side in "ab":
            prefixed = node_attrs.toDF(
                side, *(f"{side}_{name}" for name in node_attrs.columns[1:])
            )
            pairs = pairs.join(prefixed, side, how)
        return pairs

    rare_overlaps = overlaps.groupBy("a", "b", "sizes").agg(
        F.sum("overlap").alias("overlap")
    )
    max_overlap = col("overlap") + F.least("a_tail_size", "b_tail_size")
    in_same_group = coalesce(col("a_group") == col("b_group"), lit(False))
    candidates = join_endpoints(rare_overlaps, nodes, "inner").filter(
        _meets_threshold(max_overlap, col("sizes"), least) & ~in_same_group
    )
    tail_overlap = coalesce(array_size(array_intersect("a_tail", "b_tail")), lit(0))
    links = join_endpoints(candidates, tails.select("node", "tail"), "left").filter(
        _meets_threshold(col("overlap") + tail_overlap, col("sizes"), least)
    )
    return links.selectExpr(
        "stack(2, a, b, b_copies, b, a, a_copies) as (node, root, links)"
    )


def _build_candidate_groups(
    tails: DataFrame, least: Fraction, store: Store
) -> DataFrame:
    """Assign the same ``group`` to documents that could link through common shingles alone.

    Uses prefix filtering: two such documents must share a shingle in the prefixes of their tails,
    each just long enough that the remaining shingles cannot reach the required overlap.
    """
    min_overlap = expr(
        f"(size * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    candidates = tails.withColumn("leading", size("tail") - min_overlap + 1).filter(
        col("leading") > 0
    )
    prefix = F.slice("tail", 1, col("leading").cast("int"))
    postings = candidates.select("node", explode(prefix).alias("shingle"))
    min_nodes = store(postings.groupBy("shingle").agg(F.min("node").alias("first")))
    roots = connected_components(
        postings.join(min_nodes, "shingle").select("node", "first"), store
    )
    group = coalesce("root", "node").alias("group")
    return store(
        candidates.join(roots, "node", "left").select(
            "node", "size", "typicality", group
        )
    )


def _diff_against_centres(
    sets: DataFrame, candidate_groups: DataFrame, least: Fraction, store: Store
) -> DataFrame:
    """Encode each group member as its symmetric ``difference`` from the most typical member.

    Two sets differ exactly where their differences do, and those are small. Members within half
    the allowed Jaccard distance of this centre form a ``clique``, by the triangle inequality.
    """
    group_stats = candidate_groups.groupBy("group").agg(
        F.max(struct("typicality", "node"))["node"].alias("node"),
        avg("size").alias("mean_size"),
        count("*").alias("members"),
    )
    within_size_limit = col("size") <= 2 * col("mean_size")
    centre = when(within_size_limit, col("shingles")).otherwise(array()).alias("centre")
    centres = store(
        group_stats.filter(col("members") > 1)
        .join(sets, "node")
        .select("group", centre)
    )

    difference = concat(
        array_except("shingles", "centre"), array_except("centre", "shingles")
    )
    size_sum = col("size") + size("centre")
    is_close = _meets_threshold(
        size_sum - size("difference"), 2 * size_sum, (1 + least) / 2
    )
    return (
        sets.join(broadcast_if_small(candidate_groups.select("node", "group")), "node")
        .join(centres, "group")
        .withColumn("difference", difference)
        .withColumn("clique", when(is_close, col("group")))
        .select("group", "node", "copies", "size", "difference", "clique")
    )


def _find_tile_links(
    least: Fraction, left: pa.Table, right: pa.Table, in_question: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in the candidate mask ``in_question`` that reach similarity ``least``.

    The overlap of the two blocks' differences is counted with one matrix product per fragment.
    """
    diffs = [side["difference"].combine_chunks() for side in (left, right)]
    shared_shingles = np.intersect1d(*(side.flatten().to_numpy() for side in diffs))
    diff_overlap = np.zeros(in_question.shape, np.int64)
    for lhs, rhs in zip(
        *(_iter_incidence_matrices(side, shared_shingles) for side in diffs),
        strict=True,
    ):
        diff_overlap += (lhs @ rhs.T).astype(np.int64)
    sym_diff_size = (
        np.add.outer(*(side.value_lengths().to_numpy() for side in diffs))
        - 2 * diff_overlap
    )
    size_sum = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    return np.nonzero(
        in_question & _meets_threshold((size_sum - sym_diff_size) // 2, size_sum, least)
    )


def _iter_incidence_matrices(
    sets: pa.ListArray, vocab: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set-by-shingle incidence matrix for each fragment of the sorted ``vocab``."""
    shingles = sets.flatten().to_numpy()
    matched_idx = np.flatnonzero(np.isin(shingles, vocab))
    rows = pc.list_parent_indices(sets).to_numpy()[matched_idx]
    fragments, columns = np.divmod(
        np.searchsorted(vocab, shingles[matched_idx]), FRAGMENT_SHINGLES
    )
    for start in range(0, len(vocab), FRAGMENT_SHINGLES):
        matrix = np.zeros(
            (len(sets), min(FRAGMENT_SHINGLES, len(vocab) - start)), np.float32
        )
        in_fragment = fragments == start // FRAGMENT_SHINGLES
        matrix[rows[in_fragment], columns[in_fragment]] = 1
        yield matrix
