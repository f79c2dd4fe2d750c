import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from gridpanel.llm import queries
from gridpanel.llm.sharding import (
    admit_moves,
    assign_shards,
    build_shared_line_links,
    write_shards,
)
from gridpanel.operators.rows import create_local_df
from gridpanel.sources import scratch
from tests.helpers import bag
from tests.llm.samples import EDGE_CASE_TEXTS, documents, physical_plan, generate_text

LINKS_SCHEMA = "a long, b long, weight double"


def get_shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    slots, shard_sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(assigned) == list(range(len(assigned))) for assigned in slots.values()
    )
    return list(shard_sizes.values())


@settings(deadline=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(1, 2), st.integers(0, 5)),
        st.integers(1, 40),
    ),
    st.lists(st.integers(900, 1100), min_size=3, max_size=3),
)
def test_quotas_keep_shard_sizes_within_bounds(move_sizes, shard_sizes):
    requests = [
        (a, (a + offset) % 3, rank, size)
        for (a, offset, rank), size in move_sizes.items()
    ]
    min_ranks, new_sizes = admit_moves(requests, shard_sizes, 0.02)
    expected = list(shard_sizes)
    mean = sum(shard_sizes) / 3
    for source, target, rank, size in requests:
        if rank >= min_ranks.get((source, target), 99):
            expected[source] -= size
            expected[target] += size
    assert new_sizes == expected
    for before, after in zip(shard_sizes, new_sizes):
        assert min(before, 0.98 * mean) <= after <= max(before, 1.02 * mean)


def test_opposite_moves_offset_each_other():
    requests = [(0, 1, 5, 30), (1, 0, 4, 30), (0, 1, 1, 30)]
    assert admit_moves(requests, [100, 100], 0.0) == (
        {(0, 1): 5, (1, 0): 4},
        [100, 100],
    )


def test_label_propagation_reduces_edge_cut_and_keeps_shards_balanced(spark):
    rng = random.Random(18)
    docs = documents(
        spark, [generate_text(rng, rng.randint(5, 40)) for _ in range(2400)]
    )
    pairs = [
        pair
        for start in range(0, 2400, 4)
        for pair in combinations(range(start, start + 4), 2)
    ]
    links = create_local_df(spark, [(a, b, 1.0) for a, b in pairs], LINKS_SCHEMA)

    def measure_cut_ratio(steps):
        rows = assign_shards(docs, links, shards=4, steps=steps, slack=0.02).collect()
        sizes = get_shard_sizes(rows)
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        assert (
            0.98 <= 4 * min(sizes) / sum(sizes) <= 4 * max(sizes) / sum(sizes) <= 1.02
        )
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in pairs) / len(pairs)

    assert measure_cut_ratio(0) > 0.7 and measure_cut_ratio(5) < 0.15


def test_splits_skewed_duplicates_and_writes_all_edge_case_rows(spark, tmp_path):
    rng = random.Random(19)
    texts = [
        *(generate_text(rng, 50) for _ in range(400)),
        *[generate_text(rng, 50)] * 200,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id"), (None, "no id")]
    docs = create_local_df(spark, rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: lit("x") for name in ("id", "size", "shard", "unit")}
    )
    dirty_links = [
        (1, None, 1.0),
        (1, 9999, 1.0),
        (2, 2, 1.0),
        (4, 5, None),
        (6, 7, 1.0),
        (6, 7, 1.0),
    ]
    manifest = assign_shards(
        docs, create_local_df(spark, dirty_links, LINKS_SCHEMA), steps=1
    )
    assignments = manifest.collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in contents]
    assert bag(row[:3] for row in assignments) == bag(expected)
    sizes = get_shard_sizes(assignments)
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)

    write_shards(docs, manifest, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert bag(written_df.select("doc_id", "text")) == bag(rows)
    assignment_cols = "doc_id", "shard", "slot"
    assert bag(written_df.select(*assignment_cols)) == bag(
        manifest.select(*assignment_cols)
    )


def test_shared_line_link_weight_decreases_with_document_frequency(spark):
    line, footer = "p" * 40, "f" * 60
    docs = documents(
        spark,
        [f"{line}\n{footer}", f"{footer}\n{line}\nshort", f"short\n{footer}", None],
    )
    assert bag(build_shared_line_links(docs)) == bag(
        [(1, 0, 40.0), (1, 0, 30.0), (2, 0, 30.0)]
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert assign_shards(docs, build_shared_line_links(docs), steps=1).collect() == []


def test_query_colocates_duplicate_texts_without_python_udfs(
    spark, larger_sample_dir, monkeypatch
):
    plans, write = [], scratch._write_and_read
    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda df, target: plans.append(physical_plan(df)) or write(df, target),
    )
    rows = queries.document_shards(spark, larger_sample_dir).collect()
    sizes = get_shard_sizes(rows)
    assert len(sizes) == 8 and max(sizes) < 1.011 * min(sizes)
    assert len({(r.text_crc32, r.shard) for r in rows}) == len(
        {r.text_crc32 for r in rows}
    )
    assert plans and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Cartesian")
    )
