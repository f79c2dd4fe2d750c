import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from gridpanel.llm import queries, sql
from gridpanel.llm.common import frames
from gridpanel.llm.jaccard_join import drop_near_duplicates, jaccard_join
from gridpanel.operators.rows import create_local_df
from tests.helpers import assert_same_rows, bag
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    components,
    documents,
    generate_text,
)


def brute_force_jaccard_clusters(texts, threshold_pct, shingle_size):
    shingles = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return list(
        zip(range(len(shingles)), map(len, shingles), *components(len(shingles), edges))
    )


def make_edge_case_corpus():
    """Build a shuffled corpus of near-duplicates with varying similarity.

    Includes a chain of overlapping texts, a dense cluster, shared footers and edge-case texts.
    """
    rng = random.Random(13)

    def mutate(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
        return " ".join(words)

    base, footer, chain_text, long = (
        generate_text(rng, n) for n in (160, 70, 330, 20_000)
    )
    texts = [mutate(base, rng.randrange(5)) for _ in range(120)]
    texts += [f"{generate_text(rng, rng.randrange(16))} {footer}" for _ in range(70)]
    texts += [
        f"{base} {footer}",
        long,
        mutate(long, 50),
        base.upper(),
        base.replace(" ", "\t "),
    ]
    texts += [
        " ".join(chain_text.split()[start : start + 150]) for start in range(0, 180, 9)
    ]
    for _ in range(25):
        original = generate_text(rng, rng.randint(3, 120))
        texts += [mutate(original, rng.randrange(3)) for _ in range(rng.randint(1, 5))]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "É",
        "é",
        "la " * 4,
        "la " * 500,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "width", "max_rare_holders", "block_docs", "broadcast_rows"),
    [(85, 4, 32, 1024, 10**6), (80, 5, 3, 16, 0), (50, 1, 8, 64, 10**6)],
)
def test_matches_brute_force_across_tuning_parameters(
    spark, monkeypatch, percent, width, max_rare_holders, block_docs, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(frames, "HOTTEST_KEYS", 20)
    texts = make_edge_case_corpus()
    actual = jaccard_join(
        documents(spark, texts), percent / 100, width, max_rare_holders, block_docs
    )
    assert bag(actual) == bag(brute_force_jaccard_clusters(texts, percent, width))


def test_links_at_threshold_and_handles_null_ids_duplicate_ids_and_column_collisions(
    spark,
):
    def make_text(num_words, prefix):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        (1, make_text(20, "a")),
        (2, make_text(17, "a")),
        (3, make_text(20, "b")),
        (4, make_text(16, "b")),
    ]
    rows += [
        rows[0],
        rows[2],
        (None, make_text(20, "b")),
        (5, None),
        (6, None),
        (7, "p"),
        (7, "q"),
    ]
    docs = create_local_df(spark, rows, "doc_id long, text string")
    docs = docs.select(
        *(lit(0).alias(name) for name in ("id", "node", "component_id", "a.b")), "*"
    )
    expected = [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 20, 3, 0),
        (4, 16, 4, 0),
        (7, 1, 7, 0),
    ]
    assert bag(jaccard_join(docs, 0.85, 1)) == bag(
        [*expected, (5, 0, 5, 0), (6, 0, 6, 0)]
    )
    deduplicated_df = drop_near_duplicates(docs, 0.85, 1)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df.select("doc_id")) == bag(
        [(n,) for n in (1, 3, 4, None, 5, 6, 7)]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sql.SIMILAR_DOCUMENTS, sample_dir)
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)
