import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gridpanel.llm import queries
from gridpanel.llm.block_max import BlockMaxIndex, SegmentedIndex, SparseRows
from gridpanel.llm.common.arrays import TopK, lengths_to_offsets
from gridpanel.llm.toxicity import KnnConfig, score_toxicity, train_toxicity_model
from gridpanel.operators.rows import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    physical_plan,
    generate_text,
)

# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["grobnak", "zorfle", "snurg", "blatch"]
LABELS_SCHEMA = "doc_id long, toxic int"


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        lengths_to_offsets((matrix > 0).sum(axis=1)), terms, matrix[rows, terms]
    )


def generate_toxic_text(rng, num_words=60):
    return f"{generate_text(rng, num_words)} {' '.join(rng.choices(TOXIC_WORDS, k=3))}"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(10)
    texts = [
        generate_toxic_text(rng) if n % 4 == 0 else generate_text(rng, 60)
        for n in range(160)
    ]
    labels = create_local_df(
        spark, [(n, int(n % 4 == 0)) for n in range(160)], LABELS_SCHEMA
    )
    return texts, documents(spark, texts), labels


@pytest.mark.parametrize(("k", "block_size"), [(1, 1), (5, 8), (400, 64)])
def test_block_max_search_is_exact_with_ties(k, block_size):
    rng = np.random.default_rng(11)
    doc_vectors, query_vectors = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.08) / 4
        for n in (300, 80)
    )
    top_ids, top_scores = BlockMaxIndex(
        to_sparse_rows(doc_vectors), 30, block_size
    ).search(to_sparse_rows(query_vectors), k)
    for scores, actual_ids, actual_scores in zip(
        query_vectors @ doc_vectors.T, top_ids, top_scores
    ):
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        assert actual_ids[actual_scores > 0].tolist() == expected
        assert actual_scores[actual_scores > 0].tolist() == scores[expected].tolist()


@pytest.mark.parametrize("postings", [1, 100, 10_000])
def test_segmented_index_matches_single_index(postings):
    rng = np.random.default_rng(14)
    doc_vectors, query_vectors = (
        to_sparse_rows(rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.08) / 4)
        for n in (300, 80)
    )
    expected = BlockMaxIndex(doc_vectors, 30).search(query_vectors, 5)
    np.testing.assert_array_equal(
        SegmentedIndex(doc_vectors, 30, postings).search(query_vectors, 5), expected
    )


def test_block_max_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    candidates, offer = [], TopK.offer
    monkeypatch.setattr(
        TopK, "offer", lambda *args: (candidates.extend(args[2]), offer(*args))
    )
    index = BlockMaxIndex(to_sparse_rows(np.arange(1.0, 1001)[:, None]), 1, 10)
    assert index.search(to_sparse_rows(np.ones((1, 1))), 3)[0].tolist() == [
        [999, 998, 997]
    ]
    assert len(candidates) == 10


def test_evidence_matches_tf_idf_cosine_neighbors_over_full_vocabulary(spark, training):
    texts, docs, labels = training
    doc_freq = Counter(word for text in texts for word in set(re.findall(r"\w+", text)))

    def vectorize(text):
        counts = Counter(
            word for word in re.findall(r"\w+", text.lower()) if word in doc_freq
        )
        idf = {
            word: 1 + math.log((1 + len(texts)) / (1 + doc_freq[word]))
            for word in counts
        }
        weights = {
            word: (1 + math.log(count)) * idf[word] for word, count in counts.items()
        }
        return Counter(
            {word: w / math.hypot(*weights.values()) for word, w in weights.items()}
        )

    query_texts = [
        generate_toxic_text(random.Random(seed)).upper() for seed in range(5)
    ]
    model = train_toxicity_model(
        docs, labels, KnnConfig(min_lift=0, min_significance=0)
    )
    for text, evidence in zip(
        query_texts,
        column(score_toxicity(documents(spark, query_texts), model), "evidence"),
    ):
        query_vector = vectorize(text)
        cosines = [
            sum(w * query_vector[word] for word, w in vectorize(other).items())
            for other in texts
        ]
        nearest = np.argsort(cosines)[::-1][:3]
        expected = [(n, pytest.approx(cosines[n]), int(n % 4 == 0)) for n in nearest]
        assert [tuple(example.values()) for example in evidence] == expected


def test_scores_unseen_edge_case_and_very_long_texts(spark, training):
    _, docs, labels = training
    rng = random.Random(12)
    toxic = [
        generate_toxic_text(rng),
        "“Grobnak”—ZORFLE!",
        generate_toxic_text(rng, 160_000),
    ]
    clean = [*EDGE_CASE_TEXTS, generate_text(rng, 60), generate_text(rng, 5000)]
    scored_df = score_toxicity(
        documents(spark, toxic + clean), train_toxicity_model(docs, labels)
    )
    scores = column(scored_df, "toxicity")
    assert all(0.5 < score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.1 for score in scores[3:])
    plan = physical_plan(scored_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_training_sample_is_capped_and_ignores_duplicates_and_nulls(spark, training):
    _, docs, labels = training
    config = KnnConfig(max_examples=50, min_lift=0, min_significance=0)
    baseline = train_toxicity_model(docs, labels, config)
    dirty_docs = docs.union(docs).union(
        create_local_df(spark, [(None, "x")], docs.schema)
    )
    dirty_docs = dirty_docs.withColumns(
        {name: lit("x") for name in ("id", "label", "toxicity")}
    )
    dirty_labels = labels.union(labels).union(
        create_local_df(spark, [(None, 1), (1, None)], LABELS_SCHEMA)
    )
    model = train_toxicity_model(dirty_docs, dirty_labels, config)
    assert len(baseline.ids) == 50 and model.ids.tolist() == baseline.ids.tolist()
    assert model.calibration == baseline.calibration
    scores = column(score_toxicity(dirty_docs, model), "toxicity")
    assert len(scores) == 321 and scores[:320:2] == scores[1:320:2]
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(("copies", "words"), [(100, 20_001), (15, 100_001)])
def test_toxic_near_duplicates_do_not_displace_other_discriminative_terms(
    spark, copies, words
):
    rng = random.Random(13)
    # Synthetic text whose terms all rank above TOXIC_WORDS.
    duplicated_text = " ".join(f"w{n}" for n in range(words))
    toxic = [f"{generate_text(rng, 60)} {' '.join(TOXIC_WORDS)}" for _ in range(10)]
    toxic += [f"{duplicated_text} copy{n}" for n in range(copies)]
    texts = toxic + [generate_text(rng, 60) for _ in range(200)]
    labels = create_local_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = train_toxicity_model(documents(spark, texts), labels)
    query_docs = documents(
        spark, [" ".join(TOXIC_WORDS), duplicated_text, generate_text(rng, 60)]
    )
    abusive, duplicate, clean = sorted(score_toxicity(query_docs, model).collect())
    assert [example.example_id < 10 for example in abusive.evidence] == [True] * 3
    assert min(abusive.toxicity, duplicate.toxicity) > 0.5 > clean.toxicity
    assert len(model.tf_idf.idf) == words + len(TOXIC_WORDS)


def test_empty_or_single_class_training_set_flags_nothing(training):
    _, docs, labels = training
    for subset in (labels.limit(0), labels.where("toxic = 0")):
        assert (
            max(
                column(
                    score_toxicity(docs, train_toxicity_model(docs, subset)), "toxicity"
                )
            )
            < 0.01
        )


def test_held_out_accuracy_and_calibration_on_sample_data(spark, larger_sample_dir):
    labels = queries.read_table(spark, larger_sample_dir, "labels")
    df = queries.toxicity_scores(spark, larger_sample_dir).join(labels, "doc_id")
    df = df.where("held_out").select("toxic", "predicted", "score").toPandas()
    assert (df.toxic == df.predicted).mean() > 0.95
    assert ((df.toxic - df.score) ** 2).mean() < df.toxic.var() / 2
