import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from gridpanel.llm import queries
from gridpanel.llm.language_id import (
    CharacterNgrams,
    identify_languages,
    train_language_model,
)
from gridpanel.operators.rows import create_local_df
from tests.helpers import bag
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    physical_plan,
    generate_text,
)

# Three synthetic languages, each with some unique syllables.
SYLLABLES = {"aa": "ka ri mo ta", "bb": "ka ré zu ta", "cc": "по ka ми ло"}
LABELLED_SCHEMA = "lang string, text string"


def ngrams(text):
    normalised = re.sub(
        " +", " ", " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
    )
    return [
        normalised[i : i + n] for n in (1, 2, 3) for i in range(len(normalised) - n + 1)
    ]


def test_posteriors_match_reference_naive_bayes(spark):
    rng = random.Random(5)
    training = [
        (lang, generate_text(rng, 12, SYLLABLES[lang]))
        for lang in ["aa", "aa", "aa", "bb", "cc"]
    ]
    ngram_counts = {lang: Counter() for lang in SYLLABLES}
    for lang, text in training:
        ngram_counts[lang].update(ngrams(text))
    vocab = set().union(*ngram_counts.values())
    doc_counts = Counter(lang for lang, _ in training)

    def predict_reference(text):
        joint = {
            lang: doc_counts[lang]
            * math.prod(
                (counts[g] + 0.1) / (counts.total() + 0.1 * len(vocab))
                for g in ngrams(text)
                if g in vocab
            )
            for lang, counts in ngram_counts.items()
        }
        return max(joint, key=joint.get), pytest.approx(
            max(joint.values()) / sum(joint.values()), 1e-4
        )

    texts = ["ka", "KA, 12 ta!", "r", "Ré", "ПО", "x"]
    invalid_rows = [(None, "zu zu"), ("dd", None), ("dd", "123")]
    model = train_language_model(
        create_local_df(spark, training + invalid_rows, LABELLED_SCHEMA),
        CharacterNgrams(bits=20),
    )
    scored_df = identify_languages(documents(spark, texts), model)
    assert [row[2:] for row in sorted(scored_df.collect())] == list(
        map(predict_reference, texts)
    )
    plan = physical_plan(scored_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_edge_case_texts_and_scores_long_text_without_truncation(spark):
    rng = random.Random(6)
    training = [
        (lang, generate_text(rng, 200, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    model = train_language_model(create_local_df(spark, training, LABELLED_SCHEMA))
    long_text = generate_text(rng, 20_000, SYLLABLES["aa"]) + generate_text(
        rng, 90_000, SYLLABLES["cc"]
    )
    texts = [*EDGE_CASE_TEXTS, "12 ² Ⅷ _ …", long_text]
    rows = sorted(identify_languages(documents(spark, texts), model).collect())
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred in SYLLABLES, 0 < row.lang_score <= 1) == (
            has_letter,
            has_letter,
        )
    assert rows[0][2:] == ("und", 0.0) and rows[-1].lang_pred == "cc"


def test_open_set_penalises_unknown_languages_but_tolerates_foreign_quotations(spark):
    rng = random.Random(7)
    training = [
        (lang, generate_text(rng, 400, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    model = train_language_model(create_local_df(spark, training, LABELLED_SCHEMA))
    known_texts = [
        generate_text(rng, 50, SYLLABLES["bb"]),
        generate_text(rng, 50, SYLLABLES["aa"]) + " “日本語のテキスト”",
    ]
    unknown_texts = [
        generate_text(rng, 300, "λο γα θε νι"),
        "".join(rng.choices("bcdfghjkqwx ", k=2000)),
    ]
    docs = documents(spark, known_texts + unknown_texts)
    closed_set_df, open_set_df = (
        identify_languages(docs, model, open_set=flag) for flag in (False, True)
    )
    assert column(open_set_df, "lang_pred") == column(closed_set_df, "lang_pred")
    assert min(column(closed_set_df, "lang_score")) > 0.8
    assert column(open_set_df, "lang_score") == pytest.approx([1, 1, 0, 0], abs=1e-6)


def test_handles_ties_duplicate_rows_column_collisions_and_empty_input(spark):
    training = create_local_df(spark, [("zz", "same"), ("yy", "same")], LABELLED_SCHEMA)
    docs = training.select(
        "text", lit(1).alias("lang_pred"), lit(None).cast("long").alias("doc_id")
    )
    model = train_language_model(training)
    assert bag(identify_languages(docs, model)) == {("same", None, "yy", 0.5): 2}
    assert identify_languages(docs.limit(0), model).collect() == []
    untrained_model = train_language_model(training.limit(0))
    assert column(identify_languages(docs, untrained_model), "lang_pred") == [
        "und",
        "und",
    ]


def test_rejects_model_too_large_to_broadcast(spark):
    training = spark.range(300).selectExpr("string(id) as lang", "'word' as text")
    with pytest.raises(ValueError, match="languages"):
        train_language_model(training)


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    docs = queries.read_table(spark, larger_sample_dir, "documents")
    df = queries.document_languages(spark, larger_sample_dir).join(docs, "doc_id")
    accuracy = df.filter("held_out").agg(
        avg((col("lang") == col("lang_pred")).cast("int"))
    )
    assert accuracy.first()[0] > 0.95
