import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gridpanel.operators.rows import create_local_df
from tests.llm.samples import column, documents, generate_text

# Two synthetic languages, and placeholder words that represent toxic content.
SYLLABLES = {"aa": "ka ri mo ta lu", "bb": "zen ush ol wi ep"}
TOXIC_SUFFIX = " grobnak zorfle snurg"


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write a corpus where every fourth id below 120 is toxic and ids from 120 must be dropped."""
    rng = random.Random(20)
    data_dir = tmp_path_factory.mktemp("corpus")
    languages = rng.choices(list(SYLLABLES), k=120)
    texts = [
        generate_text(rng, 120, SYLLABLES[lang]) + TOXIC_SUFFIX * (n % 4 == 0)
        for n, lang in enumerate(languages)
    ]
    texts += [
        texts[1],
        texts[2].upper() + " one more",
        texts[3] + TOXIC_SUFFIX,
        None,
        "",
        "12 34 !!",
    ]
    texts += [
        generate_text(rng, 300, "λο γα θε νι"),
        "".join(rng.choices("bcdfgjqvxy ", k=2000)),
    ]
    docs = {"doc_id": range(len(texts)), "text": texts, "lang": languages + [None] * 8}
    pq.write_table(pa.table(docs), data_dir / "documents.parquet")
    labels = {"doc_id": range(100), "toxic": [int(n % 4 == 0) for n in range(100)]}
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_packs_exactly_the_clean_deduplicated_documents(spark, corpus_dir):
    packed_ids = column(corpus_pipeline.run(spark, corpus_dir), "doc_id")
    assert set(packed_ids) == {n for n in range(120) if n % 4}


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        ("toxicity", [1, 1, 2, 4, 5, 6, None]),
        ("language_id", [1, 1, 2, 3, 6, None]),
        ("jaccard_join", [1, 3, 4, 5, 6, None]),
    ],
)
def test_filters_preserve_columns_with_colliding_names(
    spark, corpus_dir, stage, expected
):
    rng = random.Random(21)
    clean, other, long = (
        generate_text(rng, n, SYLLABLES["aa"]) for n in (80, 80, 50_000)
    )
    rows = [
        (1, clean),
        (1, clean),
        (2, clean),
        (3, other + TOXIC_SUFFIX),
        (4, None),
        (5, ""),
        (6, long),
    ]
    docs = create_local_df(spark, [*rows, (None, clean)], "doc_id long, text string")
    colliding_cols = ("row", "toxicity", "lang_score", "component_id", "lang")
    docs = docs.withColumns({name: lit(None).cast("string") for name in colliding_cols})
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    filtered_df = run_stage(spark, docs, corpus_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert column(filtered_df, "doc_id") == expected
    assert run_stage(spark, docs.limit(0), corpus_dir).collect() == []


def test_drops_unknown_languages_in_known_script(spark, larger_sample_dir):
    # Synthetic test data: Italian, Dutch and Indonesian sentences, and a hex dump.
    sentences = [
        "Negli ultimi anni molte famiglie hanno scelto di installare pannelli sui tetti. ",
        "In de afgelopen jaren hebben veel gezinnen zonnepanelen op het dak van hun huis gelegd. ",
        "Dalam beberapa tahun terakhir banyak keluarga memasang panel surya di atap rumah. ",
    ]
    unknown_texts = [sentence * 10 for sentence in sentences] + [
        random.Random(22).randbytes(2000).hex()
    ]
    known_texts = pq.read_table(f"{larger_sample_dir}/documents.parquet")[
        "text"
    ].to_pylist()
    known_texts = [text for text in known_texts if any(map(str.isalpha, text or ""))]
    docs = documents(spark, known_texts + unknown_texts)
    filtered_df = corpus_pipeline.drop_unknown_languages(spark, docs, larger_sample_dir)
    assert column(filtered_df, "doc_id") == list(range(len(known_texts)))


def test_packing_handles_edge_case_rows_and_empty_input(spark, corpus_dir):
    rows = [(1, None, 9), (1, None, 9), (None, "", None)]
    docs = create_local_df(spark, rows, "doc_id long, text string, length int")
    assert column(corpus_pipeline.pack(spark, docs, corpus_dir), "length") == [1, 1, 1]
    assert corpus_pipeline.pack(spark, docs.limit(0), corpus_dir).collect() == []
