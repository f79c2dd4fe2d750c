"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``; the models are fitted on
the tables in the ``sf_dir`` directory. The first three stages are filters: they preserve the input
columns, regardless of their names, and return an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from gridpanel.llm import queries
from gridpanel.llm.jaccard_join import drop_near_duplicates
from gridpanel.llm.language_id import identify_languages
from gridpanel.llm.toxicity import score_toxicity
from gridpanel.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.8
SHINGLE_WORDS = 5
MIN_JACCARD_SIMILARITY = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null or
    empty text gets the same score as any text with no informative words.
    """
    model = queries.build_toxicity_model(spark, sf_dir)
    is_clean = col("toxicity") < queries.TOXICITY_THRESHOLD
    return _filter_by_score(docs, lambda df: score_toxicity(df, model), is_clean)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently assigned to one of the corpus languages.

    This includes null text, text with no letters, and outliers that fit their most likely language
    far worse than its training texts do. The score depends only on the text. If no document has a
    language label, the model is empty and all rows are kept.
    """
    model = queries.build_language_model(spark, sf_dir)
    if not model.languages:
        return docs
    is_confident = col("lang_score") >= MIN_LANGUAGE_SCORE
    return _filter_by_score(
        docs, lambda df: identify_languages(df, model, open_set=True), is_confident
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Rows that share an id are deduplicated to one. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs, MIN_JACCARD_SIMILARITY, SHINGLE_WORDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows in id order and return the manifest. Null text yields only the end token."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_by_score(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns added by ``score_fn``, nesting the input to avoid name collisions."""
    return (
        score_fn(docs.select(struct("*").alias("row"), "text"))
        .filter(condition)
        .select("row.*")
    )
