"""Queries that run the corpus operators on a directory of input tables with production settings.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, size

from gridpanel.llm.common.frames import sanitise_text
from gridpanel.llm.common.tasks import limit_arrow_batch_size
from gridpanel.llm.embedding_dedup import find_near_duplicate_vectors
from gridpanel.llm.jaccard_join import jaccard_join
from gridpanel.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from gridpanel.llm.license_scan import scan_licenses
from gridpanel.llm.neighbours import find_nearest_neighbours
from gridpanel.llm.packing import PackingConfig, pack_documents
from gridpanel.llm.piece_sampling import decode_pieces, sample_pieces
from gridpanel.llm.sharding import assign_shards, build_shared_line_links
from gridpanel.llm.token_counts import count_tokens
from gridpanel.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5
QUERY_SAMPLE_INTERVAL = 100


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece encoding of each document and flag whether it round-trips."""
    model_path = resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded = sample_pieces(read_table(spark, data_dir, "documents"), model_path)
    return decode_pieces(encoded, model_path).select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("long").alias("n_pieces"),
        (col("decoded") == sanitise_text("text")).alias("lossless"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings connected by a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, build_language_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the position and text of each notice."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", size("notices").alias("n_notices"), "licenses", "notices"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, build_toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign eight byte-balanced shards, co-locating duplicate texts and texts that share lines."""
    docs = read_table(spark, data_dir, "documents")
    return assign_shards(docs, build_shared_line_links(docs), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), threshold=0.85, shingle_words=4
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=10
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per chunk, with a checksum in place of its token ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, PackingConfig(window=CONTEXT_TOKENS)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model, excluding held-out documents."""
    return train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def held_out() -> Column:
    """Return a predicate for the held-out fold (20% of documents), which no model may train on."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cap the session's Arrow batch size for long texts in Python UDFs."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
