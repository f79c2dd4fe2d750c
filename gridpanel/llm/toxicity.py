"""Toxicity scoring with exact k-nearest-neighbour search by TF-IDF cosine similarity.

Abusive words are a small part of a toxic text, so with a full vocabulary the nearest neighbours
would simply share its topic. The vocabulary is therefore limited to words associated with the
toxic label. Neighbours cast a similarity-weighted vote, which is calibrated on leave-one-out
votes for the training examples.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from gridpanel.llm.block_max import SegmentedIndex, SparseRows
from gridpanel.llm.common.arrays import (
    HashIndex,
    build_byte_lookup,
    hash_spans,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_spans,
    to_utf8_buffer,
)
from gridpanel.llm.common.frames import (
    broadcast_if_small,
    sanitise_text,
    flatten_struct,
)
from gridpanel.llm.common.tasks import Shared, make_text_udf, slice_text_batches
from gridpanel.sources.scratch import working_tables

IS_WORD_BYTE = build_byte_lookup(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
SCORE_SCHEMA = """
    toxicity double, evidence array<struct<example_id: long, similarity: double, toxic: int>>
"""


@dataclass(frozen=True)
class KnnConfig:
    """Training and voting parameters for the k-NN classifier.

    Training uses at most ``max_examples`` distinct labelled texts, sampled by hash. The vocabulary
    contains words that occur in toxic examples at least ``min_lift`` times as often as in clean
    ones, with a G statistic of at least ``min_significance``; set both to 0 to include every word.
    All are indexed, in segments of ``segment_postings`` postings. Segment size does not affect results.

    Each of the ``k`` neighbours is weighted by its squared cosine similarity. The smoothing term
    ``doubt`` is divided by the text's number of in-vocabulary words and added to the vote's
    denominator, so a single match counts for less than many.
    """

    k: int = 31
    doubt: float = 4.0
    evidence: int = 3
    min_lift: float = 16.0
    min_significance: float = 15.0
    max_examples: int = 30_000
    segment_postings: int = 1_000_000


@dataclass(frozen=True)
class TfIdfVectoriser:
    """Converts texts to L2-normalised (1 + log tf) * idf vectors over a fixed vocabulary."""

    vocabulary: HashIndex
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return the TF-IDF vectors and the number of in-vocabulary words in each text."""
        text_idx, word_hashes = _hash_words(texts)
        terms = self.vocabulary.find(word_hashes)
        stride = len(self.idf) + 1
        in_vocab = np.flatnonzero(terms >= 0)
        pair_keys, counts = np.unique(
            text_idx[in_vocab] * stride + terms[in_vocab], return_counts=True
        )
        text_idx, terms = np.divmod(pair_keys, stride)
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt(np.bincount(text_idx, weights * weights))[text_idx]
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return SparseRows(offsets, terms, weights), np.bincount(
            text_idx, counts, len(texts)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples, plus the slope and intercept that map a vote to log odds."""

    settings: KnnConfig
    tf_idf: TfIdfVectoriser
    index: SegmentedIndex
    ids: np.ndarray
    labels: np.ndarray
    calibration: tuple[float, float] = (0.0, -np.inf)

    def score(self, texts: pa.Array) -> pa.StructArray:
        vectors, vocab_hits = self.tf_idf.vectors(texts)
        neighbours, similarities = self.index.search(vectors, self.settings.k)
        slope, intercept = self.calibration
        scores = _sigmoid(
            slope * self._vote(neighbours, similarities, vocab_hits) + intercept
        )
        is_evidence = (similarities > 0) & (
            np.arange(self.settings.k) < self.settings.evidence
        )
        examples = pa.StructArray.from_arrays(
            [
                self.ids[neighbours[is_evidence]],
                similarities[is_evidence],
                self.labels[neighbours[is_evidence]],
            ],
            ["example_id", "similarity", "toxic"],
        )
        evidence = to_list_array(lengths_to_offsets(is_evidence.sum(axis=1)), examples)
        return pa.StructArray.from_arrays([scores, evidence], ["toxicity", "evidence"])

    def vote_of_others(self, texts: pa.Array, ids: np.ndarray) -> np.ndarray:
        """Return the leave-one-out k-NN vote for each training example."""
        vectors, vocab_hits = self.tf_idf.vectors(texts)
        neighbours, similarities = self.index.search(vectors, self.settings.k + 1)
        is_other = np.append(self.ids, 0)[neighbours] != ids[:, None]
        vote_mask = is_other & (is_other.cumsum(axis=1) <= self.settings.k)
        return self._vote(neighbours, similarities * vote_mask, vocab_hits)

    def _vote(
        self, neighbours: np.ndarray, similarities: np.ndarray, vocab_hits: np.ndarray
    ) -> np.ndarray:
        weights = similarities**2
        toxic_weight = (weights * np.append(self.labels, 0)[neighbours]).sum(axis=1)
        return toxic_weight / (
            weights.sum(axis=1) + self.settings.doubt / np.maximum(vocab_hits, 1)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: KnnConfig = KnnConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents whose integer id is labelled 0 or 1 in ``labels``.

    Null ids and labels are skipped, null text is treated as empty, and other columns are ignored.
    Examples are deduplicated by text and count as toxic if any of their labels is 1. With no
    examples every score is 0, and with an empty vocabulary every score is the base rate.
    """
    with working_tables() as materialise:
        join_key = col(id_column).cast("long").alias("id")
        doc_labels = labels.select(
            join_key, col(label_column).cast("int").alias("label")
        )
        doc_labels = doc_labels.filter(col("label").isin(0, 1)).groupBy("id")
        doc_labels = materialise(doc_labels.agg(F.max("label").alias("label")))
        texts = docs.select(join_key, sanitise_text(text_column).alias("text"))
        texts = texts.withColumn("hash", xxhash64("text"))
        sampled = materialise(
            _sample_examples(texts, doc_labels, settings.max_examples)
        )
        examples = materialise(
            texts.join(broadcast_if_small(sampled), ["id", "hash"]).dropDuplicates(
                ["hash"]
            )
        )

        model = _index_examples(examples, _fit_tf_idf(examples, settings), settings)
        shared_model = Shared(docs.sparkSession, model)

        def compute_votes(texts: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(shared_model.value.vote_of_others(texts, ids.to_numpy()))

        votes = examples.select(
            make_text_udf(compute_votes, "double")("text", "id").alias("vote"), "label"
        )
        votes = votes.toArrow().sort_by([("vote", "ascending"), ("label", "ascending")])
    if not len(votes):
        return model
    return replace(
        model,
        calibration=_fit_platt_scaling(
            votes["vote"].to_numpy(), votes["label"].to_numpy()
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that each full text is toxic, and its ``evidence``.

    ``evidence`` lists the nearest examples with their cosine similarity and label; ties are broken
    deterministically. Text that is null, empty or entirely out of vocabulary has no evidence and
    gets the toxic rate of such examples. All rows are preserved, including duplicates and rows with
    nulls, as are all columns except existing ones with these two names. Empty input yields empty output.
    """
    shared_model = Shared(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return shared_model.value.score(texts)

    return flatten_struct(
        docs, make_text_udf(score_batch, SCORE_SCHEMA)(sanitise_text(text_column))
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``hash``, minimum ``id`` and maximum ``label`` for the lowest-hash labelled texts."""
    labelled = texts.select("id", "hash").join(labels, "id").groupBy("hash")
    deduplicated = labelled.agg(F.min("id").alias("id"), F.max("label").alias("label"))
    return deduplicated.orderBy("hash").limit(max_examples)


def _fit_tf_idf(examples: DataFrame, settings: KnnConfig) -> TfIdfVectoriser:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 << 20):
            text_idx, word_hashes = _hash_words(batch["text"])
            unique_hashes, word_idx = np.unique(word_hashes, return_inverse=True)
            pair_keys, _ = np.unique(
                word_idx * len(batch) + text_idx, return_counts=True
            )
            word_idx, text_idx = np.divmod(pair_keys, len(batch))
            toxic_counts = np.bincount(
                word_idx, batch["label"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                [unique_hashes.view(np.int64), np.bincount(word_idx), toxic_counts],
                columns,
            )

    columns = ["word", "holders", "toxic"]
    total, toxic_total = examples.agg(count("*"), count_if(col("label") == 1)).first()
    counts = examples.select("text", "label").mapInArrow(
        count_doc_frequencies, "word long, holders long, toxic long"
    )
    counts = counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in columns[1:])
    )
    toxic_count = col("toxic")
    clean_count = col("holders") - col("toxic")
    vocabulary = (
        counts.filter(
            toxic_count * (total - toxic_total)
            >= settings.min_lift * clean_count * toxic_total
        )
        .withColumn(
            "g",
            _g_statistic(toxic_count, clean_count, toxic_total, total - toxic_total),
        )
        .filter(col("g") >= settings.min_significance)
        .toArrow()
        .sort_by([("g", "descending"), ("word", "ascending")])
    )
    idf = 1 + np.log((1 + total) / (1 + vocabulary["holders"].to_numpy()))
    return TfIdfVectoriser(
        HashIndex.of(vocabulary["word"].to_numpy().view(np.uint64)), idf
    )


def _g_statistic(
    toxic_count: Column, clean_count: Column, toxic_total: int, clean_total: int
) -> Column:
    """Return the G-test (likelihood-ratio) statistic for independence of word presence and label."""

    def entropy(*counts: Column) -> Column:
        terms = [when(n > 0, n * log(sum(counts) / n)).otherwise(0.0) for n in counts]
        return sum(terms)

    cond_entropy = entropy(toxic_count, clean_count) + entropy(
        toxic_total - toxic_count, clean_total - clean_count
    )
    return greatest(
        2 * (entropy(lit(toxic_total), lit(clean_total)) - cond_entropy), lit(0)
    )


def _index_examples(
    examples: DataFrame, tf_idf: TfIdfVectoriser, settings: KnnConfig
) -> ToxicityModel:
    """Index the examples that contain a vocabulary word, clustering similar ones into blocks."""
    shared_tf_idf = Shared(examples.sparkSession, tf_idf)

    def vectorise(texts: pa.Array) -> pa.Array:
        (offsets, terms, weights), _ = shared_tf_idf.value.vectors(texts)
        return to_list_array(
            offsets, pa.StructArray.from_arrays([weights, terms], ["weight", "term"])
        )

    entries = make_text_udf(vectorise, "array<struct<weight: double, term: long>>")(
        "text"
    )
    top_entry = array_max("entries")
    rows = examples.select("id", "label", "hash", entries.alias("entries"))
    rows = rows.withColumns(
        {"term": top_entry["term"], "weight": top_entry["weight"]}
    ).toArrow()
    rows = rows.drop_null().sort_by(
        [(name, "ascending") for name in ("term", "weight", "hash")]
    )
    entry_lists = rows["entries"].combine_chunks()
    weights, terms = (column.to_numpy() for column in entry_lists.flatten().flatten())
    vectors = SparseRows(
        lengths_to_offsets(entry_lists.value_lengths().to_numpy()), terms, weights
    )
    index = SegmentedIndex(vectors, len(tf_idf.idf), settings.segment_postings)
    return ToxicityModel(
        settings, tf_idf, index, rows["id"].to_numpy(), rows["label"].to_numpy()
    )


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve to smoothed labels (Platt scaling) using damped Newton steps."""
    toxic_count = labels.sum()
    clean_count = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    weights = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(design @ weights)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - fitted))
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each lowercased word."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    in_word = IS_WORD_BYTE[data]
    # Non-ASCII symbols and punctuation in U+0080-U+00BF and U+2000-U+207F also separate words.
    c2_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    in_word[c2_starts[:, None] + np.arange(2)] = False
    in_word[e2_starts[data[e2_starts + 1] <= 0x81][:, None] + np.arange(3)] = False
    starts, lengths = find_spans(in_word, offsets)
    return offsets_to_segment_ids(np.searchsorted(starts, offsets)), hash_spans(
        data, starts, lengths
    )
