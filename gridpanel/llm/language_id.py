"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridpanel.llm.common.arrays import lengths_to_offsets, to_utf8_buffer
from gridpanel.llm.common.frames import sanitise_text, flatten_struct
from gridpanel.llm.common.tasks import Shared, make_text_udf, slice_text_batches

UNDETERMINED = "und"
# Caps the model, and therefore everything collected and broadcast, at 128 MB.
MAX_MODEL_CELLS = 1 << 25
SLICE_BYTES = 1 << 17
# Multiplier for 32-bit Fibonacci hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE_CODE = ord(" ")
# Expected fraction of a language's n-grams that fall in buckets unseen during training.
UNSEEN_NGRAM_SHARE = 1e-3
# Names and quotations may lower a text's log-likelihood by this fraction of its language's margin
# over the uniform baseline.
MISFIT_SHARE = 1 / 3
# The log-likelihood of a short text is noisy, so allow this many standard errors of extra slack.
STANDARD_ERRORS = 3


@dataclass(frozen=True)
class CharacterNgrams:
    """N-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets.

    Letters are lowercased, and each run of other characters is collapsed to a single space.
    """

    longest: int = 3
    bits: int = 17

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text-by-bucket count matrix in CSR form: row offsets, buckets and counts.

        A text with no letters has an empty row.
        """
        characters, lengths = self._characters(texts)
        key_type = np.uint32 if (len(texts) + 1) << self.bits < 1 << 32 else np.uint64
        row_keys = np.arange(len(texts) + 1, dtype=key_type) << self.bits
        rows = np.repeat(np.where(lengths > 1, row_keys[:-1], row_keys[-1]), lengths)
        keys = []
        hashes = np.zeros(len(characters) + 1, np.uint32)
        for shift in range(self.longest):
            hashes = (
                (hashes[:-1] ^ hashes[:-1] >> 15) + characters[shift:]
            ) * HASH_MULTIPLIER
            key = rows[shift:] | hashes >> (32 - self.bits)
            key[rows[shift:] != rows[: len(key)]] = row_keys[-1]
            keys.append(key)
        cells, counts = np.unique(np.concatenate(keys), return_counts=True)
        offsets = np.searchsorted(cells, row_keys)
        buckets = cells[: offsets[-1]] & ((1 << self.bits) - 1)
        return offsets, buckets.astype(np.int64), counts[: offsets[-1]]

    def _characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points of the space-padded texts, and each text's length."""
        padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        code_points = str(to_utf8_buffer(padded)[0], "utf-8").encode("utf-32-le")
        characters = self._folding.take(np.frombuffer(code_points, "<u4"))
        keep_mask = characters != SPACE_CODE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[starts[:-1]] = True
        keep_idx = np.flatnonzero(keep_mask)
        return characters[keep_idx], np.diff(np.searchsorted(keep_idx, starts))

    @cached_property
    def _folding(self) -> np.ndarray:
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        table = np.where(
            np.strings.isalpha(characters),
            characters.view("<u4"),
            np.uint32(SPACE_CODE),
        )
        uppercase_codes = np.flatnonzero(
            np.strings.isupper(characters) & (table != SPACE_CODE)
        )
        table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
        return table


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior and a row of bucket log probabilities per language.

    ``fit_means`` and ``fit_spreads`` are the mean and standard deviation of the log probability
    that each language assigns to its own n-grams.
    """

    ngrams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    fit_means: np.ndarray
    fit_spreads: np.ndarray

    def predict(self, texts: pa.Array, open_set: bool) -> pa.StructArray:
        lang_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        offsets, buckets, counts = self.ngrams.count(texts)
        nonempty = np.flatnonzero(np.diff(offsets))
        if len(nonempty) and self.languages:
            counts, starts = counts.astype(np.float64), offsets[nonempty]
            log_likelihoods = [
                np.add.reduceat(row[buckets] * counts, starts) for row in self.log_probs
            ]
            log_joint = np.column_stack(log_likelihoods) + self.log_priors
            lang_idx[nonempty] = log_joint.argmax(axis=1)
            if open_set:
                log_unknown = self._unknown(
                    lang_idx[nonempty], np.add.reduceat(counts, starts)
                )
                log_joint = np.column_stack([log_joint, log_unknown])
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            scores[nonempty] = odds[:, : len(self.languages)].max(axis=1) / odds.sum(
                axis=1
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "lang_score"]
        )

    def _unknown(self, lang_idx: np.ndarray, n_ngrams: np.ndarray) -> np.ndarray:
        """Return the joint log probability each text must exceed to be accepted as ``lang_idx``."""
        baseline = -np.log(self.log_probs.shape[1])
        means = self.fit_means[lang_idx]
        threshold = (means - MISFIT_SHARE * (means - baseline)) * n_ngrams
        threshold -= STANDARD_ERRORS * self.fit_spreads[lang_idx] * np.sqrt(n_ngrams)
        return np.maximum(threshold + self.log_priors[lang_idx], baseline * n_ngrams)


def train_language_model(
    docs: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train a model on the n-gram counts of all documents that have a language label and a text.

    Each task pre-aggregates its documents, so only counts by language and bucket are shuffled.
    Duplicate rows are counted each time, and other columns are ignored. Buckets unseen in training
    favour no language. Raises ``ValueError`` if the model would exceed ``MAX_MODEL_CELLS``.
    """
    n_buckets = 1 << ngrams.bits
    labelled = docs.select(
        col(language_column).cast("string").alias("lang"),
        sanitise_text(text_column).alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    max_languages = MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {ngrams.bits} bits"
        )
    languages = list(doc_counts)
    shared_ngrams = Shared(docs.sparkSession, ngrams)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in slice_text_batches(batches, SLICE_BYTES):
            offsets, buckets, counts = shared_ngrams.value.count(batch["text"])
            for language, start, stop in zip(
                batch["lang"].to_pylist(), offsets, offsets[1:]
            ):
                totals[language][buckets[start:stop]] += counts[start:stop]
        for language, total in totals.items():
            buckets = np.flatnonzero(total)
            cells = languages.index(language) * n_buckets + buckets
            yield pa.record_batch({"cell": cells, "count": total[buckets]})

    cells = labelled.mapInArrow(count_cells, "cell long, count long")
    cells = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), n_buckets))
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probs = np.full(
        counts.shape, np.log(UNSEEN_NGRAM_SHARE / n_buckets), np.float32
    )
    log_probs[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(
        ngrams,
        languages,
        np.log(priors),
        log_probs,
        *_leave_one_out_stats(counts, smoothing),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    open_set: bool = False,
) -> DataFrame:
    """Add a document-level prediction ``lang_pred`` and its posterior probability ``lang_score``.

    In closed-set mode, any long text is confidently assigned to a trained language. With
    ``open_set``, its mean log-likelihood per n-gram must also reach a threshold calibrated for the
    predicted language, so unseen languages in any script and random letters score near 0. A close
    relative of a trained language, or a text of only a few words, can still reach the threshold.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    had no training data. Ties go to the first language in alphabetical order. All rows are kept,
    including duplicates and rows with nulls. Existing columns with these two names are replaced,
    and all others are preserved. Empty input gives an empty result.
    """
    shared_model = Shared(docs.sparkSession, model)

    def predict_language(texts: pa.Array) -> pa.Array:
        return shared_model.value.predict(texts, open_set)

    predict_udf = make_text_udf(
        predict_language, "lang_pred string, lang_score double", SLICE_BYTES
    )
    return flatten_struct(docs, predict_udf(sanitise_text(text_column)))


def _leave_one_out_stats(
    counts: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of the log probability of each language's n-grams.

    Each n-gram is left out of its own count, so that a small training set does not inflate the
    open-set threshold.
    """
    means = np.zeros(len(counts))
    stds = np.zeros(len(counts))
    totals = counts.sum(axis=0)
    for lang_idx, row in enumerate(counts):
        lang_counts = row[row > 0]
        is_singleton = totals[row > 0] == 1
        probs = (lang_counts - 1 + smoothing) / (
            lang_counts.sum() - 1 + smoothing * np.count_nonzero(totals)
        )
        log_probs = np.log(np.where(is_singleton, UNSEEN_NGRAM_SHARE / len(row), probs))
        weights = lang_counts / lang_counts.sum()
        means[lang_idx] = weights @ log_probs
        stds[lang_idx] = np.sqrt(weights @ (log_probs - means[lang_idx]) ** 2)
    return means, stds
