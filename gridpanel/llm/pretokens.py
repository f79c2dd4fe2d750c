"""Tokenisation with a two-tier cache, so each distinct pre-token is tokenised roughly once.

Texts are split only where the tokenizer is known to split, so concatenating the tokens of the
pre-tokens gives the tokens of the text. Frequent pre-tokens are looked up in a broadcast hash
table and the rest in a per-worker cache that calls the tokenizer on a miss. Pre-tokens are keyed
by a 64-bit hash. Only the most frequent ones in each partition of a sample are shuffled.
"""

from __future__ import annotations

import json
import string
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from tokenizers import Tokenizer

from gridpanel.llm.common.arrays import (
    HashIndex,
    build_byte_lookup,
    hash_spans,
    is_space,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_spans,
    to_utf8_buffer,
)
from gridpanel.llm.common.frames import sanitise_text
from gridpanel.llm.common.tasks import Shared, slice_text_batches

# The split pattern of word-level BPE vocabularies, which drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalisers whose effect never crosses whitespace, a full stop or a comma.
LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
IS_LETTER = build_byte_lookup(string.ascii_letters.encode())
# The code points of Latin, Greek and Cyrillic, whose letters never combine with each other.
SIMPLE_SCRIPTS = range(0x500)
# The cache is also cleared once it holds more than this many token ids per entry of capacity.
IDS_PER_ENTRY = 8

type Spans = tuple[np.ndarray, np.ndarray]


class TokenCacheConfig(NamedTuple):
    """Sizes of the two cache tiers. They affect performance but never results.

    The ``table_size`` most frequent pre-tokens in a random sample of about ``sample_docs``
    documents are broadcast. Each worker caches up to ``cache_size`` additional pre-tokens.
    """

    table_size: int = 100_000
    sample_docs: int = 5_000
    cache_size: int = 1_000_000


class EncodedBatch(NamedTuple):
    """The pre-tokens of a batch of texts, stored as flat arrays."""

    first_of_text: np.ndarray
    byte_ends: np.ndarray
    token_counts: np.ndarray
    ids: np.ndarray | None


class PreTokenEncoder:
    """Per-worker encoder. Its two cache tiers share one index space, frequent entries first."""

    def __init__(self, tokenizer_json: str, cache_size: int, keep_ids: bool) -> None:
        self._definition = tokenizer_json
        self._cache_size = cache_size
        self._keep_ids = keep_ids
        self._cut = _cutting_rule(json.loads(tokenizer_json))
        self._frequent = HashIndex(0)
        self._cache = HashIndex(0)
        self._offsets = np.zeros(1, np.int32)
        self._ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, bounds = to_utf8_buffer(texts)
        starts, lengths = self._cut(data, bounds)
        keys = hash_spans(data, starts, lengths)
        entries = self._frequent.find(keys)
        misses = np.flatnonzero(entries < 0)
        entries[misses] = self._cached(
            data, keys[misses], starts[misses], lengths[misses]
        )
        id_offsets = self._offsets[entries]
        counts = self._offsets[entries + 1] - id_offsets
        ids = self._ids[concat_ranges(id_offsets, counts)] if self._keep_ids else None
        return EncodedBatch(
            np.searchsorted(starts, bounds), starts + lengths, counts, ids
        )

    def most_frequent(
        self, batches: Iterator[pa.RecordBatch], size: int
    ) -> pa.RecordBatch:
        """Return the most frequent short pre-tokens as ``word`` and ``count`` columns."""
        counts: Counter[bytes] = Counter()
        for batch in slice_text_batches(batches):
            data, bounds = to_utf8_buffer(batch["text"])
            starts, lengths = self._cut(data, bounds)
            _, idx, _, freqs = np.unique_all(hash_spans(data, starts, lengths))
            word_counts = zip(
                _extract_substrings(data, starts[idx], lengths[idx]), freqs.tolist()
            )
            counts.update(
                {word: count for word, count in word_counts if len(word) <= 64}
            )
            if len(counts) > 4 * size:
                counts = Counter(dict(counts.most_common(2 * size)))
        top = dict(counts.most_common(size))
        columns = [
            pa.array(top.keys(), pa.binary()),
            pa.array(top.values(), pa.int64()),
        ]
        return pa.record_batch(columns, ["word", "count"])

    def entries(self, words: list[bytes]) -> pa.RecordBatch:
        """Build lookup table entries with the hash ``key`` and token ``ids`` of each pre-token."""
        data, bounds = to_utf8_buffer(pa.array(words, pa.binary()))
        keys = hash_spans(data, bounds[:-1], np.diff(bounds)).view(np.int64)
        lengths, ids = self._tokenise(words)
        return pa.record_batch(
            {"key": keys, "ids": to_list_array(lengths_to_offsets(lengths), ids)}
        )

    def set_frequent(self, table: pa.Table) -> None:
        """Populate the first cache tier from the output of ``entries``."""
        ids = table["ids"].combine_chunks()
        self._frequent = HashIndex.of(table["key"].to_numpy().view(np.uint64))
        self._offsets = lengths_to_offsets(ids.value_lengths().to_numpy()).astype(
            np.int32
        )
        if self._keep_ids:
            self._ids = np.array(ids.flatten())

    def _cached(
        self,
        data: np.ndarray,
        keys: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return second-tier entry indices, inserting any misses. A full cache is cleared first."""
        n_frequent = self._frequent.size
        n_cached_ids = (
            self._offsets[n_frequent + self._cache.size] - self._offsets[n_frequent]
        )
        is_full = self._cache.size + len(keys) > self._cache.capacity
        if is_full or n_cached_ids > IDS_PER_ENTRY * self._cache_size:
            self._cache = HashIndex(max(self._cache_size, len(keys)))
            self._offsets = np.pad(
                self._offsets[: n_frequent + 1], (0, self._cache.capacity)
            )
        entries = self._cache.find(keys)
        misses = np.flatnonzero(entries < 0)
        if len(misses):
            new_keys, idx, inverse, _ = np.unique_all(keys[misses])
            entries[misses] = self._cache.size + inverse
            self._add(
                new_keys,
                _extract_substrings(data, starts[misses[idx]], lengths[misses[idx]]),
            )
        return n_frequent + entries

    def _add(self, keys: np.ndarray, words: list[bytes]) -> None:
        lengths, ids = self._tokenise(words)
        entry = self._frequent.size + self._cache.size
        offset = int(self._offsets[entry])
        self._offsets[entry : entry + len(keys) + 1] = offset + lengths_to_offsets(
            lengths
        )
        if self._keep_ids:
            if offset + len(ids) > len(self._ids):
                self._ids = np.pad(self._ids[:offset], (0, offset // 2 + len(ids)))
            self._ids[offset : offset + len(ids)] = ids
        self._cache.add(keys)

    def _tokenise(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each pre-token and the concatenated token ids."""
        lengths, ids = [], []
        tokenise = self._tokenizer.model.tokenize
        letters = frozenset(map(chr, self._spellings))
        for word in map(bytes.decode, words):
            if letters.issuperset(word):
                tokens = [
                    token.id for token in tokenise(word.translate(self._spellings))
                ]
            else:
                tokens = self._tokenizer.encode(word, add_special_tokens=False).ids
            lengths.append(len(tokens))
            ids += tokens
        return np.array(lengths, np.int64), np.array(ids, np.int32)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from simple letters to the model's alphabet, for word-level tokenizers.

        Words made of these letters are normalised per character and never split further, so they
        can be passed directly to the model, which takes a third of the time.
        """
        tokenizer, char_map = self._tokenizer, {}
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if self._cut is _split_words and not any(
            token.content.isalpha() for token in added_tokens
        ):
            for char in filter(str.isalpha, map(chr, SIMPLE_SCRIPTS)):
                if (normalised := normalise(char)).isalpha():
                    [(char_map[ord(char)], _)] = (
                        tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
                    )
        return char_map

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def broadcast_encoder(
    docs: DataFrame,
    text_column: str,
    tokenizer_path: str,
    lookup: TokenCacheConfig,
    keep_ids: bool,
) -> Shared[PreTokenEncoder]:
    """Broadcast an encoder preloaded with the most frequent pre-tokens in a sample of ``docs``."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = PreTokenEncoder(tokenizer_json, lookup.cache_size, keep_ids)
    fraction = min(1.0, lookup.sample_docs / max(docs.count(), 1))
    sample = docs.sample(fraction, seed=0).select(
        sanitise_text(text_column).alias("text")
    )

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield encoder.most_frequent(batches, lookup.table_size)

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield encoder.entries(batch["word"].to_pylist())

    counts = sample.mapInArrow(count_pretokens, "word binary, count long")
    counts = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > 1)
    )
    frequent = counts.orderBy(desc("count"), "word").limit(lookup.table_size)
    encoder.set_frequent(
        frequent.mapInArrow(build_entries, "key long, ids array<int>").toArrow()
    )
    return Shared(docs.sparkSession, encoder)


def _cutting_rule(config: dict) -> Callable[[np.ndarray, np.ndarray], Spans]:
    """Return the finest safe split function for a tokenizer. Unknown types get unsplit texts."""
    normaliser = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalisers = normaliser.get("normalizers", [normaliser] if normaliser else [])
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens_are_safe = not any(
        set(token["content"]) & set(string.whitespace + ".,")
        or token["lstrip"]
        or token["rstrip"]
        for token in config["added_tokens"]
    )
    if not added_tokens_are_safe or any(step["type"] != "ByteLevel" for step in rest):
        return _split_at_text_bounds
    word_split = {
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    if first == {"type": "Split", **word_split}:
        return (
            _split_words
            if all(step in LOCAL_NORMALISERS for step in normalisers)
            else _split_at_text_bounds
        )
    is_byte_level = first.get("type") == "ByteLevel" and first.get("use_regex", True)
    if is_byte_level and not first["add_prefix_space"] and not normalisers:
        return _split_before_spaces
    return _split_at_text_bounds


def _split_words(data: np.ndarray, bounds: np.ndarray) -> Spans:
    """Split on whitespace, which is dropped, and between a letter and a full stop or comma."""
    punct_pos = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    return find_spans(
        ~is_space(data), bounds, punct_pos[IS_LETTER[data[punct_pos - 1]]]
    )


def _split_before_spaces(data: np.ndarray, bounds: np.ndarray) -> Spans:
    """Split between a visible ASCII character and a space, keeping the space with the next word."""
    spaces = np.flatnonzero(data == 0x20)
    prev = data[spaces - 1]
    return find_spans(
        np.ones(len(data), bool), bounds, spaces[(prev > 0x20) & (prev < 0x7F)]
    )


def _split_at_text_bounds(data: np.ndarray, bounds: np.ndarray) -> Spans:
    return find_spans(np.ones(len(data), bool), bounds)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    raw = data.tobytes()
    return [
        raw[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
