"""Build sets of shingles (word n-grams) from texts, represented as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridpanel.llm.common.arrays import (
    GOLDEN_GAMMA,
    hash_spans,
    is_space,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_spans,
    to_utf8_buffer,
)
from gridpanel.llm.common.tasks import slice_text_batches

HAS_WORD_PATTERN = r"[^\x20\x09-\x0D]"


def build_shingle_sets(df: DataFrame, width: int, fraction: float = 1.0) -> DataFrame:
    """Replace ``text`` with its distinct shingle count (``size``) and hashes (``shingles``).

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    ``width`` words produces one shingle. Only hashes in the lowest ``fraction`` of the hash range
    are kept in ``shingles``, but ``size`` counts the full set.
    """
    schema = (
        df.drop("text").selectExpr("*", "0L as size", "array(0L) as shingles").schema
    )
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets, hashes = _distinct_shingles(batch["text"], width)
            sampled = np.flatnonzero(hashes <= max_hash)
            lists = to_list_array(
                np.searchsorted(sampled, offsets), hashes[sampled].view(np.int64)
            )
            output = batch.drop_columns("text")
            yield output.append_column("size", np.diff(offsets)).append_column(
                "shingles", lists
            )

    return df.mapInArrow(shingle_batches, schema.toNullable())


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_utf8_buffer(pc.ascii_lower(texts))
    starts, lengths = find_spans(~is_space(data), bounds)
    word_offsets = np.searchsorted(starts, bounds)

    # Zero-pad after each text so that short texts still produce a full shingle.
    word_hashes = np.zeros(len(starts) + width * len(bounds), np.uint64)
    word_hashes[
        np.arange(len(starts)) + width * offsets_to_segment_ids(word_offsets)
    ] = hash_spans(data, starts, lengths)
    windows = word_hashes
    for shift in range(1, width):
        windows = (windows[:-1] ^ windows[:-1] >> 32) * GOLDEN_GAMMA + word_hashes[
            shift:
        ]
    word_counts = np.diff(word_offsets)
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(
        windows[
            concat_ranges(word_offsets[:-1] + width * np.arange(len(texts)), counts)
        ]
    )

    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_idx = np.flatnonzero(is_first_occurrence[:-1])
    return np.searchsorted(unique_idx, offsets), shingles[unique_idx]
