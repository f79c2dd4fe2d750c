"""Bloom filters for selecting rows by key without shuffling the whole table.

Spark injects runtime Bloom filters into some joins, but not into anti or outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
BITS_PER_KEY = 4
# Cap the filter at 16 MB. Beyond that, more keys only raise the false positive rate.
MAX_BLOCKS = 1 << 18


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates that may match a key and rows that definitely do not.

    Null keys compare equal. Neither output is shuffled. ``keys_df`` is read twice, or once given
    an approximate ``num_keys``, which only sizes the filter. The split depends only on a row's key,
    so the same ``keys_df`` and ``num_keys`` split tables with matching key types consistently.
    """
    key_cols = keys_df.columns
    keys_df = keys_df.select(
        *(col(name).try_cast(df.schema[name].dataType) for name in key_cols)
    )
    key_hash = xxhash64(*key_cols)
    num_blocks = min((num_keys or keys_df.count()) // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block_index = shiftrightunsigned(key_hash, 32) % num_blocks
    word_index = (
        shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % WORDS_PER_BLOCK
    ).cast("int")
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)

    masks_df = keys_df.select(
        block_index.alias("filter_block"), word_index.alias("word"), mask.alias("mask")
    )
    words = (expr(f"bit_or(if(word = {n}, mask, 0L))") for n in range(WORDS_PER_BLOCK))
    bloom_df = masks_df.groupBy("filter_block").agg(array(*words).alias("filter_words"))
    probed_df = df.join(broadcast(bloom_df), block_index == col("filter_block"), "left")
    is_candidate = get("filter_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    candidates_df = probed_df.filter(is_candidate)
    unmatched_df = probed_df.filter(~is_candidate)
    return candidates_df.drop(*bloom_df.columns), unmatched_df.drop(*bloom_df.columns)


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, num_keys: int | None = None
) -> DataFrame:
    """Semi-join ``df`` with ``keys_df``, shuffling only the rows that pass the Bloom filter."""
    candidates_df, _ = split_by_bloom_filter(df, keys_df, num_keys)
    return candidates_df.join(keys_df.distinct(), keys_df.columns, "left_semi").select(
        *df.columns
    )
