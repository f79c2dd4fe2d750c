"""Column expressions and join hints for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc, lit, make_valid_utf8

# Tens of megabytes, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000
HOTTEST_KEYS = 10_000


def sanitise_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialised table of fixed-width rows and add a broadcast hint if it is small.

    Larger tables use a shuffle join. Because the table is materialised, each side gets its own
    exchange, which lets adaptive query execution (AQE) split skewed partitions.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def anti_join_frequent_keys(
    df: DataFrame, keys_df: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys_df``, a materialised table of frequent keys.

    If that table is too large to broadcast, its hottest keys are broadcast first to limit skew.
    Any key left for the shuffle join then accounts for less than ``1 / HOTTEST_KEYS`` of the rows.
    """
    if keys_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(keys_df), key, "anti")
    hot_keys_df = keys_df.orderBy(desc(frequency_col), key).limit(HOTTEST_KEYS)
    return df.join(broadcast(hot_keys_df), key, "anti").join(keys_df, key, "anti")


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    names = df.select(struct).schema[0].dataType.names
    return df.drop(*names).select("*", *(struct[name].alias(name) for name in names))
