"""Dictionary encoding for grouping by a string column dominated by a few values.

Each frequent value gets a counter instead of its own group, so an aggregation holds and shuffles
far fewer rows. All other values are grouped as usual, which keeps every count exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit, when, zeroifnull

MAX_FREQUENT_LABELS = 12
LABEL_CODE_COLUMN = "label_slot"


def get_frequent_values(
    df: DataFrame, column: str, limit: int = MAX_FREQUENT_LABELS
) -> list[str]:
    """Return up to ``limit`` of a column's most frequent non-null strings, sorted by code point."""
    counts_df = df.select(col(column).alias("value")).dropna().groupBy("value").count()
    frequent_df = counts_df.orderBy(desc("count"), "value").limit(limit)
    return sorted({row.value for row in frequent_df.collect()})


def dictionary_encode_labels(
    df: DataFrame, column: str, frequent_values: Sequence[str]
) -> DataFrame:
    """Encode frequent values in ``LABEL_CODE_COLUMN`` and null the originals; others get code 0."""
    code = array_position(lit(list(frequent_values)).cast("array<string>"), col(column))
    encoded_df = df.withColumn(LABEL_CODE_COLUMN, zeroifnull(code))
    return encoded_df.withColumn(column, when(col(LABEL_CODE_COLUMN) == 0, col(column)))
