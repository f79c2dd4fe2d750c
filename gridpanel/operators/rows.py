"""Helpers to union DataFrames and to deduplicate or replicate rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, first, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of copies generated from a single input row.
COPIES_PER_CHUNK = 100_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name in the leading column ``label_col``."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no tasks and has a known size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def explode_copies(df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Invert ``count_copies``, distributing heavily duplicated rows across many tasks."""
    columns = [name for name in df.columns if name != "copies"]
    return (
        df.withColumn("first_copy", explode_chunk_starts(chunk))
        .repartition(get_shuffle_partitions(df), *columns, "first_copy")
        .withColumn("copy", explode_chunk_copies(chunk))
        .select(*columns)
    )


def explode_chunk_starts(chunk: int) -> Column:
    """Generate the zero-based start index of each chunk of a row's ``copies``."""
    return explode(sequence(lit(0), col("copies") - 1, lit(chunk)))


def explode_chunk_copies(chunk: int) -> Column:
    """Generate the index of each copy in the chunk that starts at ``first_copy``."""
    return explode(
        sequence("first_copy", least(col("first_copy") + chunk, "copies") - 1)
    )


def collapse_by_key(
    df: DataFrame, key_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Deduplicate by key, recording each key's row count in ``count_col``.

    The other columns are meaningful only where the count is 1. Grouping allows partial
    aggregation before the shuffle, whereas a window would send all rows of a hot key to one task.
    """
    first_values = [
        first(name).alias(name) for name in df.columns if name not in key_cols
    ]
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias(count_col), *first_values)
        .select(*df.columns, count_col)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly prevents coalescing."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
