"""Read and write large Parquet tables partitioned by a column.

Limiting the number of files per partition requires a shuffle. Individual rows take several times
their on-disk size in the shuffle, and again in the sort before the write. This module instead
shuffles compressed blocks, each holding a single partition value, and writes them as they arrive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.accumulators import Accumulator, AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridpanel.operators.rows import create_local_df
from gridpanel.session import SESSION_DEFAULTS, clone_session, register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes of rows that a task buffers before serializing them into blocks by partition value.
PACKING_BYTES = 64 << 20
# Spark falls back to a sort-based write only when a task needs more open files than this.
MAX_OPEN_FILES = 32
# Above this threshold, Spark lists directories in a distributed job with one task per directory.
LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def read_partitions(
    spark: SparkSession, uris: list[str], schema: StructType
) -> DataFrame:
    """Read Parquet partitions with the project's listing threshold, unless the session sets one."""
    has_threshold = spark.conf.get(LISTING_THRESHOLD, None) is not None
    if has_threshold or len(uris) <= int(spark.conf.get(LISTING_THRESHOLD)):
        return spark.read.schema(schema).parquet(*uris)
    listing_session = clone_session(
        spark, {LISTING_THRESHOLD: SESSION_DEFAULTS[LISTING_THRESHOLD]}
    )
    # The union rebinds the result to the caller's session.
    return create_local_df(spark, [], schema).union(
        listing_session.read.schema(schema).parquet(*uris)
    )


def write_partitioned(df: DataFrame, column: str, uri: str) -> Counter:
    """Write Parquet files partitioned by ``column`` and return the row count per partition value.

    Skewed partitions are split across multiple tasks.
    """
    options = {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
    df = create_local_df(clone_session(df.sparkSession, options), [], df.schema).union(
        df
    )
    # The fields of a null struct arrive as nulls, even if they are declared non-nullable.
    schema = df.schema.toNullable()
    block_schema = (
        StructType().add("value", schema[column].dataType).add("parcel", "binary")
    )
    serialize = partial(
        _serialize_partitions, to_arrow_schema(schema), column, PACKING_BYTES
    )
    blocks_df = df.mapInArrow(serialize, block_schema).hint("rebalance", "value")
    row_counts = df.sparkSession.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    blocks_df.mapInArrow(
        partial(_deserialize_partitions, row_counts), schema
    ).write.partitionBy(column).parquet(uri)
    return row_counts.value


def _serialize_partitions(
    schema: pa.Schema, column: str, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches((batch.cast(schema) for batch in batches), limit):
        indexed_values = pa.table(
            {"value": chunk[column], "row": np.arange(len(chunk))}
        )
        groups = indexed_values.group_by("value", use_threads=False).aggregate(
            [("row", "list")]
        )
        for value, row_indices in zip(groups["value"], groups["row_list"], strict=True):
            sink = pa.BufferOutputStream()
            pq.write_table(
                chunk.take(row_indices.values),
                sink,
                compression="zstd",
                write_statistics=False,
            )
            block = sink.getvalue().to_pybytes()
            yield pa.record_batch({"value": pa.repeat(value, 1), "parcel": [block]})


def _chunk_batches(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Combine record batches into Arrow tables of about ``limit`` bytes each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= limit:
            chunk = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _deserialize_partitions(
    sizes: Accumulator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value, block in zip(batch["value"], batch["parcel"], strict=True):
            parquet_file = pq.ParquetFile(block.as_buffer())
            sizes.add(Counter({value.as_py(): parquet_file.metadata.num_rows}))
            yield from parquet_file.read(use_threads=False).to_batches()
