"""Running NumPy code over a column of texts, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from gridpanel.llm.common.arrays import iter_bounded_slices, to_utf8_buffer

# Working memory is a small multiple of this, or of the longest text if that is longer.
SLICE_BYTES = 1 << 20
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand Python a few slices at a time, unless the session sets a limit of its own.

    Batches are buffered several times over outside the heap, and by default are up to 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, 4 * SLICE_BYTES)


def release_memory() -> None:
    """Return freed memory to the system, since a worker lives on after its task."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class Shared[Value]:
    """A broadcast object that each Python worker unpacks once and keeps from task to task.

    What the object caches stays with the worker until a job that does not use it comes along.
    """

    def __init__(self, spark: SparkSession, value: Value) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        held = self._broadcast.value
        if "value" not in held:
            held["value"] = cloudpickle.loads(held.pop("packed"))
        return held["value"]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into whole rows with about ``slice_bytes`` in their column ``text``."""
    for batch in batches:
        for rows in _iter_slices(batch["text"], slice_bytes):
            yield batch[rows]
    release_memory()


def make_text_udf(
    compute: Callable[..., pa.Array], returns: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``compute`` on slices of its arguments, the first being texts."""

    def sliced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in _iter_slices(columns[0], slice_bytes):
                yield compute(*(column[rows] for column in columns))
        release_memory()

    sliced.__name__ = compute.__name__
    return arrow_udf(sliced, returns)


def _iter_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Each text counts as 64 bytes longer than it is, which bounds the rows of a slice too."""
    _, offsets = to_utf8_buffer(texts)
    return iter_bounded_slices(offsets + 64 * np.arange(len(offsets)), slice_bytes)
