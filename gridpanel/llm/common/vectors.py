"""Helpers for reading embedding columns."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, when


def deduplicate_vectors_by_id(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one row per non-null ``id`` with its minimum valid ``vector``, or null if it has none.

    A vector is valid if all its components are finite numbers and at least one is non-zero.
    """
    is_valid = forall(vector_column, lambda value: F.abs(value) < math.inf) & exists(
        vector_column, lambda value: value != 0
    )
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        when(is_valid, col(vector_column)).alias("vector"),
    )
    return (
        vectors.dropna(subset="id").groupBy("id").agg(F.min("vector").alias("vector"))
    )


def iter_matrices_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 matrix."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        values = pc.list_flatten(vectors.take(indices)).to_numpy()
        yield indices, values.astype(np.float64).reshape(-1, dim)
