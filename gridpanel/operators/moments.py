"""Aggregates for symmetric moment matrices, so model fitting transfers matrices instead of rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gridpanel.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A feature whose standard deviation is below this is treated as constant and is not scaled.
MIN_SCALE = 1e-9
ROUNDING_TOLERANCE = 1e-12


def compute_gram_matrices(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> dict[tuple, np.ndarray]:
    """Collect the Gram matrix of the columns (or SQL expressions) for a small number of groups.

    Each matrix row is aggregated as a separate group. One aggregate per cell would be
    too many for whole-stage code generation, and several times slower.
    """
    aliases = [f"factor_{i}" for i in range(len(columns))]
    factors_df = df.selectExpr(
        *group_cols,
        *(f"double({c}) as {n}" for c, n in zip(columns, aliases, strict=True)),
    )
    exploded_df = factors_df.selectExpr(
        "*", f"posexplode(array({', '.join(aliases)})) as (line, factor)"
    )
    sums = expr(f"array({', '.join(f'sum(factor * {name})' for name in aliases)})")
    matrices = defaultdict(lambda: np.zeros((len(aliases), len(aliases))))
    for *group, row_index, values in (
        exploded_df.groupBy(*group_cols, "line").agg(sums).collect()
    ):
        matrices[tuple(group)][row_index] = values
    return dict(matrices)


def cross_products(columns: Sequence[str]) -> Column:
    """Aggregate the Gram matrix's upper triangle; use when there are too many groups to collect."""
    sum_exprs = (
        f"sum(`{a}` * `{b}`)" for a, b in combinations_with_replacement(columns, 2)
    )
    return expr(f"array({', '.join(sum_exprs)})")


def demean_sql(column: str, entity_col: str) -> str:
    """Build SQL that subtracts the entity mean, yielding exactly 0 within rounding tolerance."""
    deviation = f"`{column}` - avg(`{column}`) over (partition by `{entity_col}`)"
    return f"if(abs({deviation}) > {ROUNDING_TOLERANCE} * abs(`{column}`), {deviation}, 0D)"


def means(columns: Sequence[str]) -> Column:
    """Aggregate the column means into an array."""
    return expr(f"array({', '.join(f'avg(`{name}`)' for name in columns)})")


def triangles_to_symmetric(triangles: ArrayLike) -> np.ndarray:
    """Expand upper triangles, packed along the last axis, into full symmetric matrices."""
    values = np.asarray(triangles, float)
    size = math.isqrt(2 * values.shape[-1])
    rows, columns = np.triu_indices(size)
    matrices = np.empty((*values.shape[:-1], size, size))
    matrices[..., rows, columns] = matrices[..., columns, rows] = values
    return matrices


def get_scale_factors(std_devs: ArrayLike) -> np.ndarray:
    """Return the divisors that standardise features with the given standard deviations."""
    return np.where(np.less(std_devs, MIN_SCALE), 1.0, std_devs)


def weighted_sum(columns: Sequence[str], weights: ArrayLike) -> Column:
    """Return the linear combination of the columns, keeping the weights at full precision."""
    pairs = zip(columns, np.asarray(weights, float).tolist(), strict=True)
    return expr(" + ".join(f"`{name}` * {weight!r}D" for name, weight in pairs))
