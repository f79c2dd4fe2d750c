"""A salted left join that distributes skewed keys across many tasks."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from gridpanel.operators.rows import get_shuffle_partitions, create_local_df, union_all
from gridpanel.sources.scratch import materialize

ROWS_PER_CELL = 1_000_000
# Broadcast the salt grids for up to this many hot keys; beyond that, materialize and shuffle join.
MAX_BROADCAST_GRIDS = 10_000


def left_join_all(
    left_df: DataFrame, right_dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Left-join several large tables using sort-merge joins that share one partitioning."""
    return reduce(
        lambda acc, df: acc.join(df.hint("merge"), list(join_keys), "left"),
        right_dfs,
        left_df,
    )


def salted_left_join(
    left_df: DataFrame,
    right_dfs: Sequence[DataFrame],
    join_keys: Sequence[str],
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Left-join ``left_df`` with all ``right_dfs``, handling skewed keys on any side.

    Adaptive query execution cannot split the right side of a left join, so keys are counted
    first, at the cost of one extra scan per side. A key that would yield over ``rows_per_cell``
    rows gets a salt grid with one axis per side. Each row gets one salt on its own axis and is
    replicated along the others, so every row combination joins in exactly one cell. Without hot
    keys this is a plain join. Right rows with a null key never match and are not shuffled.
    """
    sides = [
        left_df,
        *(right_df.dropna(subset=list(join_keys)) for right_df in right_dfs),
    ]
    grids_df = _build_salt_grids(sides, join_keys, rows_per_cell)
    if grids_df is None:
        return left_join_all(left_df, sides[1:], join_keys)

    salt_cols = [f"place_{axis}" for axis in range(len(sides))]
    matched_cols = [f"matched_{axis}" for axis in range(len(sides))]

    def salt_side(side_index: int) -> DataFrame:
        join_condition = [
            col(name).eqNullSafe(col(f"hot_{name}")) for name in join_keys
        ]
        salted_df = _with_salt(sides[side_index]).join(grids_df, join_condition, "left")
        for axis, name in enumerate(salt_cols):
            all_salts = explode(sequence(lit(0), _salt_count(axis) - 1))
            salt = (
                pmod("ticket", _salt_count(axis)) if axis == side_index else all_salts
            )
            salted_df = salted_df.withColumn(name, salt)
        metadata = (
            lit(True).alias(matched_cols[side_index]) if side_index else col("extents")
        )
        return salted_df.select(*sides[side_index].columns, *salt_cols, metadata)

    salted_left_df, *salted_right_dfs = map(salt_side, range(len(sides)))
    salted_left_df = salted_left_df.repartition(
        get_shuffle_partitions(left_df), *join_keys, *salt_cols
    )
    joined_df = left_join_all(
        salted_left_df, salted_right_dfs, [*join_keys, *salt_cols]
    )
    # A side with multiple salts has rows for the key, so drop null matches from its empty buckets.
    for axis in range(1, len(sides)):
        joined_df = joined_df.filter(col(matched_cols[axis]) | (_salt_count(axis) == 1))
    return joined_df.drop(*salt_cols, *matched_cols, "extents")


def _salt_count(axis: int) -> Column:
    return coalesce(col("extents")[axis], lit(1))


def _build_salt_grids(
    sides: Sequence[DataFrame], join_keys: Sequence[str], rows_per_cell: int
) -> DataFrame | None:
    """Return each hot key's salt counts per side (``extents``), or None if no key is hot."""
    keys_df = union_all(
        side.select(*join_keys, lit(axis).alias("axis"))
        for axis, side in enumerate(sides)
    )
    counts = [greatest(count_if(col("axis") == n), lit(1.0)) for n in range(len(sides))]
    hot_keys_df = (
        keys_df.groupBy(*(col(name).alias(f"hot_{name}") for name in join_keys))
        .agg(
            array(*counts).alias("counts"),
            reduce(operator.mul, counts).alias("result_rows"),
        )
        .filter(col("result_rows") > rows_per_cell)
    )
    # Replicate small sides to every cell; large sides share the remaining row budget equally.
    row_budget = lit(float(rows_per_cell))
    for i in range(len(sides) - 1):
        row_budget /= least(
            sort_array("counts")[i], F.pow(row_budget, 1 / (len(sides) - i))
        )
    salt_counts = transform("counts", lambda count: ceil(count / row_budget))
    grids_df = hot_keys_df.withColumn("extents", salt_counts).drop(
        "counts", "result_rows"
    )

    grid_rows = grids_df.take(MAX_BROADCAST_GRIDS + 1)
    if len(grid_rows) > MAX_BROADCAST_GRIDS:
        return materialize(grids_df)
    return (
        broadcast(create_local_df(grids_df.sparkSession, grid_rows, grids_df.schema))
        if grid_rows
        else None
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a pseudo-random salt (``ticket``) that differs among duplicates and is stable on retry."""
    salt = xxhash64(monotonically_increasing_id())
    return df.sortWithinPartitions(*df.columns).withColumn("ticket", salt)
