"""Per-group correlations and least-squares regressions.

Both use only rows where ``x`` and ``y`` are non-null, and preserve groups that have no such rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    covar_pop,
    rank,
    regr_intercept,
    regr_slope,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from gridpanel.functions.measures import has_variation


def compute_grouped_correlations(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Compute Pearson and Spearman correlations per group; null if either column is constant.

    Ranking sorts each group in a single task, so group size must be bounded (e.g. one country's months).
    """

    def average_rank(column: str) -> Column:
        window = Window.partitionBy(*by).orderBy(asc_nulls_last(column))
        max_rank = count(column).over(window)
        return when(col(column).isNotNull(), (rank().over(window) + max_rank) / 2)

    ranks = {"x_rank": average_rank("x"), "y_rank": average_rank("y")}
    return (
        _mask_incomplete_pairs(df, x, y, by)
        .withColumns(ranks)
        .groupBy(*by)
        .agg(
            count("x").alias("pairs"),
            _pearson("x", "y").alias("pearson_correlation"),
            _pearson("x_rank", "y_rank").alias("spearman_correlation"),
        )
    )


def fit_grouped_regressions(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    """Regress ``y`` on ``x`` per group and report the range of ``x``.

    Slope and intercept are null for groups with fewer than two distinct ``x`` values.
    """
    return (
        _mask_incomplete_pairs(df, x, y, by)
        .groupBy(*by)
        .agg(
            count("x").alias("pairs"),
            when(has_variation("x"), regr_slope("y", "x")).alias("slope"),
            when(has_variation("x"), regr_intercept("y", "x")).alias("intercept"),
            F.min("x").alias("x_min"),
            F.max("x").alias("x_max"),
        )
    )


def _mask_incomplete_pairs(
    df: DataFrame, x: str, y: str, by: Sequence[str]
) -> DataFrame:
    return df.select(
        *by,
        when(col(y).isNotNull(), col(x)).alias("x"),
        when(col(x).isNotNull(), col(y)).alias("y"),
    )


def _pearson(x: str, y: str) -> Column:
    """Compute Pearson correlation without ``corr``, which raises on a constant column in ANSI mode."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clipped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    return when(has_variation(x) & has_variation(y), clipped)
