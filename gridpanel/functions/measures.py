"""Column expressions for ratios, rolling means and forecast accuracy metrics."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if either is null or ``total`` is zero."""
    return try_divide(100.0 * part, total)


def strict_rolling_mean(
    column: str, window: WindowSpec, window_size: int, lag: int = 0
) -> Column:
    """Return the mean of ``window_size`` rows ending ``lag`` rows before the current row.

    Unlike a plain windowed ``avg``, the result is null unless the frame is full and has no nulls.
    """
    frame = window.rowsBetween(1 - window_size - lag, -lag)
    return when(
        count(column).over(frame) == window_size,
        F.sum(column).over(frame) / window_size,
    )


def regression_metrics(
    actual: str = "actual", predicted: str = "predicted"
) -> list[Column]:
    """Return the aggregates ``observations``, ``mae``, ``rmse``, ``bias`` and ``r_squared``.

    The error is actual minus predicted, so a positive bias means under-prediction.
    ``r_squared`` uses the mean of the scored rows as its baseline. It can be negative,
    and is null when all actual values are equal.
    """
    error = col(actual) - col(predicted)
    mse = avg(error * error)
    r_squared = 1 - try_divide(mse, var_pop(actual))
    return [
        count("*").alias("observations"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        avg(error).alias("bias"),
        when(has_variation(actual), r_squared).alias("r_squared"),
    ]


def has_variation(column: str) -> Column:
    """Check whether a group has multiple distinct values, using min/max to avoid rounding error."""
    return F.min(column) < F.max(column)
