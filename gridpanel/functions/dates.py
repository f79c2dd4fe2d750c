"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    lpad,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def months_since_origin(date_col: Column | str, origin_year: int = 0) -> Column:
    """Count calendar months since January of ``origin_year``; negative for earlier dates."""
    return (F.year(date_col) - origin_year) * 12 + F.month(date_col) - 1


def next_month_start(date_col: Column | str) -> Column:
    """Return the first day of the following calendar month."""
    return date_add(last_day(date_col), 1)


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    year = F.year(date_col).cast("string")
    month = F.month(date_col).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def period_label(
    date_col: str, labels: Sequence[str], cutoffs: Sequence[date]
) -> Column:
    """Label a date by period. ``cutoffs`` must be ascending; each starts the next period."""
    label = lit(labels[-1])
    for previous_label, cutoff in zip(
        reversed(labels[:-1]), reversed(cutoffs), strict=True
    ):
        label = when(col(date_col) < lit(cutoff), previous_label).otherwise(label)
    return label
