"""Aggregates for the three dashboard pages, covering every filter combination.

A null in a filter column means "all". Each table is pre-aggregated at its finest grain, so the
cube expands only the partial sums rather than the input rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    year,
)

from gridpanel.datasets import INTENSITY
from gridpanel.functions.dates import year_month
from gridpanel.functions.measures import percent
from gridpanel.warehouse.marts import ABSOLUTE_ERROR, ACTUAL, ERROR, PREDICTED
from gridpanel.warehouse.rollups import SOURCE_GROUPS


def build_overview(panel: DataFrame) -> DataFrame:
    """Aggregate demand, generation, emissions, mean intensity and mix by country and year."""
    total_cols = ("demand_twh", "domestic_generation_twh", "total_emissions_mtco2")
    aggregates = {
        "country_months": F.count("*"),
        "intensity_sum": F.sum(INTENSITY),
        "intensity_count": F.count(INTENSITY),
        **{name: F.sum(name) for name in total_cols},
        **{group: F.sum(f"{group}_generation_twh") for group in SOURCE_GROUPS},
    }
    dimensions = ("country_code", "calendar_year")
    domestic_generation = col("domestic_generation_twh")
    return _aggregate_cube(panel, dimensions, aggregates).select(
        *dimensions,
        "country_months",
        *total_cols,
        try_divide("intensity_sum", "intensity_count").alias(
            "average_carbon_intensity"
        ),
        *(
            percent(col(group), domestic_generation).alias(f"{group}_share_pct")
            for group in SOURCE_GROUPS
        ),
    )


def build_transition_summary(panel: DataFrame) -> DataFrame:
    """Compute monthly generation and share per source group across all countries."""
    domestic_generation = F.sum("domestic_generation_twh")
    group_structs = [
        struct(
            lit(group.capitalize()).alias("source_group"),
            count_distinct("country_code").alias("countries"),
            F.sum(f"{group}_generation_twh").alias("generation_twh"),
            percent(F.sum(f"{group}_generation_twh"), domestic_generation).alias(
                "share_pct"
            ),
            avg(f"{group}_share_pct").alias("average_share_pct"),
        )
        for group in SOURCE_GROUPS
    ]
    by_month = panel.groupBy(year_month("month").alias("year_month"))
    return by_month.agg(array(*group_structs).alias("groups")).select(
        "year_month", inline("groups")
    )


def build_forecast_performance(forecast: DataFrame) -> DataFrame:
    """Summarize actual and predicted intensity and errors by country, year and evaluation split."""
    mean_cols = {
        "average_actual": ACTUAL,
        "average_predicted": PREDICTED,
        "bias": ERROR,
        "mae": ABSOLUTE_ERROR,
    }
    sums = {name: F.sum(name) for name in (*mean_cols.values(), "squared_error")}
    dimensions = ("country_code", "calendar_year", "evaluation_split")
    count = col("observations")
    return _aggregate_cube(
        forecast, dimensions, {"observations": F.count("*"), **sums}
    ).select(
        *dimensions,
        count,
        *((col(measure) / count).alias(name) for name, measure in mean_cols.items()),
        sqrt(col("squared_error") / count).alias("rmse"),
    )


def _aggregate_cube(
    df: DataFrame, dimensions: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return (
        df.withColumn("calendar_year", year("month"))
        .groupBy(*dimensions)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
