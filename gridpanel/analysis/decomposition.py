"""Decomposition of emissions changes into generation volume, fuel mix and emission factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    day,
    explode,
    expr,
    lit,
    month,
    when,
    year,
)

from gridpanel.datasets import EMISSIONS, GENERATION
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.warehouse.by_source import ZERO_TOLERANCE


def decompose_emissions(sources: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Decompose year-over-year emissions changes into additive volume, mix and factor effects.

    Each month of ``source_totals`` is compared with the same date a year earlier, and every change
    is weighted by the mean of the other terms. A source missing from one period gets a zero share
    in that period and the other period's emission factor. Shares are normalized only after summing
    over sources, so the job needs three aggregations and no join or window. The first two reuse a
    single shuffle by country and day of the year, performed before the rows are exploded.
    """
    generation = col(GENERATION.reading)
    emissions = col(EMISSIONS.reading)
    valid_df = sources.filter(
        (col("month") >= settings.comparable_start)
        & (generation > ZERO_TOLERANCE)
        & emissions.isNotNull()
    )
    by_day = valid_df.withColumn("day", month("month") * 100 + day("month"))
    by_day = by_day.repartition("country_code", "day")
    # Each row is the current period for its own year and the prior period for the next year.
    exploded_df = by_day.withColumn("is_later", explode(lit([True, False]))).withColumn(
        "calendar_year", year("month") + when(col("is_later"), 0).otherwise(1)
    )

    def get_period_value(value: Column, is_later: bool) -> Column:
        return F.max(when(col("is_later") == is_later, value))

    comparison_key = ("country_code", "calendar_year", "day")
    factors = [
        get_period_value(emissions / generation, is_later) for is_later in (False, True)
    ]
    by_source = exploded_df.groupBy(*comparison_key, "energy_source").agg(
        get_period_value(generation, False).alias("g0"),
        get_period_value(generation, True).alias("g1"),
        get_period_value(emissions, False).alias("e0"),
        get_period_value(emissions, True).alias("e1"),
        coalesce(*factors).alias("f0"),
        coalesce(*reversed(factors)).alias("f1"),
    )

    def weighted_mean(value: Column, weight_col: str) -> Column:
        return F.sum(col(weight_col) * value) / F.sum(weight_col)

    g0, g1, e0, e1 = map(F.sum, ("g0", "g1", "e0", "e1"))
    mean_volume = (g0 + g1) / 2
    mean_factor = expr("(f0 + f1) / 2")
    factor_delta = expr("f1 - f0")
    metrics = {
        "emissions_change_mtco2": e1 - e0,
        "volume_effect_mtco2": (g1 - g0) * (e0 / g0 + e1 / g1) / 2,
        "mix_effect_mtco2": mean_volume
        * (weighted_mean(mean_factor, "g1") - weighted_mean(mean_factor, "g0")),
        "factor_effect_mtco2": mean_volume
        * (weighted_mean(factor_delta, "g0") + weighted_mean(factor_delta, "g1"))
        / 2,
    }
    monthly_df = by_source.groupBy(*comparison_key).agg(
        *(metrics[name].alias(name) for name in metrics)
    )
    return (
        monthly_df.dropna()
        .groupBy("country_code", "calendar_year")
        .agg(
            count("*").alias("months_compared"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
