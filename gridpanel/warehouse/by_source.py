"""Generation and emissions by energy source, and reconciliation against reported totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, when

from gridpanel.datasets import (
    CARBON_INTENSITY,
    COUNTRY_MONTH_KEY,
    EMISSIONS,
    GENERATION,
    INTENSITY,
    Dataset,
)
from gridpanel.operators.rows import union_all
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.warehouse.rollups import emissions_totals, generation_totals
from gridpanel.warehouse.staging import cleaned_keys, stage

SOURCE_FACT = "fct_country_source_monthly"
SOURCE_KEY = (*COUNTRY_MONTH_KEY, "energy_source")
# A divisor this close to zero is treated as rounding noise and yields a null ratio.
ZERO_TOLERANCE = 1e-9
# Conversion factor from Mt/TWh to g/kWh.
GRAMS_PER_KWH = 1000

# Maps each of the provider's aggregate series to the measure it reports.
REPORTED_TOTALS = {
    GENERATION: {
        "Renewables": "renewable_generation_twh",
        "Fossil": "fossil_generation_twh",
        "Total": "domestic_generation_twh",
    },
    EMISSIONS: {
        "Renewables": "renewable_emissions_mtco2",
        "Fossil": "fossil_emissions_mtco2",
        "Total": "total_emissions_mtco2",
    },
}


def source_totals(
    generation_df: DataFrame, emissions_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum staged generation and emissions by country, month and domestic energy source.

    The inputs are unioned rather than joined to avoid fan-out on duplicate keys.
    """
    reading_cols = (GENERATION.reading, EMISSIONS.reading)
    totals = union_all([generation_df, emissions_df]).groupBy(*SOURCE_KEY)
    totals = totals.agg(*(F.sum(name).alias(name) for name in reading_cols))
    is_domestic = ~col("energy_source").isin(*settings.trade_sources)
    return totals.dropna(subset=SOURCE_KEY).filter(is_domestic)


def source_fact(totals_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add source group, generation share and emission factor to ``source_totals`` (scanned twice)."""
    source = col("energy_source")
    generation = col(GENERATION.reading)
    source_group = (
        when(source.isin(*settings.renewable_sources), "Renewable")
        .when(source.isin(*settings.fossil_sources), "Fossil")
        .when(source.isin(*settings.nuclear_sources), "Nuclear")
        .otherwise("Other")
    )
    monthly_df = totals_df.groupBy(*COUNTRY_MONTH_KEY).agg(
        F.sum(generation).alias("all_sources")
    )
    emission_factor = _safe_divide(GRAMS_PER_KWH * col(EMISSIONS.reading), generation)
    return totals_df.join(monthly_df, list(COUNTRY_MONTH_KEY)).select(
        *SOURCE_KEY,
        source_group.alias("source_group"),
        generation,
        EMISSIONS.reading,
        _safe_divide(100 * generation, col("all_sources")).alias(
            "generation_share_pct"
        ),
        emission_factor.alias("emission_factor_gco2_per_kwh"),
    )


def reconcile_totals(
    raw_dfs: Mapping[Dataset, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each distinct ``reported`` total or intensity with its ``derived`` value."""
    generation_df, emissions_df = (
        stage(raw_dfs[dataset], dataset)
        .groupBy(*COUNTRY_MONTH_KEY)
        .agg(*build_aggs(settings))
        for dataset, build_aggs in (
            (GENERATION, generation_totals),
            (EMISSIONS, emissions_totals),
        )
    )
    intensity = _safe_divide(
        GRAMS_PER_KWH * col("total_emissions_mtco2"), col("domestic_generation_twh")
    )
    derived = when(col("measure") == INTENSITY, intensity)
    for measures in REPORTED_TOTALS.values():
        for measure in measures.values():
            derived = derived.when(col("measure") == measure, col(measure))
    reported_df = _reported_values(raw_dfs)
    joined_df = reported_df.join(generation_df, list(COUNTRY_MONTH_KEY), "left")
    joined_df = joined_df.join(emissions_df, list(COUNTRY_MONTH_KEY), "left")
    comparison_df = joined_df.select(*reported_df.columns, derived.alias("derived"))
    return comparison_df.withColumn("difference", col("derived") - col("reported"))


def _reported_values(raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    def extract_totals(dataset: Dataset) -> DataFrame:
        measure_map = create_map(
            *(lit(n) for pair in REPORTED_TOTALS[dataset].items() for n in pair)
        )
        totals_df = raw_dfs[dataset].filter(
            "not is_aggregate_entity and is_aggregate_series"
        )
        return totals_df.withColumns(cleaned_keys(lit(True))).select(
            *COUNTRY_MONTH_KEY,
            measure_map[col("energy_source")].alias("measure"),
            col(dataset.raw_reading).alias("reported"),
        )

    intensity_df = stage(raw_dfs[CARBON_INTENSITY], CARBON_INTENSITY).select(
        *COUNTRY_MONTH_KEY,
        lit(INTENSITY).alias("measure"),
        col(INTENSITY).alias("reported"),
    )
    return (
        union_all([*map(extract_totals, REPORTED_TOTALS), intensity_df])
        .dropna()
        .distinct()
    )


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    return when(F.abs(divisor) > ZERO_TOLERANCE, dividend / divisor)
