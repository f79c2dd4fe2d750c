"""Rollups from energy sources to source groups, per country and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridpanel.datasets import COUNTRY_MONTH_KEY, EMISSIONS, GENERATION
from gridpanel.settings import DEFAULTS, Settings

# The key includes the country name so that inconsistent spellings surface as a grain violation.
ROLLUP_KEY = ("country_name", *COUNTRY_MONTH_KEY)
SOURCE_GROUPS = ("renewable", "fossil", "nuclear")


def generation_rollup(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate generation by source group, with net imports, domestic generation and total supply."""
    return staged.groupBy(*ROLLUP_KEY).agg(*generation_totals(settings))


def emissions_rollup(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate emissions by source group and in total."""
    return staged.groupBy(*ROLLUP_KEY).agg(*emissions_totals(settings))


def generation_totals(settings: Settings = DEFAULTS) -> list[Column]:
    """Return the aggregate expressions for ``generation_rollup``.

    Unmapped sources still count as domestic. Rows with a null source count only toward supply.
    """
    is_trade = col("energy_source").isin(*settings.trade_sources)
    return [
        *_group_totals(GENERATION.reading, settings),
        _conditional_sum(GENERATION.reading, is_trade).alias("net_imports_twh"),
        _conditional_sum(GENERATION.reading, ~is_trade).alias(
            "domestic_generation_twh"
        ),
        F.sum(GENERATION.reading).alias("electricity_supply_twh"),
    ]


def emissions_totals(settings: Settings = DEFAULTS) -> list[Column]:
    """Return the aggregate expressions for ``emissions_rollup``. The total includes unmapped sources."""
    return [
        *_group_totals(EMISSIONS.reading, settings),
        F.sum(EMISSIONS.reading).alias("total_emissions_mtco2"),
    ]


def _group_totals(measure: str, settings: Settings) -> list[Column]:
    group_sources = (
        settings.renewable_sources,
        settings.fossil_sources,
        settings.nuclear_sources,
    )
    return [
        _conditional_sum(measure, col("energy_source").isin(*sources)).alias(
            f"{group}_{measure}"
        )
        for group, sources in zip(SOURCE_GROUPS, group_sources, strict=True)
    ]


def _conditional_sum(measure: str, condition: Column) -> Column:
    """Sum ``measure`` over the rows matching ``condition``.

    Other rows contribute 0, so a country without nuclear plants reports 0 rather than null.
    """
    return F.sum(when(condition, col(measure)).otherwise(0.0))
