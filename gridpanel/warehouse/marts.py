"""Data marts: the monthly fact table, the forecast fact table and their two shared dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, date_format, lit, quarter, year

from gridpanel.datasets import (
    CARBON_INTENSITY,
    COUNTRY_MONTH_KEY,
    DEMAND,
    EMISSIONS,
    GENERATION,
    INTENSITY,
    Dataset,
)
from gridpanel.functions.dates import period_label, year_month
from gridpanel.functions.measures import percent
from gridpanel.operators.joins import salted_left_join
from gridpanel.operators.ordering import with_previous_value
from gridpanel.session import map_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.scratch import Store, materialize
from gridpanel.warehouse.rollups import (
    ROLLUP_KEY,
    SOURCE_GROUPS,
    emissions_rollup,
    generation_rollup,
)

GENERATION_COLUMNS = (
    *(f"{group}_generation_twh" for group in SOURCE_GROUPS),
    "net_imports_twh",
    "domestic_generation_twh",
    "electricity_supply_twh",
)
EMISSIONS_COLUMNS = tuple(
    f"{group}_emissions_mtco2" for group in (*SOURCE_GROUPS, "total")
)
SHARE_COLUMNS = tuple(f"{group}_share_pct" for group in SOURCE_GROUPS)
FACT_COLUMNS = (
    *ROLLUP_KEY,
    "demand_twh",
    *GENERATION_COLUMNS,
    *EMISSIONS_COLUMNS,
    INTENSITY,
    *SHARE_COLUMNS,
    "net_import_dependence_pct",
    "supply_demand_gap_twh",
)
FACT_SCHEMA = ", ".join(
    ["country_name string, country_code string, month date"]
    + [f"{name} double" for name in FACT_COLUMNS if name not in ROLLUP_KEY]
)

MONTH_COLUMNS = (
    "month_key",
    "month_start",
    "calendar_year",
    "calendar_month_number",
    "calendar_quarter",
    "month_name",
    "year_month",
)

ACTUAL = f"actual_{INTENSITY}"
PREDICTED = f"predicted_{INTENSITY}"
ERROR = "forecast_error_gco2_per_kwh"
ABSOLUTE_ERROR = "absolute_error_gco2_per_kwh"
FORECAST_COLUMNS = (
    *COUNTRY_MONTH_KEY,
    ACTUAL,
    PREDICTED,
    ERROR,
    ABSOLUTE_ERROR,
    "squared_error",
    "evaluation_split",
    "forecast_method",
)

# Display labels used in reports on the forecast fact table.
EVALUATION_SPLITS = ("Training history", "Validation", "Final test")
FORECAST_METHOD = "Previous-month persistence"


def monthly_fact(
    staged: Mapping[Dataset, DataFrame],
    settings: Settings = DEFAULTS,
    store: Store = materialize,
) -> DataFrame:
    """Build the monthly fact table from the staging models.

    The rollups are materialized because the join reads them twice.
    """
    rollups = [
        generation_rollup(staged[GENERATION], settings),
        emissions_rollup(staged[EMISSIONS], settings),
    ]
    generation_df, emissions_df = map_concurrently(
        staged[DEMAND].sparkSession, store, rollups
    )
    return join_fact(
        staged[DEMAND], staged[CARBON_INTENSITY], generation_df, emissions_df
    )


def join_fact(
    demand_df: DataFrame,
    intensity_df: DataFrame,
    generation_df: DataFrame,
    emissions_df: DataFrame,
) -> DataFrame:
    """Join demand, generation mix, emissions, intensity and trade by country and month.

    All measures are left-joined to demand, so unmatched measures are null. Duplicate join keys
    fan out to one row per combination; they are not deduplicated, so assertions can detect them.
    """
    right_dfs = [
        generation_df.drop("country_name"),
        emissions_df.drop("country_name"),
        intensity_df.select(*COUNTRY_MONTH_KEY, INTENSITY),
    ]
    measures_df = salted_left_join(
        demand_df.select(*ROLLUP_KEY, DEMAND.reading), right_dfs, COUNTRY_MONTH_KEY
    )
    return with_indicators(measures_df)


def with_indicators(measures_df: DataFrame) -> DataFrame:
    """Add generation shares, import dependence and the supply gap, then select the fact columns."""
    domestic_generation = col("domestic_generation_twh")
    demand = col("demand_twh")
    indicators = {
        f"{group}_share_pct": percent(
            col(f"{group}_generation_twh"), domestic_generation
        )
        for group in SOURCE_GROUPS
    }
    indicators["net_import_dependence_pct"] = percent(col("net_imports_twh"), demand)
    indicators["supply_demand_gap_twh"] = col("electricity_supply_twh") - demand
    return measures_df.withColumns(indicators).select(*FACT_COLUMNS)


def country_dimension(demand_df: DataFrame) -> DataFrame:
    """Return the distinct non-null country code and name pairs in staged demand."""
    return demand_df.select("country_code", "country_name").dropna().distinct()


def month_dimension(df: DataFrame) -> DataFrame:
    """Return calendar attributes for each distinct non-null ``month``. Gaps are not filled."""
    month = col("month")
    months_df = df.select(month).distinct().filter(month.isNotNull())
    return months_df.select(
        (year(month) * 100 + F.month(month)).alias("month_key"),
        month.alias("month_start"),
        year(month).alias("calendar_year"),
        F.month(month).alias("calendar_month_number"),
        concat(lit("Q"), quarter(month).cast("string")).alias("calendar_quarter"),
        date_format(month, "MMMM").alias("month_name"),
        year_month(month).alias("year_month"),
    )


def persistence_forecast(
    fact_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each non-null intensity as the country's previous one, regardless of month gaps."""
    return with_errors(persistence_pairs(fact_df), settings)


def persistence_pairs(fact_df: DataFrame) -> DataFrame:
    """Return the key, actual value and predicted value for each ``persistence_forecast`` row."""
    pairs_df = with_previous_value(fact_df, *COUNTRY_MONTH_KEY, INTENSITY).filter(
        col("previous").isNotNull()
    )
    return pairs_df.toDF(*COUNTRY_MONTH_KEY, ACTUAL, PREDICTED)


def with_errors(pairs_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add error metrics and labels to ``persistence_pairs`` rows, keeping extra columns last."""
    error = col(ACTUAL) - col(PREDICTED)
    cutoffs = (settings.validation_start, settings.test_start)
    derived_columns = {
        ERROR: error,
        ABSOLUTE_ERROR: F.abs(error),
        "squared_error": error * error,
        "evaluation_split": period_label("month", EVALUATION_SPLITS, cutoffs),
        "forecast_method": lit(FORECAST_METHOD),
    }
    extra_columns = (name for name in pairs_df.columns if name not in FORECAST_COLUMNS)
    return pairs_df.withColumns(derived_columns).select(
        *FORECAST_COLUMNS, *extra_columns
    )
