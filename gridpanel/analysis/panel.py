"""The country-month panel used by all analyses.

Panel keys are unique, so a country has at most one row per calendar day regardless of skew in the
raw data. This bounds the partition size of downstream windows partitioned by country.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from gridpanel.datasets import (
    CARBON_INTENSITY,
    COUNTRY_MONTH_KEY,
    DEMAND,
    EMISSIONS,
    GENERATION,
    INTENSITY,
    Dataset,
)
from gridpanel.functions.dates import months_since_origin
from gridpanel.operators.joins import left_join_all
from gridpanel.operators.key_filter import split_by_bloom_filter
from gridpanel.operators.rows import collapse_by_key
from gridpanel.session import map_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.scratch import Store, materialize
from gridpanel.warehouse.marts import EMISSIONS_COLUMNS, with_indicators
from gridpanel.warehouse.revisions import apply_revisions
from gridpanel.warehouse.rollups import ROLLUP_KEY, emissions_totals, generation_totals


def build_panel_from_fact(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select fact rows with a unique, non-null key and add calendar columns and period flags.

    All rows with a duplicate key are dropped, since there is no way to tell which one is correct.
    """
    collapsed_df = collapse_by_key(
        fact.dropna(subset=COUNTRY_MONTH_KEY), COUNTRY_MONTH_KEY, "rows"
    )
    return _with_period_columns(collapsed_df.filter("rows = 1").drop("rows"), settings)


def build_panel_from_staging(
    staged: Mapping[Dataset, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the same rows as ``build_panel_from_fact`` when no stored fact table is available.

    Each dataset is reduced to one row per key before the join. This takes one shuffle per
    dataset and lets duplicate keys be dropped without causing join fan-out.
    """
    # A rollup has one row per spelling of the country name. Comparing hashes rather than the
    # names themselves keeps the aggregation hash-based.
    name_hash = xxhash64("country_name")
    rollup_row_count = when(F.min(name_hash) == F.max(name_hash), 1).otherwise(2)

    def build_rollup(dataset: Dataset, totals: list[Column]) -> DataFrame:
        by_key = staged[dataset].groupBy(*COUNTRY_MONTH_KEY)
        return by_key.agg(*totals, rollup_row_count.alias(f"{dataset.name}_rows"))

    demand = (
        staged[DEMAND]
        .select(*ROLLUP_KEY, DEMAND.reading)
        .dropna(subset=COUNTRY_MONTH_KEY)
    )
    intensity = staged[CARBON_INTENSITY].select(*COUNTRY_MONTH_KEY, INTENSITY)
    right_dfs = [
        build_rollup(GENERATION, generation_totals(settings)),
        build_rollup(EMISSIONS, emissions_totals(settings)),
        collapse_by_key(intensity, COUNTRY_MONTH_KEY, "intensity_rows"),
    ]
    joined_df = left_join_all(
        collapse_by_key(demand, COUNTRY_MONTH_KEY, "rows"), right_dfs, COUNTRY_MONTH_KEY
    )
    unique_df = joined_df.filter(
        "greatest(rows, generation_rows, emissions_rows, intensity_rows) = 1"
    )
    return _with_period_columns(with_indicators(unique_df), settings)


def apply_panel_revisions(
    panel: DataFrame,
    staged: Mapping[Dataset, DataFrame],
    latest_revisions: DataFrame,
    settings: Settings = DEFAULTS,
    store: Store = materialize,
) -> DataFrame:
    """Apply the latest revisions to a ``panel`` built from ``staged``, or to a projection of it.

    Each row depends only on its own country-month, so only the affected keys are rebuilt.
    """
    affected_keys = store(latest_revisions.select(*COUNTRY_MONTH_KEY).distinct())

    def materialize_candidates(dataset: Dataset) -> tuple[Dataset, DataFrame]:
        return dataset, store(split_by_bloom_filter(staged[dataset], affected_keys)[0])

    candidates = dict(
        map_concurrently(panel.sparkSession, materialize_candidates, staged)
    )
    rebuilt_df = build_panel_from_staging(
        apply_revisions(candidates, latest_revisions), settings
    )
    _, unaffected_df = split_by_bloom_filter(panel, affected_keys)
    return unaffected_df.unionByName(rebuilt_df.select(*panel.columns))


def country_window() -> WindowSpec:
    """Return a window partitioned by country and ordered by month."""
    return Window.partitionBy("country_code").orderBy("month")


def profile_table(fact: DataFrame) -> DataFrame:
    """Return one row per column with its type, non-null count and table-level statistics."""
    non_null_counts = [count(name).alias(f"filled_{name}") for name in fact.columns]
    country_stats = fact.groupBy("country_code").agg(
        *_date_range_aggregates(), *non_null_counts
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            zeroifnull(F.sum(f"filled_{name}")).alias("non_null_count"),
        )
        for position, (name, data_type) in enumerate(fact.dtypes, start=1)
    ]
    table_stats = country_stats.agg(
        array(*column_stats).alias("columns"),
        zeroifnull(F.sum("observations")).alias("row_count"),
        count("country_code").alias("countries"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    )
    return table_stats.select(inline("columns"), *table_stats.columns[1:])


def summarise_coverage(panel: DataFrame) -> DataFrame:
    """Return the observation count and date range per country name and code."""
    return panel.groupBy("country_name", "country_code").agg(*_date_range_aggregates())


def preview_panel(panel: DataFrame, months: int = 6) -> DataFrame:
    """Return each country's first ``months`` rows with current and lagged carbon intensity."""
    ranked_df = panel.withColumn("position", row_number().over(country_window()))
    lagged_intensity = (
        lag(INTENSITY).over(country_window()).alias("carbon_intensity_lag_1")
    )
    preview_df = ranked_df.filter(col("position") <= months)
    return preview_df.select(
        "country_code", "position", "country_name", "month", lagged_intensity, INTENSITY
    )


def find_missing_emissions(panel: DataFrame) -> DataFrame:
    """Return the country-months with null total emissions."""
    return panel.filter("total_emissions_mtco2 is null").select(
        *ROLLUP_KEY, *EMISSIONS_COLUMNS
    )


def _date_range_aggregates() -> list[Column]:
    return [
        count("*").alias("observations"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    ]


def _with_period_columns(df: DataFrame, settings: Settings) -> DataFrame:
    month = col("month")
    is_comparable = month >= lit(settings.comparable_start)
    has_emissions = isnotnull("total_emissions_mtco2") & (
        month <= settings.emissions_end
    )
    return df.select(
        "*",
        F.month(month).alias("calendar_month"),
        months_since_origin(month, settings.comparable_start.year).alias("time_index"),
        is_comparable.alias("in_comparable_period"),
        year(month).between(*settings.complete_years).alias("in_complete_years"),
        (is_comparable & has_emissions).alias("in_emissions_period"),
    )
