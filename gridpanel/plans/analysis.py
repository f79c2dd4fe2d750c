"""Plans for the energy transition study and the dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from gridpanel.analysis import dashboards, panel, trends
from gridpanel.analysis.decomposition import decompose_emissions
from gridpanel.analysis.study import transition_study
from gridpanel.layout import TRANSITION_STUDY_DIR
from gridpanel.plans import shared
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.warehouse.marts import persistence_forecast


def energy_transition_study(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the study on the stored fact table, write its tables, and return a country scorecard."""
    warehouse = shared.warehouse(spark, folder)
    fact_df = shared.get_or_build_fact(spark, data_dir, warehouse, settings).read()
    return transition_study(fact_df, warehouse.parent / TRANSITION_STUDY_DIR, settings)


def analysis_panel(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return stored facts without duplicate or incomplete keys, plus calendar fields and periods."""
    fact_table = shared.get_or_build_fact(
        spark, data_dir, shared.warehouse(spark, folder), settings
    )
    return panel.build_panel_from_fact(fact_table.read(), settings)


def fact_table_info(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the fact table: column types, non-null counts, size and date range."""
    return panel.profile_table(shared.fact(spark, data_dir, settings))


def preview_fact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, num_rows: int = 5
) -> DataFrame:
    """Return the first fact rows by country name and month, breaking ties on the other columns."""
    fact_df = shared.fact(spark, data_dir, settings)
    sort_cols = dict.fromkeys(("country_name", "month", *fact_df.columns))
    return fact_df.orderBy(*map(asc_nulls_last, sort_cols)).limit(num_rows)


def panel_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the first six months of each country's time series."""
    return panel.preview_panel(shared.load_panel(spark, data_dir, settings))


def missing_emissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the country-months with missing total emissions."""
    return panel.find_missing_emissions(shared.load_panel(spark, data_dir, settings))


def panel_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the observation count and date range of each country in the panel."""
    return panel.summarise_coverage(shared.load_panel(spark, data_dir, settings))


def country_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each country's average demand, generation mix, intensity and import dependence."""
    return trends.country_summary(shared.load_panel(spark, data_dir, settings))


def rolling_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trailing 12-month means of renewable share, intensity and import dependence."""
    return trends.rolling_trends(shared.load_panel(spark, data_dir, settings))


def rolling_emissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return total emissions with their trailing 12-month mean."""
    return trends.rolling_emissions(shared.load_panel(spark, data_dir, settings))


def transition_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each country's increase in renewable share and reduction in intensity."""
    return trends.transition_summary(shared.load_panel(spark, data_dir, settings))


def emissions_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each country's yearly change in emissions into volume, mix and factor effects."""
    return decompose_emissions(
        shared.source_totals(spark, data_dir, settings), settings
    )


def seasonal_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each country's demand and intensity by calendar month, using complete years only."""
    return trends.seasonal_profile(shared.load_panel(spark, data_dir, settings))


def import_dependence_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each country's import dependence and how often it imports or exports."""
    return trends.import_dependence_summary(
        shared.load_panel(spark, data_dir, settings)
    )


def trade_position_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify when each country switched between net importer and net exporter."""
    return trends.trade_position_spells(shared.load_panel(spark, data_dir, settings))


def country_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top ten countries by renewable share, intensity reduction and import dependence."""
    return trends.country_leaders(shared.load_panel(spark, data_dir, settings))


def mix_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute Pearson and Spearman correlations of generation mix with intensity per country."""
    return trends.mix_correlations(shared.load_panel(spark, data_dir, settings))


def mix_trend_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit per-country regression lines of intensity on renewable share and on fossil share."""
    return trends.mix_trend_lines(shared.load_panel(spark, data_dir, settings))


def approx_transition_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly renewable share and intensity quantiles, for charting many countries."""
    return trends.compute_transition_quantiles(
        shared.load_panel(spark, data_dir, settings)
    )


def dashboard_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the executive overview for every combination of country and year; null means all."""
    return dashboards.build_overview(shared.load_panel(spark, data_dir, settings))


def dashboard_transition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly renewable, fossil and nuclear shares aggregated across all countries."""
    return dashboards.build_transition_summary(
        shared.load_panel(spark, data_dir, settings)
    )


def dashboard_forecast_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate forecast errors by country, year and evaluation split; null means all."""
    forecast_df = persistence_forecast(shared.fact(spark, data_dir, settings), settings)
    return dashboards.build_forecast_performance(forecast_df)
