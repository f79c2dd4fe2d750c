"""Raw table profiling and data quality assertions on the warehouse models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridpanel.datasets import COUNTRY_MONTH_KEY, DATASETS, DEMAND, INTENSITY
from gridpanel.operators.assertions import Assertion, Tables
from gridpanel.operators.labels import get_frequent_values
from gridpanel.operators.rows import union_with_label
from gridpanel.plans import shared
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.inputs import expected_countries, raw_table, raw_tables
from gridpanel.sources.tables import Table
from gridpanel.warehouse import build, by_source, marts, profiles, rules
from gridpanel.warehouse.models import DIM_COUNTRY, DIM_MONTH, FACT, FORECAST
from gridpanel.warehouse.staging import union_raw_tables


def validate_raw_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Profile the raw tables for duplicate keys, nulls, value ranges and country coverage.

    Writes the results along with the country lists and the date coverage.
    """
    raw_df = shared.raw_records(spark, data_dir)
    countries_df = expected_countries(spark, data_dir)
    warehouse_dir = shared.warehouse(spark, folder)
    return profiles.validate_raw(
        raw_df, countries_df, warehouse_dir, get_frequent_values(raw_df, "series")
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large raw tables quickly, using approximate distinct counts and quantiles."""
    raw_dfs = raw_tables(spark, data_dir)
    return union_with_label(
        {
            d.name: profiles.sketch_profile(union_raw_tables({d: raw_dfs[d]}))
            for d in raw_dfs
        },
        "dataset",
    )


def country_set_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dataset's raw country codes as present, missing or unexpected."""
    raw_df = shared.raw_records(spark, data_dir)
    return profiles.country_status(raw_df, expected_countries(spark, data_dir))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and count of raw date strings per dataset and country code."""
    return profiles.date_coverage(shared.raw_records(spark, data_dir))


def monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing months within each country's date range, per dataset."""
    return profiles.month_gaps(shared.load_all_staged(spark, data_dir))


def reconcile_reported_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile provider-reported totals and intensity against sums over individual sources."""
    raw_dfs = {d: raw_table(spark, data_dir, d) for d in DATASETS if d is not DEMAND}
    return by_source.reconcile_totals(raw_dfs, settings)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
    assertions: Sequence[Assertion] = rules.WAREHOUSE_RULES,
) -> DataFrame:
    """Build the warehouse, run all assertions, and write and return the failures per assertion."""
    warehouse_dir = shared.warehouse(spark, folder)
    models = build.build(
        shared.load_all_staged(spark, data_dir), warehouse_dir, settings
    )
    build.validate_models(
        models, expected_countries(spark, data_dir), warehouse_dir, assertions
    )
    return Table(warehouse_dir / build.ASSERTION_RESULTS).read()


def grain_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate keys in the staging models, the rollups and both fact tables."""
    return rules.find_duplicate_keys(_build_models(spark, data_dir, settings))


def null_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every null in a required model column, along with its row key."""
    return rules.find_missing_values(_build_models(spark, data_dir, settings))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in dimension columns that are declared unique."""
    demand_df = shared.load_staged(spark, data_dir, DEMAND)
    dimensions = {
        DIM_COUNTRY: marts.country_dimension(demand_df),
        DIM_MONTH: marts.month_dimension(demand_df),
    }
    return rules.find_duplicate_values(dimensions)


def accepted_value_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find country codes and labels in the models that are not among the accepted values."""
    reference_tables = {
        rules.EXPECTED_COUNTRIES.table: expected_countries(spark, data_dir)
    }
    return rules.find_rejected_values(
        {**_build_models(spark, data_dir, settings), **reference_tables}
    )


def forecast_orphan_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find forecast rows whose country or month key is missing from its dimension table."""
    return rules.find_orphan_keys(_build_models(spark, data_dir, settings))


def fact_rule_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find fact rows with invalid demand, intensity, shares or emissions."""
    checked_columns = (
        "demand_twh",
        INTENSITY,
        *marts.SHARE_COLUMNS,
        "total_emissions_mtco2",
    )
    return (
        shared.fact(spark, data_dir, settings)
        .filter(rules.INVALID_FACT_CONDITION)
        .select(*COUNTRY_MONTH_KEY, *checked_columns)
    )


def forecast_rule_violations(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find rows in the stored forecast table that are inconsistent with the stored fact table.

    A job directory is checked in place. If the forecast table is missing or older than the fact
    table, it is first rebuilt in ``folder``.
    """
    warehouse_dir = shared.warehouse(spark, folder)
    fact_table = shared.get_or_build_fact(spark, data_dir, warehouse_dir, settings)
    forecast_table = Table(fact_table.folder.parent / FORECAST)
    if not forecast_table.exists() or forecast_table.modified < fact_table.modified:
        forecast_table = Table(warehouse_dir / FORECAST)
        forecast_table.replace(marts.persistence_forecast(fact_table.read(), settings))
    return rules.forecast_mismatches(
        {FACT: fact_table.read(), FORECAST: forecast_table.read()}
    )


def quarantine_fact_rows(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the fact table without rows that fail an assertion; return all rows with their status.

    Always rebuilds from the raw tables, since a stored fact table may already exclude the
    quarantined rows.
    """
    fact_df = marts.monthly_fact(shared.load_all_staged(spark, data_dir), settings)
    countries_df = expected_countries(spark, data_dir)
    return build.quarantine(
        fact_df, countries_df, shared.warehouse(spark, folder), settings
    )


def _build_models(spark: SparkSession, data_dir: str, settings: Settings) -> Tables:
    return build.build(shared.load_all_staged(spark, data_dir), None, settings)
