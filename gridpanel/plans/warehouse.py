"""Entry points for building warehouse models, individually or as a full build."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridpanel.datasets import CARBON_INTENSITY, DEMAND, EMISSIONS, GENERATION
from gridpanel.operators.rows import create_local_df, union_with_label
from gridpanel.plans import shared
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.inputs import expected_countries, raw_tables
from gridpanel.sources.scratch import materialized
from gridpanel.sources.tables import Table
from gridpanel.warehouse import by_source, marts, rollups
from gridpanel.warehouse.build import build, build_gated
from gridpanel.warehouse.models import MODELS
from gridpanel.warehouse.profiles import table_shape

log = logging.getLogger(__name__)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build all ten models without data tests, write the marts, and return each model's shape.

    Each model is also registered as a temporary view for use in ``spark.sql``.
    """
    models = build(
        shared.load_all_staged(spark, data_dir),
        shared.warehouse(spark, warehouse_dir),
        settings,
    )
    shapes = {}
    for name, df in models.items():
        df.createOrReplaceTempView(name)
        shapes[name] = table_shape(df).select(
            lit(MODELS[name].layer).alias("layer"),
            lit("table" if MODELS[name].is_stored else "view").alias("materialization"),
            "*",
        )
    return union_with_label(shapes, "model")


def gated_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and test the models in dependency order, skipping those downstream of a failure.

    Returns each model's result; ``export_allowed`` is true only if all ten passed.
    """
    raw_dfs = raw_tables(spark, data_dir)
    expected_df = expected_countries(spark, data_dir)
    result = build_gated(
        raw_dfs, expected_df, shared.warehouse(spark, warehouse_dir), settings
    )
    if not result.export_allowed:
        failed_models = [name for name in MODELS if result.status(name) == "failed"]
        log.error(
            "the marts must not be exported: assertions failed in %s",
            ", ".join(failed_models),
        )
    row_counts = {name: df.groupBy().count() for name, df in result.models.items()}
    metrics = {
        name: (count, len(result.failures(name)), sum(result.failures(name)))
        for name, count in union_with_label(row_counts, "model").collect()
    }
    return create_local_df(
        spark,
        [
            (
                name,
                result.status(name),
                *metrics.get(name, [None] * 3),
                result.export_allowed,
            )
            for name in MODELS
        ],
        """model string, status string, row_count bigint,
        failed_assertions bigint, failures bigint, export_allowed boolean""",
    )


def stg_electricity_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned generation by country, month and energy source, excluding aggregates."""
    return shared.load_staged(spark, data_dir, GENERATION)


def stg_electricity_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned demand by country and month, excluding regional aggregates."""
    return shared.load_staged(spark, data_dir, DEMAND)


def stg_power_sector_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned emissions by country, month and energy source, excluding aggregates."""
    return shared.load_staged(spark, data_dir, EMISSIONS)


def stg_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned carbon intensity by country and month, excluding regional aggregates."""
    return shared.load_staged(spark, data_dir, CARBON_INTENSITY)


def int_generation_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate generation per country and month by source group, with trade and total supply."""
    return rollups.generation_rollup(
        shared.load_staged(spark, data_dir, GENERATION), settings
    )


def int_emissions_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate emissions per country and month, by source group and in total."""
    return rollups.emissions_rollup(
        shared.load_staged(spark, data_dir, EMISSIONS), settings
    )


def fct_country_monthly_energy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the main country-month fact table: demand, mix, emissions, intensity and trade."""
    return shared.fact(spark, data_dir, settings)


def fct_country_source_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write and return the generation, emissions, share and emission factor of each fuel."""
    table = Table(shared.warehouse(spark, warehouse_dir) / by_source.SOURCE_FACT)
    with materialized(shared.source_totals(spark, data_dir, settings)) as totals_df:
        return table.replace(by_source.source_fact(totals_df, settings))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema's country dimension, including country names."""
    return marts.country_dimension(shared.load_staged(spark, data_dir, DEMAND))


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month dimension from staged demand, which has the same months as the fact table."""
    return marts.month_dimension(shared.load_staged(spark, data_dir, DEMAND))


def fct_carbon_intensity_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast monthly intensity from the previous known value, with errors and split labels."""
    return marts.persistence_forecast(shared.fact(spark, data_dir, settings), settings)
