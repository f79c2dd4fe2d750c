"""Streaming jobs that process all available input and return their stored output.

Calling a job again with the same ``folder`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.datasets import CARBON_INTENSITY, COUNTRY_MONTH_KEY, DATASETS, GENERATION
from gridpanel.plans import shared
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources import inputs
from gridpanel.sources.inputs import API_RESPONSES_SCHEMA, RECORD_REVISIONS_SCHEMA
from gridpanel.sources.scratch import materialize
from gridpanel.sources.tables import Table, partition_by_month
from gridpanel.streaming import consumers
from gridpanel.streaming.consumers import BY_COUNTRY
from gridpanel.streaming.feeds import consume_new_files
from gridpanel.warehouse.revisions import (
    IncrementalWarehouse,
    clean_revisions,
    lookup_rows_by_keys,
)
from gridpanel.warehouse.staging import union_raw_tables


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream API responses into raw tables, keeping each file's latest valid records."""
    warehouse_dir = shared.warehouse(spark, folder) / "streamed"
    consume_new_files(
        inputs.location(spark, data_dir, "api_responses"),
        API_RESPONSES_SCHEMA,
        lambda stream_df, source_id: consumers.ingest_responses(
            stream_df, warehouse_dir, source_id
        ),
        warehouse_dir,
    )
    raw_dfs = {
        dataset: Table(warehouse_dir / dataset.raw_table).read() for dataset in DATASETS
    }
    return union_raw_tables(raw_dfs, "file_name", "response_id")


def stream_generation_rollup(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream generation records into running totals per country, month and source group."""
    totals_table = Table(
        shared.warehouse(spark, folder) / "generation_totals",
        partition_by_month("month"),
    )
    consume_new_files(
        inputs.location(spark, data_dir, GENERATION.raw_table),
        GENERATION.raw_schema,
        lambda stream_df, source_id: consumers.roll_up_generation(
            stream_df, totals_table, settings, source_id
        ),
        totals_table.folder,
        depends_on=repr(settings),
    )
    return totals_table.read()


def stream_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream revisions into the staging and fact tables and return the refreshed fact rows."""
    warehouse = IncrementalWarehouse(shared.warehouse(spark, folder), settings)
    warehouse.start_staging(
        shared.load_all_staged(spark, data_dir), shared.extract(spark, data_dir)
    )
    warehouse.start_fact()
    consume_new_files(
        inputs.location(spark, data_dir, "record_revisions"),
        RECORD_REVISIONS_SCHEMA,
        lambda stream_df, _: consumers.refresh_fact(stream_df, warehouse),
        warehouse.fact.folder,
        depends_on=warehouse.fact.edition,
    )
    revisions_df = clean_revisions(inputs.record_revisions(spark, data_dir)).filter(
        "has_key"
    )
    affected_keys_df = materialize(revisions_df.select(*COUNTRY_MONTH_KEY).distinct())
    return lookup_rows_by_keys(warehouse.fact, affected_keys_df, None)


def stream_next_month_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream intensity revisions into a live persistence forecast of each country's next month."""
    warehouse = IncrementalWarehouse(
        shared.warehouse(spark, folder) / "live", partitioning=BY_COUNTRY
    )
    warehouse.start_staging(
        {CARBON_INTENSITY: shared.load_staged(spark, data_dir, CARBON_INTENSITY)},
        inputs.state(spark, data_dir, CARBON_INTENSITY.raw_table).fingerprint,
    )
    forecast_table = Table(warehouse.folder / "next_month_forecast", BY_COUNTRY)
    consume_new_files(
        inputs.location(spark, data_dir, "record_revisions"),
        RECORD_REVISIONS_SCHEMA,
        lambda stream_df, _: consumers.forecast_next_month(
            stream_df, warehouse, forecast_table
        ),
        forecast_table.folder,
        depends_on=warehouse.staging(CARBON_INTENSITY).edition,
    )
    return forecast_table.read()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream revisions into daily counts of withdrawals, gaps, invalid keys and late arrivals."""
    metrics_table = Table(
        shared.warehouse(spark, folder) / "feed_quality",
        partition_by_month("published_day"),
    )
    countries_df = inputs.expected_countries(spark, data_dir)
    consume_new_files(
        inputs.location(spark, data_dir, "record_revisions"),
        RECORD_REVISIONS_SCHEMA,
        lambda stream_df, source_id: consumers.measure_feed_quality(
            stream_df, countries_df, metrics_table, source_id
        ),
        metrics_table.folder,
        depends_on=inputs.state(spark, data_dir, "expected_countries").fingerprint,
    )
    return metrics_table.read()
