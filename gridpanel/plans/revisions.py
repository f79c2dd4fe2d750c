"""Incremental warehouse updates from revised records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from gridpanel.datasets import COUNTRY_MONTH_KEY
from gridpanel.operators.rows import union_all
from gridpanel.plans import shared
from gridpanel.session import run_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.inputs import api_responses, record_revisions
from gridpanel.sources.scratch import materialize
from gridpanel.warehouse import revisions
from gridpanel.warehouse.revisions import REVISED_COLUMNS, IncrementalWarehouse


def latest_revisions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest revision for each key, quarantining revisions without a valid key."""
    cleaned_df = revisions.clean_revisions(record_revisions(spark, data_dir))
    IncrementalWarehouse(shared.warehouse(spark, folder)).set_aside(cleaned_df)
    latest_df = revisions.latest_revisions(cleaned_df)
    return latest_df.select(*REVISED_COLUMNS, "is_withdrawn", "revision_id", "versions")


def upsert_revisions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge corrections, new months and withdrawals into the staging tables; return their rows."""
    warehouse = IncrementalWarehouse(shared.warehouse(spark, folder))
    warehouse.upsert(_prepare_staging_and_revisions(spark, data_dir, warehouse))
    return warehouse.staged_records()


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild only the country-months affected by revisions and return the full fact table."""
    warehouse = IncrementalWarehouse(shared.warehouse(spark, folder), settings)
    latest_df = _prepare_staging_and_revisions(spark, data_dir, warehouse)
    warehouse.start_fact()
    warehouse.upsert(latest_df)
    affected_count = warehouse.refresh_fact(latest_df)
    affected_keys_df = latest_df.select(
        *COUNTRY_MONTH_KEY, lit(True).alias("touched")
    ).distinct()
    candidates_df, unaffected_df = warehouse.fact.split(
        latest_df.select(*COUNTRY_MONTH_KEY), affected_count
    )
    flagged_df = union_all(
        [
            unaffected_df,
            candidates_df.join(affected_keys_df, list(COUNTRY_MONTH_KEY), "left"),
        ]
    )
    return flagged_df.select(
        *unaffected_df.columns, isnotnull("touched").alias("refreshed")
    )


def incremental_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Propagate revisions to the forecast table and return the deleted and inserted rows."""
    warehouse = IncrementalWarehouse(shared.warehouse(spark, folder), settings)
    latest_df = _prepare_staging_and_revisions(spark, data_dir, warehouse)
    warehouse.start_fact()
    run_concurrently(
        spark, warehouse.start_forecast, lambda: warehouse.upsert(latest_df)
    )
    warehouse.refresh_fact(latest_df)
    return warehouse.refresh_forecast(latest_df)


def diff_extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, revised or dropped between the previous and latest extracts."""
    return revisions.diff_extracts(api_responses(spark, data_dir))


def _prepare_staging_and_revisions(
    spark: SparkSession, data_dir: str, warehouse: IncrementalWarehouse
) -> DataFrame:
    """Ensure the staging tables exist and return the latest revisions to apply."""
    cleaned_df = revisions.clean_revisions(record_revisions(spark, data_dir))
    staged_dfs = shared.load_all_staged(spark, data_dir)
    latest_df, *_ = run_concurrently(
        spark,
        lambda: materialize(revisions.latest_revisions(cleaned_df).drop("versions")),
        lambda: warehouse.set_aside(cleaned_df),
        lambda: warehouse.start_staging(staged_dfs, shared.extract(spark, data_dir)),
    )
    return latest_df
