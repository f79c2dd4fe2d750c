"""Data loading and setup helpers shared across plans."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridpanel.analysis.panel import build_panel_from_fact, build_panel_from_staging
from gridpanel.datasets import DATASETS, EMISSIONS, GENERATION, Dataset
from gridpanel.errors import JobError
from gridpanel.layout import WAREHOUSE_DIR
from gridpanel.operators.rows import SHUFFLE_PARTITIONS, create_local_df
from gridpanel.session import clone_session
from gridpanel.settings import Settings
from gridpanel.sources import inputs
from gridpanel.sources.files import Location
from gridpanel.sources.inputs import raw_table, raw_tables, stored_table
from gridpanel.sources.scratch import work_folder
from gridpanel.sources.tables import Table
from gridpanel.warehouse import by_source
from gridpanel.warehouse.marts import monthly_fact
from gridpanel.warehouse.models import FACT
from gridpanel.warehouse.staging import union_raw_tables, stage, stage_all

log = logging.getLogger(__name__)

RAW_TABLES = tuple(dataset.raw_table for dataset in DATASETS)
# Each panel join task sorts four tables at once, using many times their shuffle size in memory.
RECORDS_PER_SHUFFLE_TASK = 2_000_000
SHUFFLE_TASK_BYTES = 8 << 20


def warehouse(spark: SparkSession, folder: str | None) -> Location:
    """Return the warehouse location under ``folder``, or under a new working directory if None."""
    return work_folder(spark, folder, "job") / WAREHOUSE_DIR


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_raw_tables(raw_tables(spark, data_dir))


def session_for_extract(spark: SparkSession, data_dir: str) -> SparkSession:
    """Clone the session, scaling shuffle partitions with the raw row count to limit task size."""
    required_partitions = (
        raw_records(spark, data_dir).count() // RECORDS_PER_SHUFFLE_TASK + 1
    )
    options = {
        SHUFFLE_PARTITIONS: max(
            required_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_TASK_BYTES,
    }
    return clone_session(spark, options)


def load_staged(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    return stage(raw_table(spark, data_dir, dataset), dataset)


def load_all_staged(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    return stage_all(raw_tables(spark, data_dir))


def source_totals(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    generation_df, emissions_df = (
        load_staged(spark, data_dir, d) for d in (GENERATION, EMISSIONS)
    )
    return by_source.source_totals(generation_df, emissions_df, settings)


def extract(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint of the raw tables that changes whenever any of their files change."""
    return inputs.state(spark, data_dir, *RAW_TABLES).fingerprint


def fact(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the fact table from ``data_dir`` if up to date, or build it from the raw tables."""
    fact_table = _find_fresh_job_fact(spark, data_dir)
    return (
        fact_table.read()
        if fact_table
        else monthly_fact(load_all_staged(spark, data_dir), settings)
    )


def get_or_build_fact(
    spark: SparkSession, data_dir: str, tables: Location, settings: Settings
) -> Table:
    """Return the fact table in ``data_dir`` if up to date, otherwise the one in ``tables``.

    The latter is rebuilt unless it was built from the same raw tables and settings.
    """
    if existing_table := _find_fresh_job_fact(spark, data_dir):
        return existing_table
    fact_table = Table(tables / FACT)
    fingerprint = f"{extract(spark, data_dir)} {settings}"
    fact_table.ensure(
        fingerprint, lambda: monthly_fact(load_all_staged(spark, data_dir), settings)
    )
    return fact_table


def load_panel(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build the panel from the fact table in ``data_dir`` if up to date, otherwise from staging."""
    if fact_table := _find_fresh_job_fact(spark, data_dir):
        return build_panel_from_fact(fact_table.read(), settings)
    return build_panel_from_staging(load_all_staged(spark, data_dir), settings)


def log_skipped_job(
    spark: SparkSession, error: JobError, schema: StructType | str
) -> DataFrame:
    """Log why a job was skipped and return an empty DataFrame with the given schema."""
    log.error("%s", error)
    return create_local_df(spark, [], schema)


def _find_fresh_job_fact(spark: SparkSession, data_dir: str) -> Table | None:
    """Return a job's fact table in ``data_dir``; None if missing or older than the raw tables."""
    fact_table = stored_table(spark, data_dir, FACT)
    if fact_table and all(
        inputs.location(spark, data_dir, name).exists() for name in RAW_TABLES
    ):
        is_stale = (
            inputs.state(spark, data_dir, *RAW_TABLES).modified > fact_table.modified
        )
        return None if is_stale else fact_table
    return fact_table
