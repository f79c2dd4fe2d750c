"""Read the input tables with explicit schemas.

``data_dir`` contains a ``<table>.parquet`` for each input. It may also be a job's output
directory, in which case missing inputs fall back to the job's stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridpanel.datasets import DATASETS, Dataset
from gridpanel.layout import WAREHOUSE_DIR
from gridpanel.sources.files import Location
from gridpanel.sources.listing import Snapshot, list_files, compute_snapshot
from gridpanel.sources.tables import Table

EXPECTED_COUNTRIES_SCHEMA = "entity_code string"

API_RESPONSES_SCHEMA = """
    response_id bigint, run_id string, dataset string, file_name string,
    requested_codes array<string>, fetched_at timestamp, http_status int, payload string
"""

RECORD_REVISIONS_SCHEMA = """
    revision_id bigint, dataset string, entity string, entity_code string,
    is_aggregate_entity boolean, date string, series string, is_aggregate_series boolean,
    reading double, share_pct double, is_withdrawn boolean,
    published_at timestamp, received_at timestamp
"""


def raw_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read the raw table for one dataset."""
    return _read(spark, data_dir, dataset.raw_table, dataset.raw_schema)


def raw_tables(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    """Read all raw tables, keyed by dataset."""
    return {dataset: raw_table(spark, data_dir, dataset) for dataset in DATASETS}


def expected_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country codes that the extract is configured to request."""
    return _read(spark, data_dir, "expected_countries", EXPECTED_COUNTRIES_SCHEMA)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of HTTP attempts, including the raw response payloads."""
    return _read(spark, data_dir, "api_responses", API_RESPONSES_SCHEMA)


def record_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections, new months and withdrawals published after the extract."""
    return _read(spark, data_dir, "record_revisions", RECORD_REVISIONS_SCHEMA)


def stored_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Return the named warehouse table under ``data_dir``, or ``None`` if it does not exist."""
    table = Table(Location(spark, str(data_dir)) / WAREHOUSE_DIR / name)
    return table if table.exists() else None


def location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Resolve an input table's Parquet file or directory, falling back to the stored table."""
    input_path = Location(spark, f"{data_dir}/{name}.parquet")
    fallback_table = (
        None if input_path.exists() else stored_table(spark, data_dir, name)
    )
    return fallback_table.parquet_folder() if fallback_table else input_path


def state(spark: SparkSession, data_dir: str, *names: str) -> Snapshot:
    """Return a snapshot of the current files in the named input tables."""
    return compute_snapshot(
        list_files([location(spark, data_dir, name) for name in names])
    )


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(location(spark, data_dir, name).uri)
