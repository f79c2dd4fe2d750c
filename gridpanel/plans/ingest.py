"""Ingestion of API responses into the landing zone and raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpanel.errors import IncompleteLanding
from gridpanel.layout import LANDING_DIR, WAREHOUSE_DIR
from gridpanel.plans import shared
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources import envelopes
from gridpanel.sources.envelopes import AUDIT_COLUMNS, FILE_KEY
from gridpanel.sources.inputs import api_responses, expected_countries
from gridpanel.sources.landing import LandingZone
from gridpanel.sources.scratch import work_folder
from gridpanel.warehouse.profiles import load_summary
from gridpanel.warehouse.staging import union_raw_tables, filter_extract_records

LOAD_SUMMARY_SCHEMA = """
    dataset string, row_count bigint, countries bigint, first_month string, last_month string
"""


def audit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each API response and report the reason for any failure."""
    return envelopes.audit_responses(api_responses(spark, data_dir)).select(
        *AUDIT_COLUMNS
    )


def land_extracts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each file's latest valid response unchanged and list the landing zone's contents."""
    landing_zone = LandingZone(work_folder(spark, folder, "landing") / LANDING_DIR)
    metadata_columns = (
        "byte_count",
        "sha256",
        "record_count",
        "first_date",
        "last_date",
    )
    return landing_zone.land(api_responses(spark, data_dir)).select(
        *FILE_KEY, "response_id", "run_id", *metadata_columns
    )


def verify_landing(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Verify checksums to detect missing or modified files in the landing zone.

    If nothing has landed in the folder yet, the responses are landed first.
    """
    landing_zone = LandingZone(work_folder(spark, folder, "landing") / LANDING_DIR)
    if not landing_zone.ledger.exists():
        landing_zone.land(api_responses(spark, data_dir))
    return landing_zone.inspect(read_content=True).select(
        *FILE_KEY, "response_id", "sha256", "state"
    )


def read_envelopes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land the responses and flatten the records of all landed files without cleaning them."""
    landing_zone = LandingZone(work_folder(spark, folder, "landing") / LANDING_DIR)
    lineage_df = landing_zone.land(api_responses(spark, data_dir)).select(
        "dataset", "stored_name", "response_id"
    )
    records_df = union_raw_tables(landing_zone.records(), "stored_name")
    return lineage_df.join(records_df, ["dataset", "stored_name"]).drop("stored_name")


def load_raw_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land the responses, overwrite the four raw tables, and return a load summary.

    If a dataset has no file, logs the error and returns an empty DataFrame without
    overwriting any table.
    """
    root_dir = work_folder(spark, folder, "load")
    landing_zone = LandingZone(root_dir / LANDING_DIR)
    landing_zone.land(api_responses(spark, data_dir))
    try:
        return load_summary(
            union_raw_tables(landing_zone.load(root_dir / WAREHOUSE_DIR))
        )
    except IncompleteLanding as error:
        return shared.log_skipped_job(spark, error, LOAD_SUMMARY_SCHEMA)


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per current file and requested country, reporting 0 for missing countries."""
    return envelopes.count_records_by_requested_code(api_responses(spark, data_dir))


def filter_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter raw records to expected countries and non-aggregate sources from the start month."""
    countries_df = expected_countries(spark, data_dir)
    return filter_extract_records(
        shared.raw_records(spark, data_dir), countries_df, settings.extract_start
    )
