"""The end-to-end monthly job and the publishing of its outputs."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridpanel.errors import EmptyOutput
from gridpanel.layout import EXPORTS_DIR, WAREHOUSE_DIR
from gridpanel.operators.rows import create_local_df, union_with_label
from gridpanel.plans import shared
from gridpanel.session import map_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources import inputs
from gridpanel.sources.csv_export import export_csv, read_csv
from gridpanel.sources.delivery import DEFAULT_PREFIX, Destination, published_run_id
from gridpanel.sources.files import Location
from gridpanel.sources.scratch import materialized, shared_folder, work_folder
from gridpanel.sources.tables import Table
from gridpanel.warehouse.build import build
from gridpanel.warehouse.marts import FACT_SCHEMA
from gridpanel.warehouse.models import FACT, MARTS
from gridpanel.warehouse.monthly import MonthlyJob
from gridpanel.warehouse.profiles import control_totals, table_shape
from gridpanel.warehouse.revisions import (
    clean_revisions,
    latest_revisions,
    apply_revisions,
)

# Fixed run IDs for dry runs: one for the original extract, one for the revised extract.
EXTRACT_RUN_ID = "20260810T000000Z"
REVISED_RUN_ID = "20261110T000000Z"


class _SimulatedInterrupt(BaseException):
    """Raised to simulate an interrupt, leaving the current stage marked as running."""


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    destination: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Land, load, validate, build, test, export and publish; return the published fact table.

    A missing dataset, failed assertion or empty mart is logged and yields an empty DataFrame,
    with nothing exported or published. ``run_id`` defaults to a UTC timestamp; pass the ID of an
    interrupted run to resume it. Without a ``destination``, publishing is skipped and the
    exported fact table is returned.
    """
    job = _create_monthly_job(spark, data_dir, folder, destination, prefix, settings)
    if job.run(run_id)[-1].status != "done":
        return create_local_df(spark, [], FACT_SCHEMA)
    return job.delivered(FACT) if job.destination else job.exported(FACT)


def rehearse_monthly_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run the full monthly job, including publishing, in temporary directories."""
    destination = work_folder(spark, None, "published").uri
    return monthly_refresh(
        spark,
        data_dir,
        destination=destination,
        run_id=EXTRACT_RUN_ID,
        settings=settings,
    )


def monthly_refresh_restart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate failure recovery: interrupt the monthly job during its build stage, then resume it.

    Returns the status, attempt count and row count of every stage.
    """

    def raise_interrupt() -> None:
        raise _SimulatedInterrupt

    destination = work_folder(spark, None, "published").uri
    job = _create_monthly_job(
        spark, data_dir, None, destination, DEFAULT_PREFIX, settings
    )
    with suppress(_SimulatedInterrupt):
        replace(job, after_marts=raise_interrupt).run(EXTRACT_RUN_ID)
    stages = enumerate(job.run(EXTRACT_RUN_ID), start=1)
    return create_local_df(
        spark,
        [
            (s.name, position, s.status, s.attempts, s.row_count)
            for position, s in stages
        ],
        "stage string, position int, status string, attempts int, row_count bigint",
    )


def export_marts_csv(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the marts, export them as sorted CSV, and return control totals for the files.

    If a mart is empty, logs the error, skips the export and returns an empty DataFrame.
    """
    root_dir = work_folder(spark, folder, "export")
    models = build(
        shared.load_all_staged(spark, data_dir), root_dir / WAREHOUSE_DIR, settings
    )
    try:
        export_dir = export_csv(models, MARTS, root_dir / EXPORTS_DIR)
    except EmptyOutput as error:
        return shared.log_skipped_job(
            spark,
            error,
            union_with_label({FACT: control_totals(models[FACT])}, "mart").schema,
        )
    exported_dfs = {
        mart: read_csv(export_dir / mart, models[mart].schema) for mart in MARTS
    }
    return union_with_label(
        {mart: control_totals(df) for mart, df in exported_dfs.items()}, "mart"
    )


def publish_run(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    prefix: str = DEFAULT_PREFIX,
    run_id: str | None = None,
    revised_run_id: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the marts as two runs: first from the original extract, then with revisions applied.

    ``destination`` is required, and the run IDs default to UTC timestamps. Returns the run ID,
    row count and null count of each mart in both run directories and in ``latest``.
    """
    target = Destination.at(spark, destination, prefix)
    staged_dfs = shared.load_all_staged(spark, data_dir)
    cleaned_df = clean_revisions(inputs.record_revisions(spark, data_dir))
    revisions_df = latest_revisions(cleaned_df).drop("versions")
    fingerprint = f"{shared.extract(spark, data_dir)} {settings}"
    revised_fingerprint = (
        f"{fingerprint} {inputs.state(spark, data_dir, 'record_revisions').fingerprint}"
    )

    def get_mart_locations(build_dir: Location) -> dict[str, Location]:
        return {
            f"{WAREHOUSE_DIR}/{mart}": Table(build_dir / mart).parquet_folder()
            for mart in MARTS
        }

    with shared_folder(spark).scoped_child("marts") as temp_dir, materialized(
        revisions_df
    ) as latest_df:
        versions = {
            "extract": staged_dfs,
            "revised": apply_revisions(staged_dfs, latest_df),
        }
        models, _ = map_concurrently(
            spark, lambda v: build(versions[v], temp_dir / v, settings), versions
        )
        run_ids = [
            target.publish(
                get_mart_locations(temp_dir / "extract"), run_id, fingerprint
            ),
            target.publish(
                get_mart_locations(temp_dir / "revised"),
                revised_run_id,
                revised_fingerprint,
            ),
        ]

    def profile_mart(run_dir: Location, mart: str) -> DataFrame:
        df = spark.read.schema(models[mart].schema).parquet(
            (run_dir / WAREHOUSE_DIR / mart).uri
        )
        run_id_column = lit(published_run_id(run_dir)).alias("run_id")
        return table_shape(df).select(run_id_column, "row_count", "null_cells")

    paths = [*(f"runs/{run}" for run in run_ids), "latest"]
    profile_dfs = {
        path: union_with_label(
            {m: profile_mart(target.root / path, m) for m in MARTS}, "mart"
        )
        for path in paths
    }
    return union_with_label(profile_dfs, "location")


def rehearse_publish_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Dry-run ``publish_run`` by publishing both runs to a temporary directory."""
    destination = work_folder(spark, None, "published").uri
    run_ids = EXTRACT_RUN_ID, REVISED_RUN_ID
    return publish_run(spark, data_dir, destination, DEFAULT_PREFIX, *run_ids, settings)


def _create_monthly_job(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    destination: str | None,
    prefix: str,
    settings: Settings,
) -> MonthlyJob:
    target = None if destination is None else Destination.at(spark, destination, prefix)
    input_state = inputs.state(spark, data_dir, "api_responses", "expected_countries")
    return MonthlyJob(
        inputs.api_responses(spark, data_dir),
        inputs.expected_countries(spark, data_dir),
        f"{input_state.fingerprint} {settings}",
        work_folder(spark, folder, "monthly"),
        target,
        settings,
    )
