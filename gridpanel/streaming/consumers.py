"""Streaming consumers that incrementally update persisted tables.

Each function takes a streaming DataFrame from any source and returns a writer that still needs a
checkpoint and a trigger. Every micro-batch upserts complete values by key, so replaying a batch
after a crash is idempotent. There are no watermarks: a correction may arrive years late and must
still be applied, so state is retained for every key.

A table populated by a single stream is truncated when ``origin`` changes. Pass a new ``origin``
with each new checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from gridpanel.datasets import (
    CARBON_INTENSITY,
    COUNTRY_MONTH_KEY,
    DATASETS,
    GENERATION,
    INTENSITY,
    Dataset,
)
from gridpanel.functions.cleaning import clean_code, parse_day
from gridpanel.functions.dates import next_month_start, to_utc_date
from gridpanel.operators.changes import build_replacement_changes
from gridpanel.session import map_concurrently, run_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources import envelopes
from gridpanel.sources.envelopes import AUDIT_COLUMNS, RESPONSE_ORDER, USABLE
from gridpanel.sources.files import Location
from gridpanel.sources.scratch import materialized, working_tables
from gridpanel.sources.tables import Table, partition_by_hash
from gridpanel.warehouse.revisions import (
    IncrementalWarehouse,
    clean_revisions,
    latest_revisions,
    lookup_rows_by_keys,
)
from gridpanel.warehouse.rollups import ROLLUP_KEY, generation_totals
from gridpanel.warehouse.staging import stage

REJECTED_RESPONSES = "rejected_responses"
BY_COUNTRY = partition_by_hash("country_code", 32)
BY_FILE = partition_by_hash("file_name", 256)
BY_ARRIVAL = partition_by_hash("response_id div 100000", 256)
LATE_AFTER_HOURS = 24
LOOKUP_SALTS = 16


def ingest_responses(
    responses_df: DataFrame, warehouse_dir: Location, origin: str | None = None
) -> DataStreamWriter:
    """Upsert each file's latest usable response into the four raw tables; quarantine unusable ones."""
    rejected_table = Table(warehouse_dir / REJECTED_RESPONSES, BY_ARRIVAL)
    raw_tables = {d: Table(warehouse_dir / d.raw_table, BY_FILE) for d in DATASETS}

    def extract_records(dataset: Dataset, df: DataFrame) -> DataFrame:
        return envelopes.explode_payload_records(
            df, dataset, "file_name", *RESPONSE_ORDER
        )

    def upsert_by_file(audited_df: DataFrame, dataset: Dataset) -> None:
        with materialized(
            extract_records(dataset, envelopes.get_latest_usable_responses(audited_df))
        ) as latest_df:
            raw_tables[dataset].merge(latest_df, ["file_name"], RESPONSE_ORDER)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(
            envelopes.audit_responses(batch_df).drop("records")
        ) as audited_df:
            map_concurrently(
                warehouse_dir.spark, partial(upsert_by_file, audited_df), DATASETS
            )
            rejected_df = audited_df.filter(col("status") != USABLE).select(
                *AUDIT_COLUMNS
            )
            rejected_table.merge(rejected_df.distinct(), ["response_id"])

    for dataset in DATASETS:
        raw_tables[dataset].create(
            extract_records(dataset, responses_df).schema, origin
        )
    rejected_table.create(
        envelopes.audit_responses(responses_df).select(*AUDIT_COLUMNS).schema, origin
    )
    return responses_df.writeStream.foreachBatch(process_batch)


def roll_up_generation(
    raw_df: DataFrame,
    table: Table,
    settings: Settings = DEFAULTS,
    origin: str | None = None,
) -> DataStreamWriter:
    """Maintain running totals of raw generation records per country, month and source group."""
    grouped = stage(raw_df, GENERATION).groupBy(*ROLLUP_KEY)
    totals_df = grouped.agg(
        *generation_totals(settings), count("*").alias("record_count")
    )
    return _build_upsert_writer(totals_df, table, ROLLUP_KEY, origin)


def refresh_fact(
    revisions_df: DataFrame, warehouse: IncrementalWarehouse
) -> DataStreamWriter:
    """Upsert revisions into the staging tables and rebuild the affected fact rows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        cleaned_df = clean_revisions(batch_df)
        with materialized(latest_revisions(cleaned_df).drop("versions")) as latest_df:
            run_concurrently(
                batch_df.sparkSession,
                partial(warehouse.upsert, latest_df),
                partial(warehouse.set_aside, cleaned_df),
            )
            warehouse.refresh_fact(latest_df)

    return revisions_df.writeStream.foreachBatch(process_batch)


def forecast_next_month(
    revisions_df: DataFrame, warehouse: IncrementalWarehouse, table: Table
) -> DataStreamWriter:
    """Apply carbon intensity revisions and update each affected country's persistence forecast.

    If the warehouse is partitioned ``BY_COUNTRY``, each batch reads only the affected partitions.
    """
    intensity_table = warehouse.staging(CARBON_INTENSITY)
    can_prune = warehouse.partitioning == BY_COUNTRY

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with working_tables() as materialize_fn:
            latest_df = materialize_fn(
                latest_revisions(clean_revisions(batch_df)).drop("versions")
            )
            warehouse.upsert(latest_df, [CARBON_INTENSITY])
            countries_df = latest_df.select("country_code").distinct()
            partitions = (
                intensity_table.partitions_of(countries_df) if can_prune else None
            )
            history_df = lookup_rows_by_keys(
                intensity_table, countries_df, partitions, materialize_fn
            )
            forecasts_df = materialize_fn(_last_known_intensity(history_df))
            table.merge(
                build_replacement_changes(countries_df, forecasts_df), ["country_code"]
            )

    table.ensure(
        intensity_table.edition, lambda: _last_known_intensity(intensity_table.read())
    )
    intensity_revisions_df = revisions_df.filter(
        col("dataset") == CARBON_INTENSITY.name
    )
    return intensity_revisions_df.writeStream.foreachBatch(process_batch)


def measure_feed_quality(
    revisions_df: DataFrame,
    expected_countries_df: DataFrame,
    table: Table,
    origin: str | None = None,
) -> DataStreamWriter:
    """Maintain daily data quality metrics for incoming revisions, deduplicated by revision ID."""
    is_withdrawn = col("is_withdrawn")
    country_code = col("country_code")
    delay_micros = unix_micros("received_at") - unix_micros("published_at")
    quality_checks: dict[str, Column] = {
        "withdrawals": is_withdrawn,
        "null_readings": ~is_withdrawn & isnull("reading"),
        "bad_keys": country_code.isNull() | parse_day("date").isNull(),
        "unexpected_codes": country_code.isNotNull() & isnull("is_expected"),
        "late_arrivals": delay_micros > LATE_AFTER_HOURS * 3600 * 10**6,
    }
    reading = when(~is_withdrawn, col("reading"))
    # Spark does not split skewed joins in a stateful stream, so salt the join key.
    salts = explode(sequence(lit(0), lit(LOOKUP_SALTS - 1))).alias("salt")
    lookup_df = expected_countries_df.select(
        col("entity_code").alias("country_code"), salts
    )
    daily_metrics_df = (
        revisions_df.dropDuplicates(["revision_id"])
        .withColumn("country_code", clean_code("entity_code"))
        .withColumn("published_day", to_utc_date("published_at"))
        .withColumn("salt", pmod(F.hash("revision_id"), lit(LOOKUP_SALTS)))
        .join(
            lookup_df.withColumn("is_expected", lit(True)).hint("merge"),
            lookup_df.columns,
            "left",
        )
        .groupBy("dataset", "published_day")
        .agg(
            count("*").alias("revisions"),
            *(
                count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
            F.min(reading).alias("min_reading"),
            F.max(reading).alias("max_reading"),
        )
    )
    return _build_upsert_writer(
        daily_metrics_df, table, ["dataset", "published_day"], origin
    )


def _build_upsert_writer(
    aggregated_df: DataFrame, table: Table, key_cols: Sequence[str], origin: str | None
) -> DataStreamWriter:
    """Build a writer that upserts the aggregate rows updated by each micro-batch."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df) as updates_df:
            table.merge(updates_df, key_cols)

    table.create(aggregated_df.schema, origin)
    return aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)


def _last_known_intensity(intensity_df: DataFrame) -> DataFrame:
    """Return each country's latest non-null intensity as its forecast for the following month."""
    latest = F.max(struct("month", INTENSITY, "revision_id"))
    return (
        intensity_df.dropna(subset=(*COUNTRY_MONTH_KEY, INTENSITY))
        .groupBy("country_code")
        .agg(
            latest["month"].alias("last_month"),
            next_month_start(latest["month"]).alias("forecast_month"),
            latest[INTENSITY].alias("predicted"),
            latest["revision_id"].alias("revision_id"),
        )
    )
