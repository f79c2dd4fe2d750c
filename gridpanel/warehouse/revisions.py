"""Incremental warehouse updates from corrections, new months and withdrawals."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    transform,
    when,
)

from gridpanel.datasets import COUNTRY_MONTH_KEY, DATASET_NAMES, DATASETS, Dataset
from gridpanel.operators.changes import (
    DELETED_COLUMN,
    apply_changes,
    count_differences,
    build_replacement_changes,
)
from gridpanel.operators.key_filter import split_by_bloom_filter, bloom_semi_join
from gridpanel.operators.rows import explode_copies, union_with_label
from gridpanel.session import map_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources import envelopes
from gridpanel.sources.envelopes import FILE_KEY
from gridpanel.sources.files import Location
from gridpanel.sources.scratch import Store, materialize, materialized, working_tables
from gridpanel.sources.tables import Table, partition_by_hash, partition_by_month
from gridpanel.warehouse.marts import (
    ACTUAL,
    PREDICTED,
    monthly_fact,
    persistence_forecast,
    persistence_pairs,
    with_errors,
)
from gridpanel.warehouse.models import FACT, FORECAST
from gridpanel.warehouse.staging import record_columns, has_source_grain, stage_records

REVISION_KEY = ("dataset", *COUNTRY_MONTH_KEY, "energy_source")
REVISION_ORDER = ("published_at", "revision_id")
REVISED_COLUMNS = (
    "dataset",
    "country_name",
    *COUNTRY_MONTH_KEY,
    "energy_source",
    "reading",
    "share_pct",
)

# Readings within this tolerance across two extracts are treated as unchanged.
READING_TOLERANCE = 1e-9
# Nearby revision IDs arrive together, so keep them in the same partition.
UNUSABLE_PARTITIONING = partition_by_hash("revision_id div 1000000", 256)


def clean_revisions(revisions_df: DataFrame) -> DataFrame:
    """Filter and clean revisions like staged records; ``has_key`` flags those with a valid key."""
    has_key = (
        col("dataset").isin(*DATASET_NAMES)
        & col("country_code").isNotNull()
        & col("month").isNotNull()
        & (~has_source_grain() | col("energy_source").isNotNull())
    )
    share = when(has_source_grain(), col("share_pct"))
    return stage_records(revisions_df).withColumns(
        {"share_pct": share, "has_key": has_key}
    )


def latest_revision_agg() -> Column:
    """Return an aggregate that selects the latest published revision as the struct ``newest``."""
    revision = struct(
        *REVISION_ORDER, "country_name", "reading", "share_pct", "is_withdrawn"
    )
    return F.max(revision).alias("newest")


def latest_revisions(cleaned_df: DataFrame) -> DataFrame:
    """Return the latest revision per key, with the key's distinct revision count as ``versions``."""
    return (
        cleaned_df.filter("has_key")
        .groupBy(*REVISION_KEY)
        .agg(latest_revision_agg(), count_distinct("revision_id").alias("versions"))
        .select(*REVISION_KEY, "newest.*", "versions")
    )


def staging_changes(latest_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert a dataset's latest revisions into a change set for its staging model."""
    measures = [col("reading").alias(dataset.reading)]
    if dataset.by_source:
        measures.append(col("share_pct").alias(dataset.share))
    changes_df = latest_df.filter(col("dataset") == dataset.name).withColumnRenamed(
        "is_withdrawn", DELETED_COLUMN
    )
    return changes_df.select(
        "country_name", *dataset.grain, *measures, *REVISION_ORDER, DELETED_COLUMN
    )


def apply_revisions(
    staged: Mapping[Dataset, DataFrame], latest_df: DataFrame
) -> dict[Dataset, DataFrame]:
    """Return the staging models with revisions applied, without writing to storage."""
    return {
        d: apply_changes(staged[d], staging_changes(latest_df, d), d.grain)
        for d in staged
    }


def lookup_rows_by_keys(
    table: Table,
    keys_df: DataFrame,
    partitions: Collection[str] | None,
    store: Store = materialize,
    count: int | None = None,
) -> DataFrame:
    """Return the table rows matching ``keys_df``. All keys must fall within ``partitions``.

    ``keys_df`` contains columns from the table's merge key, and ``count`` is its row count. The
    table is scanned once, and its patches are applied to the rows that pass a Bloom filter.
    """
    count = count or keys_df.count()
    candidates_df = table.read(
        partitions, lambda df: split_by_bloom_filter(df, keys_df, count)[0], store
    )
    return bloom_semi_join(candidates_df, keys_df, count)


@dataclass(frozen=True)
class IncrementalWarehouse:
    """Persisted staging tables and marts that are updated incrementally instead of rebuilt.

    Each step is idempotent and reads and rewrites only the affected months, so an interrupted run
    can be completed by rerunning it. Revisions accumulate across runs until a new full extract
    reinitializes the tables.
    """

    folder: Location
    settings: Settings = DEFAULTS
    partitioning: str = partition_by_month("month")

    @property
    def fact(self) -> Table:
        return Table(self.folder / FACT, self.partitioning)

    @property
    def forecast(self) -> Table:
        return Table(self.folder / FORECAST, self.partitioning)

    @property
    def unusable(self) -> Table:
        """The deduplicated quarantine table for revisions without a valid key."""
        return Table(self.folder / "unusable_revisions", UNUSABLE_PARTITIONING)

    def staging(self, dataset: Dataset) -> Table:
        """Return a staging table. Each row has the ``revision_id`` that wrote it, or null if unrevised."""
        return Table(self.folder / dataset.staging_model, self.partitioning)

    def start_staging(self, staged: Mapping[Dataset, DataFrame], extract: str) -> None:
        """Initialize the staging tables, unless they were already loaded from the named extract."""

        def initialize_table(dataset: Dataset) -> None:
            df = staged[dataset].withColumn("revision_id", lit(None).cast("long"))
            self.staging(dataset).ensure(extract, lambda: df)

        map_concurrently(self.folder.spark, initialize_table, staged)

    def start_fact(self) -> None:
        """Build the full fact table, unless already built from the current staging tables."""
        tables = {dataset: self.staging(dataset) for dataset in DATASETS}
        with working_tables() as store:
            self.fact.ensure(
                self._origin(*tables.values()),
                lambda: monthly_fact(
                    {d: tables[d].read() for d in tables}, self.settings, store
                ),
            )

    def start_forecast(self) -> None:
        """Build the full forecast table, unless already built from the current fact table."""
        fact_table = self.fact
        self.forecast.ensure(
            self._origin(fact_table),
            lambda: persistence_forecast(fact_table.read(), self.settings),
        )

    def set_aside(self, cleaned_df: DataFrame) -> None:
        """Quarantine revisions without a valid key for manual review."""
        with materialized(
            cleaned_df.filter("not has_key").drop("has_key").distinct()
        ) as invalid_df:
            self.unusable.merge(invalid_df, ["revision_id"])

    def upsert(
        self, latest_df: DataFrame, datasets: Sequence[Dataset] = DATASETS
    ) -> None:
        """Merge revisions into the staging tables, ignoring any older than the stored revision."""
        partition_exprs = (
            when(col("dataset") == d.name, self.staging(d).partition) for d in datasets
        )
        partition_counts = (
            latest_df.groupBy("dataset", coalesce(*partition_exprs)).count().collect()
        )

        def merge_dataset(dataset: Dataset) -> None:
            partitions = {
                partition: count
                for name, partition, count in partition_counts
                if name == dataset.name
            }
            self.staging(dataset).merge(
                staging_changes(latest_df, dataset),
                dataset.grain,
                REVISION_ORDER,
                partitions,
            )

        map_concurrently(self.folder.spark, merge_dataset, datasets)

    def refresh_fact(self, latest_df: DataFrame) -> int:
        """Rebuild the revised country-months from the staging tables and return their count."""
        with working_tables() as store:
            affected_keys_df = store(latest_df.select(*COUNTRY_MONTH_KEY).distinct())
            partitions = self.fact.partitions_of(affected_keys_df)
            count = sum(partitions.values())

            def read_affected_rows(dataset: Dataset) -> DataFrame:
                df = lookup_rows_by_keys(
                    self.staging(dataset), affected_keys_df, partitions, store, count
                )
                # Materialize datasets that have no rollup, because the fact join reads them twice.
                return df if dataset.by_source else store(df)

            staged = dict(
                zip(
                    DATASETS,
                    map_concurrently(self.folder.spark, read_affected_rows, DATASETS),
                )
            )
            rebuilt_df = store(monthly_fact(staged, self.settings, store))
            self.fact.merge(
                build_replacement_changes(affected_keys_df, rebuilt_df),
                COUNTRY_MONTH_KEY,
                (),
                partitions,
            )
        return count

    def refresh_forecast(self, latest_df: DataFrame) -> DataFrame:
        """Sync the forecast with the fact table and return rows whose occurrence count changed.

        Each value is also the prediction for its country's next observed month, regardless of the
        gap. The full history of each affected country is therefore read, and the months that
        differ are rewritten.
        """
        # The remaining columns derive from the merge key, so compute them only for changed rows.
        merge_key = (*COUNTRY_MONTH_KEY, ACTUAL, PREDICTED)
        with materialized(latest_df.select("country_code").distinct()) as countries_df:
            count = countries_df.count()
            tables = (self.forecast, self.fact)
            old_forecast_df, fact_df = (
                split_by_bloom_filter(table.read(), countries_df, count)[0]
                for table in tables
            )
            diff_df = count_differences(
                old_forecast_df.select(*merge_key), persistence_pairs(fact_df)
            )
            diff_df = diff_df.join(countries_df, "country_code", "left_semi")
            changes_df = materialize(with_errors(diff_df, self.settings))
        remaining_df = changes_df.filter("new_rows > 0").withColumnRenamed(
            "new_rows", "copies"
        )
        replacement_df = explode_copies(remaining_df.drop("old_rows"))
        partitions = self.forecast.partitions_of(changes_df)
        self.forecast.merge(
            build_replacement_changes(changes_df.select(*merge_key), replacement_df),
            merge_key,
            (),
            partitions,
        )
        return changes_df

    def staged_records(self) -> DataFrame:
        """Union all four staging tables, renaming their measures to ``reading`` and ``share_pct``."""

        def read_normalized(dataset: Dataset) -> DataFrame:
            df = (
                self.staging(dataset)
                .read()
                .withColumnRenamed(dataset.reading, "reading")
            )
            return (
                df.withColumnRenamed(dataset.share, "share_pct")
                if dataset.by_source
                else df
            )

        records_df = union_with_label(
            {dataset.name: read_normalized(dataset) for dataset in DATASETS}, "dataset"
        )
        return records_df.select(*REVISED_COLUMNS, "revision_id")

    def _origin(self, *tables: Table) -> str:
        return " ".join([*(table.edition for table in tables), repr(self.settings)])


def diff_extracts(responses_df: DataFrame) -> DataFrame:
    """Return the keys added, revised or removed in each file's latest response since the prior run."""
    latest_per_run_df = envelopes.get_latest_usable_responses(
        envelopes.audit_responses(responses_df), "run_id"
    )
    last_two_df = envelopes.rank_latest_responses(latest_per_run_df, 2)
    counted_df = last_two_df.withColumn(
        "runs", F.count("*").over(Window.partitionBy(*FILE_KEY))
    )
    paired_df = materialize(counted_df.filter("runs = 2").select("response_id", "age"))
    parsed_records = coalesce(*map(_parse_dataset_records, DATASETS))
    records_df = responses_df.join(paired_df, "response_id").select(
        *FILE_KEY, "age", inline(parsed_records)
    )

    old, new = (F.sum(when(col("age") == rank, col("reading"))) for rank in (2, 1))
    change_type = (
        when(F.max("age") == 1, "added")
        .when(F.min("age") == 2, "removed")
        .when(
            (F.abs(new - old) > READING_TOLERANCE) | (new.isNull() != old.isNull()),
            "revised",
        )
    )
    return (
        stage_records(records_df)
        .groupBy(*FILE_KEY, *COUNTRY_MONTH_KEY, "energy_source")
        .agg(
            change_type.alias("change_type"),
            old.alias("old_reading"),
            new.alias("new_reading"),
        )
        .filter("change_type is not null")
    )


def _parse_dataset_records(dataset: Dataset) -> Column:
    """Parse a response into the common record schema, or return null if it is for another dataset."""
    records = transform(
        envelopes.parse_records(dataset),
        lambda record: struct(*record_columns(dataset, record.getField)),
    )
    return when(col("dataset") == dataset.name, records)
