"""Staging models: clean the keys of raw records and filter out regional and series totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from gridpanel.datasets import BY_SOURCE_DATASET_NAMES, Dataset
from gridpanel.functions.cleaning import clean_code, clean_text, parse_day
from gridpanel.operators.rows import union_all


def stage(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Build a dataset's staging model, keeping nulls and duplicates for assertions to detect."""
    keys = cleaned_keys(lit(dataset.by_source))
    columns = [keys[name].alias(name) for name in ("country_name", *dataset.grain)]
    columns.append(col(dataset.raw_reading).alias(dataset.reading))
    country_df = raw_df.filter(~col("is_aggregate_entity"))
    if dataset.by_source:
        return country_df.filter(~col("is_aggregate_series")).select(
            *columns, dataset.share
        )
    return country_df.select(*columns)


def stage_all(raw_tables: Mapping[Dataset, DataFrame]) -> dict[Dataset, DataFrame]:
    """Build the staging model for every raw table."""
    return {dataset: stage(raw_df, dataset) for dataset, raw_df in raw_tables.items()}


def record_columns(
    dataset: Dataset, get_field: Callable[[str], Column] = col
) -> list[Column]:
    """Return columns that map raw fields to the record schema shared by all datasets."""

    def source_field(name: str | None, data_type: str) -> Column:
        return get_field(name) if dataset.by_source else lit(None).cast(data_type)

    return [
        *(
            get_field(name).alias(name)
            for name in ("entity", "entity_code", "is_aggregate_entity", "date")
        ),
        source_field("series", "string").alias("series"),
        source_field("is_aggregate_series", "boolean").alias("is_aggregate_series"),
        get_field(dataset.raw_reading).alias("reading"),
        source_field(dataset.share, "double").alias("share_pct"),
    ]


def union_raw_tables(
    raw_tables: Mapping[Dataset, DataFrame], *extra_cols: str
) -> DataFrame:
    """Union all raw tables, selecting ``dataset``, ``extra_cols`` and the shared record columns."""
    return union_all(
        raw_df.select(
            lit(dataset.name).alias("dataset"), *extra_cols, *record_columns(dataset)
        )
        for dataset, raw_df in raw_tables.items()
    )


def stage_records(records: DataFrame) -> DataFrame:
    """Filter records of mixed datasets as ``stage`` does, and add their cleaned keys."""
    leaf_records = records.filter(~col("is_aggregate_entity") & is_leaf_series())
    return leaf_records.withColumns(cleaned_keys(has_source_grain()))


def filter_extract_records(
    records: DataFrame, countries: DataFrame, start: str
) -> DataFrame:
    """Keep records for the listed country codes from the start month on, excluding series totals.

    Codes and dates are compared as raw strings to match the provider's behaviour.
    """
    filtered_df = records.filter((col("date") >= start) & is_leaf_series())
    return filtered_df.join(countries, "entity_code", "left_semi").select(
        *records.columns
    )


def cleaned_keys(by_source: Column) -> dict[str, Column]:
    """Return cleaned name and key columns; ``energy_source`` is null unless ``by_source``."""
    return {
        "country_name": clean_text("entity"),
        "country_code": clean_code("entity_code"),
        "month": parse_day("date"),
        "energy_source": when(by_source, clean_text("series")),
    }


def has_source_grain() -> Column:
    """Check whether a record's ``dataset`` has one record per energy source."""
    return col("dataset").isin(*BY_SOURCE_DATASET_NAMES)


def is_leaf_series() -> Column:
    """Check whether a record is known not to be an aggregate over energy sources."""
    return ~has_source_grain() | ~col("is_aggregate_series")
