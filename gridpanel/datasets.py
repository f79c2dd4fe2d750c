"""Definitions of the four monthly datasets and the column names shared across layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

COUNTRY_MONTH_KEY = ("country_code", "month")
INTENSITY = "carbon_intensity_gco2_per_kwh"


@dataclass(frozen=True)
class Dataset:
    """Table names and measure columns of a published dataset."""

    name: str
    raw_table: str
    staging_model: str
    raw_reading: str
    reading: str
    share: str | None = None

    @property
    def by_source(self) -> bool:
        """Whether a country reports one record per energy source, each with its share."""
        return self.share is not None

    @property
    def grain(self) -> tuple[str, ...]:
        """The key columns expected to uniquely identify a staged row."""
        return (
            (*COUNTRY_MONTH_KEY, "energy_source")
            if self.by_source
            else COUNTRY_MONTH_KEY
        )

    @property
    def raw_schema(self) -> StructType:
        """The schema shared by the published records and the raw table."""
        schema = (
            StructType()
            .add("entity", StringType())
            .add("entity_code", StringType())
            .add("is_aggregate_entity", BooleanType())
            .add("date", StringType())
        )
        if not self.by_source:
            return schema.add(self.raw_reading, DoubleType())
        return (
            schema.add("series", StringType())
            .add("is_aggregate_series", BooleanType())
            .add(self.raw_reading, DoubleType())
            .add(self.share, DoubleType())
        )


GENERATION = Dataset(
    name="generation",
    raw_table="raw_electricity_generation",
    staging_model="stg_electricity_generation",
    raw_reading="generation_twh",
    reading="generation_twh",
    share="share_of_generation_pct",
)
DEMAND = Dataset(
    name="demand",
    raw_table="raw_electricity_demand",
    staging_model="stg_electricity_demand",
    raw_reading="demand_twh",
    reading="demand_twh",
)
EMISSIONS = Dataset(
    name="emissions",
    raw_table="raw_power_sector_emissions",
    staging_model="stg_power_sector_emissions",
    raw_reading="emissions_mtco2",
    reading="emissions_mtco2",
    share="share_of_emissions_pct",
)
CARBON_INTENSITY = Dataset(
    name="carbon_intensity",
    raw_table="raw_carbon_intensity",
    staging_model="stg_carbon_intensity",
    raw_reading="emissions_intensity_gco2_per_kwh",
    reading=INTENSITY,
)

DATASETS = (GENERATION, DEMAND, EMISSIONS, CARBON_INTENSITY)
DATASET_NAMES = tuple(dataset.name for dataset in DATASETS)
BY_SOURCE_DATASET_NAMES = tuple(
    dataset.name for dataset in DATASETS if dataset.by_source
)
