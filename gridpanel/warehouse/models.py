"""Names, layers, dependencies and definitions of the ten warehouse models."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridpanel.datasets import (
    CARBON_INTENSITY,
    DATASETS,
    DEMAND,
    EMISSIONS,
    GENERATION,
    Dataset,
)
from gridpanel.settings import Settings
from gridpanel.warehouse import marts, rollups
from gridpanel.warehouse.staging import stage

GENERATION_ROLLUP = "int_generation_monthly"
EMISSIONS_ROLLUP = "int_emissions_monthly"
FACT = "fct_country_monthly_energy"
DIM_COUNTRY = "dim_country"
DIM_MONTH = "dim_month"
FORECAST = "fct_carbon_intensity_forecast"

# Maps each mart to the columns its export is sorted by.
MARTS = {
    DIM_COUNTRY: ("country_code", "country_name"),
    DIM_MONTH: ("month_start",),
    FACT: ("month", "country_code"),
    FORECAST: ("month", "country_code"),
}


@dataclass(frozen=True)
class Model:
    """A model built from upstream tables. The models in ``depends_on`` must pass validation."""

    layer: str
    depends_on: tuple[str, ...]
    define: Callable[[Mapping[str, DataFrame], Settings], DataFrame]

    @property
    def is_stored(self) -> bool:
        return self.layer == "marts"


def _staging(dataset: Dataset) -> Model:
    return Model(
        "staging", (), lambda tables, _: stage(tables[dataset.raw_table], dataset)
    )


def _rollup(
    dataset: Dataset, rollup_fn: Callable[[DataFrame, Settings], DataFrame]
) -> Model:
    source = dataset.staging_model
    return Model(
        "intermediate",
        (source,),
        lambda tables, settings: rollup_fn(tables[source], settings),
    )


FACT_INPUTS = (
    DEMAND.staging_model,
    CARBON_INTENSITY.staging_model,
    GENERATION_ROLLUP,
    EMISSIONS_ROLLUP,
)
STAGING_MODELS = tuple(dataset.staging_model for dataset in DATASETS)
MODELS = {
    **{dataset.staging_model: _staging(dataset) for dataset in DATASETS},
    GENERATION_ROLLUP: _rollup(GENERATION, rollups.generation_rollup),
    EMISSIONS_ROLLUP: _rollup(EMISSIONS, rollups.emissions_rollup),
    FACT: Model(
        "marts",
        FACT_INPUTS,
        lambda tables, _: marts.join_fact(*(tables[n] for n in FACT_INPUTS)),
    ),
    DIM_COUNTRY: Model(
        "marts",
        (DEMAND.staging_model,),
        lambda tables, _: marts.country_dimension(tables[DEMAND.staging_model]),
    ),
    DIM_MONTH: Model(
        "marts", (FACT,), lambda tables, _: marts.month_dimension(tables[FACT])
    ),
    FORECAST: Model(
        "marts",
        (FACT, DIM_COUNTRY, DIM_MONTH),
        lambda tables, settings: marts.persistence_forecast(tables[FACT], settings),
    ),
}
