"""Build the warehouse models: views for staging and rollups, persisted tables for the marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridpanel.datasets import Dataset
from gridpanel.errors import FailedAssertions
from gridpanel.operators.assertions import (
    RESULT_SCHEMA,
    Assertion,
    AssertionResult,
    Tables,
    run_assertions,
)
from gridpanel.operators.rows import create_local_df
from gridpanel.session import map_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.files import Location
from gridpanel.sources.scratch import materialize, materialized
from gridpanel.sources.tables import Table, overwrite_tables
from gridpanel.warehouse.marts import persistence_forecast
from gridpanel.warehouse.models import (
    DIM_COUNTRY,
    DIM_MONTH,
    EMISSIONS_ROLLUP,
    FACT,
    FORECAST,
    GENERATION_ROLLUP,
    MODELS,
    STAGING_MODELS,
)
from gridpanel.warehouse.rules import EXPECTED_COUNTRIES, WAREHOUSE_RULES, with_verdict

ASSERTION_RESULTS = "assertion_results"
QUARANTINE = "quarantined_fact_rows"

# Models within a step do not depend on each other, so they are built concurrently.
ROLLUPS = (GENERATION_ROLLUP, EMISSIONS_ROLLUP)
STEPS = (ROLLUPS, (FACT, DIM_COUNTRY), (DIM_MONTH, FORECAST))
GATED_STEPS = (
    STAGING_MODELS,
    (*ROLLUPS, DIM_COUNTRY),
    (FACT,),
    (DIM_MONTH,),
    (FORECAST,),
)

# These models are read repeatedly and are much smaller than their upstream raw tables.
MATERIALIZED_MODELS = (*ROLLUPS, FACT)


def build(
    staged_dfs: Mapping[Dataset, DataFrame],
    output_dir: Location | None,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Build all ten models, keyed by name. If ``output_dir`` is given, overwrite the marts there."""
    models = {dataset.staging_model: df for dataset, df in staged_dfs.items()}
    for step in STEPS:
        models |= _build_step(step, models, output_dir, settings)
    return models


def validate_models(
    models: Tables,
    expected_countries_df: DataFrame,
    output_dir: Location,
    rules: Sequence[Assertion] = WAREHOUSE_RULES,
) -> list[AssertionResult]:
    """Run the assertions against built models, then persist and return the results."""
    results = run_assertions(
        {**models, EXPECTED_COUNTRIES.table: expected_countries_df}, rules
    )
    _store_results(results, output_dir)
    return results


def require_passed(results: Sequence[AssertionResult]) -> None:
    """Raise ``FailedAssertions`` if any assertion failed."""
    failed = [
        f"{r.model} {r.rule} {r.column_name or ''}".strip()
        for r in results
        if not r.passed
    ]
    if failed:
        raise FailedAssertions(
            f"{len(failed)} assertions failed: {', '.join(sorted(failed))}"
        )


@dataclass(frozen=True)
class GatedBuild:
    """The models and assertion results produced by a quality-gated build."""

    models: dict[str, DataFrame]
    results: list[AssertionResult]

    def status(self, model: str) -> str:
        if model not in self.models:
            return "skipped"
        return "failed" if self.failures(model) else "passed"

    def failures(self, model: str) -> list[int]:
        """Return the failure count for each of the model's failed assertions."""
        return [r.failures for r in self.results if r.model == model and not r.passed]

    @property
    def export_allowed(self) -> bool:
        return all(self.status(model) == "passed" for model in MODELS)


def build_gated(
    raw_dfs: Mapping[Dataset, DataFrame],
    expected_countries_df: DataFrame,
    output_dir: Location,
    settings: Settings = DEFAULTS,
    rules: Sequence[Assertion] = WAREHOUSE_RULES,
) -> GatedBuild:
    """Build and validate models in dependency order, skipping those downstream of a failure."""
    inputs = {dataset.raw_table: df for dataset, df in raw_dfs.items()}
    inputs[EXPECTED_COUNTRIES.table] = expected_countries_df
    gated_build = GatedBuild({}, [])

    def dependencies_passed(name: str) -> bool:
        return all(
            gated_build.status(parent) == "passed" for parent in MODELS[name].depends_on
        )

    for step in GATED_STEPS:
        ready_models = list(filter(dependencies_passed, step))
        gated_build.models.update(
            _build_step(ready_models, inputs | gated_build.models, output_dir, settings)
        )
        if step_rules := [rule for rule in rules if rule.model in ready_models]:
            gated_build.results.extend(
                run_assertions(inputs | gated_build.models, step_rules)
            )
    _store_results(gated_build.results, output_dir)
    return gated_build


def quarantine(
    fact_df: DataFrame,
    expected_countries_df: DataFrame,
    output_dir: Location,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine fact rows that fail an assertion, so one country's bad data does not block others.

    Accepted rows are written to the fact table and feed the forecast; rejected rows are written to
    the quarantine table with their verdict. Returns the union of both, read back from storage.
    """
    with materialized(fact_df) as df, materialized(
        with_verdict(df, expected_countries_df)
    ) as validated_df:
        accepted_df = validated_df.filter("verdict = 'accepted'").drop("verdict")
        rejected_df = validated_df.filter("verdict != 'accepted'")
        written_dfs = overwrite_tables(
            output_dir, {FACT: accepted_df, QUARANTINE: rejected_df}
        )
    Table(output_dir / FORECAST).replace(
        persistence_forecast(written_dfs[FACT], settings)
    )
    return (
        written_dfs[FACT]
        .withColumn("verdict", lit("accepted"))
        .unionByName(written_dfs[QUARANTINE])
    )


def _store_results(results: Sequence[AssertionResult], output_dir: Location) -> None:
    Table(output_dir / ASSERTION_RESULTS).replace(
        create_local_df(output_dir.spark, results, RESULT_SCHEMA)
    )


def _build_step(
    model_names: Sequence[str],
    tables: Tables,
    output_dir: Location | None,
    settings: Settings,
) -> dict[str, DataFrame]:
    def build_model(name: str) -> DataFrame:
        df = MODELS[name].define(tables, settings)
        if output_dir is not None and MODELS[name].is_stored:
            return Table(output_dir / name).replace(df)
        return materialize(df) if name in MATERIALIZED_MODELS else df

    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(model_names, map_concurrently(spark, build_model, model_names), strict=True)
    )
