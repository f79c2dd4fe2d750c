"""End-to-end energy transition study that reads the fact table and writes the result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridpanel.analysis import regressions, trends
from gridpanel.analysis.panel import (
    summarise_coverage,
    build_panel_from_fact,
    profile_table,
    find_missing_emissions,
)
from gridpanel.analysis.regressions import (
    EMISSIONS_DESIGN,
    Regression,
    select_regression_rows,
)
from gridpanel.operators.joins import left_join_all
from gridpanel.session import map_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.files import Location
from gridpanel.sources.scratch import materialized
from gridpanel.sources.tables import Table, overwrite_tables


def transition_study(
    fact: DataFrame, folder: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write all study tables to ``folder`` and return a per-country scorecard."""
    with materialized(build_panel_from_fact(fact, settings)) as panel:
        _write_study_tables(fact, panel, folder, settings)
    return build_scorecard(folder)


def _write_study_tables(
    fact: DataFrame, panel: DataFrame, folder: Location, settings: Settings
) -> None:
    def build_descriptive_tables() -> dict[str, DataFrame]:
        return {
            "fact_table_info": profile_table(fact),
            "missing_emissions": find_missing_emissions(panel),
            "panel_coverage": summarise_coverage(panel),
            "country_summary": trends.country_summary(panel),
            "seasonal_profile": trends.seasonal_profile(panel),
            "import_dependence_summary": trends.import_dependence_summary(panel),
            "rolling_trends": trends.rolling_trends(panel),
            "rolling_emissions": trends.rolling_emissions(panel),
            "transition_summary": trends.transition_summary(panel),
            "mix_correlations": trends.mix_correlations(panel),
            "mix_trend_lines": trends.mix_trend_lines(panel),
        }

    def build_intensity_tables() -> dict[str, DataFrame]:
        regression = Regression(select_regression_rows(panel))
        return {
            "intensity_regression": regression.coefficients(),
            "intensity_robust_errors": regression.robust_errors(),
            "regression_diagnostics": regression.diagnostics(),
        }

    def build_emissions_tables() -> dict[str, DataFrame]:
        regression = Regression(
            select_regression_rows(panel, EMISSIONS_DESIGN), EMISSIONS_DESIGN
        )
        return {"emissions_robust_errors": regression.robust_errors()}

    def build_holdout_tables() -> dict[str, DataFrame]:
        predictions = regressions.holdout_predictions(
            select_regression_rows(panel), settings
        )
        stored_predictions = Table(folder / "holdout_predictions").replace(predictions)
        return {"holdout_metrics": regressions.holdout_metrics(stored_predictions)}

    builders = (
        build_descriptive_tables,
        build_intensity_tables,
        build_emissions_tables,
        build_holdout_tables,
    )
    map_concurrently(
        folder.spark, lambda builder: overwrite_tables(folder, builder()), builders
    )


def build_scorecard(folder: Location) -> DataFrame:
    """Join the key metrics for each country from the stored study tables."""

    def read_table(name: str) -> DataFrame:
        return Table(folder / name).read()

    def read_pearson_correlation(share: str) -> DataFrame:
        correlations = read_table("mix_correlations").filter(col("share") == share)
        return correlations.selectExpr(
            "country_code", f"pearson_correlation as {share}_pearson"
        )

    summary_cols = (
        "observations",
        "average_renewable_share_pct",
        "average_carbon_intensity",
    )
    change_cols = ("renewable_change_pp", "carbon_intensity_reduction_pct")
    test_metrics = read_table("holdout_metrics").filter("split = 'Testing'")
    metric_dfs = [
        read_table("transition_summary").select("country_code", *change_cols),
        read_pearson_correlation("renewable"),
        read_pearson_correlation("fossil"),
        read_table("import_dependence_summary").select(
            "country_code", "exporter_month_share_pct"
        ),
        test_metrics.selectExpr(
            "country_code", "mae as holdout_mae", "bias as holdout_bias"
        ),
    ]
    summary_df = read_table("country_summary").select("country_code", *summary_cols)
    return left_join_all(summary_df, metric_dfs, ["country_code"])
