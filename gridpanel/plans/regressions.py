"""Regressions of carbon intensity and of emissions on the generation mix."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridpanel.analysis import regressions
from gridpanel.analysis.regressions import (
    EMISSIONS_DESIGN,
    HAC_LAGS,
    Regression,
    select_regression_rows,
)
from gridpanel.operators.rows import union_with_label
from gridpanel.plans import shared
from gridpanel.session import map_concurrently
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.scratch import materialize


def intensity_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress intensity on the generation mix, controlling for country, season and trend."""
    return Regression(_rows(spark, data_dir, settings)).coefficients()


def intensity_robust_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress intensity with standard errors robust to serial and cross-country correlation."""
    return Regression(_rows(spark, data_dir, settings)).robust_errors()


def emissions_robust_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress total emissions on generation volume and mix, with robust (HAC) standard errors."""
    df = select_regression_rows(
        shared.load_panel(spark, data_dir, settings), EMISSIONS_DESIGN
    )
    return Regression(df, EMISSIONS_DESIGN).robust_errors()


def country_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate country fixed effects on intensity, controlling for mix, season and trend."""
    return Regression(materialize(_rows(spark, data_dir, settings))).country_effects()


def regression_diagnostics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute goodness-of-fit and residual diagnostics for the intensity regression."""
    return Regression(materialize(_rows(spark, data_dir, settings))).diagnostics()


def design_condition_number(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure multicollinearity in the intensity design matrix, including country indicators."""
    return Regression(materialize(_rows(spark, data_dir, settings))).condition_number()


def country_term_inference(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the intercept and country coefficients in the intensity and emissions regressions."""
    return _union_fit_reports(spark, data_dir, settings, Regression.country_tests)


def regression_model_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the intensity and emissions models for joint significance and residual normality."""
    return _union_fit_reports(spark, data_dir, settings, Regression.model_tests)


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the intensity regression on the early years; predict both training and holdout years."""
    return regressions.holdout_predictions(
        materialize(_rows(spark, data_dir, settings)), settings
    )


def holdout_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute evaluation metrics for the out-of-time regression, overall and per country."""
    return regressions.holdout_metrics(holdout_predictions(spark, data_dir, settings))


def _rows(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return select_regression_rows(shared.load_panel(spark, data_dir, settings))


def _union_fit_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    report_fn: Callable[[Regression, int | None], DataFrame],
) -> DataFrame:
    """Union the reports for the classical fit and both robust fits, labelled by plan name."""
    panel_df = materialize(
        shared.load_panel(spark, data_dir, settings).filter("in_complete_years")
    )
    intensity_model = Regression(select_regression_rows(panel_df))
    emissions_model = Regression(
        select_regression_rows(panel_df, EMISSIONS_DESIGN), EMISSIONS_DESIGN
    )
    map_concurrently(
        spark, lambda regression: regression.fit, (intensity_model, emissions_model)
    )
    fits = {
        "intensity_regression": (intensity_model, None),
        "intensity_robust_errors": (intensity_model, HAC_LAGS),
        "emissions_robust_errors": (emissions_model, HAC_LAGS),
    }
    report_dfs = map_concurrently(spark, lambda name: report_fn(*fits[name]), fits)
    return union_with_label(dict(zip(fits, report_dfs, strict=True)), "fit")
