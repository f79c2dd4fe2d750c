"""Regressions of intensity and emissions on the mix, controlling for country, season and trend.

The fossil share is omitted because the three shares sum to 100, so the other two coefficients
measure the effect of replacing fossil generation. A model that cannot be fitted returns no rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gridpanel.datasets import COUNTRY_MONTH_KEY, INTENSITY
from gridpanel.functions.dates import period_label
from gridpanel.functions.distributions import f_p_value
from gridpanel.functions.measures import regression_metrics
from gridpanel.operators import fixed_effects
from gridpanel.operators.entity_inference import TEST_COLUMNS, compute_entity_tests
from gridpanel.operators.fixed_effects import (
    RegressionDesign,
    FixedEffectsFit,
    fit_fixed_effects,
)
from gridpanel.operators.rows import create_local_df
from gridpanel.settings import DEFAULTS, Settings

# January is the reference category for the month dummies.
MONTH_TERMS = {f"month_{number}": number for number in range(2, 13)}
MIX_TERMS = ("renewable_share_pct", "nuclear_share_pct", "time_index", *MONTH_TERMS)
INTENSITY_DESIGN = RegressionDesign(INTENSITY, MIX_TERMS, "country_code", "time_index")
EMISSIONS_DESIGN = RegressionDesign(
    "total_emissions_mtco2",
    ("domestic_generation_twh", *MIX_TERMS),
    "country_code",
    "time_index",
)
HAC_LAGS = 12

TERMS_SCHEMA = """
    term string, coefficient double, std_error double, {statistic} double, p_value double,
    ci_low double, ci_high double, observations bigint
"""
EFFECTS_SCHEMA = """
    country_code string, observations bigint, is_base boolean,
    intercept double, effect double, std_error double
"""
DIAGNOSTICS_SCHEMA = """
    observations bigint, parameters bigint, r_squared double, adj_r_squared double,
    f_statistic double, log_likelihood double, aic double, bic double, durbin_watson double,
    skewness double, kurtosis double, jarque_bera double, omnibus double
"""
MODEL_TESTS_SCHEMA = """
    observations bigint, parameters bigint, r_squared double, adj_r_squared double,
    f_statistic double, f_df1 bigint, f_df2 bigint, f_p_value double, log_likelihood double,
    aic double, bic double, durbin_watson double, skewness double, kurtosis double,
    jarque_bera double, jarque_bera_p_value double, omnibus double, omnibus_p_value double,
    condition_number double
"""
CONDITION_SCHEMA = """
    observations bigint, parameters bigint,
    largest_singular_value double, smallest_singular_value double, condition_number double
"""


def select_regression_rows(
    panel: DataFrame, design: RegressionDesign = INTENSITY_DESIGN
) -> DataFrame:
    """Select complete-year rows with a non-null target and regressors, and add month dummies."""
    measures = [
        design.target,
        *(term for term in design.terms if term not in MONTH_TERMS),
    ]
    month_dummies = [
        f"int(calendar_month = {number}) as {term}"
        for term, number in MONTH_TERMS.items()
    ]
    complete_df = panel.filter("in_complete_years").dropna(subset=measures)
    return complete_df.selectExpr(*COUNTRY_MONTH_KEY, *measures, *month_dummies)


@dataclass(frozen=True)
class Regression:
    """A fixed-effects regression on ``select_regression_rows`` output, with its summary tables.

    The coefficient tables need only the single pass used for fitting; the others rescan the input.
    """

    rows: DataFrame
    design: RegressionDesign = INTENSITY_DESIGN

    @cached_property
    def fit(self) -> FixedEffectsFit | None:
        fit = fit_fixed_effects(self.rows, self.design)
        return fit if fit and fit.degrees_of_freedom > 0 else None

    def coefficients(self) -> DataFrame:
        """Return coefficients with classical standard errors, t-values, p-values and 95% CIs."""
        terms = self.fit.classical_table() if self.fit else []
        return self._table(terms, TERMS_SCHEMA.format(statistic="t_value"))

    def robust_errors(self, lags: int = HAC_LAGS) -> DataFrame:
        """Return coefficients with standard errors robust to serial and cross-country correlation."""
        terms = self.fit.robust_table(lags) if self.fit else []
        return self._table(terms, TERMS_SCHEMA.format(statistic="z_value"))

    def country_effects(self) -> DataFrame:
        """Return each country's intercept and fixed effect relative to the first country code."""
        if self.fit is None:
            return self._table([], EFFECTS_SCHEMA)
        return fixed_effects.compute_entity_effects(self.rows, self.fit)

    def diagnostics(self) -> DataFrame:
        """Return one row of goodness-of-fit statistics and residual diagnostics."""
        stats = (
            [fixed_effects.diagnostics(self.rows, self.fit, "month")]
            if self.fit
            else []
        )
        return self._table([tuple(row.values()) for row in stats], DIAGNOSTICS_SCHEMA)

    def country_tests(self, lags: int | None = None) -> DataFrame:
        """Test the intercept and country effects, using robust standard errors if ``lags`` is set."""
        if self.fit is None:
            return self._table([], f"country_code string, {TEST_COLUMNS}")
        return compute_entity_tests(self.rows, self.fit, lags).replace(
            "entity", "country", "term"
        )

    def model_tests(self, lags: int | None = None) -> DataFrame:
        """Return the diagnostics with their p-values and the condition number.

        If ``lags`` is set, the F test is a robust Wald test of the slopes only, and Durbin-Watson
        orders the rows by month first, consistent with the robust standard errors.
        """
        if (fit := self.fit) is None:
            return self._table([], MODEL_TESTS_SCHEMA)
        stats = fixed_effects.diagnostics(
            self.rows, fit, "month", period_first=lags is not None
        )
        degrees_of_freedom = fit.parameters - 1, fit.degrees_of_freedom
        if lags is not None:
            stats["f_statistic"] = fit.robust_f_statistic(lags)
            degrees_of_freedom = len(self.design.terms), len(fit.periods) - 1
        stats["f_df1"], stats["f_df2"] = degrees_of_freedom
        if stats["f_statistic"] is not None and all(degrees_of_freedom):
            stats["f_p_value"] = f_p_value(stats["f_statistic"], *degrees_of_freedom)
        for name in ("jarque_bera", "omnibus"):
            if stats[name] is not None:
                stats[f"{name}_p_value"] = math.exp(-stats[name] / 2)
        largest, smallest = fixed_effects.compute_extreme_singular_values(
            self.rows, fit
        )
        stats["condition_number"] = largest / smallest
        column_names = StructType.fromDDL(MODEL_TESTS_SCHEMA).names
        return self._table([tuple(map(stats.get, column_names))], MODEL_TESTS_SCHEMA)

    def condition_number(self) -> DataFrame:
        """Return one row measuring collinearity in the design matrix, including country dummies."""
        if self.fit is None:
            return self._table([], CONDITION_SCHEMA)
        largest, smallest = fixed_effects.compute_extreme_singular_values(
            self.rows, self.fit
        )
        shape = (self.fit.observations, self.fit.parameters)
        return self._table(
            [(*shape, largest, smallest, largest / smallest)], CONDITION_SCHEMA
        )

    def _table(self, rows: list[tuple], schema: str) -> DataFrame:
        return create_local_df(self.rows.sparkSession, rows, schema)


def holdout_predictions(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit intensity on the training split of ``select_regression_rows`` and predict both splits."""
    split = period_label("month", ("Training", "Testing"), [settings.holdout_start])
    is_training = col("month") < lit(settings.holdout_start)
    fit = fit_fixed_effects(df.filter(is_training), INTENSITY_DESIGN)
    predicted = fit.prediction(is_training) if fit else lit(None).cast("double")
    predictions = df.select(
        *COUNTRY_MONTH_KEY,
        split.alias("split"),
        col(INTENSITY).alias("actual"),
        predicted.alias("predicted"),
    )
    return predictions.withColumn("error", col("actual") - col("predicted"))


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Evaluate ``holdout_predictions`` per split, and per country for the test split."""
    return (
        predictions.filter("predicted is not null")
        .groupingSets([["split"], ["split", "country_code"]], "split", "country_code")
        .agg(*regression_metrics())
        .filter("country_code is null or split = 'Testing'")
    )
