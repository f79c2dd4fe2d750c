"""Tests comparing absorbed fixed-effects regressions with dense OLS using country indicators."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, expr

from gridpanel.analysis import regressions
from gridpanel.analysis.regressions import (
    EMISSIONS_DESIGN,
    INTENSITY_DESIGN,
    Regression,
    select_regression_rows,
)
from gridpanel.functions.distributions import (
    critical_value,
    f_p_value,
    omnibus_statistic,
    student_p_value,
)
from gridpanel.operators.fixed_effects import RegressionDesign, fit_fixed_effects
from gridpanel.plans import regressions as plans
from gridpanel.settings import DEFAULTS
from tests.helpers import run_reference_sql


class DenseOLS:
    """Reference OLS fit on a dense design matrix: terms, intercept, then country indicators."""

    def __init__(self, panel, design=INTENSITY_DESIGN, before=date.max):
        month_indicators = {
            f"month_{n}": (panel.calendar_month == n) * 1 for n in range(2, 13)
        }
        pdf = panel.assign(**month_indicators)[panel.in_complete_years]
        pdf = pdf.dropna(subset=[design.target, *design.terms])
        self.rows = pdf.sort_values(["country_code", "month"], ignore_index=True)
        train_mask = (self.rows.month < before).to_numpy()
        self.codes = sorted(set(self.rows.country_code[train_mask]))
        country_indicators = [self.rows.country_code == code for code in self.codes[1:]]
        columns = [
            self.rows[list(design.terms)],
            np.ones(len(pdf)),
            *country_indicators,
        ]
        self.x, self.y = (
            np.column_stack(columns).astype(float),
            self.rows[design.target].to_numpy(),
        )
        self.beta = np.linalg.lstsq(self.x[train_mask], self.y[train_mask])[0]
        self.residuals = self.y - self.x @ self.beta
        (self.n, self.k), self.terms = self.x.shape, len(design.terms)
        self.bread = np.linalg.inv(self.x.T @ self.x)
        self.sse = self.residuals @ self.residuals
        self.errors = np.sqrt(self.bread.diagonal() * self.sse / (self.n - self.k))

    def robust_errors(self):
        return np.sqrt(self.robust_covariance().diagonal()[: self.terms])

    def robust_covariance(self):
        time = self.rows.time_index.to_numpy()
        scores = self.x * self.residuals[:, None]
        # Apply (X'X)^-1 first to avoid catastrophic cancellation when a variance is 0.
        influence = scores @ self.bread
        kernel = np.maximum(0, 1 - abs(time - time[:, None]) / 13)
        num_periods = len(set(time))
        correction = num_periods / (num_periods - 1) * (self.n - 1) / (self.n - self.k)
        return correction * influence.T @ kernel @ influence


@pytest.fixture(scope="module")
def panel(odd_dir):
    return run_reference_sql("analysis_panel", odd_dir).to_pandas()


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return select_regression_rows(
        spark.createDataFrame(run_reference_sql("analysis_panel", odd_dir))
    )


def test_coefficients_and_classical_standard_errors_match_dense_ols(
    spark, odd_dir, panel
):
    dense = DenseOLS(panel)
    actual = plans.intensity_regression(spark, odd_dir).toPandas()
    assert tuple(actual.term) == INTENSITY_DESIGN.terms
    assert set(actual.observations) == {dense.n}
    assert_allclose(actual.coefficient, dense.beta[:14], 1e-8)
    assert_allclose(actual.std_error, dense.errors[:14], 1e-8)
    assert_allclose(actual.t_value, (dense.beta / dense.errors)[:14], 1e-8)
    assert_allclose(
        actual.p_value,
        [tail_by_quadrature(t, dense.n - dense.k) for t in actual.t_value],
        atol=1e-8,
    )
    t_critical = (actual.ci_high - actual.ci_low) / 2 / actual.std_error
    assert_allclose(
        [tail_by_quadrature(t, dense.n - dense.k) for t in t_critical], 0.05, atol=1e-8
    )


@pytest.mark.parametrize(
    ("plan", "design"),
    [
        (plans.intensity_robust_errors, INTENSITY_DESIGN),
        (plans.emissions_robust_errors, EMISSIONS_DESIGN),
    ],
)
def test_robust_standard_errors_match_dense_ols(spark, odd_dir, panel, plan, design):
    dense = DenseOLS(panel, design)
    actual = plan(spark, odd_dir).toPandas()
    assert_allclose(actual.coefficient, dense.beta[: dense.terms], 1e-8)
    assert_allclose(actual.std_error, dense.robust_errors(), 1e-8)
    assert_allclose(
        actual.ci_high, actual.coefficient + 1.959963984540054 * actual.std_error
    )
    assert_allclose(
        actual.p_value, [math.erfc(abs(z) / 2**0.5) for z in actual.z_value]
    )


def test_country_effects_match_indicator_coefficients(spark, odd_dir, panel):
    dense = DenseOLS(panel)
    effects = (
        plans.country_effects(spark, odd_dir).toPandas().sort_values("country_code")
    )
    assert list(effects.country_code) == dense.codes
    assert list(effects.is_base) == [True] + [False] * (len(effects) - 1)
    assert_allclose(effects.effect, [0, *dense.beta[15:]], 1e-8, atol=1e-10)
    assert_allclose(effects.intercept, dense.beta[14] + effects.effect, 1e-8)
    assert_allclose(effects.std_error, [np.nan, *dense.errors[15:]], 1e-8)


DESIGNS_BY_PLAN = {
    "intensity_regression": INTENSITY_DESIGN,
    "intensity_robust_errors": INTENSITY_DESIGN,
    "emissions_robust_errors": EMISSIONS_DESIGN,
}


def test_country_term_inference_matches_dense_ols(spark, odd_dir, panel):
    results = (
        plans.country_term_inference(spark, odd_dir)
        .toPandas()
        .sort_values("country_code")
    )
    for fit_name, design in DESIGNS_BY_PLAN.items():
        dense = DenseOLS(panel, design)
        actual = results[results.fit == fit_name]
        variances, degrees = dense.errors**2, dense.n - dense.k
        if "robust" in fit_name:
            variances, degrees = dense.robust_covariance().diagonal(), math.inf
        coefs, std_errors = dense.beta[dense.terms :], actual.std_error.to_numpy()
        assert (
            list(actual.country_code) == dense.codes
            and actual.observations.sum() == dense.n
        )
        assert list(actual.term) == ["intercept"] + ["country"] * (len(actual) - 1)
        assert_allclose(actual.coefficient, coefs, 1e-7, 1e-9)
        # A country with the same data as the base country has zero robust variance, up to rounding.
        assert_allclose(std_errors**2, variances[dense.terms :], 1e-7, 1e-9)
        p_values = [
            student_p_value(coef / se, degrees) if se > 1e-9 else np.nan
            for coef, se in zip(coefs, std_errors)
        ]
        assert_allclose(actual.p_value, p_values, 1e-5)
        assert_allclose(
            actual.ci_low, coefs - critical_value(degrees) * std_errors, 1e-7, 1e-9
        )


def test_model_test_statistics_match_dense_ols(spark, odd_dir, panel):
    results = {
        row.fit: row for row in plans.regression_model_tests(spark, odd_dir).collect()
    }
    for fit_name, design in DESIGNS_BY_PLAN.items():
        dense, row = DenseOLS(panel, design), results[fit_name]
        residuals = dense.residuals
        q = dense.terms
        r_squared = 1 - dense.sse / (dense.n * dense.y.var())
        degrees = dense.k - 1, dense.n - dense.k
        f = r_squared / (1 - r_squared) * degrees[1] / degrees[0]
        if "robust" in fit_name:
            residuals = residuals[np.argsort(dense.rows.time_index, kind="stable")]
            slopes = dense.beta[:q]
            f = slopes @ np.linalg.solve(dense.robust_covariance()[:q, :q], slopes) / q
            degrees = q, dense.rows.time_index.nunique() - 1
        assert (row.f_df1, row.f_df2) == degrees
        assert_allclose(
            [row.r_squared, row.f_statistic, row.durbin_watson, row.condition_number],
            [
                r_squared,
                f,
                np.sum(np.diff(residuals) ** 2) / dense.sse,
                np.linalg.cond(dense.x),
            ],
            1e-6,
        )
        assert_allclose(
            [row.f_p_value, row.jarque_bera_p_value, row.omnibus_p_value],
            [
                f_p_value(f, *degrees),
                np.exp(-row.jarque_bera / 2),
                np.exp(-row.omnibus / 2),
            ],
            1e-4,
        )


@pytest.mark.parametrize(
    ("f", "degrees", "tail"),
    [
        (3.325835, (5, 10), 0.05),
        (2.191504, (15, 120), 0.01),
        (50, (2, 40), 3.5**-20),
        (1, (9e4, 9e4), 0.5),
    ],
)
def test_f_p_value_matches_published_tables_and_closed_forms(f, degrees, tail):
    assert f_p_value(f, *degrees) == pytest.approx(tail, rel=1e-4, abs=0)


def test_diagnostics_match_dense_ols(spark, odd_dir, panel):
    dense = DenseOLS(panel)
    n = dense.n
    k = dense.k
    residuals = dense.residuals
    r_squared = 1 - dense.sse / (n * dense.y.var())
    log_likelihood = np.sum(
        -np.log(2 * np.pi * residuals.var()) / 2 - residuals**2 / (2 * residuals.var())
    )
    skewness, kurtosis = (
        np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
    )
    expected = {
        "observations": n,
        "parameters": k,
        "r_squared": r_squared,
        "adj_r_squared": 1 - (1 - r_squared) * (n - 1) / (n - k),
        "f_statistic": r_squared / (1 - r_squared) * (n - k) / (k - 1),
        "log_likelihood": log_likelihood,
        "aic": 2 * k - 2 * log_likelihood,
        "bic": k * np.log(n) - 2 * log_likelihood,
        "durbin_watson": np.sum(np.diff(residuals) ** 2) / dense.sse,
        "skewness": skewness,
        "kurtosis": kurtosis,
        "jarque_bera": n * (skewness**2 / 6 + (kurtosis - 3) ** 2 / 24),
        "omnibus": omnibus_statistic(n, skewness, kurtosis),
    }
    assert plans.regression_diagnostics(
        spark, odd_dir
    ).first().asDict() == pytest.approx(expected, 1e-8)


def test_condition_number_matches_dense_design_matrix(spark, odd_dir, panel):
    dense = DenseOLS(panel)
    singular_values = np.linalg.svd(dense.x, compute_uv=False)
    expected = (
        dense.n,
        dense.k,
        singular_values[0],
        singular_values[-1],
        singular_values[0] / singular_values[-1],
    )
    assert tuple(
        plans.design_condition_number(spark, odd_dir).first()
    ) == pytest.approx(expected, 1e-6)


def test_condition_number_for_single_country(rows, panel):
    code = panel.groupby("country_code").nuclear_share_pct.std().idxmax()
    actual = (
        Regression(rows.where(col("country_code") == code)).condition_number().first()
    )
    expected = np.linalg.cond(DenseOLS(panel[panel.country_code == code]).x)
    assert actual.condition_number == pytest.approx(expected, 1e-6)


def test_holdout_model_is_fitted_on_training_period_only(spark, odd_dir, panel):
    dense = DenseOLS(panel, before=DEFAULTS.holdout_start)
    expected_errors = np.where(
        dense.rows.country_code.isin(dense.codes), dense.residuals, np.nan
    )
    predictions = (
        plans.holdout_predictions(spark, odd_dir)
        .toPandas()
        .sort_values(["country_code", "month"])
    )
    assert_allclose(predictions.error, expected_errors, atol=1e-7)

    metrics = plans.holdout_metrics(spark, odd_dir).toPandas()
    test_set = predictions[predictions.split == "Testing"].dropna()
    per_country = (
        metrics.dropna(subset="country_code").set_index("country_code").sort_index()
    )
    assert_allclose(per_country.bias, test_set.groupby("country_code").error.mean())
    assert pd.isna(per_country.r_squared["FLAT"])
    overall = metrics[metrics.country_code.isna()].set_index("split")
    assert overall.observations.sum() == predictions.error.count()
    assert overall.r_squared["Testing"] == pytest.approx(
        1 - (test_set.error**2).mean() / test_set.actual.var(ddof=0)
    )


def test_country_without_training_rows_has_null_predictions(rows):
    predictions_df = regressions.holdout_predictions(
        rows, replace(DEFAULTS, holdout_start=date(2023, 1, 1))
    )
    unseen_rows = predictions_df.where("country_code = 'LATE'").collect()
    assert unseen_rows and all(
        row.predicted is None and row.error is None for row in unseen_rows
    )


@pytest.mark.parametrize(
    "nuclear_share",
    [
        "0D",
        "length(country_code) / 3",
        "100 - renewable_share_pct",
        "month_2 * 0.1 + time_index",
    ],
)
def test_collinear_terms_produce_no_fit(rows, nuclear_share):
    regression = Regression(
        rows.withColumn("nuclear_share_pct", expr(f"double({nuclear_share})"))
    )
    assert regression.fit is None
    assert (
        regression.coefficients().isEmpty() and regression.country_effects().isEmpty()
    )


def test_robust_standard_errors_without_lags_match_white_estimator(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=40)
    y = 2 * x + rng.normal(size=40) * x
    df = spark.createDataFrame(
        pd.DataFrame({"x": x, "y": y, "unit": "a", "t": range(40)})
    )
    ((_, slope, std_error, *_),) = fit_fixed_effects(
        df, RegressionDesign("y", ("x",), "unit", "t")
    ).robust_table(0)
    x, y = x - x.mean(), y - y.mean()
    assert std_error == pytest.approx(
        np.sqrt(40 / 38 * np.sum((x * (y - slope * x)) ** 2)) / (x @ x)
    )


def tail_by_quadrature(t, degrees):
    grid = np.linspace(0, min(abs(t), 60), 200_001)
    log_gamma_ratio = math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)
    density = np.exp(log_gamma_ratio - (degrees + 1) / 2 * np.log1p(grid**2 / degrees))
    return 1 - 2 * np.trapezoid(density, grid) / math.sqrt(degrees * math.pi)


@pytest.mark.parametrize("degrees", [1, 2, 7, 300, 100_000])
@pytest.mark.parametrize("t", [0, 1e-6, -0.4, 1.7, 1.96, 6])
def test_student_p_value_matches_numerical_integration(t, degrees):
    assert student_p_value(t, degrees) == pytest.approx(
        tail_by_quadrature(t, degrees), abs=1e-8
    )


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [
        (1, 12.706205),
        (10, 2.228139),
        (120, 1.979930),
        (9e7, 1.959964),
        (1e12, 1.959964),
    ],
)
def test_critical_values_match_published_tables(degrees, expected):
    assert critical_value(degrees) == pytest.approx(expected, abs=1e-6)


def test_omnibus_is_chi_squared_with_two_degrees_of_freedom_on_normal_samples():
    samples = np.random.default_rng(2).normal(size=(20_000, 200))
    z = (samples - samples.mean(1, keepdims=True)) / samples.std(1, keepdims=True)
    statistics = [
        omnibus_statistic(200, *moments)
        for moments in zip((z**3).mean(1), (z**4).mean(1))
    ]
    assert np.mean(statistics) == pytest.approx(2, abs=0.05)
    assert np.mean(np.greater(statistics, 5.991)) == pytest.approx(0.05, abs=0.01)


def test_omnibus_matches_published_example():
    """Check against the cholesterol sample in D'Agostino, Belanger and D'Agostino (1990)."""
    assert omnibus_statistic(62, 1.0235, 4.5774) == pytest.approx(14.75, abs=0.01)
