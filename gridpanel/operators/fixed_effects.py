"""Least squares regression with entity fixed effects, for any number of entities.

The intercepts are absorbed by demeaning every column within its entity, which leaves the
slopes and their standard errors unchanged (the Frisch-Waugh-Lovell theorem). One pass then
yields a small moment matrix per period, which is sufficient for the fit and its robust errors.
Each entity is processed in one task, so its row count must be bounded (e.g. months per country).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, sqrt, struct, var_pop, when

from gridpanel.functions.distributions import (
    critical_value,
    omnibus_statistic,
    student_p_value,
)
from gridpanel.operators.moments import demean_sql, compute_gram_matrices, weighted_sum
from gridpanel.operators.ordering import sum_squared_differences

# The terms are collinear if their correlation matrix has an eigenvalue below this threshold.
MIN_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class RegressionDesign:
    """Column names for a regression. The ``period`` column is an integer time index."""

    target: str
    terms: tuple[str, ...]
    entity: str
    period: str


@dataclass(frozen=True)
class FixedEffectsFit:
    """A fitted model. ``moments`` holds per-period Gram matrices of demeaned terms and target."""

    design: RegressionDesign
    observations: int
    entities: int
    periods: np.ndarray
    moments: np.ndarray

    @property
    def parameters(self) -> int:
        return self.entities + len(self.design.terms)

    @property
    def degrees_of_freedom(self) -> int:
        return self.observations - self.parameters

    @cached_property
    def gram(self) -> np.ndarray:
        return self.moments.sum(axis=0)[:-1, :-1]

    @cached_property
    def coefficients(self) -> np.ndarray:
        return np.linalg.solve(self.gram, self.moments.sum(axis=0)[:-1, -1])

    @cached_property
    def residual_variance(self) -> float:
        residual_weights = np.append(-self.coefficients, 1)
        return (
            max(residual_weights @ self.moments.sum(axis=0) @ residual_weights, 0)
            / self.degrees_of_freedom
        )

    def classical_table(self) -> list[tuple]:
        """Return each term's coefficient, standard error, t, p, 95% CI and observation count."""
        covariance = self.residual_variance * np.linalg.inv(self.gram)
        return self._table(covariance, self.degrees_of_freedom)

    def robust_table(self, lags: int) -> list[tuple]:
        """Return the coefficient table with Driscoll-Kraay (1998) standard errors and z-tests.

        The errors are robust to cross-entity correlation and autocorrelation up to ``lags`` periods.
        """
        return self._table(self.robust_covariance(lags), math.inf)

    @cached_property
    def influence(self) -> np.ndarray:
        """Influence of each period's residuals on each coefficient, indexed by term and period."""
        scores = self.moments[:, :-1] @ np.append(-self.coefficients, 1)
        return np.linalg.solve(self.gram, scores.T)

    def robust_kernel(self, lags: int) -> np.ndarray:
        """Return Bartlett weights for all pairs of periods, with a small-sample correction."""
        bartlett = np.maximum(
            0, 1 - np.abs(self.periods - self.periods[:, None]) / (lags + 1)
        )
        num_periods = len(self.periods)
        correction = (
            num_periods
            / max(num_periods - 1, 1)
            * (self.observations - 1)
            / self.degrees_of_freedom
        )
        return correction * bartlett

    def robust_covariance(self, lags: int) -> np.ndarray:
        return self.influence @ self.robust_kernel(lags) @ self.influence.T

    def robust_f_statistic(self, lags: int) -> float | None:
        """Return the Wald F-statistic for all slopes being 0, or None for a singular covariance."""
        covariance = self.robust_covariance(lags)
        if not _has_full_rank(covariance):
            return None
        wald = self.coefficients @ np.linalg.solve(covariance, self.coefficients)
        return float(wald) / len(self.design.terms)

    def prediction(self, is_training_row: Column) -> Column:
        """Return the prediction column for a DataFrame that includes the training rows.

        It is null for an entity with no rows matching ``is_training_row``: its intercept is unknown.
        """
        explained = weighted_sum(self.design.terms, self.coefficients)
        unexplained = when(is_training_row, col(self.design.target) - explained)
        return explained + avg(unexplained).over(Window.partitionBy(self.design.entity))

    def _table(self, covariance: np.ndarray, dof: float) -> list[tuple]:
        std_errors = np.sqrt(np.maximum(covariance.diagonal(), 0)).tolist()
        t_critical = critical_value(dof)
        table = []
        for term, coef, std_error in zip(
            self.design.terms, self.coefficients.tolist(), std_errors
        ):
            t_stat = coef / std_error if std_error else None
            p_value = student_p_value(t_stat, dof) if std_error else None
            interval = (coef - t_critical * std_error, coef + t_critical * std_error)
            table.append(
                (term, coef, std_error, t_stat, p_value, *interval, self.observations)
            )
        return table


def fit_fixed_effects(
    df: DataFrame, design: RegressionDesign
) -> FixedEffectsFit | None:
    """Fit null-free input in one pass. Return None if it is empty or the terms are collinear."""
    columns = [*design.terms, design.target]
    aliases = [f"centred_{i}" for i in range(len(columns))]
    window_sql = f"partition by `{design.entity}` order by `{design.period}`"
    demeaned_df = df.selectExpr(
        f"`{design.period}` as period",
        f"row_number() over ({window_sql}) = 1 as opens_entity",
        *(
            f"{demean_sql(c, design.entity)} as {name}"
            for c, name in zip(columns, aliases, strict=True)
        ),
    )
    # The two leading columns give each period's row count and the number of entities starting in it.
    grams_by_period = compute_gram_matrices(
        demeaned_df, ["1", "opens_entity", *aliases], ["period"]
    )
    if not grams_by_period:
        return None
    periods, moments = map(np.array, zip(*sorted(grams_by_period.items()), strict=True))
    observations, entities = map(int, moments[:, 0, :2].sum(axis=0))
    fit = FixedEffectsFit(
        design, observations, entities, periods.ravel(), moments[:, 2:, 2:]
    )
    return fit if _has_full_rank(fit.gram) else None


def compute_entity_effects(df: DataFrame, fit: FixedEffectsFit) -> DataFrame:
    """Return each entity's intercept, and its effect and standard error relative to the first."""
    design = fit.design
    means_df, base = _compute_entity_means(df, design)
    intercept = col(design.target) - weighted_sum(design.terms, fit.coefficients)
    base_intercept = base[design.target] - fit.coefficients @ [
        base[term] for term in design.terms
    ]

    # An effect's error includes the slope error, scaled by the difference in entity means.
    mean_diffs = {
        f"gap_{i}": col(term) - base[term] for i, term in enumerate(design.terms)
    }
    whitening = np.linalg.inv(np.linalg.cholesky(fit.gram))
    slope_component = sum(
        F.pow(weighted_sum(list(mean_diffs), weights), 2) for weights in whitening
    )
    mean_component = 1 / col("observations") + 1 / base.observations
    variance = (mean_component + slope_component) * float(fit.residual_variance)
    is_base = col(design.entity) == base[design.entity]
    return means_df.withColumns(mean_diffs).select(
        design.entity,
        "observations",
        is_base.alias("is_base"),
        intercept.alias("intercept"),
        when(is_base, 0.0).otherwise(intercept - float(base_intercept)).alias("effect"),
        when(~is_base, sqrt(variance)).alias("std_error"),
    )


def diagnostics(
    df: DataFrame, fit: FixedEffectsFit, time_col: str, period_first: bool = False
) -> dict[str, float | None]:
    """Compute goodness of fit, information criteria, and residual autocorrelation and normality.

    For Durbin-Watson, rows are ordered by entity and ``time_col``, preceded by period if
    ``period_first`` is set. Undefined values are returned as None.
    """
    design = fit.design
    residuals_df = df.withColumn(
        "residual", col(design.target) - fit.prediction(lit(True))
    )
    summary_df = residuals_df.agg(
        F.sum(F.pow("residual", 2)),
        var_pop(design.target) * F.count("*"),
        F.skewness("residual"),
        F.kurtosis("residual") + 3,
    )
    sse, sst, skewness, kurtosis = np.array(summary_df.collect()[0], float)
    series_key = (
        struct(design.period, design.entity) if period_first else col(design.entity)
    )
    sum_sq_diffs = sum_squared_differences(
        residuals_df.withColumn("series", series_key), "series", time_col, "residual"
    )
    n, k = fit.observations, fit.parameters
    with np.errstate(all="ignore"):
        log_likelihood = -n / 2 * (np.log(2 * np.pi * sse / n) + 1)
        metrics = {
            "r_squared": 1 - sse / sst,
            "adj_r_squared": 1 - sse / sst * (n - 1) / (n - k),
            "f_statistic": (sst - sse) / (k - 1) / (sse / (n - k)),
            "log_likelihood": log_likelihood,
            "aic": 2 * k - 2 * log_likelihood,
            "bic": k * math.log(n) - 2 * log_likelihood,
            "durbin_watson": sum_sq_diffs / sse,
            "skewness": skewness,
            "kurtosis": kurtosis,
            "jarque_bera": n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4),
            "omnibus": omnibus_statistic(n, skewness, kurtosis),
        }
    cleaned_metrics = {
        name: float(value) if math.isfinite(value) else None
        for name, value in metrics.items()
    }
    return {"observations": n, "parameters": k, **cleaned_metrics}


def compute_extreme_singular_values(
    df: DataFrame, fit: FixedEffectsFit
) -> tuple[float, float]:
    """Return the largest and smallest singular values of the full design matrix.

    That matrix has a constant, the terms and an indicator for every entity but the first, and
    is never materialized. The indicator block of its Gram matrix is diagonal, so the number of
    eigenvalues below any shift follows from a small Schur complement (Haynsworth's inertia
    formula), and the extremes are found by bisection. Entities with the same row count have the
    same weight in that complement, so only one small matrix per series length is collected.
    """
    design = fit.design
    means_df, base = _compute_entity_means(df, design)
    non_base_df = means_df.filter(col(design.entity) != base[design.entity])
    grams_by_length = compute_gram_matrices(
        non_base_df, ["1", *design.terms], ["observations"]
    )
    groups = [
        (length, outer[0, 0], outer) for (length,), outer in grams_by_length.items()
    ]
    base_means = np.array([1, *(base[term] for term in design.terms)])
    base_gram = np.pad(fit.gram, (1, 0)) + base.observations * np.outer(
        base_means, base_means
    )

    def count_eigenvalues_below(shift: float) -> int:
        shift = math.nextafter(shift, 0) if shift.is_integer() else shift
        complement = base_gram - shift * np.eye(len(base_gram))
        complement -= sum(
            length * shift / (length - shift) * outer for length, _, outer in groups
        )
        scale = np.sqrt(np.abs(complement.diagonal()) + shift)
        num_negative = (
            np.linalg.eigvalsh(complement / np.outer(scale, scale)) < 0
        ).sum()
        return num_negative + sum(
            count for length, count, _ in groups if length < shift
        )

    def find_singular_value(rank: int) -> float:
        high = base_gram.trace() + sum(
            n * (count + outer.trace()) for n, count, outer in groups
        )
        low = high * 1e-40
        while high > low * (1 + 1e-9):
            mid = math.sqrt(low * high)
            low, high = (
                (low, mid) if count_eigenvalues_below(mid) >= rank else (mid, high)
            )
        return math.sqrt(high)

    return find_singular_value(fit.parameters), find_singular_value(1)


def _compute_entity_means(
    df: DataFrame, design: RegressionDesign
) -> tuple[DataFrame, Row]:
    """Return per-entity ``observations`` and means, and the row of the entity that sorts first."""
    mean_exprs = [
        expr(f"avg(`{name}`) as `{name}`") for name in (*design.terms, design.target)
    ]
    means_df = df.groupBy(design.entity).agg(
        F.count("*").alias("observations"), *mean_exprs
    )
    return means_df, means_df.orderBy(design.entity).first()


def _has_full_rank(covariance: np.ndarray) -> bool:
    variances = covariance.diagonal()
    if (variances <= 0).any():
        return False
    correlations = covariance / np.sqrt(np.outer(variances, variances))
    return np.linalg.eigvalsh(correlations)[0] > MIN_EIGENVALUE
