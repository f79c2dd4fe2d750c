"""Significance tests for the absorbed intercepts of a fixed-effects fit, for any number of entities.

The model is parameterised as a common intercept, that of the first (reference) entity, plus a dummy
for each other entity. An entity's intercept is its mean target minus the slopes times its term
means, so its variance can be computed from its own rows and a few matrices that describe the slopes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, count, struct

from gridpanel.functions.distributions import critical_value, student_p_value
from gridpanel.operators.fixed_effects import FixedEffectsFit
from gridpanel.operators.moments import means, weighted_sum
from gridpanel.session import register_pickle_by_value

register_pickle_by_value(__name__)

TEST_COLUMNS = """
    term string, observations bigint, coefficient double, std_error double, statistic double,
    p_value double, ci_low double, ci_high double
"""
# Standard errors below this threshold are rounding noise, so no test statistic is reported.
MIN_STD_ERROR = 1e-9


def compute_entity_tests(
    df: DataFrame, fit: FixedEffectsFit, lags: int | None = None
) -> DataFrame:
    """Return one test per entity, with ``term`` 'intercept' for the first and 'entity' for the rest.

    Without ``lags``, uses classical standard errors and Student's t. With ``lags``, uses
    Driscoll-Kraay standard errors and the normal distribution. ``df`` is read twice.
    """
    design, periods = fit.design, fit.periods
    adjusted_target = col(design.target) - weighted_sum(design.terms, fit.coefficients)
    entities = df.groupBy(design.entity).agg(
        count("*").alias("observations"),
        avg(adjusted_target).alias("intercept"),
        means(design.terms).alias("means"),
        collect_list(struct(col(design.period), adjusted_target)).alias("levels"),
    )
    [base] = (
        entities.orderBy(design.entity).limit(1).toArrow().combine_chunks().to_batches()
    )
    base_key, base_count, base_intercept = (
        column[0].as_py() for column in base.columns[:3]
    )
    base_means = _term_means_matrix(base)
    base_contribs = _residual_contributions(base, periods)
    dof = fit.degrees_of_freedom if lags is None else math.inf
    crit_value = critical_value(dof)
    residual_variance = fit.residual_variance
    gram_inverse = np.linalg.inv(fit.gram)
    influence = fit.influence
    kernel = fit.robust_kernel(lags or 0)

    def compute_variances(batch: pa.RecordBatch, is_non_base: np.ndarray) -> np.ndarray:
        mean_diffs = _term_means_matrix(batch) - is_non_base[:, None] * base_means
        if lags is None:
            inverse_counts = (
                1 / batch["observations"].to_numpy() + is_non_base / base_count
            )
            return residual_variance * (
                inverse_counts + (mean_diffs @ gram_inverse * mean_diffs).sum(axis=1)
            )
        scores = (
            _residual_contributions(batch, periods)
            - is_non_base[:, None] * base_contribs
            - mean_diffs @ influence
        )
        return (scores @ kernel * scores).sum(axis=1)

    def compute_batch_tests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_non_base = np.asarray(pc.not_equal(batch[0], base_key))
            coefficients = batch["intercept"].to_numpy() - is_non_base * base_intercept
            std_errors = np.sqrt(compute_variances(batch, is_non_base).clip(0))
            t_stats, is_untestable = (
                coefficients / std_errors.clip(MIN_STD_ERROR),
                std_errors < MIN_STD_ERROR,
            )
            p_values = np.array(
                [student_p_value(t_stat, dof) for t_stat in t_stats.tolist()]
            )
            yield pa.record_batch(
                {
                    batch.column_names[0]: batch[0],
                    "term": np.where(is_non_base, "entity", "intercept"),
                    "observations": batch["observations"],
                    "coefficient": coefficients,
                    "std_error": std_errors,
                    "statistic": pa.array(t_stats, mask=is_untestable),
                    "p_value": pa.array(p_values, mask=is_untestable),
                    "ci_low": coefficients - crit_value * std_errors,
                    "ci_high": coefficients + crit_value * std_errors,
                }
            )

    key_ddl = entities.select(design.entity).schema.toDDL()
    return entities.mapInArrow(compute_batch_tests, f"{key_ddl}, {TEST_COLUMNS}")


def _term_means_matrix(entities: pa.RecordBatch) -> np.ndarray:
    return entities["means"].flatten().to_numpy().reshape(len(entities), -1)


def _residual_contributions(
    entities: pa.RecordBatch, periods: np.ndarray
) -> np.ndarray:
    """Return each period's contribution to each entity's mean residual."""
    entity_idx = pc.list_parent_indices(entities["levels"]).to_numpy()
    period, adjusted_target = (
        field.to_numpy() for field in entities["levels"].flatten().flatten()
    )
    residual_sums = np.zeros((len(entities), len(periods)))
    residuals = adjusted_target - entities["intercept"].to_numpy()[entity_idx]
    np.add.at(residual_sums, (entity_idx, np.searchsorted(periods, period)), residuals)
    return residual_sums / entities["observations"].to_numpy()[:, None]
