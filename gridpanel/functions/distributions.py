"""Scalar p-values, critical values and test statistics for model summaries."""

from __future__ import annotations

import math
from statistics import NormalDist

from gridpanel.session import register_pickle_by_value

register_pickle_by_value(__name__)

# With at least this many degrees of freedom, Student's t matches the normal to about eight digits.
NORMAL_APPROX_DOF = 1e8


def normal_p_value(z: float) -> float:
    """Return the two-sided p-value of a z-score."""
    return math.erfc(abs(z) / math.sqrt(2))


def student_p_value(t: float, dof: float) -> float:
    """Return the two-sided Student's t p-value, using the normal for very large or infinite ``dof``."""
    if dof >= NORMAL_APPROX_DOF:
        return normal_p_value(t)
    return f_p_value(t * t, 1, dof)


def f_p_value(f: float, numerator_dof: float, denominator_dof: float) -> float:
    """Return the upper-tail probability of the F distribution."""
    ratio = f * numerator_dof / denominator_dof
    if ratio <= 0 or math.isinf(ratio):
        return float(ratio <= 0)
    a, b = denominator_dof / 2, numerator_dof / 2
    x = 1 / (1 + ratio)
    complement = ratio / (1 + ratio)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(b * math.log(complement) - a * math.log1p(ratio) - log_beta)
    if x < (a + 1) / (a + b + 2):
        return prefactor * _beta_continued_fraction(a, b, x) / a
    return 1 - prefactor * _beta_continued_fraction(b, a, complement) / b


def critical_value(dof: float, confidence: float = 0.95) -> float:
    """Return the Student's t critical value for a two-sided confidence interval."""
    low = NormalDist().inv_cdf((1 + confidence) / 2)
    if dof >= NORMAL_APPROX_DOF:
        return low
    high = math.tan(math.pi * confidence / 2)
    for _ in range(60):
        middle = (low + high) / 2
        if student_p_value(middle, dof) > 1 - confidence:
            low = middle
        else:
            high = middle
    return high


def omnibus_statistic(n: int, skewness: float, kurtosis: float) -> float:
    """Compute the K-squared normality statistic (D'Agostino, Belanger and D'Agostino, 1990).

    Expects population moments and Pearson kurtosis (normal = 3). Returns NaN if ``n < 8``.
    """
    if n < 8:
        return math.nan
    # Excess kurtosis of the sample skewness, in a form that is numerically stable for large n.
    excess = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2_minus_1 = 2 * excess / (math.sqrt(4 + 2 * excess) + 2)
    scaled_skewness = skewness * math.sqrt(
        (n + 1) * (n + 3) / (6 * (n - 2)) * w2_minus_1 / 2
    )
    z_skewness = math.asinh(scaled_skewness) / math.sqrt(math.log1p(w2_minus_1) / 2)

    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    kurtosis_skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    kurtosis_skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / kurtosis_skew * (
        2 / kurtosis_skew + math.sqrt(1 + 4 / kurtosis_skew**2)
    )
    divisor = 1 + standardised * math.sqrt(2 / (shape - 4))
    if divisor == 0:
        return math.nan
    cbrt_variance = 2 / (9 * shape)
    z_kurtosis = (1 - cbrt_variance - math.cbrt((1 - 2 / shape) / divisor)) / math.sqrt(
        cbrt_variance
    )
    return z_skewness**2 + z_kurtosis**2


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the continued fraction of the incomplete beta function using Lentz's method."""
    tiny = 1e-300
    value, numerator, denominator = 1.0, 1.0, 0.0
    for step in range(1, 100_000):
        m = step // 2
        coefficient = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = coefficient * x / ((a + step - 1) * (a + step))
        denominator = 1 / (1 + term * denominator or tiny)
        numerator = 1 + term / numerator or tiny
        value *= numerator * denominator
        if step % 2 and abs(numerator * denominator - 1) < 1e-14:
            break
    return 1 / value
