"""Tail probability functions missing from Spark SQL. Apply them to aggregated rows, not to raw data."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_FRACTION_TERMS = 2000
_FRACTION_TOLERANCE = 1e-15
# Above this many degrees of freedom, the t distribution matches the normal to working precision.
_NORMAL_APPROX_MIN_DOF = 1e8


def normal_cdf(z: float) -> float:
    """Evaluate the standard normal cumulative distribution function."""
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def normal_two_sided_p_value(z: Column) -> Column:
    """Compute P(|Z| >= |z|) for a standard normal Z, preserving nulls."""

    def compute_p_values(z_scores: pd.Series) -> pd.Series:
        return 2.0 * (-z_scores.abs()).map(normal_cdf)

    return F.pandas_udf(compute_p_values, "double")(z)


def student_two_sided_p_value(t: Column, degrees: Column) -> Column:
    """Compute P(|T| >= |t|) for Student's t distribution with possibly fractional ``degrees`` of freedom."""

    def compute_p_values(
        t_statistics: pd.Series, degrees_of_freedom: pd.Series
    ) -> pd.Series:
        return pd.Series(
            np.fromiter(
                map(_student_tail_probability, t_statistics, degrees_of_freedom), float
            )
        )

    return F.pandas_udf(compute_p_values, "double")(t, degrees)


def kolmogorov_tail(x: Column) -> Column:
    """Compute P(K > x) for the Kolmogorov distribution, using whichever of its two series converges quickly at x."""
    x_squared = x * x
    alternating_series = sum(
        2.0 * (-1) ** (k - 1) * F.exp(x_squared * (-2.0 * k * k)) for k in range(1, 6)
    )
    theta_series = sum(
        F.exp(-((k * math.pi) ** 2 / 8.0) / x_squared) for k in (1, 3, 5)
    )
    return (
        F.when(x < 0.1, 1.0)
        .when(x < 1.0, 1.0 - theta_series * math.sqrt(2 * math.pi) / x)
        .otherwise(alternating_series)
    )


def _student_tail_probability(t: float, degrees: float) -> float:
    if math.isnan(t) or math.isnan(degrees):
        return math.nan
    t_squared = t * t
    if degrees > _NORMAL_APPROX_MIN_DOF or t_squared in (0.0, math.inf):
        return 2.0 * normal_cdf(-abs(t))
    a, b = degrees / 2.0, 0.5
    x = degrees / (degrees + t_squared)
    one_minus_x = t_squared / (degrees + t_squared)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(
        -a * math.log1p(t_squared / degrees)
        - b * math.log1p(degrees / t_squared)
        - log_beta
    )
    if x < (a + 1.0) / (a + b + 2.0):
        return prefactor * _beta_continued_fraction(a, b, x) / a
    return 1.0 - prefactor * _beta_continued_fraction(b, a, one_minus_x) / b


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) using Lentz's method."""
    value = 1.0
    numerator_ratio = 1.0
    denominator_ratio = 0.0
    for n in range(1, _MAX_FRACTION_TERMS):
        m = n // 2
        term = (
            (-(a + m) * (a + b + m) if n % 2 else m * (b - m))
            * x
            / ((a + n - 1) * (a + n))
        )
        denominator_ratio = 1.0 / (1.0 + term * denominator_ratio)
        numerator_ratio = 1.0 + term / numerator_ratio
        value *= numerator_ratio * denominator_ratio
        if (
            n % 2
            and abs(numerator_ratio * denominator_ratio - 1.0) < _FRACTION_TOLERANCE
        ):
            break
    return 1.0 / value
