"""The Shapiro-Wilk test of normality, as approximated by Royston (1995)."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.functions.cells import is_finite
from threshfold.functions.distributions import normal_cdf
from threshfold.operators.joins import join_lookup
from threshfold.scratch import checkpoint

# Range of sample sizes for which the approximation is valid.
MIN_SAMPLE, MAX_SAMPLE = 3, 5000

# Royston's polynomial coefficients, lowest degree first: corrections to the two outermost weights, then the
# normalizing transform of W for small (n <= 11) and large samples.
_TAIL_WEIGHT_COEFFS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def shapiro_wilk_test(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Run the Shapiro-Wilk test per group, returning ``n_values``, ``w_statistic`` and ``p_value``.

    The statistic and p-value are null where the test is undefined. Groups are counted first, so those larger
    than ``MAX_SAMPLE`` are reported without collecting their values.
    """
    values = checkpoint(df.select(*by, F.col(value_col).alias("_value"))).where(
        is_finite("_value")
    )
    oversized_groups = (
        values.groupBy(*by)
        .agg(F.count("*").alias("n_values"))
        .where(F.col("n_values") > MAX_SAMPLE)
    )
    eligible_values = join_lookup(values, oversized_groups, by, "left_anti")
    samples = eligible_values.groupBy(*by).agg(
        F.count("*").alias("n_values"), F.collect_list("_value").alias("_sample")
    )
    shapiro_udf = F.pandas_udf(_test_samples, "w_statistic double, p_value double")
    results = samples.withColumn("_test", shapiro_udf("_sample")).select(
        *by, "n_values", "_test.*"
    )
    return results.unionByName(oversized_groups, allowMissingColumns=True)


def _test_samples(samples: pd.Series) -> pd.DataFrame:
    weights_by_size = {
        n: _compute_weights(n) for n in set(map(len, samples)) if n >= MIN_SAMPLE
    }
    results = np.full((len(samples), 2), np.nan)
    for i, sample in enumerate(map(np.sort, samples)):
        if len(sample) >= MIN_SAMPLE and sample[0] < sample[-1]:
            normalized = (sample - sample.mean()) / (sample[-1] - sample[0])
            w = min(
                1.0,
                (weights_by_size[len(sample)] @ normalized) ** 2
                / (normalized @ normalized),
            )
            results[i] = w, _compute_p_value(w, len(sample))
    return pd.DataFrame(results, columns=["w_statistic", "p_value"])


def _compute_weights(n: int) -> np.ndarray:
    scores = np.fromiter(
        map(NormalDist().inv_cdf, (np.arange(1, n + 1) - 0.375) / (n + 0.25)), float
    )
    weights = scores / np.linalg.norm(scores)
    if n == 3:
        return weights
    corrections = _TAIL_WEIGHT_COEFFS if n > 5 else _TAIL_WEIGHT_COEFFS[:1]
    tail_weights = np.array(
        [
            weights[-1 - i] + polyval(n**-0.5, coeffs)
            for i, coeffs in enumerate(corrections)
        ]
    )
    inner_scores = scores[len(tail_weights) : -len(tail_weights)]
    return np.concatenate(
        [
            -tail_weights,
            inner_scores
            * math.sqrt(
                (1 - 2 * tail_weights @ tail_weights) / (inner_scores @ inner_scores)
            ),
            tail_weights[::-1],
        ]
    )


def _compute_p_value(w: float, n: int) -> float:
    if w == 1.0:
        return 1.0
    if n == 3:
        return max(0.0, 6 / math.pi * math.asin(math.sqrt(w)) - 2)
    log_1m_w = math.log1p(-w)
    if n > 11:
        log_n = math.log(n)
        return normal_cdf(
            (polyval(log_n, _LARGE_N_MEAN_COEFFS) - log_1m_w)
            / math.exp(polyval(log_n, _LARGE_N_LOG_STD_COEFFS))
        )
    bound_margin = polyval(n, _SMALL_N_BOUND_COEFFS) - log_1m_w
    if bound_margin <= 0:
        return 0.0
    return normal_cdf(
        (polyval(n, _SMALL_N_MEAN_COEFFS) + math.log(bound_margin))
        / math.exp(polyval(n, _SMALL_N_LOG_STD_COEFFS))
    )
