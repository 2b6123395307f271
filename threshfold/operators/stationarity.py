"""The augmented Dickey-Fuller unit-root test for many series of any length.

Each block of a series is reduced to the R factor of the QR decomposition of its design matrix. The R factors
of a series are then merged, and every candidate lag order is evaluated from the merged factor.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import quoted
from threshfold.functions.distributions import normal_cdf
from threshfold.operators.series import with_halo

MIN_OBSERVATIONS = 20
BLOCK_ROWS = 65_536

# MacKinnon's (1994, 2010) response surface coefficients for a regression with a constant, lowest power first.
_STATISTIC_RANGE = (-18.83, 2.74)
_P_VALUE_BREAKPOINT = -1.61
_SMALL_P_COEFFS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)
_CRITICAL_VALUE_COEFFS = {
    "critical_1pct": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5pct": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10pct": (-2.56677, -1.5384, -2.809),
}
_RANK_TOLERANCE = 1e-10


def augmented_dickey_fuller_test(
    numbered_df: DataFrame,
    series: Sequence[str],
    columns: Sequence[str],
    significance: float = 0.05,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run the ADF test on each of ``columns`` in each series, selecting the lag order by AIC.

    ``numbered_df`` must have ``position`` and ``group_size`` columns, and the tested values must be finite.
    """
    most_lags = "int(greatest(least(ceil(12 * pow(group_size / 100, 0.25)), group_size div 2 - 2), 0)) AS most_lags"
    blocks_df = with_halo(
        numbered_df.selectExpr("*", most_lags), "most_lags + 1", 0, block_rows
    )
    keys = [*series, "group_size", "most_lags"]
    block_rows_df = blocks_df.groupBy(*keys, "_block").agg(
        F.sort_array(F.collect_list(F.struct("position", *columns))).alias("_rows")
    )
    runs = block_rows_df.select(
        *keys,
        "_block",
        *[F.col("_rows")[c].cast("array<double>").alias(c) for c in columns],
    )
    runs = runs.unpivot([*keys, "_block"], list(columns), "series_name", "run")
    factors_df = runs.withColumn(
        "factor",
        F.pandas_udf(_compute_block_r_factors, "array<double>")("run", "most_lags"),
    )
    merged_df = factors_df.groupBy(*keys, "series_name").agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(_block, factor))).factor) AS factors"
        ),
        F.expr("min_by(slice(run, 1, most_lags + 1), _block) AS opening"),
        F.expr("min(array_min(run)) = max(array_max(run)) AS is_constant"),
    )
    adf_udf = F.pandas_udf(
        _test_series_batch, "statistic double, p_value double, n_lags int, n_obs int"
    )
    inputs = F.struct("group_size", "most_lags", "factors", "opening", "is_constant")
    results_df = merged_df.withColumn("_test", adf_udf(inputs)).select(
        *series, "series_name", "_test.*"
    )
    critical_value_exprs = [
        " + ".join(
            f"{coeff} / pow(n_obs, {power})" for power, coeff in enumerate(coeffs)
        )
        + f" AS {quoted(name)}"
        for name, coeffs in _CRITICAL_VALUE_COEFFS.items()
    ]
    return results_df.selectExpr(
        "*", f"p_value < {significance} AS is_stationary", *critical_value_exprs
    )


def _build_design_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build rows of: intercept, lagged level, ``lags`` lagged differences (latest first), and target difference."""
    if len(values) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )


def _compute_block_r_factors(runs: pd.Series, most_lags: pd.Series) -> pd.Series:
    return pd.Series(
        [
            np.linalg.qr(_build_design_matrix(run, lags), mode="r").ravel()
            for run, lags in zip(runs, most_lags)
        ]
    )


def _test_series_batch(inputs: pd.DataFrame) -> pd.DataFrame:
    results = [_test_single_series(*row) for row in inputs.itertuples(index=False)]
    return pd.DataFrame(results, columns=["statistic", "p_value", "n_lags", "n_obs"])


def _test_single_series(
    n: int,
    most_lags: int,
    factors: np.ndarray,
    initial_values: np.ndarray,
    is_constant: bool,
) -> tuple:
    if n < MIN_OBSERVATIONS or is_constant:
        return math.nan, float(n < MIN_OBSERVATIONS), 0, n
    merged_r = np.linalg.qr(factors.reshape(-1, most_lags + 3), mode="r")
    if np.any(
        np.abs(merged_r.diagonal())
        <= _RANK_TOLERANCE * np.linalg.norm(merged_r, axis=0)
    ):
        return math.nan, 1.0, 0, n
    rss_by_lag = np.cumsum(merged_r[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin(
            (n - 1 - most_lags) * np.log(rss_by_lag) + 2 * np.arange(most_lags + 1)
        )
    )
    # Refit the selected model with the initial rows that higher lag orders could not use. With the lagged level
    # as the last regressor, its t-statistic follows from the bottom-right 2x2 block of the R factor.
    rows = np.vstack(
        [
            merged_r[:, [*range(lags + 2), -1]],
            _build_design_matrix(initial_values, lags),
        ]
    )
    r_block = np.linalg.qr(rows[:, [0, *range(2, lags + 2), 1, -1]], mode="r")[-2:, -2:]
    n_obs = n - 1 - lags
    statistic = (
        np.sign(r_block[0, 0])
        * r_block[0, 1]
        / abs(r_block[1, 1])
        * math.sqrt(n_obs - lags - 2)
    )
    return statistic, _compute_p_value(statistic), lags, n_obs


def _compute_p_value(statistic: float) -> float:
    min_statistic, max_statistic = _STATISTIC_RANGE
    if not min_statistic <= statistic <= max_statistic:
        return float(statistic > max_statistic)
    return normal_cdf(
        polyval(
            statistic,
            _SMALL_P_COEFFS if statistic <= _P_VALUE_BREAKPOINT else _LARGE_P_COEFFS,
        )
    )
