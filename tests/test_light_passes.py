"""Tests for optimizations that skip work in boosting passes and their preprocessing without changing results."""

from unittest import mock

import numpy as np
import pytest
from tests.test_trees import table
from threshfold.frames import create_local_df
from threshfold.operators import quantiles


def test_exact_medians_sort_only_values_near_median(spark, random):
    x = np.column_stack(
        [
            random.lognormal(size=6000),
            np.arange(6000) % 2 * 9.0,
            random.normal(size=6000),
        ]
    )
    x[:700, 0], x[4:, 2] = np.nan, np.inf
    df = create_local_df(
        spark, [*x.tolist(), [None] * 3], "a double, `b.c` double, d double"
    ).repartition(5)
    with mock.patch.object(
        quantiles, "running_totals", wraps=quantiles.running_totals
    ) as running_totals_spy:
        medians = quantiles.compute_column_medians(df, df.columns)
    assert list(medians.values()) == [
        np.quantile(column[np.isfinite(column)], 0.5) for column in x.T
    ]
    assert running_totals_spy.call_args.args[0].count() < 200
