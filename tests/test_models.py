import math

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from tests.support import to_sorted_pandas
from threshfold.frames import create_local_df
from threshfold.models import explain, least_squares


def table(spark, **columns):
    schema = ", ".join(["id long", *[f"{name} double" for name in columns]])
    return create_local_df(
        spark,
        [(i, *map(float, row)) for i, row in enumerate(zip(*columns.values()))],
        schema,
    )


def test_least_squares_returns_minimum_norm_solution(spark, random):
    a = random.normal(1000, 300, 50)
    b = random.integers(1, 5, 50)
    y = 3 + 0.1 * a - 2 * b + random.normal(size=50)
    df = table(spark, a=[*a, 1], b=[*b, math.nan], twice=[*2 * b, 1], y=[*y, 1])
    fit = least_squares.fit_least_squares(
        df, ["a", "b", "twice"], "y", constant=True
    ).collect()
    design_matrix = np.column_stack([np.ones(50), a, b, 2 * b])
    expected = np.linalg.pinv(design_matrix) @ y
    assert [row.coefficient for row in fit] == pytest.approx(expected, rel=1e-8)
    assert fit[0][2:] == pytest.approx(
        (50, np.sqrt(np.mean((design_matrix @ expected - y) ** 2)))
    )


def test_optimizers_follow_their_update_rules(spark, random):
    x = random.normal(size=(100, 2))
    y = x @ [2, -1] + random.normal(size=100)
    loss = least_squares.build_standardized_loss(
        table(spark, a=x[:, 0], b=x[:, 1], c=[0.3] * 100, y=y), ["a", "b", "c"], "y"
    )
    neg_grad = np.append(np.corrcoef(x.T, y)[2, :2], 0)
    first_steps = {
        "batch_gd": 1e-3 * neg_grad,
        "momentum": 1e-4 * neg_grad,
        "nag": 1e-4 * neg_grad,
        "adagrad": np.sign(neg_grad),
    }
    first_steps |= {
        "rmsprop": 0.01 * np.sign(neg_grad) / math.sqrt(0.1),
        "adam": 0.01 * np.sign(neg_grad),
    }
    for name, step in first_steps.items():
        assert least_squares.run_optimizer(
            loss, name, max_steps=1
        ).coefficients == pytest.approx(step)
    for name in ("batch_gd", "momentum", "nag", "adagrad", "adam"):
        result = least_squares.run_optimizer(loss, name, rate=0.1)
        assert result.history[-1][1] < 1e-6 and result.final_loss == pytest.approx(
            loss.minimum()
        )
        assert result.converged == (
            np.linalg.norm(loss.gradient(np.array(result.coefficients))) < 1e-6
        )
    assert least_squares.run_optimizer(loss, "batch_gd", rate=50).diverged
    with pytest.raises(ValueError, match="Unknown optimizer sgd"):
        least_squares.run_optimizer(loss, "sgd")


@pytest.mark.parametrize("tolerance", [0.03, 0], ids=["one block", "tiles"])
def test_shapley_values_match_closed_form(spark, random, monkeypatch, tolerance):
    monkeypatch.setattr(explain, "_TILE_ROWS", 15)
    x = random.normal(size=(40, 3))
    df = table(spark, a=x[:, 0], b=x[:, 1], c=x[:, 2]).withColumn(
        "x", F.array("a", "b", "c")
    )
    a, b, _ = x.T
    attribution_a = (a * b.mean() - np.mean(a * b) + a * b - a.mean() * b) / 2
    expected = np.column_stack(
        [attribution_a, a * b - np.mean(a * b) - attribution_a, np.zeros(40)]
    ).ravel()
    function_shap = explain.shapley_values(
        df, ["id"], "x", lambda rows: rows[:, 0] * rows[:, 1], tolerance
    )
    np.testing.assert_allclose(
        to_sorted_pandas(function_shap, "id", "feature_no").attribution,
        expected,
        atol=1e-12,
    )
    model = SQLTransformer(
        statement="SELECT *, array(x[0] * x[1], x[2]) AS outputs FROM __THIS__"
    )
    model_shap = explain.compute_model_shapley_values(
        df, ["id"], "x", model, F.col("outputs"), tolerance=tolerance
    )
    model_shap = to_sorted_pandas(model_shap, "output_no", "id")
    np.testing.assert_allclose(
        np.concatenate(model_shap.attributions[:40]), expected, atol=1e-12
    )
    np.testing.assert_allclose(
        np.stack(model_shap.attributions[40:]),
        (x - x.mean(axis=0)) * [0, 0, 1],
        atol=1e-12,
    )


def test_shapley_values_are_additive_with_sampled_permutations(spark, random):
    df = create_local_df(
        spark,
        enumerate(random.normal(size=(10, 9)).tolist()),
        "id long, x array<double>",
    )
    shap_df = explain.shapley_values(
        df, ["id"], "x", lambda rows: rows.max(axis=1), orderings=6
    )
    result = to_sorted_pandas(shap_df, "id").groupby("id")
    np.testing.assert_allclose(
        result.attribution.sum(), result.prediction.first() - result.base_value.first()
    )
