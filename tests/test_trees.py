"""Test boosted trees, random forests and their attributions against single-machine reference implementations."""

import heapq
import math
from itertools import combinations

import numpy as np
import pytest

from tests.support import to_sorted_pandas, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.jobs.explanations import explain_trees
from threshfold.plans.training import (
    forest_structure,
    tree_attributions_against_training,
)


def table(spark, x, y):
    return create_local_df(
        spark,
        zip(range(len(x)), x.tolist(), map(float, y)),
        "id long, coded array<double>, y double",
    )


def margins(model, df):
    return np.stack(to_sorted_pandas(model.transform(df), "id").margins)


def fit_reference_booster(x, y, params):
    """Fit sequential gradient boosting with leaf-wise (best-first) tree growth and return the training margins.

    The last feature is categorical.
    """
    is_logistic = params.loss == "logistic"
    margin = np.full(
        len(y),
        (
            math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
            if is_logistic
            else y.mean()
        ),
    )

    def compute_leaf_value(mask):
        return gradient[mask].sum() / (hessian[mask].sum() + params.l2)

    def find_best_split(mask, depth):
        conditions = [
            column <= value for column in x.T[:-1] for value in np.unique(column)
        ]
        splits = [
            (mask & condition, mask & ~condition)
            for condition in conditions
            + [x[:, -1] == code for code in np.unique(x[:, -1])]
        ]
        min_rows = params.min_leaf_rows if depth < params.max_depth else math.inf
        splits = [split for split in splits if min(map(np.sum, split)) >= min_rows]
        gains = [
            sum(
                compute_leaf_value(child_mask) * gradient[child_mask].sum()
                for child_mask in split
            )
            for split in splits
        ]
        gain = max(gains, default=0) - compute_leaf_value(mask) * gradient[mask].sum()
        return -gain, mask.argmax(), mask, splits and splits[np.argmax(gains)], depth

    for _ in range(params.n_trees):
        prediction = 1 / (1 + np.exp(-margin)) if is_logistic else margin
        gradient, hessian = y - prediction, (
            prediction * (1 - prediction) if is_logistic else np.ones(len(y))
        )
        leaves = [find_best_split(np.ones(len(y), bool), 0)]
        while leaves[0][0] < 0 and len(leaves) != params.max_leaves:
            *_, child_masks, depth = heapq.heappop(leaves)
            for child_mask in child_masks:
                heapq.heappush(leaves, find_best_split(child_mask, depth + 1))
        margin = margin + params.learning_rate * sum(
            mask * compute_leaf_value(mask) for _, _, mask, *_ in leaves
        )
    return margin


def collect_nested_trees(model, spark):
    """Collect the model's node table as one nested dict per tree, resolving stub nodes to their subtrees."""
    nodes = {
        (row["tree_no"], row["piece_no"], row["node_no"]): row
        for row in model.nodes(spark).toArrow().to_pylist()
    }

    def build_subtree(tree_no, piece_no, path):
        node = nodes[tree_no, piece_no, 0]
        for branch in path:
            node = nodes[tree_no, piece_no, node["left_child"] + branch]
        if node["is_stub"]:
            return build_subtree(tree_no, node["node_no"], path)
        children = [
            build_subtree(tree_no, piece_no, [*path, branch])
            for branch in (0, 1)
            if node["feature"] >= 0
        ]
        return {
            field: node[field] for field in ("feature", "low", "high", "cover", "value")
        } | {"children": children}

    return [
        build_subtree(tree_no, 0, []) for tree_no in sorted({key[0] for key in nodes})
    ]


def expected_tree_output(node, x, coalition):
    """Return each row's expected tree output, weighting both branches by cover for features outside ``coalition``."""
    if not node["children"]:
        return np.tile(node["value"], (len(x), 1))
    column, (left, right) = x[:, [node["feature"]]], node["children"]
    goes_left = (node["low"] <= column) & (column <= node["high"])
    left_weight = (
        goes_left if node["feature"] in coalition else left["cover"] / node["cover"]
    )
    return left_weight * expected_tree_output(left, x, coalition) + (
        1 - left_weight
    ) * expected_tree_output(right, x, coalition)


def brute_force_shapley_values(value_fn, n_features):
    """Return exact Shapley values indexed by (row, output, feature), plus the full and empty coalition values."""
    coalitions = [
        frozenset(subset)
        for size in range(n_features + 1)
        for subset in combinations(range(n_features), size)
    ]
    values = {coalition: value_fn(coalition) for coalition in coalitions}
    shapley_values = [
        sum(
            (values[s | {j}] - values[s])
            / n_features
            / math.comb(n_features - 1, len(s))
            for s in coalitions
            if j not in s
        )
        for j in range(n_features)
    ]
    return (
        np.stack(shapley_values, axis=2),
        values[coalitions[-1]],
        values[coalitions[0]],
    )


def make_path_dependent_value_fn(trees, x):
    return lambda coalition: sum(
        expected_tree_output(tree, x, coalition) for tree in trees
    )


def make_interventional_value_fn(trees, x, background):
    def value_fn(coalition):
        features = range(x.shape[1])
        hybrid_rows = np.where(
            np.isin(features, list(coalition)), x[:, None], background
        ).reshape(-1, len(features))
        return (
            make_path_dependent_value_fn(trees, hybrid_rows)(features)
            .reshape(len(x), len(background), -1)
            .mean(axis=1)
        )

    return value_fn


def assert_matches_shapley_values(actual, value_fn, n_features):
    shapley_values, predictions, base_values = brute_force_shapley_values(
        value_fn, n_features
    )
    np.testing.assert_allclose(
        np.stack(actual.attributions),
        shapley_values.reshape(-1, n_features),
        atol=1e-10,
        rtol=0,
    )
    np.testing.assert_allclose(
        [actual.prediction, actual.base_value],
        [predictions.ravel(), base_values.ravel()],
        atol=1e-10,
        rtol=0,
    )


@pytest.fixture(scope="module")
def plants(spark):
    """Return a noisy three-class dataset with two numeric features, one constant and one categorical feature."""
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [rng.normal(size=(400, 2)), np.ones(400), rng.integers(0, 5, 400)]
    )
    y = (x[:, 0] * x[:, 1] + rng.normal(size=400) / 3 > 0).astype(int) + (x[:, 3] == 2)
    return table(spark, x, y), x, y


def test_tree_attribution_and_forest_structure_queries(spark):
    tables_dir = get_tables_dir("sf0.001")
    actual = to_sorted_pandas(
        tree_attributions_against_training(spark, tables_dir),
        "model_name",
        "request_id",
        "class_no",
    )
    assert actual.model_name.value_counts().nunique() == 1 and set(
        actual.model_name
    ) == {"forest", "boosted"}
    np.testing.assert_allclose(
        actual.attributions.map(sum), actual.prediction - actual.base_value, atol=1e-10
    )
    tree_stats = to_sorted_pandas(forest_structure(spark, tables_dir), "tree_no")
    assert (
        len(tree_stats) == 200
        and (tree_stats.n_leaves == tree_stats.splits_by_feature.map(sum) + 1).all()
    )
