"""Hand-computed test cases that verify constants and tie-breaking rules without reference SQL. Names are fictional."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from threshfold.frames import create_local_df
from threshfold.jobs.experiments import EXPOSURE_SCHEMA, report_variants
from threshfold.models import explain
from threshfold.operators import (
    classification,
    cleaning,
    experiments,
    harmonize,
    survival,
)
from threshfold.operators.proximity import aggregate_prices_by_area


@pytest.fixture
def table(spark):
    return lambda schema, *rows: create_local_df(spark, rows, schema)


def assert_rows(df, *expected):
    assert [tuple(row) for row in sorted(df.collect())] == list(map(approx, expected))


def test_build_liner_features(table):
    passengers_df = table(
        """passenger_id long, manifest string, name string, age double, sex string, pclass int, sibsp int, parch int,
           fare double, embarked string, survived int""",
        (1, "liner_full", "Vane, Mrs. Ada", 60.0, "F", 1, 1, 2, 80.0, None, 1),
        (2, "liner_full", "Mr. Bo Reed", 18.0, "?", None, None, None, math.nan, "Q", 0),
        (3, "liner_short", "Miss. Cy Holt", 17.9, "female", 2, 0, 0, 10.0, None, 1),
    )
    assert_rows(
        harmonize.build_liner_features(passengers_df),
        (1, 60, 80, 1, 2, 4, 20, "female", 1, "S", "A", "Mrs", 0, 0, 1, 1),
        (2, 18, None, 0, 0, 1, None, "male", 3, "Q", "F", "Unknown", 1, 0, 0, 0),
        (3, 17.9, 10, 0, 0, 1, 10, "female", 2, "S", "D", "Miss", 1, 1, 0, 1),
    )


def test_build_starship_features(table):
    spending_schema = ", ".join(f"{name} double" for name in harmonize.SPENDING_COLUMNS)
    passengers_df = table(
        f"""passenger_id long, full_name string, age double, home_planet string, cryo_sleep boolean, cabin string,
            vip boolean, {spending_schema}, transported boolean""",
        (
            1,
            "Dr Ada Vane",
            30.0,
            "Europa",
            False,
            "T/1/P",
            True,
            1.0,
            2.0,
            None,
            math.nan,
            6.0,
            True,
        ),
        (
            2,
            "Drake Holt",
            None,
            None,
            True,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
        ),
    )
    assert_rows(
        harmonize.build_starship_features(passengers_df),
        (1, 30, 9, 1, 1, 3, 3, None, 1, "C", "T", "Dr", 0, 0, 0, 1),
        (2, None, 0, 0, 0, 1, 0, None, 3, "S", "U", "Unknown", 1, 0, 0, 0),
    )


def test_build_subscriber_features(table):
    subscribers_df = table(
        "subscriber_id long, tenure int, monthly_charges double, total_charges string, churn string",
        (1, 3, 20.5, " 61.5 ", "YES"),
        (2, 0, math.nan, " ", "maybe"),
    ).selectExpr(
        "*",
        *[
            f"NULL AS {name}"
            for name in ("senior_citizen", *harmonize.SUBSCRIBER_CATEGORICAL_COLUMNS)
        ],
    )
    features_df = harmonize.build_subscriber_features(subscribers_df).select(
        "monthly_charges", "total_charges", "churned"
    )
    assert_rows(features_df, (0, 0, 0), (20.5, 61.5, 1))


def test_cuped_adjustment(table):
    schema = "e int, treated boolean, x double, outcome double"
    arms_df = table(
        schema, (1, False, 0, 1), (1, False, 2, 3), (1, True, 2, 5), (1, True, 4, 11)
    )
    adjusted_df = experiments.with_cuped_outcome(arms_df, "x", ["e"]).select(
        "outcome", "adjusted_outcome"
    )
    assert_rows(adjusted_df, (1, 6), (3, 3), (5, 5), (11, 6))
    effect_df = experiments.estimate_cuped_effect(arms_df, "x", ["e"])
    margin = 1.96 * math.sqrt(4.5 / 2 + 0.5 / 2)
    assert_rows(
        effect_df, (1, 2, 2, 2.5, 56 / 3, 2, 5000 / 56, 6, 1, 1 - margin, 1 + margin)
    )


@pytest.mark.parametrize(
    "alpha, first_spent, is_significant, decisions",
    [
        (0.05, 0.005574596, False, ["continue", "stop_for_futility"]),
        (0.5, 0.3401480, True, ["stop_for_effect"] * 2),
    ],
)
def test_sequential_readout_per_variant(
    table, tmp_path, alpha, first_spent, is_significant, decisions
):
    outcomes = [
        ("control", 0),
        ("control", 2),
        ("a", 5),
        ("a", 7),
        ("b", 100),
        ("b", 102),
        ("lone", 9),
    ]
    rows = [
        (user_id, 1, name, None, outcome, datetime(2024, 3, 10, 23))
        for user_id, (name, outcome) in enumerate(outcomes)
    ]
    readout = report_variants(
        table(EXPOSURE_SCHEMA, *rows, rows[0]),
        str(tmp_path),
        2,
        "2024-03-04",
        alpha=alpha,
    )
    margin = 1.96 * math.sqrt(2)
    p_value = 1 - math.sqrt(12.5 / 14.5)
    expected_stats = (
        2,
        2,
        1,
        6,
        5,
        5 - margin,
        5 + margin,
        p_value,
        is_significant,
        25 / 16 - math.log(2) / 2,
    )
    readout = readout.table("readout").drop("experiment_id")
    assert_rows(
        readout.filter("variant_name = 'a'"),
        ("a", 1, *expected_stats, first_spent, 1 / first_spent, decisions[0]),
        ("a", 2, *expected_stats, alpha, 1 / alpha, decisions[1]),
    )
    assert_rows(
        readout.filter("variant_name != 'a'").select("variant_name", "effect"),
        ("b", 100),
        ("b", 100),
    )


def test_binary_classification_metrics(table):
    scored_df = table("y int, p double", (1, 0.8), (1, 0.6), (0, 0.6), (0, 0.2))
    counts_df = classification.count_labels_by_score(scored_df, "y", "p")
    assert_rows(
        classification.compute_roc_curve(counts_df),
        (1, 0.8, 1, 0, 0.5, 0),
        (2, 0.6, 2, 1, 1, 0.5),
        (3, 0.2, 2, 2, 1, 1),
    )
    log_loss = -math.log(0.8 * 0.6 * 0.4 * 0.8) / 4
    assert_rows(
        classification.compute_binary_metrics(counts_df),
        (4, 0.5, 3.5 / 4, 5 / 6, log_loss, 0.15, 0.4),
    )
    assert_rows(
        classification.compute_calibration_curve(counts_df, bins=2),
        (0, 3, 1.4 / 3, 1 / 3),
        (1, 1, 0.8, 1),
    )


def test_multiclass_metrics(table):
    scored_df = table(
        "y int, p array<double>",
        (0, [0.4, 0.4, 0.2]),
        (1, [0.4, 0.4, 0.2]),
        (2, [0.2, 0.6, 0.2]),
    )
    confusion_df = classification.compute_confusion_matrix(scored_df, "y", "p", 3)
    assert [row.n_examples for row in sorted(confusion_df.collect())] == [
        1,
        0,
        0,
        1,
        0,
        0,
        0,
        1,
        0,
    ]
    metrics_df = classification.compute_multiclass_metrics(scored_df, "y", "p", top=2)
    assert_rows(
        metrics_df,
        (3, 1 / 3, 2 / 3, 1 / 6, 1 / 3, 2 / 9, -math.log(0.4 * 0.4 * 0.2) / 3),
    )


def test_model_ranking_and_agreement(table):
    schema = "name string, accuracy double, macro_f1 double"
    metrics_df = table(
        schema, ("a", 0.8, 0.9), ("b", 0.9, 0.5), ("c", 0.9, 0.6), ("d", 0.9, 0.6)
    )
    assert [
        row.model_rank
        for row in sorted(classification.rank_models(metrics_df, "name").collect())
    ] == [4, 3, 1, 2]
    scores_df = table(
        "id int, model string, p array<double>",
        (1, "a", [1, 0]),
        (1, "b", [0.5, 0.75]),
        (2, "a", [0, 1]),
    )
    assert_rows(
        classification.compute_model_agreement(scores_df, "id", "model", "p"),
        ("a", "b", 1, 1, 0, 0, 0.75, 0.625),
    )


def test_survival_prediction(table):
    survival_df = table(
        "duration int, event int, risk double", (1, 1, 2), (2, 0, 1), (3, 1, 1)
    )
    predictions_df = survival.predict_survival(
        survival_df, "risk", survival.compute_breslow_baseline(survival_df, "risk"), [2]
    )
    assert_rows(
        predictions_df.filter("event = 1"),
        (1, 1, 2, math.exp(-2 / 4), 3),
        (3, 1, 1, math.exp(-1 / 4), 3),
    )


def test_label_indexing_missing_flags_and_price_aggregation(table):
    schema = "id int, label string, latitude double, price double"
    df = table(schema, (1, "BAD", 1, math.nan), (2, " bad", 3, 8), (3, None, 5, 4))
    assert_rows(
        cleaning.index_known_labels(df, "label", ["good", "bad"]).select(
            "id", "label_idx"
        ),
        (1, 1),
    )
    flags_df = cleaning.with_missing_flags(df, ["id"], ["label", "price"])
    assert sorted(flags_df.collect()) == [
        (1, [0, 1], 1),
        (2, [0, 0], 0),
        (3, [1, 0], 1),
    ]
    assert_rows(
        aggregate_prices_by_area(df.withColumn("longitude", -df.latitude), "price", []),
        (3, 3, -3, 2, 6),
    )


def test_linear_attributions(table):
    attributions_df = explain.compute_linear_attributions(
        table("x array<double>", ([0, 1],), ([4, 3],)), "x", [[1, -3]], [5]
    )
    assert_rows(
        explain.compute_feature_importance(attributions_df), (1, 2, 1, 2), (2, 3, 1, 1)
    )
