"""End-to-end tests of the training jobs, evaluated on held-out data."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tests.support import to_sorted_pandas, roc_auc, get_tables_dir
from threshfold.jobs import churn, housing, pictures
from threshfold.jobs.optimizers import compare_optimizers
from threshfold.plans.features import auto_feature_transform
from threshfold.plans.images import leaf_diagnosis
from threshfold.plans.training import selected_model_explanation, shapley_attributions
from threshfold.sources.tables import read_table


@pytest.fixture
def load(spark):
    return lambda name, scale="sf0.01": read_table(spark, get_tables_dir(scale), name)


def test_optimizer_comparison_logs_every_step(load, tmp_path):
    run = compare_optimizers(
        load("listings"),
        str(tmp_path),
        ["area_sqft", "bedrooms"],
        "price_lakh",
        ["adam", "nag"],
    )
    step_counts = {
        result["optimizer"]: result["n_steps"] for result in run.report()["results"]
    }
    assert (
        dict(run.table("history").groupBy("optimizer").count().collect()) == step_counts
        and step_counts["adam"] < step_counts["nag"]
    )


def test_price_intervals(load, tmp_path):
    run = housing.learn_price_intervals(
        load("listings", "sf0.1").drop("furnishing"), load("amenities"), str(tmp_path)
    )
    predictions = to_sorted_pandas(run.table("predictions"), "listing_id")
    test_metrics = run.report()["test"]
    assert (
        (predictions.p10 <= predictions.p50) & (predictions.p50 <= predictions.p90)
    ).all() and 0.72 <= test_metrics["coverage"] <= 0.88
    assert (
        test_metrics["mae"]
        < 0.5 * (predictions.price_lakh - predictions.price_lakh.median()).abs().mean()
    )
    quantiles = np.array([0.1, 0.5, 0.9])
    prices_by_split = dict(list(predictions.groupby("split").price_lakh))
    baseline_errors = prices_by_split["test"].to_numpy()[:, None] - np.quantile(
        prices_by_split["train"], quantiles
    )
    assert (
        test_metrics["mean_pinball"]
        <= 0.6
        * np.maximum(
            quantiles * baseline_errors, (quantiles - 1) * baseline_errors
        ).mean()
    )


def test_retention_campaign(load, tmp_path):
    run = churn.plan_retention_campaign(load("subscribers"), str(tmp_path))
    campaign = to_sorted_pandas(run.table("campaign"), "subscriber_id")
    report = run.report()
    test_rows = campaign[campaign.split == "test"]
    auc = roc_auc(test_rows.churned, test_rows.p_churn)
    assert auc == pytest.approx(
        max(metrics["roc_auc"] for metrics in report["classifiers"].values())
    )
    assert auc > 0.68 and campaign.p_offer.mean() < campaign.p_churn.mean()
    assert (
        report["targeting"]["n_targeted"]
        == (test_rows.expected_value > 0).sum()
        == campaign.targeted.sum()
    )
    assert (
        report["hazards"]["test_concordance"] > 0.6
        and report["hazards"]["coefficients"]["contract_two_year"] < 0
    )


def test_mean_churn_probability_matches_churn_rate(load, tmp_path):
    scores = to_sorted_pandas(
        churn.fit_churn_model(load("subscribers"), str(tmp_path)).table("scores"),
        "subscriber_id",
    )
    assert scores.p_churn.mean() == pytest.approx(scores.churned.mean(), abs=1e-10)


def test_image_network(load, tmp_path):
    run = pictures.train_image_network(
        load("photos", "sf0.1").where("album = 'leaf'"), str(tmp_path), passes=60
    )
    losses = to_sorted_pandas(run.table("losses"), "pass_no").loss
    test_metrics = run.report()["test"]
    assert (
        losses.is_monotonic_decreasing
        and 0.6 < test_metrics["accuracy"] <= test_metrics["top3_accuracy"]
    )


def test_saved_model_classifies_new_leaf_images(spark, load, tmp_path):
    diagnoses = to_sorted_pandas(
        leaf_diagnosis(spark, get_tables_dir("sf0.1")), "photo_id"
    )
    scored = diagnoses[diagnoses.status == "ok"]
    subjects = sorted(diagnoses.subject.dropna().unique())
    assert set(diagnoses.status) == {
        "ok",
        "undecodable",
    } and diagnoses.predicted.isna().equals(diagnoses.status != "ok")
    assert scored.predicted_subject.tolist() == [
        subjects[np.argmax(probabilities)] for probabilities in scored.probabilities
    ]
    assert (
        scored.subject.isna().any()
        and (scored.subject == scored.predicted_subject)[scored.subject.notna()].mean()
        >= 0.6
    )

    photos_df = load("photos", "sf0.001")
    untrained_run = pictures.train_image_network(
        photos_df.limit(0), str(tmp_path / "models"), test_share=0
    )
    diagnosis_run = pictures.diagnose_pictures(
        photos_df.drop("subject"), untrained_run.path("model"), str(tmp_path / "out")
    )
    assert {row.status for row in diagnosis_run.table("diagnoses").collect()} == {
        "no_model",
        "undecodable",
    }
    with pytest.raises(FileNotFoundError):
        pictures.diagnose_pictures(
            photos_df, str(tmp_path / "absent"), str(tmp_path / "out")
        )


def test_saved_polynomial_features_match_numpy_reference(spark, load):
    actual = to_sorted_pandas(
        auto_feature_transform(spark, get_tables_dir("sf0.01")), "listing_id"
    )
    listings = to_sorted_pandas(load("listings"), "listing_id")
    is_train = actual.is_train.to_numpy()
    date_parts = [
        getattr(listings.listed_at.dt, part).fillna(0)
        for part in ("year", "month", "day", "weekday")
    ]
    inputs = np.column_stack(
        [
            listings[["latitude", "longitude", *housing.NUMERIC_FEATURES]].astype(
                float
            ),
            *date_parts,
        ]
    )
    inputs = np.where(
        np.isfinite(inputs), inputs, np.nanmedian(inputs[is_train], axis=0)
    )
    left_idx, right_idx = np.triu_indices(inputs.shape[1])
    terms = np.hstack([inputs, inputs[:, left_idx] * inputs[:, right_idx]])
    blocks = [
        (terms - terms[is_train].mean(axis=0))
        / np.where(np.ptp(terms[is_train], axis=0), terms[is_train].std(0), np.inf)
    ]
    for column in ("metro", "property_type", "furnishing"):
        values = listings[column].fillna("missing").to_numpy()
        blocks.append(values[:, None] == np.unique(values[is_train]))
    np.testing.assert_allclose(np.stack(actual.features), np.hstack(blocks), atol=1e-6)
