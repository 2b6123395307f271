"""Subscriber survival analysis, churn prediction and retention targeting queries."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import create_local_df
from threshfold.functions.arrays import logistic
from threshfold.functions.cells import is_finite, map_values
from threshfold.jobs.churn import fit_churn_model, plan_retention_campaign
from threshfold.models.cox import fit_cox
from threshfold.operators import harmonize, survival, targeting
from threshfold.scratch import new_scratch_path
from threshfold.sources.tables import read_table


def _read_subscriber_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return harmonize.build_subscriber_lifetimes(
        read_table(spark, data_dir, "subscribers")
    )


def _contract_effect(one_year: float, two_year: float) -> Column:
    return map_values("contract", {"one_year": one_year, "two_year": two_year}, 0.0)


def _fibre_effect(effect: float) -> Column:
    return map_values("internet_service", {"fibre": effect}, 0.0)


def kaplan_meier_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for each contract type."""
    curves = survival.kaplan_meier(
        _read_subscriber_lifetimes(spark, data_dir).fillna({"contract": "missing"}),
        ["contract"],
    )
    return curves.withColumnsRenamed(
        {"contract": "contract_type", "duration": "tenure"}
    )


def survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and mean subscriber lifetime per contract type and internet service."""
    segment_cols = ["contract", "internet_service"]
    summary = survival.summarize_lifetimes(
        _read_subscriber_lifetimes(spark, data_dir).fillna("missing", segment_cols),
        segment_cols,
    )
    return summary.withColumnsRenamed(
        {"median": "median_months", "trapezoid_mean": "mean_months"}
    )


def cox_hazard_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Cox proportional hazards model of churn and return each covariate's coefficient and hazard ratio."""
    model = fit_cox(
        _read_subscriber_lifetimes(spark, data_dir),
        harmonize.SUBSCRIBER_NUMERIC_COLUMNS,
        harmonize.SUBSCRIBER_CATEGORICAL_COLUMNS,
    )
    rows = [
        (name, coefficient, math.exp(coefficient))
        for name, coefficient in model.coefficients.items()
    ]
    return create_local_df(
        spark, rows, "covariate string, coefficient double, hazard_ratio double"
    )


def cox_survival_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subscriber's survival probabilities using a Cox model with fixed coefficients."""
    log_hazard = (
        0.015 * (F.col("monthly_charges") - 50)
        + _contract_effect(-0.7, -1.4)
        + _fibre_effect(0.6)
    )
    valid_df = _read_subscriber_lifetimes(spark, data_dir).filter(
        is_finite("monthly_charges")
    )
    hazards_df = valid_df.withColumn("partial_hazard", F.exp(log_hazard))
    baseline = survival.compute_breslow_baseline(hazards_df, "partial_hazard")
    predictions = survival.predict_survival(
        hazards_df.select("subscriber_id", "partial_hazard"), "partial_hazard", baseline
    )
    return predictions.withColumnRenamed("median", "median_months")


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concordance index of a fixed points-based risk score against subscriber lifetimes."""
    risk = (
        F.round(100 * F.col("monthly_charges"))
        + _contract_effect(-4700.0, -9300.0)
        + _fibre_effect(4000.0)
    )
    valid_df = _read_subscriber_lifetimes(spark, data_dir).filter(
        is_finite("monthly_charges")
    )
    return survival.compute_concordance_index(valid_df.withColumn("risk", risk), "risk")


def retention_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subscribers by the expected value of a discount, using a churn model with fixed coefficients."""

    def churn_probability(charge: Column) -> Column:
        return logistic(-1.6 + 0.03 * charge + _contract_effect(-1.0, -1.8))

    subscribers = harmonize.build_subscriber_features(
        read_table(spark, data_dir, "subscribers")
    )
    charge = F.col("monthly_charges")
    probabilities = churn_probability(charge), churn_probability(
        charge * targeting.OFFER_PRICE_FACTOR
    )
    scored_df = targeting.with_expected_value(
        subscribers, *probabilities, F.col("total_charges")
    )
    return targeting.apply_targeting_policy(
        scored_df.select("subscriber_id", "uplift", "expected_value"), "subscriber_id"
    )


def logistic_churn_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all subscribers and return each subscriber's churn probability."""
    return fit_churn_model(
        read_table(spark, data_dir, "subscribers"), new_scratch_path(spark, "churn")
    ).table("scores")


def churn_retention_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score churn risk with and without a discount using the better of two fitted models, and select targets."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return plan_retention_campaign(
        subscribers, new_scratch_path(spark, "campaign")
    ).table("campaign")
