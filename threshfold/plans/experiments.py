"""A/B experiment analysis queries over the exposure log."""

from pyspark.sql import DataFrame, SparkSession

from threshfold.jobs.experiments import (
    EXPERIMENT_KEYS,
    report_experiments,
    report_variants,
    clean_exposures,
)
from threshfold.operators import experiments
from threshfold.scratch import new_scratch_path
from threshfold.sources.tables import read_table

WEEKLY_PEEK_SCHEDULE = experiments.InterimAnalysisSchedule(start="2024-03-04", peeks=5)


def _read_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_exposures(read_table(spark, data_dir, "exposures"))


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full experiment report and return its three significance tests per experiment."""
    exposures = read_table(spark, data_dir, "exposures")
    output_path = new_scratch_path(spark, "experiments")
    return report_experiments(
        exposures, output_path, WEEKLY_PEEK_SCHEDULE.peeks, WEEKLY_PEEK_SCHEDULE.start
    ).table("tests")


def experiment_variant_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each treatment with its control at each of five weekly interim analyses."""
    exposures = read_table(spark, data_dir, "exposures")
    output_path = new_scratch_path(spark, "variants")
    return report_variants(
        exposures, output_path, WEEKLY_PEEK_SCHEDULE.peeks, WEEKLY_PEEK_SCHEDULE.start
    ).table("readout")


def ab_cuped_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's treatment effect, CUPED-adjusted for the pre-period outcome."""
    return experiments.estimate_cuped_effect(
        _read_exposures(spark, data_dir), "pre_period_outcome", EXPERIMENT_KEYS
    )


def ab_adjusted_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's CUPED-adjusted outcome, with the component predicted by the pre-period outcome removed."""
    adjusted_df = experiments.with_cuped_outcome(
        _read_exposures(spark, data_dir), "pre_period_outcome", EXPERIMENT_KEYS
    )
    return adjusted_df.select(
        *EXPERIMENT_KEYS, "user_id", "treated", "outcome", "adjusted_outcome"
    )


def ab_sequential_peeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequential test's stopping decision at each of five weekly interim analyses."""
    moments = experiments.compute_interim_moments(
        _read_exposures(spark, data_dir),
        "exposed_at",
        EXPERIMENT_KEYS,
        WEEKLY_PEEK_SCHEDULE,
    )
    return experiments.compute_sequential_decisions(
        moments, EXPERIMENT_KEYS, WEEKLY_PEEK_SCHEDULE
    )


def ab_bayesian_superiority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posterior conversion rates and the probabilities that treatment is superior or practically equivalent."""
    return experiments.with_superiority_probability(
        experiments.compute_beta_posteriors(
            _read_exposures(spark, data_dir), EXPERIMENT_KEYS
        )
    )
