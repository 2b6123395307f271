"""Analyze every A/B experiment in an exposure log."""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.operators import experiments
from threshfold.operators.cleaning import conform_to_schema
from threshfold.scratch import checkpoint
from threshfold.sources.runs import Run, new_run

EXPOSURE_SCHEMA = """user_id long, experiment_id long, variant_name string, pre_period_outcome double, outcome double,
                     exposed_at timestamp_ntz"""
EXPERIMENT_KEYS = ("experiment_id",)


def clean_exposures(exposures: DataFrame) -> DataFrame:
    """Conform exposures to the schema, add the treatment flag and drop exact duplicates."""
    return experiments.with_treatment_flag(
        conform_to_schema(exposures, EXPOSURE_SCHEMA)
    ).distinct()


def report_experiments(
    exposures: DataFrame,
    output: str,
    peeks: int = 5,
    start: str | None = None,
    period_days: int = 7,
    alpha: float = experiments.ALPHA,
) -> Run:
    """Run significance tests, CUPED adjustment, sequential testing and a Bayesian comparison.

    All treatments are pooled into one arm. Interim analyses are scheduled from ``start``, which defaults to the first
    exposure date. Writes the tables ``tests``, ``adjusted``, ``sequential`` and ``bayesian``, and ``experiments`` with
    one JSON document per experiment.
    """
    cleaned_df = checkpoint(clean_exposures(exposures).drop("user_id", "variant_name"))
    schedule = experiments.InterimAnalysisSchedule(
        start or _get_first_exposure_date(cleaned_df), peeks, period_days, alpha
    )
    interim_moments_df = experiments.compute_interim_moments(
        cleaned_df, "exposed_at", EXPERIMENT_KEYS, schedule
    )
    analyses = {
        "tests": lambda: experiments.run_significance_tests(
            cleaned_df, EXPERIMENT_KEYS, alpha
        ),
        "adjusted": lambda: experiments.estimate_cuped_effect(
            cleaned_df, "pre_period_outcome", EXPERIMENT_KEYS
        ),
        "sequential": lambda: experiments.compute_sequential_decisions(
            interim_moments_df, EXPERIMENT_KEYS, schedule
        ),
        "bayesian": lambda: experiments.with_superiority_probability(
            experiments.compute_beta_posteriors(cleaned_df, EXPERIMENT_KEYS)
        ),
    }
    with new_run(cleaned_df.sparkSession, output) as run:
        nested_dfs = [
            _nest_by_experiment(name, df)
            for name, df in zip(analyses, run.write_tables(analyses))
        ]
        run.write_json_lines(
            "experiments",
            reduce(lambda a, b: a.join(b, list(EXPERIMENT_KEYS), "full"), nested_dfs),
        )
        run.write_report({"settings": asdict(schedule)})
    return run


def report_variants(
    exposures: DataFrame,
    output: str,
    peeks: int = 5,
    start: str | None = None,
    period_days: int = 7,
    alpha: float = experiments.ALPHA,
) -> Run:
    """Compare each treatment to control at every interim analysis, reporting arm means, p-value and stopping boundary.

    ``alpha`` applies per comparison, with no multiple-comparison correction. Writes the ``readout`` table, the same
    rows as JSON Lines in ``comparisons``, and the settings in ``report.json``.
    """
    cleaned_df = clean_exposures(exposures)
    schedule = experiments.InterimAnalysisSchedule(
        start or _get_first_exposure_date(cleaned_df), peeks, period_days, alpha
    )
    readout_df = experiments.compare_variants_to_control(
        cleaned_df, "exposed_at", "variant_name", EXPERIMENT_KEYS, schedule
    )
    with new_run(cleaned_df.sparkSession, output) as run:
        run.write_json_lines("comparisons", run.write_table("readout", readout_df))
        run.write_report({"settings": asdict(schedule)})
    return run


def _get_first_exposure_date(exposures: DataFrame) -> str:
    return exposures.selectExpr(
        "nvl(string(date(min(exposed_at))), '1970-01-01')"
    ).first()[0]


def _nest_by_experiment(analysis_name: str, results_df: DataFrame) -> DataFrame:
    """Collect an analysis's results into a sorted array of structs per experiment. Assumes few rows per experiment."""
    result_struct = F.struct(*results_df.drop(*EXPERIMENT_KEYS).columns)
    return results_df.groupBy(*EXPERIMENT_KEYS).agg(
        F.sort_array(F.collect_list(result_struct)).alias(analysis_name)
    )
