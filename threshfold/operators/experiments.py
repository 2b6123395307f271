"""A/B test statistics for many experiments at once.

All tests except Mann-Whitney need only per-arm moments, so each task shuffles a few partial aggregates per
experiment regardless of its size. The operators expect the ``treated`` and ``outcome`` columns returned by
``with_treatment_flag``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.frames import repartition_by_keys
from threshfold.functions.cells import is_finite
from threshfold.functions.columns import nested_literal, quoted
from threshfold.functions.distributions import (
    normal_cdf,
    normal_two_sided_p_value,
    student_two_sided_p_value,
)
from threshfold.functions.randomness import DEFAULT_SEED
from threshfold.operators.joins import join_lookup
from threshfold.operators.ordering import running_totals
from threshfold.scratch import checkpoint

ALPHA = 0.05
CONFIDENCE_Z = 1.96
VARIANCE_EPSILON = 1e-16
MIN_ALPHA_SPENT = 1e-10

_ARM_FILTERS = {"control": "NOT treated", "treatment": "treated"}
_MIN_SAMPLE_SIZE_FILTER = "n_control >= 2 AND n_treatment >= 2"
_WELCH_TERMS = (
    "mean_treatment - mean_control AS mean_gap",
    "var_control / n_control AS noise_control",
    "var_treatment / n_treatment AS noise_treatment",
    "noise_control + noise_treatment AS mean_noise",
    "try_divide(mean_gap, sqrt(mean_noise)) AS t",
    "try_divide(pow(mean_noise, 2), pow(noise_control, 2) / (n_control - 1)"
    " + pow(noise_treatment, 2) / (n_treatment - 1)) AS degrees",
)


@dataclass(frozen=True)
class InterimAnalysisSchedule:
    """Schedule of interim analyses, where analysis k covers exposures before ``start`` plus k periods."""

    start: str
    peeks: int = 5
    period_days: int = 7
    alpha: float = ALPHA

    def __post_init__(self) -> None:
        if self.peeks < 1 or self.period_days < 1:
            raise ValueError("peeks and period_days must be positive")
        if not 0 < self.alpha < 1:
            raise ValueError("alpha must lie between 0 and 1")

    def alpha_spent(self) -> list[float]:
        """Return the type I error rate allowed at each analysis under O'Brien-Fleming alpha spending."""
        z = round(NormalDist().inv_cdf(1 - self.alpha / 2), 6)
        return [
            min(self.alpha, 2 * normal_cdf(-z * math.sqrt(self.peeks / k)))
            for k in range(1, self.peeks + 1)
        ]

    def peeks_due(self, day: int) -> int:
        """Return the number of analyses whose period ends on or before ``day``, where day 0 is ``start``."""
        return max(0, min(self.peeks, (day + 1) // self.period_days))


def with_treatment_flag(
    exposures: DataFrame,
    variant_col: str = "variant_name",
    control: str = "control",
    treatment: str | None = None,
) -> DataFrame:
    """Filter to rows with a finite ``outcome`` and add the boolean ``treated`` column.

    If ``treatment`` is given, only that variant and control are kept. Otherwise all non-control variants are treated.
    """
    is_included = (
        F.col(variant_col).isin(control, treatment)
        if treatment
        else F.col(variant_col).isNotNull()
    )
    return exposures.where(is_included & is_finite("outcome")).withColumn(
        "treated", F.col(variant_col) != control
    )


def _build_per_arm_aggregates(**aggregates: str) -> list[Column]:
    return [
        F.expr(f"{aggregate} FILTER (WHERE {condition}) AS {name}_{arm}")
        for name, aggregate in aggregates.items()
        for arm, condition in _ARM_FILTERS.items()
    ]


def run_significance_tests(
    df: DataFrame, by: Sequence[str], alpha: float = ALPHA, z: float = CONFIDENCE_Z
) -> DataFrame:
    """Run Welch's t-test, a chi-square test on success rates and the Mann-Whitney U test.

    Returns one row per experiment and test.
    """
    moments = df.groupBy(*by).agg(
        *_build_per_arm_aggregates(
            n="count(*)",
            mean="avg(outcome)",
            var="var_samp(outcome)",
            rate="avg(double(outcome > 0))",
        )
    )
    test_stats = (
        moments.where(_MIN_SAMPLE_SIZE_FILTER)
        .join(_compute_rank_sums(df, by), list(by))
        .selectExpr(
            "*",
            "double(n_control) * n_treatment AS n_pairs",
            "double(n_control + n_treatment) AS n",
            *_WELCH_TERMS,
            "rate_treatment - rate_control AS rate_gap",
            "rate_control * (1 - rate_control) / n_control + rate_treatment * (1 - rate_treatment) / n_treatment"
            " AS rate_noise",
            "(rate_control * n_control + rate_treatment * n_treatment) / n AS rate",
            "try_divide(pow(rate_gap, 2) * n_pairs / n, rate * (1 - rate)) AS chi_square",
            "if(n_outcomes > 1, wins, NULL) AS u",
            "if(n_outcomes > 1, greatest(abs(wins - n_pairs / 2) - 0.5, 0)"
            " / sqrt(n_pairs / 12 * (n + 1 - tie_mass / (n * (n - 1)))), NULL) AS rank_z",
        )
    )
    p_values = {
        "t_tail": student_two_sided_p_value(F.col("t"), F.col("degrees")),
        "chi_tail": normal_two_sided_p_value(F.sqrt("chi_square")),
        "rank_tail": normal_two_sided_p_value(F.col("rank_z")),
    }
    results = test_stats.withColumns(p_values).selectExpr(
        "*",
        """stack(3, 'welch_ttest', t, t_tail, mean_gap, mean_noise,
                    'chi_square', chi_square, chi_tail, rate_gap, rate_noise,
                    'mann_whitney', u, rank_tail, mean_gap, mean_noise)
           AS (test_name, statistic, p_value, effect, noise)""",
    )
    return results.selectExpr(
        *map(quoted, by),
        "test_name",
        "n_control",
        "n_treatment",
        "statistic",
        "p_value",
        "effect",
        f"effect - {z} * sqrt(noise) AS ci_lower",
        f"effect + {z} * sqrt(noise) AS ci_upper",
        f"coalesce(p_value < {alpha}, false) AS significant",
    )


def _compute_rank_sums(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the treatment arm's Mann-Whitney U statistic (ties count as 0.5) and the tie correction term."""
    counts = df.groupBy(*by, "outcome").agg(*_build_per_arm_aggregates(n="count(*)"))
    return (
        running_totals(counts, ["outcome"], ["n_control"], by)
        .groupBy(*by)
        .agg(
            F.expr("sum(n_treatment * (n_control_running - n_control / 2D)) AS wins"),
            F.expr(
                "sum(pow(n_control + n_treatment, 3) - (n_control + n_treatment)) AS tie_mass"
            ),
            F.expr("count(*) AS n_outcomes"),
        )
    )


def _cuped_theta(covariate: str) -> Column:
    return F.coalesce(F.regr_slope("outcome", covariate), F.lit(0.0)).alias("theta")


def with_cuped_outcome(df: DataFrame, covariate: str, by: Sequence[str]) -> DataFrame:
    """Add ``adjusted_outcome``, the outcome minus the component explained by a pre-period ``covariate`` (CUPED)."""
    valid_df = df.where(is_finite(covariate))
    cuped_params = valid_df.groupBy(*by).agg(
        _cuped_theta(covariate), F.avg(covariate).alias("_centre")
    )
    adjusted = F.col("outcome") - F.col("theta") * (F.col(covariate) - F.col("_centre"))
    return (
        join_lookup(valid_df, cuped_params, by)
        .withColumn("adjusted_outcome", adjusted)
        .drop("theta", "_centre")
    )


def estimate_cuped_effect(
    df: DataFrame, covariate: str, by: Sequence[str], z: float = CONFIDENCE_Z
) -> DataFrame:
    """Estimate the CUPED-adjusted treatment effect (Deng et al. 2013).

    This is the effect on the output of ``with_cuped_outcome``, computed in closed form from single-pass moments.
    """
    x = quoted(covariate)
    moments = (
        df.where(is_finite(covariate))
        .groupBy(*by)
        .agg(
            _cuped_theta(covariate),
            F.expr("var_samp(outcome) AS raw_variance"),
            F.expr(f"covar_samp(outcome, {x}) AS covariance"),
            *_build_per_arm_aggregates(n="count(*)", y="avg(outcome)", x=f"avg({x})"),
            *_build_per_arm_aggregates(
                yy="var_samp(outcome)",
                xx=f"var_samp({x})",
                xy=f"covar_samp(outcome, {x})",
            ),
        )
    )
    variance_sql = " + ".join(
        f"greatest(yy_{arm} - 2 * theta * xy_{arm} + theta * theta * xx_{arm}, 0) / n_{arm}"
        for arm in _ARM_FILTERS
    )
    return moments.where(_MIN_SAMPLE_SIZE_FILTER).selectExpr(
        *map(quoted, by),
        "n_control",
        "n_treatment",
        "theta",
        "raw_variance",
        "greatest(raw_variance - theta * covariance, 0) AS adjusted_variance",
        "coalesce(100 * (1 - try_divide(adjusted_variance, raw_variance)), 0) AS reduction_pct",
        "y_treatment - y_control AS raw_effect",
        "raw_effect - theta * (x_treatment - x_control) AS adjusted_effect",
        f"adjusted_effect - {z} * sqrt({variance_sql}) AS ci_lower",
        f"adjusted_effect + {z} * sqrt({variance_sql}) AS ci_upper",
    )


def compute_interim_moments(
    df: DataFrame, time_col: str, by: Sequence[str], schedule: InterimAnalysisSchedule
) -> DataFrame:
    """Return one row per experiment, with the per-arm moments at each interim analysis in the ``peeks`` array.

    ``last_day`` is the day of the experiment's latest row, where day 0 is the schedule's start. This can also
    run as a streaming aggregation.
    """
    start = F.lit(schedule.start).cast(df.schema[time_col].dataType)
    with_day = df.withColumn("_day", F.datediff(F.col(time_col), start))
    peek_structs = []
    for peek_no in range(1, schedule.peeks + 1):
        fields = [
            f"'{name}_{arm}', {agg_func}(if(_day < {peek_no * schedule.period_days} AND {condition}, outcome, NULL))"
            for name, agg_func in (("n", "count"), ("mean", "avg"), ("var", "var_samp"))
            for arm, condition in _ARM_FILTERS.items()
        ]
        peek_structs.append(f"named_struct('peek_no', {peek_no}, {', '.join(fields)})")
    return with_day.groupBy(*by).agg(
        F.expr(f"array({', '.join(peek_structs)}) AS peeks"),
        F.max("_day").alias("last_day"),
    )


def compute_sequential_decisions(
    moments: DataFrame, by: Sequence[str], schedule: InterimAnalysisSchedule
) -> DataFrame:
    """Compute the log-likelihood ratio and stopping decision at each interim analysis.

    ``moments`` is the output of ``compute_interim_moments``. Analyses with fewer than two rows in an arm are dropped.
    """
    analyses = _with_stopping_decisions(
        moments.select(*by, F.inline("peeks")), schedule
    )
    return analyses.select(
        *by,
        "peek_no",
        "n_control",
        "n_treatment",
        "effect",
        "log_ratio",
        "alpha_spent",
        "decision",
    )


def compare_variants_to_control(
    df: DataFrame,
    time_col: str,
    variant_col: str,
    by: Sequence[str],
    schedule: InterimAnalysisSchedule,
    z: float = CONFIDENCE_Z,
) -> DataFrame:
    """Compute Welch's t-test and the stopping decision for each variant against control at every interim analysis.

    Rows are aggregated per variant before the join to control, so control rows are never duplicated.
    """
    moments = checkpoint(
        compute_interim_moments(df, time_col, [*by, variant_col], schedule)
    ).select(*by, variant_col, F.inline("peeks"))
    control, treatments = (
        moments.where(f"n_{arm} > 0").select(
            *by, "peek_no", *keys, f"n_{arm}", f"mean_{arm}", f"var_{arm}"
        )
        for arm, keys in zip(_ARM_FILTERS, ([], [variant_col]))
    )
    analyses = _with_stopping_decisions(
        treatments.join(control, [*by, "peek_no"]), schedule
    ).selectExpr("*", *_WELCH_TERMS)
    return analyses.withColumn(
        "p_value", student_two_sided_p_value(F.col("t"), F.col("degrees"))
    ).selectExpr(
        *map(quoted, [*by, variant_col]),
        "peek_no",
        "n_control",
        "n_treatment",
        "mean_control",
        "mean_treatment",
        "effect",
        f"effect - {z} * sqrt(mean_noise) AS ci_lower",
        f"effect + {z} * sqrt(mean_noise) AS ci_upper",
        "p_value",
        f"coalesce(p_value < {schedule.alpha}, false) AS significant",
        "log_ratio",
        "alpha_spent",
        "boundary",
        "decision",
    )


def _with_stopping_decisions(
    analyses: DataFrame, schedule: InterimAnalysisSchedule
) -> DataFrame:
    alpha_spent = F.element_at(
        nested_literal(schedule.alpha_spent(), "array<double>"), F.col("peek_no")
    )
    variance_sql = """(1 / n_control + 1 / n_treatment) * (n_control * var_control + n_treatment * var_treatment)
               / (n_control + n_treatment - 2)"""
    return (
        analyses.where(_MIN_SAMPLE_SIZE_FILTER)
        .withColumn("alpha_spent", alpha_spent)
        .selectExpr(
            "*",
            "mean_treatment - mean_control AS effect",
            f"ln(0.5) / 2 + effect * effect / (4 * coalesce(nullif({variance_sql}, 0), {VARIANCE_EPSILON})) AS log_ratio",
            f"1 / greatest(alpha_spent, {MIN_ALPHA_SPENT}) AS boundary",
            f"""CASE WHEN log_ratio > ln(boundary) THEN 'stop_for_effect'
                 WHEN peek_no = {schedule.peeks} THEN 'stop_for_futility' ELSE 'continue' END AS decision""",
        )
    )


def get_current_decisions(decisions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each experiment's earliest ``stop_for_effect`` analysis, or its latest analysis if there is none."""
    analysis = F.struct(*[name for name in decisions.columns if name not in by])
    first_effect_stop = F.min_by(
        analysis, F.expr("if(decision = 'stop_for_effect', peek_no, NULL)")
    )
    current_analysis = F.coalesce(first_effect_stop, F.max_by(analysis, "peek_no"))
    return (
        decisions.groupBy(*by)
        .agg(current_analysis.alias("_look"))
        .select(*by, "_look.*")
    )


def compute_beta_posteriors(
    df: DataFrame, by: Sequence[str], prior: tuple[float, float] = (1, 1)
) -> DataFrame:
    """Compute the Beta posterior of each arm's success rate, where a success is an outcome above 0."""
    counts = df.groupBy(*by).agg(
        *_build_per_arm_aggregates(
            n="count(*)", successes="count(if(outcome > 0, 1, NULL))"
        )
    )
    shape_params, means = {}, {}
    for arm in _ARM_FILTERS:
        alpha = F.col(f"successes_{arm}") + prior[0]
        beta = F.expr(f"n_{arm} - successes_{arm}") + prior[1]
        shape_params |= {f"alpha_{arm}": alpha, f"beta_{arm}": beta}
        means[f"mean_{arm}"] = alpha / (alpha + beta)
    return (
        counts.where("n_control > 0 AND n_treatment > 0")
        .withColumns(shape_params | means)
        .select(*by, *shape_params, *means)
    )


def with_superiority_probability(
    posteriors: DataFrame,
    margin: float = 0.01,
    draws: int = 100_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the probabilities that treatment is superior to or within ``margin`` of control, and a 95% credible interval."""
    output_cols = ["p_superior", "p_equivalent", "credible_lower", "credible_upper"]

    def simulate_lift(shape_params: pd.Series) -> pd.DataFrame:
        rows = []
        for params in shape_params:
            rng = np.random.default_rng(seed)
            lift = rng.beta(*params[2:], draws) - rng.beta(*params[:2], draws)
            rows.append(
                (
                    np.mean(lift > 0),
                    np.mean(np.abs(lift) < margin),
                    *np.quantile(lift, [0.025, 0.975]),
                )
            )
        return pd.DataFrame(rows, columns=output_cols, dtype=float)

    summary_udf = F.pandas_udf(
        simulate_lift, ", ".join(f"{name} double" for name in output_cols)
    )
    shape_cols = ("alpha_control", "beta_control", "alpha_treatment", "beta_treatment")
    repartitioned = repartition_by_keys(posteriors, *shape_cols)
    return repartitioned.withColumn(
        "_summary", summary_udf(F.array(*shape_cols))
    ).select(*posteriors.columns, "_summary.*")
