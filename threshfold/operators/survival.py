"""Survival analysis for right-censored data: survival curves, summary statistics and the concordance index.

The operators expect a numeric ``duration`` column and a 0/1 ``event`` column, where 0 means censored.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import quoted
from threshfold.operators.joins import join_lookup
from threshfold.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    running_totals,
    with_position,
    with_previous_value,
)
from threshfold.operators.steps import next_step
from threshfold.scratch import checkpoint

CONFIDENCE_Z = 1.959964
# Allow for floating-point error: a survival probability of exactly 0.5 may be computed slightly above it.
_MEDIAN_SURVIVAL_THRESHOLD = 0.5 + 1e-12


def kaplan_meier(
    df: DataFrame, by: Sequence[str] = (), z: float = CONFIDENCE_Z
) -> DataFrame:
    """Estimate the survival curve at every observed duration, with log-log Greenwood confidence intervals."""
    ci_exponent = f"exp({z} * sqrt(greenwood_running) / abs(ln(survival)))"
    return _compute_survival_curve(df, by).selectExpr(
        *map(quoted, by),
        "duration",
        "n_at_risk",
        "n_events",
        "n_ending - n_events AS n_censored",
        "survival",
        f"if(survival IN (0, 1), survival, pow(survival, {ci_exponent})) AS ci_lower",
        f"if(survival IN (0, 1), survival, pow(survival, 1 / {ci_exponent})) AS ci_upper",
    )


def _compute_survival_curve(df: DataFrame, by: Sequence[str]) -> DataFrame:
    event_table_df = df.groupBy(*by, "duration").agg(
        F.count("*").alias("n_ending"), F.sum("event").alias("n_events")
    )
    steps_df = running_totals(
        event_table_df, ["duration"], ["n_ending"], by
    ).selectExpr(
        "*",
        "n_ending_total - n_ending_running + n_ending AS n_at_risk",
        "if(n_events < n_at_risk, log1p(-n_events / n_at_risk), 0) AS log_step",
        "if(n_events < n_at_risk, n_events / n_at_risk / (n_at_risk - n_events), 0) AS greenwood",
    )
    curve_df = running_totals(
        checkpoint(steps_df), ["duration"], ["log_step", "greenwood"], by
    )
    return curve_df.selectExpr(
        "*", "if(n_events < n_at_risk, exp(log_step_running), 0) AS survival"
    )


def summarize_lifetimes(
    df: DataFrame, by: Sequence[str] = (), horizons: Sequence[int] = (12, 36, 72)
) -> DataFrame:
    """Compute event and censoring counts, survival at ``horizons``, median survival time and area under the curve.

    ``trapezoid_mean`` uses the trapezoidal rule; ``restricted_mean`` integrates the step function.
    """
    curve_df = with_previous_value(
        checkpoint(_compute_survival_curve(df, by)), ["duration"], "duration", by
    ).selectExpr(
        "*",
        "exp(log_step_running - log_step) AS survival_before",
        "duration - nvl(duration_previous, 0) AS width",
    )
    return curve_df.groupBy(*by).agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("sum(n_ending - n_events) AS n_censored"),
        *[
            F.expr(f"min(if(duration <= {horizon}, survival, 1)) AS survival_{horizon}")
            for horizon in horizons
        ],
        F.expr(
            f"min(if(survival <= {_MEDIAN_SURVIVAL_THRESHOLD}, duration, NULL)) AS median"
        ),
        F.expr("sum(width * (survival_before + survival) / 2) AS trapezoid_mean"),
        F.expr("sum(width * survival_before) AS restricted_mean"),
    )


def compute_breslow_baseline(df: DataFrame, hazard: str) -> DataFrame:
    """Estimate the baseline ``cumulative_hazard`` at every event time, given each row's partial ``hazard``."""
    event_table_df = df.groupBy("duration").agg(
        F.sum(hazard).alias("exposure"), F.sum("event").alias("n_events")
    )
    # Accumulate in descending duration order to get each risk set's sum without subtracting large totals.
    steps_df = running_totals(
        event_table_df, [F.desc("duration")], ["exposure"]
    ).filter("n_events > 0")
    steps_df = steps_df.selectExpr(
        "duration",
        f"-{RANGE_PARTITION_COLUMN} AS {RANGE_PARTITION_COLUMN}",
        "try_divide(n_events, exposure_running) AS step",
    )
    cumulative_df = running_totals(steps_df, ["duration"], ["step"])
    return cumulative_df.selectExpr("duration", "step_running AS cumulative_hazard")


def predict_survival(
    df: DataFrame,
    hazard: str,
    baseline: DataFrame,
    horizons: Sequence[int] = (12, 36, 72),
) -> DataFrame:
    """Add each row's survival probability at ``horizons`` and its ``median`` survival time (null if not reached)."""
    baseline = checkpoint(baseline)
    hazard_exprs = [
        F.expr(f"coalesce(max(if(duration <= {h}, cumulative_hazard, 0)), 0)")
        for h in horizons
    ]
    cum_hazards = baseline.agg(F.array(*hazard_exprs)).first()[0]
    survival_cols = {
        f"survival_{h}": F.exp(F.col(hazard) * -cum_hazard)
        for h, cum_hazard in zip(horizons, cum_hazards)
    }
    median_threshold = F.try_divide(F.lit(math.log(2)), F.col(hazard))
    return next_step(
        df.withColumns(survival_cols),
        median_threshold,
        baseline.select("cumulative_hazard", "duration"),
        "median",
    )


def compute_concordance_index(df: DataFrame, risk: str) -> DataFrame:
    """Compute Harrell's C-index exactly over all comparable pairs, without materializing them.

    Distinct (duration, event) values are ranked by time, events before censorings. Two ranks have exactly one
    highest differing bit, so each comparable pair belongs to one node of the binary tree over the ranks, with the
    event in its left subtree. Within each node, a running total ordered by ``risk`` counts the concordant pairs.
    """
    counts_df = checkpoint(
        df.groupBy("duration", "event", F.col(risk).alias("risk")).count()
    )
    time_ranks_df = with_position(
        counts_df.select("duration", "event").distinct(), ["duration", F.desc("event")]
    )
    levels_df = join_lookup(counts_df, time_ranks_df, ["duration", "event"]).selectExpr(
        "*", "explode(sequence(0, length(bin(group_size - 1)) - 1)) AS level"
    )
    subtrees_df = levels_df.selectExpr(
        "*",
        "shiftright(position, level + 1) AS node",
        "bit_get(position, level) = 1 AS later",
    )
    nodes_df = (
        subtrees_df.filter("later OR event = 1")
        .groupBy("level", "node", "risk")
        .agg(
            F.expr("sum(if(later, 0, count)) AS n_early"),
            F.expr("sum(if(later, count, 0)) AS n_later"),
        )
    )
    cumulative_df = running_totals(nodes_df, ["risk"], ["n_later"], ["level", "node"])
    pair_count_exprs = {
        "n_pairs": "n_later_total",
        "n_concordant": "n_later_running - n_later",
        "n_tied": "n_later",
    }
    totals_df = cumulative_df.selectExpr(
        *[
            f"coalesce(sum(CAST(n_early AS DECIMAL(18)) * ({expr})), 0) AS {name}"
            for name, expr in pair_count_exprs.items()
        ]
    )
    # Beyond about four billion rows the pair counts overflow BIGINT and become null; c_index remains correct.
    return totals_df.selectExpr(
        *[f"try_cast({name} AS BIGINT) AS {name}" for name in pair_count_exprs],
        "try_divide(double(n_concordant) + double(n_tied) / 2, double(n_pairs)) AS c_index",
    )
