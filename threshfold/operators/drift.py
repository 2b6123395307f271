"""Distribution drift metrics comparing a current sample with its baseline.

The metrics take paired counts: one row per group and distinct ``value``, with ``n_baseline`` and ``n_current``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.frames import create_local_df
from threshfold.functions.distributions import kolmogorov_tail
from threshfold.operators.cleaning import union_sources
from threshfold.operators.joins import join_lookup
from threshfold.operators.ordering import running_totals
from threshfold.operators.profiling import column_profiles, value_counts, with_readings
from threshfold.operators.quantiles import (
    bin_index,
    equal_frequency_probabilities,
    quantile_from_cumulative_counts,
)
from threshfold.parallel import run_concurrently
from threshfold.scratch import checkpoint

SHARE_FLOOR = 1e-6
# Conventional thresholds for the population stability index (PSI).
MODERATE_PSI_THRESHOLD = 0.10
SEVERE_PSI_THRESHOLD = 0.25

_COUNT_COLUMNS = ("n_baseline", "n_current")
# The numeric value to bin for each ordered column type.
_DRIFT_VALUE_SQL = """CASE column_type WHEN 'numeric' THEN number WHEN 'text' THEN chars WHEN 'datetime' THEN
    if(storage = 'time', timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01', to_timestamp_ntz(value)) / 86400,
       unix_date(day)) END"""


def compute_paired_counts(
    df: DataFrame,
    value: Column,
    is_current: Column,
    by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Count each non-null value in the baseline and current samples, weighted by the ``weight`` column if given."""
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = df.groupBy(*by, value.alias("value")).agg(
        F.sum(F.when(is_current, 0).otherwise(row_weight)).alias("n_baseline"),
        F.sum(F.when(is_current, row_weight).otherwise(0)).alias("n_current"),
    )
    return counts.filter("value IS NOT NULL")


def with_cumulative_distributions(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the cumulative counts used by numeric PSI and the KS test, dropping groups where either sample is empty."""
    return running_totals(counts, ["value"], _COUNT_COLUMNS, by).filter(
        "n_baseline_total > 0 AND n_current_total > 0"
    )


def psi_term(current_share: Column, baseline_share: Column) -> Column:
    """Return one bin's contribution to the PSI. A bin that is empty in both samples contributes zero."""
    current, baseline = (
        F.greatest(share, F.lit(SHARE_FLOOR))
        for share in (current_share, baseline_share)
    )
    return (current - baseline) * F.log(current / baseline)


def psi_label(psi: Column) -> Column:
    """Classify a PSI value as ``no_drift``, ``moderate_drift`` or ``severe_drift``."""
    return (
        F.when(psi < MODERATE_PSI_THRESHOLD, "no_drift")
        .when(psi < SEVERE_PSI_THRESHOLD, "moderate_drift")
        .otherwise("severe_drift")
    )


def compute_categorical_psi(
    counts: DataFrame, by: Sequence[str], max_groups: int | None = None
) -> DataFrame:
    """Compute the PSI with one bin per value, for groups that have values in both samples.

    ``max_groups`` is an optional upper bound on the number of groups, used only as a performance hint.
    """
    totals = counts.groupBy(*by).agg(
        *[F.sum(column).alias(f"{column}_total") for column in _COUNT_COLUMNS]
    )
    with_totals = join_lookup(counts, totals, by, max_keys=max_groups)
    return _sum_psi_terms(
        with_totals.filter("n_baseline_total > 0 AND n_current_total > 0"), by
    )


def compute_numeric_psi(
    cumulative_counts: DataFrame,
    by: Sequence[str],
    bins: int = 10,
    max_groups: int | None = None,
) -> DataFrame:
    """Compute the PSI over left-closed bins at exact baseline quantiles, from ``with_cumulative_distributions`` output."""
    edges = [
        quantile_from_cumulative_counts("value", "n_baseline", probability)
        for probability in equal_frequency_probabilities(bins)
    ]
    with_edges = join_lookup(
        cumulative_counts,
        cumulative_counts.groupBy(*by).agg(F.array(*edges).alias("edges")),
        by,
        max_keys=max_groups,
    )
    per_bin = with_edges.groupBy(
        *by,
        "n_baseline_total",
        "n_current_total",
        bin_index(F.col("value"), F.col("edges")),
    )
    return _sum_psi_terms(
        per_bin.agg(*[F.sum(column).alias(column) for column in _COUNT_COLUMNS]), by
    )


def _sum_psi_terms(bin_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    term = psi_term(
        F.expr("n_current / n_current_total"), F.expr("n_baseline / n_baseline_total")
    )
    return bin_counts.groupBy(*by).agg(F.sum(term).alias("psi"))


def kolmogorov_smirnov_test(
    cumulative_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the two-sample KS statistic and its asymptotic p-value from ``with_cumulative_distributions`` output."""
    ks_stats = cumulative_counts.groupBy(*by).agg(
        *[F.max(f"{column}_total").alias(column) for column in _COUNT_COLUMNS],
        F.expr(
            "max(abs(n_baseline_running / n_baseline_total - n_current_running / n_current_total)) AS ks_stat"
        ),
    )
    scaled_stat = F.expr(
        "ks_stat * sqrt(double(n_baseline) * n_current / (n_baseline + n_current))"
    )
    return ks_stats.withColumn("p_value", kolmogorov_tail(scaled_stat))


def build_drift_report(
    current: DataFrame, baseline: DataFrame, bins: int = 10
) -> DataFrame:
    """Report drift for each column common to two cleaned tables, choosing the metric by its inferred type.

    Each table is scanned once to compute value counts. A column whose type has changed gets a PSI of 1.
    """
    spark, by = current.sparkSession, ["column_name"]
    common_columns = [name for name in current.columns if name in baseline.columns]
    if not common_columns:
        raise ValueError("The two tables have no column in common")
    samples = {"current": current, "baseline": baseline}
    counts = {
        side: value_counts(df.drop(*set(df.columns) - set(common_columns)))
        for side, df in samples.items()
    }
    # After parsing, long values are only compared for equality, so store a hash instead.
    value_or_hash = F.expr("if(chars > 64, concat('#', sha2(value, 256)), value)")
    parsed_counts = checkpoint(
        with_readings(union_sources(counts, "side")).withColumn("value", value_or_hash)
    )
    column_types = _compare_types(parsed_counts, common_columns)
    comparable = parsed_counts.join(
        F.broadcast(column_types.filter("same_type").select(*by, "column_type")), by
    )
    is_current = F.col("side") == "current"

    def compute_numeric_metrics() -> DataFrame:
        cumulative_counts = checkpoint(
            with_cumulative_distributions(
                compute_paired_counts(
                    comparable, F.expr(_DRIFT_VALUE_SQL), is_current, by, "n"
                ),
                by,
            )
        )
        ks_stats = kolmogorov_smirnov_test(cumulative_counts, by).select(*by, "ks_stat")
        return compute_numeric_psi(
            cumulative_counts, by, bins, len(common_columns)
        ).join(ks_stats, by)

    def compute_categorical_metrics() -> DataFrame:
        categories = comparable.filter("column_type IN ('categorical', 'boolean')")
        return compute_categorical_psi(
            compute_paired_counts(categories, F.col("value"), is_current, by, "n"),
            by,
            len(common_columns),
        )

    numeric_metrics, categorical_metrics = run_concurrently(
        spark, [compute_numeric_metrics, compute_categorical_metrics]
    )
    report = column_types.join(
        numeric_metrics.unionByName(categorical_metrics, allowMissingColumns=True),
        by,
        "left",
    )
    psi = F.expr("if(same_type, coalesce(psi, 0D), 1D)")
    return report.select(
        "column_name",
        "column_type",
        psi.alias("psi"),
        psi_label(psi).alias("psi_label"),
        F.expr("if(column_type = 'numeric', ks_stat, NULL) AS ks_stat"),
        "n_current",
        "n_baseline",
    )


def _compare_types(parsed_counts: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return one row per column with its current type, whether the baseline type matches, and both row counts."""
    profiles = column_profiles(parsed_counts, ["side"]).select(
        "side", "column_name", "column_type", "n_rows"
    )
    profile_lookup = {
        (side, name): (column_type, n_rows)
        for side, name, column_type, n_rows in profiles.collect()
    }
    rows = []
    for name in column_names:
        current_type, n_current = profile_lookup.get(("current", name), ("empty", 0))
        baseline_type, n_baseline = profile_lookup.get(("baseline", name), ("empty", 0))
        rows.append(
            (name, current_type, current_type == baseline_type, n_current, n_baseline)
        )
    schema = "column_name string, column_type string, same_type boolean, n_current long, n_baseline long"
    return create_local_df(parsed_counts.sparkSession, rows, schema)
