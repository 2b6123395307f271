"""Exact quantiles that, unlike Spark's ``percentile``, never collect a group's values in a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.functions.cells import finite_or_null, is_finite
from threshfold.functions.columns import as_column, quoted
from threshfold.operators.ordering import running_totals

# At this accuracy the sketch's relative rank error is at most 0.1%, so given at least _SKETCH_ACCURACY values,
# these two approximate quantiles are guaranteed to bracket the median.
_SKETCH_ACCURACY = 1000
_MEDIAN_BRACKET_PROBABILITIES = [0.49, 0.51]


def equal_frequency_probabilities(bins: int) -> list[float]:
    """Return the interior probabilities that divide a distribution into ``bins`` equal-frequency bins."""
    return [i / bins for i in range(1, bins)]


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` into ``column_name`` and ``value`` rows, keeping only finite values."""
    wide_df = df.select(
        *by, *[as_column(name).cast("double").alias(name) for name in columns]
    )
    return wide_df.unpivot(
        list(by), list(map(quoted, columns)), "column_name", "value"
    ).filter(is_finite("value"))


def compute_exact_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute a ``quantiles`` array over each group's finite values, using ``weight`` as a frequency weight."""
    grouped = df.filter(is_finite(value)).groupBy(
        *by, F.col(value).cast("double").alias("_value")
    )
    counts_df = grouped.agg((F.sum(weight) if weight else F.count("*")).alias("_count"))
    cumulative_df = running_totals(counts_df, ["_value"], ["_count"], by)
    quantiles = [
        quantile_from_cumulative_counts("_value", "_count", probability)
        for probability in probabilities
    ]
    return cumulative_df.groupBy(*by).agg(F.array(*quantiles).alias("quantiles"))


def quantile_from_cumulative_counts(
    value: str, count: str, probability: float
) -> Column:
    """Build an aggregate expression that computes one quantile from value counts and their running totals.

    Interpolates linearly at position ``probability * (n - 1)``. The position is kept as an integer ratio,
    so a quantile that lands on a data value equals it exactly. A quantile between two values is
    interpolated from the nearer one, as in numpy, and is not rounded.
    """
    ratio = Fraction(probability).limit_denominator(100_000)
    scaled_position = f"({count}_total - 1) * {ratio.numerator}"
    lower_index = f"({scaled_position}) div {ratio.denominator}"
    lower = f"min(if({count}_running > {lower_index}, {value}, NULL))"
    upper = f"min(if({count}_running > least({lower_index} + 1, {count}_total - 1), {value}, NULL))"
    fraction = f"max(({scaled_position}) % {ratio.denominator}) / {ratio.denominator}"
    from_lower = f"{lower} + ({upper} - {lower}) * ({fraction})"
    from_upper = f"{upper} - ({upper} - {lower}) * (1 - {fraction})"
    return F.expr(
        f"CASE WHEN {fraction} = 0 THEN {lower} WHEN {fraction} < 0.5 THEN {from_lower} ELSE {from_upper} END"
    )


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's finite values, or 0 if the column has none."""
    medians = dict.fromkeys(columns, 0.0)
    if columns:
        long_df = unpivot_numeric_columns(_clip_around_median(df, columns), columns)
        medians_df = compute_exact_quantiles(long_df, "value", [0.5], ["column_name"])
        medians.update(
            {row.column_name: row.quantiles[0] for row in medians_df.collect()}
        )
    return medians


def _clip_around_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip each column to a narrow range around its median, preserving it with fewer distinct values to sort."""
    finite_df = df.select(
        *[
            finite_or_null(as_column(name).cast("double")).alias(name)
            for name in columns
        ]
    )
    values = list(map(as_column, columns))
    clipped = []
    bound_exprs = [
        F.when(F.count(x) >= _SKETCH_ACCURACY, _approx_median_bounds(x)) for x in values
    ]
    for name, value, bounds in zip(
        columns, values, finite_df.agg(*bound_exprs).first()
    ):
        if bounds:
            value = (
                F.when(value < bounds[0], bounds[0])
                .when(value > bounds[1], bounds[1])
                .otherwise(value)
            )
        clipped.append(value.alias(name))
    return finite_df.select(*clipped)


def _approx_median_bounds(value: Column) -> Column:
    return F.percentile_approx(value, _MEDIAN_BRACKET_PROBABILITIES, _SKETCH_ACCURACY)


def bin_index(value: Column, edges: Column, right_closed: bool = False) -> Column:
    """Return the zero-based bin of ``value`` given interior ``edges``. Bins are left-closed unless ``right_closed``."""
    return F.size(
        F.filter(edges, lambda edge: edge < value if right_closed else edge <= value)
    )
