"""Column functions for short numeric arrays. Use Arrow batches for large matrix operations instead."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column, quoted

NORM_FLOOR = 1e-8


def all_finite(vector: ColumnOrName) -> Column:
    """Return true if no element of a non-empty array is null, NaN or infinite."""
    vector = as_column(vector)
    # array_contains is null only when the array holds a null, and array_max ranks NaN above infinity.
    # Unlike higher-order functions, these support whole-stage code generation.
    has_no_nulls = F.array_contains(vector, float("inf")).isNotNull()
    return (
        has_no_nulls
        & (F.array_max(vector) < float("inf"))
        & (F.array_min(vector) > float("-inf"))
    )


def is_valid_vector(vector: ColumnOrName, length: int) -> Column:
    """Return true if the vector has exactly ``length`` elements, all finite."""
    return (F.size(as_column(vector)) == length) & all_finite(vector)


def vector_status(vector: ColumnOrName, length: int, allow_zero: bool = True) -> Column:
    """Return the vector's validation status: ``ok``, ``wrong_length``, ``not_finite`` or ``all_zero``."""
    vector = as_column(vector)
    status = F.when(~F.size(vector).eqNullSafe(length), "wrong_length").when(
        ~all_finite(vector), "not_finite"
    )
    if not allow_zero:
        status = status.when(
            (F.array_max(vector) == 0) & (F.array_min(vector) == 0), "all_zero"
        )
    return status.otherwise("ok")


def array_sum(vector: ColumnOrName) -> Column:
    """Sum the elements in double precision."""
    return F.aggregate(as_column(vector), F.lit(0.0), lambda acc, x: acc + x)


def l2_normalize(vector: ColumnOrName, floor: float = NORM_FLOOR) -> Column:
    """Divide the vector by its L2 norm, clamped to at least ``floor`` so that zero vectors stay zero."""
    double_vector = as_column(vector).cast("array<double>")
    return F.aggregate(
        double_vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda squared_norm: F.transform(
            double_vector, lambda x: x / F.greatest(F.sqrt(squared_norm), F.lit(floor))
        ),
    )


def require_unit_length(vector: ColumnOrName) -> Column:
    """Return the vector unchanged, failing the job if its L2 norm is not 1."""
    vector = as_column(vector)
    has_unit_norm = (
        F.abs(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x) - 1) < 1e-6
    )
    return F.when(has_unit_norm, vector).otherwise(
        F.raise_error("A vector is not of unit length")
    )


def argmax(vector: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    vector = as_column(vector)
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def log_sum_exp(logits: ColumnOrName) -> Column:
    """Compute ln(sum(exp(logits))) without overflow."""
    return F.array_max(as_column(logits)) + F.log(
        array_sum(_shifted_exp(as_column(logits)))
    )


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to class probabilities without overflow."""
    return normalize_weights(_shifted_exp(as_column(logits)))


def _shifted_exp(logits: Column) -> Column:
    return F.zip_with(
        logits,
        F.array_repeat(F.array_max(logits), F.size(logits)),
        lambda z, z_max: F.exp(z - z_max),
    )


def normalize_weights(weights: Column) -> Column:
    """Scale positive weights to sum to 1."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(weights, lambda x: x / total),
    )


def logistic(margin: Column) -> Column:
    """Compute the sigmoid, 1 / (1 + exp(-margin))."""
    return 1.0 / (1.0 + F.exp(-margin))


def linear_score(
    vector: str,
    weights: Sequence[float],
    intercept: float = 0.0,
    category_counts: Sequence[int] | None = None,
) -> Column:
    """Return ``intercept`` plus the dot product of the vector and constant ``weights``.

    An element with a positive entry in ``category_counts`` is a category index into that many weights; a negative
    index contributes 0. Looking up the weight directly avoids one-hot encoding.
    """
    weight_iter, terms = iter(weights), [f"{intercept}D"]
    for index, count in enumerate(category_counts or [0] * len(weights)):
        element = f"{quoted(vector)}[{index}]"
        weights_sql = ", ".join(f"{w}D" for w in islice(weight_iter, count or 1))
        terms.append(
            f"coalesce(get(array({weights_sql}), int({element})), 0)"
            if count
            else f"{weights_sql} * {element}"
        )
    # Sum pairwise to keep the expression tree shallow, even with many terms.
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    return F.expr(terms[0])
