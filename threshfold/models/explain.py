"""Feature attribution with Shapley values."""

import math
from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshfold.frames import create_local_df, repartition_by_keys
from threshfold.functions.columns import ColumnOrName, nested_literal, quoted
from threshfold.functions.randomness import DEFAULT_SEED
from threshfold.models.blends import Blender
from threshfold.models.scoring import MatrixFunction, apply_to_vectors
from threshfold.operators.batches import to_list_array, to_matrix
from threshfold.operators.joins import join_lookup
from threshfold.operators.splits import sample_random_rows
from threshfold.operators.tiles import (
    PARTIALS_SCHEMA,
    map_cross_tiles,
    materialize_distinct_vectors,
    choose_task_count,
    build_tile_partials,
    with_summed_partials,
)

DEFAULT_TOLERANCE = 0.03
DEFAULT_PERMUTATIONS = 128

_PROBE_CELLS = 1 << 18
_TILE_ROWS = 2048
_MATRIX_TYPE = "array<array<double>>"


def compute_linear_attributions(
    df: DataFrame,
    vector_col: str,
    weights: Sequence[Sequence[float]],
    intercepts: Sequence[float],
) -> DataFrame:
    """Compute ``weight * (feature - mean)`` for each row, ``class_no`` and ``feature_no``.

    These are the exact Shapley values of a linear model. Together with the class's ``base_value`` they sum to its logit.
    """
    means = [
        mean or 0.0
        for mean in df.agg(
            *[F.avg(F.get(vector_col, j)) for j in range(len(weights[0]))]
        ).first()
    ]
    terms = [
        {
            "class_no": k,
            "feature_no": j + 1,
            "base_value": bias + np.dot(row, means),
            "_weight": w,
            "_mean": means[j],
        }
        for k, (row, bias) in enumerate(zip(weights, intercepts))
        for j, w in enumerate(row)
    ]
    schema = "array<struct<class_no:int,feature_no:int,base_value:double,_weight:double,_mean:double>>"
    attribution = F.col("_weight") * (
        F.element_at(vector_col, F.col("feature_no")) - F.col("_mean")
    )
    exploded_df = df.select("*", F.inline(nested_literal(terms, schema))).withColumn(
        "attribution", attribution
    )
    return exploded_df.drop(vector_col, "_weight", "_mean")


def required_background_size(tolerance: float) -> int:
    """Return the sample size that bounds the standard error of a mean by ``tolerance`` times the value range."""
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    return math.ceil((0.5 / tolerance) ** 2)


def shapley_values(
    df: DataFrame,
    key: Sequence[str],
    vector_col: str,
    predict: MatrixFunction,
    tolerance: float = DEFAULT_TOLERANCE,
    orderings: int = DEFAULT_PERMUTATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the ``attribution`` per row and ``feature_no`` for any function mapping a matrix to one value per row.

    Features outside a coalition are imputed jointly from a random sample of ``df``, sized by
    ``required_background_size``. A ``tolerance`` of 0 uses all rows in a tiled cross join, at a cost quadratic in the
    row count. Attributions always sum to ``prediction`` minus ``base_value``.
    """
    background = _sample_background(df, key, vector_col, tolerance, seed)
    masks, weights = _build_coalitions(background.shape[1], orderings, seed)

    def explain_batch(
        batch: pa.Array, background_rows: np.ndarray, row_weights: np.ndarray
    ) -> np.ndarray:
        """Return the base value, prediction and attributions, or their partial sums for a subset of the background."""
        rows = to_matrix(batch)
        values = np.empty((len(rows), len(masks)))
        values[:, 0], values[:, -1] = predict(background_rows) @ row_weights, predict(
            rows
        ) * math.fsum(row_weights)
        chunk_size = max(1, _PROBE_CELLS // background_rows.size)
        for start in range(0, len(rows), chunk_size):
            chunk = rows[start : start + chunk_size, None]
            for index, mask in enumerate(masks[1:-1], 1):
                masked_rows = np.where(mask, chunk, background_rows).reshape(
                    -1, len(mask)
                )
                values[start : start + chunk_size, index] = (
                    np.reshape(predict(masked_rows), (len(chunk), -1)) * row_weights
                ).sum(axis=1)
        return np.column_stack([values[:, 0], values[:, -1], values @ weights])

    if tolerance:
        uniform_weights = np.full(len(background), 1 / len(background))

        def explain_with_sample(batch: pa.Array) -> pa.Array:
            return to_list_array(explain_batch(batch, background, uniform_weights))

        result = F.arrow_udf(explain_with_sample, "array<double>")(vector_col)
        return _unpack_attributions(df.select(*key, result.alias("_result")), key)

    n_rows = df.count()
    vectors_df = materialize_distinct_vectors(df, vector_col)

    def explain_tile(rows: pa.Table, background_rows: pa.Table) -> pa.Table:
        partials = explain_batch(
            rows["id"],
            to_matrix(background_rows["id"]),
            background_rows["n_rows"].to_numpy() / n_rows,
        )
        return build_tile_partials(rows, background_rows, partials)

    partials_df = map_cross_tiles(
        vectors_df, vectors_df, explain_tile, PARTIALS_SCHEMA, _TILE_ROWS, _TILE_ROWS
    )
    return _unpack_attributions(
        with_summed_partials(
            df.select(*key, vector_col), vector_col, partials_df, "_result"
        ),
        key,
    )


def compute_model_shapley_values(
    df: DataFrame,
    key: Sequence[str],
    vector_col: str,
    model: Transformer,
    outputs: ColumnOrName,
    background_df: DataFrame | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
    orderings: int = DEFAULT_PERMUTATIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute Shapley values for the ``outputs`` array of a fitted Spark model that reads the ``vector_col`` array.

    Returns ``prediction``, ``base_value`` and the ``attributions`` array per row and ``output_no``. Features outside a
    coalition are imputed from ``background_df``, or from ``df`` if it is missing or empty. A ``tolerance`` of 0 uses
    all background rows, cross joined in blocks. Masked rows are generated, scored and summed within one stage. They
    are not needed for the ``probabilities`` of a classifier with a ``Blender``, where all pairs of input and sampled
    background rows are scored with matrix operations.
    """
    background_df = (
        df if background_df is None or background_df.isEmpty() else background_df
    )
    sample = _sample_background(background_df, key, vector_col, tolerance, seed)
    masks, weights = _build_coalitions(sample.shape[1], orderings, seed)
    if tolerance:
        sample_rows = [] if df.isEmpty() else zip(sample.tolist())
        reference_df = create_local_df(
            df.sparkSession, sample_rows, f"{quoted(vector_col)} array<double>"
        )
        n_background = len(sample)
        rows = df.select(*key, vector_col, F.lit(0).alias("_block"))
        block = nested_literal(sample.tolist(), _MATRIX_TYPE)
    else:
        reference_df = background_df.select(*key, vector_col)
        n_background = max(1, background_df.count())
        rows = _cross_join_background_blocks(
            df.select(*key, vector_col), reference_df, key, vector_col, n_background
        )
        block = F.col("_others")
    means_df = (
        model.transform(reference_df)
        .select(F.posexplode(outputs))
        .groupBy("pos")
        .avg("col")
    )
    base_values = [mean for _, mean in sorted(means_df.collect())] or [0.0]

    features = range(sample.shape[1])
    can_blend = tolerance and isinstance(outputs, str) and outputs == "probabilities"
    if (
        can_blend
        and (blender := Blender.of(model, vector_col, len(features)))
        and not reference_df.isEmpty()
    ):
        terms_df = _evaluate_coalitions_by_blending(
            df.select(*key, vector_col),
            vector_col,
            model,
            blender,
            reference_df,
            masks,
            weights,
        )
    else:
        terms_df = _evaluate_coalitions_by_scoring(
            rows, key, vector_col, model, outputs, block, n_background, masks, weights
        )
    sum_cols = ["prediction", *[f"_sum{j}" for j in features]]
    sums_df = terms_df.groupBy(*key, "output_no").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    base_value = nested_literal(base_values, "array<double>")[F.col("output_no")]
    attributions = F.array(
        *[F.col(f"_sum{j}") + base_value * weights[0, j] for j in features]
    )
    return sums_df.select(
        *key,
        "output_no",
        "prediction",
        base_value.alias("base_value"),
        attributions.alias("attributions"),
    )


def _evaluate_coalitions_by_blending(
    df: DataFrame,
    vector_col: str,
    model: Transformer,
    blender: Blender,
    background_df: DataFrame,
    masks: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Return the ``prediction`` and each feature's weighted ``_sum`` of coalition values, per row and ``output_no``."""
    background, probabilities = map(
        np.array,
        zip(*model.transform(background_df).select("coded", "probabilities").collect()),
    )
    n_classes = probabilities.shape[1]
    n_features = background.shape[1]

    def sum_coalition_values(encoded: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(encoded), n_classes, n_features))
        for mask, coalition_weights in zip(masks[1:-1], weights[1:-1]):
            sums += (
                blender.worths(encoded, background, mask)[:, :, None]
                * coalition_weights
            )
        return sums

    # Deduplicate so each vector is explained once. The join key is a copy, since the model may overwrite the column.
    scored_df = model.transform(
        repartition_by_keys(df.select(vector_col), vector_col)
        .distinct()
        .withColumn("_vector", F.col(vector_col))
    )
    sums = apply_to_vectors(sum_coalition_values, "coded").alias("_sums")
    sums_df = scored_df.select(
        "_vector", F.col("probabilities").alias("_chances"), sums
    )
    joined_df = join_lookup(
        df.withColumn("_vector", F.col(vector_col)), sums_df, ["_vector"]
    )
    joined_df = joined_df.select(
        "*", F.posexplode("_chances").alias("output_no", "prediction")
    )
    terms = [
        F.expr(f"_sums[output_no * {n_features} + {j}]")
        + F.col("prediction") * weights[-1, j]
        for j in range(n_features)
    ]
    return joined_df.withColumns({f"_sum{j}": term for j, term in enumerate(terms)})


def _evaluate_coalitions_by_scoring(
    rows: DataFrame,
    key: Sequence[str],
    vector_col: str,
    model: Transformer,
    outputs: ColumnOrName,
    block: Column,
    n_background: int,
    masks: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Return the unaggregated terms of ``_evaluate_coalitions_by_blending`` for any model.

    Scores one masked row per coalition and background row in ``block``.
    """
    # The full coalition is scored once. Every other non-empty coalition is scored once per background row.
    sample_counts = [n_background] * (len(masks) - 2) + [1]
    coalitions = [
        {"_mask": m, "_weights": w, "_n": n}
        for m, w, n in zip(masks[1:].tolist(), weights[1:].tolist(), sample_counts)
    ]
    schema = "array<struct<_mask:array<boolean>,_weights:array<double>,_n:long>>"
    exploded_df = rows.select("*", F.inline(nested_literal(coalitions, schema))).filter(
        "_n > 1 OR _block = 0"
    )
    exploded_df = exploded_df.withColumn(
        "_other",
        F.explode(F.when(F.col("_n") > 1, block).otherwise(F.slice(block, 1, 1))),
    )
    features = range(masks.shape[1])
    masked_vector = F.array(
        *[
            F.expr(f"if(_mask[{j}], {quoted(vector_col)}[{j}], _other[{j}])")
            for j in features
        ]
    )
    scored_df = model.transform(exploded_df.withColumn(vector_col, masked_vector))
    values_df = scored_df.select(
        *key,
        "_mask",
        "_weights",
        "_n",
        F.posexplode_outer(outputs).alias("output_no", "_worth"),
    )
    terms = {f"_sum{j}": F.expr(f"_worth * _weights[{j}] / _n") for j in features}
    return values_df.withColumns(
        {"prediction": F.expr("if(array_min(_mask), _worth, 0)")} | terms
    )


def _cross_join_background_blocks(
    df: DataFrame,
    background_df: DataFrame,
    key: Sequence[str],
    vector_col: str,
    n_background: int,
) -> DataFrame:
    """Pair each row with every background ``_block``, with that block's vectors in ``_others``."""
    n_buckets, n_blocks = (
        math.ceil(max(n_rows, 1) / _TILE_ROWS) for n_rows in (df.count(), n_background)
    )
    key_hash = F.xxhash64(*key)
    join_keys = ["_piece", "_block"]
    blocks_df = background_df.groupBy(
        F.pmod(key_hash, F.lit(n_blocks)).alias("_block")
    ).agg(F.collect_list(vector_col).alias("_others"))
    blocks_df = blocks_df.selectExpr(
        "*", f"explode(sequence(0L, {n_buckets - 1})) AS _piece"
    )
    bucketed_df = df.withColumn("_piece", F.pmod(key_hash, F.lit(n_buckets)))
    bucketed_df = bucketed_df.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS _block"
    )
    return bucketed_df.repartition(
        choose_task_count(df, n_buckets * n_blocks), *join_keys
    ).join(blocks_df.hint("shuffle_hash"), join_keys)


def _unpack_attributions(explained_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Explode the ``_result`` array (base value, prediction, attributions) into one row per feature."""
    return explained_df.selectExpr(
        "*", "explode(sequence(1, size(_result) - 2)) AS feature_no"
    ).selectExpr(
        *map(quoted, key),
        "feature_no",
        "_result[1] AS prediction",
        "_result[feature_no + 1] AS attribution",
        "_result[0] AS base_value",
    )


def _sample_background(
    df: DataFrame, key: Sequence[str], vector_col: str, tolerance: float, seed: int
) -> np.ndarray:
    """Collect a random sample as a matrix. With a ``tolerance`` of 0, fetch only one row to get the feature count."""
    sample = sample_random_rows(
        df.select(*key, vector_col),
        key,
        required_background_size(tolerance) if tolerance else 1,
        seed,
    ).collect()
    return np.array([row[vector_col] for row in sample] or [[0.0]])


def _build_coalitions(
    n_features: int, orderings: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return coalition masks, ordered from empty to full, and the weights that map their values to attributions.

    Uses all feature permutations if there are at most ``orderings``, otherwise samples that many in antithetic pairs.
    """
    if math.factorial(n_features) <= orderings:
        perms = list(permutations(range(n_features)))
    else:
        rng = np.random.default_rng(seed)
        sampled_perms = [
            rng.permutation(n_features).tolist()
            for _ in range(math.ceil(orderings / 2))
        ]
        perms = sampled_perms + [perm[::-1] for perm in sampled_perms]
    weights: dict[frozenset, np.ndarray] = {}
    for perm in perms:
        for position, feature in enumerate(perm):
            for coalition, sign in ((perm[:position], -1), (perm[: position + 1], 1)):
                weights.setdefault(frozenset(coalition), np.zeros(n_features))[
                    feature
                ] += sign / len(perms)
    coalitions = sorted(weights, key=len)
    masks = [
        [feature in coalition for feature in range(n_features)]
        for coalition in coalitions
    ]
    return np.array(masks), np.array([weights[coalition] for coalition in coalitions])


def compute_feature_importance(
    attributions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean absolute attribution per feature, ranked from 1 within each group."""
    importance_df = attributions_df.groupBy(
        *group_cols, "feature_no", "base_value"
    ).agg(F.expr("avg(abs(attribution)) AS importance"))
    window = Window.partitionBy(*group_cols, "base_value").orderBy(
        F.desc("importance"), "feature_no"
    )
    rank = F.row_number().over(window).alias("importance_rank")
    return importance_df.select(
        *group_cols, "feature_no", "importance", "base_value", rank
    )


def compute_class_importance(explained_df: DataFrame) -> DataFrame:
    """Apply ``compute_feature_importance`` per ``class_no`` to a DataFrame with an ``attributions`` array."""
    per_feature_df = explained_df.select(
        "class_no",
        "base_value",
        F.posexplode("attributions").alias("place", "attribution"),
    )
    return compute_feature_importance(
        per_feature_df.withColumn("feature_no", F.col("place") + 1), ["class_no"]
    )
