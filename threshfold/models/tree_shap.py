"""Exact Shapley values for tree models (TreeSHAP; Lundberg et al. 2020), computed per leaf.

A tree's output is a sum over its leaves, and a leaf contributes only if a row satisfies every split condition on its
path. For a given leaf, a row therefore reduces to its *pattern*: a bitmask of the path features on which it fails a
condition. Shapley values are computed in closed form once per leaf and pattern, then looked up for each row.

Absent features are handled in one of two ways:

- Path-dependent (default): follow both branches, weighted by their training row counts. This needs only the model.
- Interventional (with a background table): take absent features jointly from each background row. Spark counts the
  background patterns at each leaf, so the background is never sampled, collected, or joined with the rows to explain.
  The values are linear in these counts, so when long paths have many patterns they are partitioned across tree
  replicas. The cost per leaf is the product of both sides' pattern counts, each at most 2 ** k for k path features.

Rows and trees are cross joined in tiles of bounded size, so neither has to fit on one machine. The cost is
O(rows * leaves), which ``grid_shap`` avoids when a background is given and the model has few inputs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.polynomial.legendre import leggauss
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import quoted
from threshfold.models.grid_shap import compute_grid_shap_partials, try_build_grid
from threshfold.models.node_table import TILE_NODES, Pieces, TreeModel, as_bundles
from threshfold.models.trees import LEAF
from threshfold.operators.batches import to_matrix
from threshfold.operators.joins import join_materialized_lookup
from threshfold.operators.tiles import (
    PARTIALS_SCHEMA,
    map_cross_tiles,
    materialize_distinct_vectors,
    build_tile_partials,
    with_summed_partials,
)
from threshfold.scratch import checkpoint

TILE_ROWS = 1 << 14
# A pattern uses one bit per distinct feature on a path.
MAX_PATH_FEATURES = 63
# Approximate limits on the number of background patterns per leaf replica and per task.
MAX_PATTERNS_PER_LEAF = 1 << 8
MAX_PATTERNS_PER_TILE = 1 << 23

# Up to this many path features, enumerating all patterns is cheaper than deduplicating the observed ones.
_SMALL_PATH_FEATURES = 6
_SMALL_MODEL_NODES = 1 << 12
_SUBTREE_KEY = ["tree_no", "piece_no"]
_LEAF_KEY = [*_SUBTREE_KEY, "node_no"]


def compute_tree_shapley_values(
    df: DataFrame,
    model: TreeModel,
    background: DataFrame | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``prediction``, ``base_value`` and ``attributions`` array for each row and ``output_no``.

    ``df`` and ``background`` must contain the model's input array, with finite values. The attributions, one per input,
    sum to the prediction minus the base value. Duplicate inputs are explained once. An empty background is ignored.
    """
    nodes = model.nodes(df.sparkSession)
    n_inputs = model.n_inputs
    rows = materialize_distinct_vectors(df, model.source)
    if background is None or background.isEmpty():
        partials = map_cross_tiles(
            rows,
            as_bundles(nodes),
            _explain_tile,
            PARTIALS_SCHEMA,
            tile_rows,
            TILE_NODES,
        )
    elif grid := try_build_grid(nodes, n_inputs):
        partials = compute_grid_shap_partials(
            rows,
            materialize_distinct_vectors(background, model.source),
            model,
            nodes,
            grid,
        )
    else:
        counts = _count_background_patterns(
            nodes,
            materialize_distinct_vectors(background, model.source),
            n_inputs,
            4 * tile_rows,
        )
        nodes = _replicate_subtrees_with_patterns(nodes, counts)
        patterns_per_node = (
            nodes.selectExpr("avg(nvl(array_size(patterns), 0))").first()[0] or 1
        )
        tile_nodes = min(
            TILE_NODES, math.ceil(MAX_PATTERNS_PER_TILE / patterns_per_node)
        )
        partials = map_cross_tiles(
            rows,
            as_bundles(nodes),
            _explain_tile,
            PARTIALS_SCHEMA,
            tile_rows,
            tile_nodes,
        )
    width = n_inputs + 2
    summed = with_summed_partials(df, model.source, partials, "_sums")
    return summed.selectExpr(
        "*", f"explode(sequence(0, int(size(_sums) / {width}) - 1)) AS output_no"
    ).selectExpr(
        *map(quoted, df.columns),
        "output_no",
        f"_sums[output_no * {width} + {n_inputs}] AS prediction",
        f"_sums[output_no * {width} + {n_inputs + 1}] AS base_value",
        f"slice(_sums, output_no * {width} + 1, {n_inputs}) AS attributions",
    )


def _count_background_patterns(
    nodes: DataFrame, background: DataFrame, n_inputs: int, tile_rows: int
) -> DataFrame:
    """Return the background row count ``n`` for each leaf and ``pattern``."""
    tile_nodes = TILE_NODES
    if n_inputs > _SMALL_PATH_FEATURES:
        max_path_features, max_subtree_size = _get_max_path_features_and_subtree_size(
            nodes, n_inputs
        )
        if max_path_features > _SMALL_PATH_FEATURES:
            # Shrink the tiles to bound their output: every row may have a distinct pattern at every leaf.
            tile_nodes = max(max_subtree_size, _SMALL_MODEL_NODES)
            if tile_nodes << max_path_features > MAX_PATTERNS_PER_TILE:
                tile_rows = min(
                    tile_rows, math.ceil(MAX_PATTERNS_PER_TILE / tile_nodes)
                )
    schema = "tree_no long, piece_no long, node_no long, pattern long, n double"
    counts = map_cross_tiles(
        background,
        as_bundles(nodes),
        _count_tile_patterns,
        schema,
        tile_rows,
        tile_nodes,
    )
    return checkpoint(counts.groupBy(*_LEAF_KEY, "pattern").agg(F.sum("n").alias("n")))


def _get_max_path_features_and_subtree_size(
    nodes: DataFrame, n_inputs: int
) -> tuple[int, int]:
    """Return the maximum number of distinct features on a path and the maximum number of nodes in a subtree."""

    def measure_subtree(subtree: pa.Table) -> pa.Table:
        paths = _iter_leaf_paths(Pieces(subtree), np.empty((0, n_inputs)))
        return pa.table(
            {
                "width": [
                    max(
                        (len(cover_fractions) for _, cover_fractions, _ in paths),
                        default=0,
                    )
                ],
                "size": [len(subtree)],
            }
        )

    subtree_stats = nodes.groupBy(*_SUBTREE_KEY).applyInArrow(
        measure_subtree, "width long, size long"
    )
    return tuple(
        subtree_stats.selectExpr("nvl(max(width), 0)", "nvl(max(size), 0)").first()
    )


def _replicate_subtrees_with_patterns(nodes: DataFrame, counts: DataFrame) -> DataFrame:
    """Replicate each subtree so that every leaf holds a bounded list of background ``patterns``.

    Patterns are hash-partitioned across the replicas. Each leaf value is scaled by the fraction of background rows that
    its patterns cover, so the replicas sum to the original subtree.
    """
    leaf_stats = counts.groupBy(*_LEAF_KEY).agg(
        F.count("*").alias("n_patterns"), F.sum("n").alias("n_rows")
    )
    n_replicas = F.ceil(
        F.greatest(
            F.max("n_patterns") / MAX_PATTERNS_PER_LEAF,
            F.sum("n_patterns") / MAX_PATTERNS_PER_TILE,
        )
    )
    subtree_stats = checkpoint(
        leaf_stats.groupBy(*_SUBTREE_KEY).agg(
            n_replicas.alias("n_copies"), F.max("n_rows").alias("n_rows")
        )
    )
    bucketed = join_materialized_lookup(counts, subtree_stats, _SUBTREE_KEY).withColumn(
        "copy_no", F.pmod(F.xxhash64("pattern"), "n_copies")
    )
    pattern_lists = bucketed.groupBy(*_LEAF_KEY, "copy_no").agg(
        F.expr("sort_array(collect_list(struct(pattern, n))) AS patterns"),
        F.expr("sum(n) / max(n_rows) AS share"),
    )
    replicas = join_materialized_lookup(nodes, subtree_stats, _SUBTREE_KEY, "left")
    replicas = replicas.selectExpr(
        "*", "explode(sequence(0, nvl(n_copies, 1) - 1)) AS copy_no"
    )
    column_exprs = {
        "piece_no": "shiftleft(piece_no, 32) + copy_no",
        "value": "transform(value, v -> v * nvl(share, 0))",
    }
    replicas = replicas.join(pattern_lists, [*_LEAF_KEY, "copy_no"], "left")
    replicas = replicas.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return checkpoint(replicas.select(*nodes.columns, "patterns"))


def _iter_leaf_paths(
    subtrees: Pieces, inputs: np.ndarray
) -> Iterator[tuple[int, dict[int, float], np.ndarray]]:
    """Yield each nonzero leaf, the cover fractions of its path features, and every row's pattern over those features.

    A feature's cover fraction is the product, over its splits, of the fraction of training rows that followed the path.
    """
    columns = np.ascontiguousarray(inputs.T)
    has_value = subtrees.value.any(axis=1).tolist()
    arrays = (
        subtrees.feature,
        subtrees.low,
        subtrees.high,
        subtrees.left,
        subtrees.cover,
    )
    features, low, high, left, cover = (array.tolist() for array in arrays)
    stack = [
        (root, {}, np.zeros(len(inputs), np.uint8)) for root in subtrees.roots.tolist()
    ]
    while stack:
        node, cover_fractions, row_patterns = stack.pop()
        if (feature := features[node]) == LEAF:
            if has_value[node]:
                yield node, cover_fractions, row_patterns
            continue
        bit_index = list(cover_fractions | {feature: None}).index(feature)
        if bit_index >= MAX_PATH_FEATURES:
            raise ValueError(
                f"A path tests more than {MAX_PATH_FEATURES} different features"
            )
        bit = np.min_scalar_type(1 << bit_index).type(1 << bit_index)
        column = columns[feature]
        went_left = ((low[node] <= column) & (column <= high[node])).view(
            np.uint8
        ) * bit
        for child, failed_mask in (
            (left[node], went_left ^ bit),
            (left[node] + 1, went_left),
        ):
            fraction = cover_fractions.get(feature, 1.0) * cover[child] / cover[node]
            stack.append(
                (
                    child,
                    cover_fractions | {feature: fraction},
                    row_patterns | failed_mask,
                )
            )


def _deduplicate_patterns(
    row_patterns: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct patterns covering ``row_patterns`` (all possible ones for short paths) and each row's index."""
    if n_features <= _SMALL_PATH_FEATURES:
        return np.arange(1 << n_features), row_patterns.astype(np.intp)
    return np.unique(row_patterns.astype(np.int64), return_inverse=True)


def _count_tile_patterns(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    subtrees = Pieces(nodes)
    weights = rows["n_rows"].to_numpy().astype(float)
    leaf_counts = [np.zeros((3, 0), np.int64)]
    for leaf, cover_fractions, row_patterns in _iter_leaf_paths(
        subtrees, to_matrix(rows["id"])
    ):
        patterns, pattern_indices = _deduplicate_patterns(
            row_patterns, len(cover_fractions)
        )
        counts = np.bincount(pattern_indices, weights).astype(np.int64)
        (observed,) = counts.nonzero()
        leaf_counts.append(
            np.array(
                [np.full(len(observed), leaf), patterns[observed], counts[observed]]
            )
        )
    leaves, patterns, counts = np.hstack(leaf_counts)
    table = subtrees.table.select(_LEAF_KEY).take(leaves)
    return table.append_column("pattern", pa.array(patterns)).append_column(
        "n", pa.array(counts.astype(float))
    )


def _explain_tile(rows: pa.Table, nodes: pa.Table) -> pa.Table:
    """Compute this tile's partial sums of the attributions, prediction and base value for each row and output."""
    subtrees = Pieces(nodes)
    inputs = to_matrix(rows["id"])
    n_inputs = inputs.shape[1]
    game = (
        _InterventionalGame if "patterns" in nodes.column_names else _PathDependentGame
    )(subtrees)
    totals = np.zeros((n_inputs + 2, subtrees.value.shape[1], len(inputs)))
    base_value = 0
    for leaf, cover_fractions, row_patterns in _iter_leaf_paths(subtrees, inputs):
        patterns, pattern_indices = _deduplicate_patterns(
            row_patterns, len(cover_fractions)
        )
        (weights, leaf_probability), value = (
            game.shapley_values(leaf, cover_fractions, patterns),
            subtrees.value[leaf],
        )
        (outputs,), base_value = value.nonzero(), base_value + leaf_probability * value
        output_slice = slice(outputs[0], outputs[-1] + 1)
        for index, pattern_weights in zip(
            [*cover_fractions, n_inputs], [*weights.T, (patterns == 0) * 1.0]
        ):
            totals[index, output_slice] += value[
                output_slice, None
            ] * pattern_weights.take(pattern_indices, mode="clip")
    totals[-1] = np.reshape(base_value, (-1, 1))
    return build_tile_partials(rows, nodes, totals.T.reshape(len(inputs), -1))


def _unpack_bits(patterns: np.ndarray, n_features: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(n_features) & 1).astype(float)


class _PathDependentGame:
    """Value a coalition as the probability of reaching the leaf when absent features pass with their cover fraction.

    This value has one factor per feature, so a Shapley value is a line integral from the cover fractions to the row's
    0/1 pass indicators (Owen 1972). The integrand is a polynomial, for which Gauss-Legendre quadrature is exact.
    """

    def __init__(self, subtrees: Pieces) -> None:
        max_path_features = min(MAX_PATH_FEATURES, subtrees.feature.max() + 1)
        self.rules = [
            leggauss(n_points) for n_points in range(1, max_path_features // 2 + 2)
        ]

    def shapley_values(
        self, leaf: int, cover_fractions: dict[int, float], patterns: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the Shapley values by pattern and feature, and the value of the empty coalition."""
        (points, weights), fractions = self.rules[len(cover_fractions) // 2], np.array(
            list(cover_fractions.values())
        )
        delta = 1 - _unpack_bits(patterns, len(cover_fractions)) - fractions
        factors = fractions[:, None] + delta[:, :, None] * (points + 1) / 2
        leave_one_out_products = factors.prod(axis=1, keepdims=True) / np.maximum(
            factors, np.finfo(float).tiny
        )
        return delta * (leave_one_out_products @ weights) / 2, fractions.prod()


class _InterventionalGame:
    """Value a coalition as the fraction of background rows that reach the leaf with its features from the explained row.

    A background row reaches the leaf if the coalition contains every feature it fails (required) and none that the
    explained row fails (excluded). In a permutation, a required feature is pivotal if it is the last required one and
    precedes all excluded ones. An excluded feature is pivotal if it is the first excluded one and follows all required
    ones.
    """

    def __init__(self, subtrees: Pieces) -> None:
        pattern_lists = subtrees.table["patterns"].combine_chunks()
        self.offsets = pattern_lists.offsets.to_numpy()
        self.patterns, self.counts = (
            pattern_lists.values.field(name).to_numpy() for name in ("pattern", "n")
        )
        sizes = range(MAX_PATH_FEATURES + 1)
        # between[a, b] is the probability that a random permutation puts a feature after `a` given features and before `b` others.
        self.between = np.array(
            [[1 / ((a + b + 1) * math.comb(a + b, a)) for b in sizes] for a in sizes]
        )

    def shapley_values(
        self, leaf: int, cover_fractions: dict[int, float], patterns: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the Shapley values by pattern and feature, and the value of the empty coalition."""
        leaf_slice = slice(self.offsets[leaf], self.offsets[leaf + 1])
        background_patterns = self.patterns[leaf_slice]
        frequencies = self.counts[leaf_slice] / self.counts[leaf_slice].sum()
        n_required = np.bitwise_count(background_patterns).astype(int)
        n_excluded = np.bitwise_count(patterns).astype(int)[:, None]
        reachable_weights = (patterns[:, None] & background_patterns == 0) * frequencies
        gains = (
            reachable_weights * self.between[n_required - 1, n_excluded]
        ) @ _unpack_bits(background_patterns, len(cover_fractions))
        losses = (reachable_weights * self.between[n_required, n_excluded - 1]).sum(
            axis=1, keepdims=True
        )
        return (
            gains - losses * _unpack_bits(patterns, len(cover_fractions)),
            frequencies[background_patterns == 0].sum(),
        )
