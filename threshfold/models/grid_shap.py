"""Exact interventional Shapley values for tree models with few inputs, in time linear in leaves and rows.

Each leaf is an axis-aligned box on the grid of split thresholds. A leaf contributes to a coalition's value if the row
lies inside the box on the coalition's features, weighted by the fraction of background rows inside the box on all other
features. That fraction is read from a summed-area table (Crow 1984) of the background. Contributions are added at the
box corners in a second table, whose prefix sums give the coalition value of every cell. Rows are therefore never joined
to leaves, and table size depends on the grid rather than the row count.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import nested_literal
from threshfold.models.grid import Grid
from threshfold.models.node_table import (
    TILE_NODES,
    Pieces,
    TreeModel,
    node_parcels,
    unpack_pieces,
)
from threshfold.models.trees import LEAF
from threshfold.operators.batches import from_parcel, to_matrix, serialize_compressed
from threshfold.operators.tiles import choose_block_count, choose_task_count
from threshfold.scratch import checkpoint

# Each coalition needs its own summed-area tables, and the largest span all inputs but one.
MAX_INPUTS = 5
MAX_TABLE_CELLS = 1 << 24
# Approximate number of tree nodes whose leaves are processed by one task.
NODES_PER_TASK = 1 << 25

_CELL_BITS = 12


def try_build_grid(nodes_df: DataFrame, n_inputs: int) -> Grid | None:
    """Return a node table's grid if its leaves are boxes and its summed-area tables fit in a task, otherwise None."""
    grid = Grid.of(nodes_df, n_inputs) if 1 < n_inputs <= MAX_INPUTS else None
    if not grid or grid.has_ranges or max(grid.sizes) > 1 << _CELL_BITS:
        return None
    return grid if math.prod(sorted(grid.sizes)[1:]) <= MAX_TABLE_CELLS else None


def compute_grid_shap_partials(
    df: DataFrame,
    background_df: DataFrame,
    model: TreeModel,
    nodes_df: DataFrame,
    grid: Grid,
) -> DataFrame:
    """Return ``PARTIALS_SCHEMA`` rows holding the attributions, prediction and base value of each output in order.

    ``df`` and ``background_df`` are outputs of ``materialize_distinct_vectors``.
    """
    combined_df = (
        df.selectExpr("id", "0L AS n_rows")
        .union(background_df)
        .toDF(model.source, "n_rows")
    )
    scored_df = model.transform(combined_df).select(
        F.col(model.source).alias("id"), "n_rows", "margins"
    )
    scored_df = checkpoint(scored_df.withColumn("cell", _encode_cell_id(grid)))
    margins_by_output = scored_df.select("n_rows", F.posexplode("margins")).groupBy(
        "pos"
    )
    base_values = [
        base_value
        for _, base_value in sorted(
            margins_by_output.agg(F.expr("sum(col * n_rows) / sum(n_rows)")).collect()
        )
    ]
    n_inputs = len(grid.sizes)
    outputs = range(len(base_values))
    foreground_df = scored_df.filter("n_rows = 0")
    coalitions = F.inline(_enumerate_coalitions(n_inputs))
    exploded_df = foreground_df.select("*", coalitions).withColumn(
        "cell", F.expr("cell & mask")
    )
    values_df = _compute_coalition_values(
        scored_df.select("cell", "n_rows", coalitions), nodes_df, grid, len(base_values)
    )
    sum_exprs = [
        F.expr(f"sum(worths[{k}] * weights[{j}]) AS sum_{k}_{j}")
        for k in outputs
        for j in range(n_inputs)
    ]
    sums_df = (
        exploded_df.join(values_df, ["set_no", "cell"])
        .groupBy("id", "margins")
        .agg(*sum_exprs)
    )
    result_cols = []
    for k, base_value in enumerate(base_values):
        prediction = F.col("margins")[k]
        result_cols += [
            *(
                F.col(f"sum_{k}_{j}") + (prediction - base_value) / n_inputs
                for j in range(n_inputs)
            ),
            prediction,
            F.lit(base_value),
        ]
    return sums_df.select(
        "id",
        F.lit(0).cast("long").alias("part_no"),
        F.array(*result_cols).alias("part"),
    )


def _encode_cell_id(grid: Grid) -> Column:
    """Bit-pack the grid coordinates of the ``id`` vector into one long, using ``_CELL_BITS`` bits per input."""

    def pack_coordinates(vectors: pa.Array) -> pa.Array:
        coordinates = np.minimum(
            grid.cells(to_matrix(vectors).T).T, np.array(grid.sizes) - 1
        )
        return pa.array(coordinates @ (1 << _CELL_BITS * np.arange(len(grid.sizes))))

    return F.arrow_udf(pack_coordinates, "long")("id")


def _enumerate_coalitions(n_inputs: int) -> Column:
    """Return all coalitions except the empty and full ones, each with its cell id bitmask and Shapley weights."""
    coalitions = []
    for coalition_id in range(1, 2**n_inputs - 1):
        membership, size = [
            coalition_id >> j & 1 for j in range(n_inputs)
        ], coalition_id.bit_count()
        mask = sum(
            is_member * ((1 << _CELL_BITS) - 1) << _CELL_BITS * j
            for j, is_member in enumerate(membership)
        )
        weights = [
            (2 * is_member - 1) / n_inputs / math.comb(n_inputs - 1, size - is_member)
            for is_member in membership
        ]
        coalitions.append({"set_no": coalition_id, "mask": mask, "weights": weights})
    return nested_literal(
        coalitions, "array<struct<set_no:long,mask:long,weights:array<double>>>"
    )


def _compute_coalition_values(
    coalition_rows_df: DataFrame, nodes_df: DataFrame, grid: Grid, n_outputs: int
) -> DataFrame:
    """Compute ``worths``, the coalition value of each output, per ``set_no`` and ``cell``.

    Cells are projected onto the coalition's features, and only those containing a row to explain are returned.
    """
    n_nodes = nodes_df.count()
    n_coalitions = 2 ** len(grid.sizes) - 2
    n_buckets = choose_block_count(
        n_nodes, nodes_df.sparkSession.sparkContext.defaultParallelism, TILE_NODES
    )
    n_shards = n_outputs * math.ceil(n_nodes / NODES_PER_TASK)

    def serialize_leaf_boxes(serialized_nodes: pa.Table) -> pa.Table:
        subtrees = unpack_pieces(serialized_nodes)
        leaves, bounds = _compute_leaf_bounds(subtrees, grid)
        payloads = [
            serialize_compressed((bounds[:, :, value != 0], value[value != 0]))
            for value in subtrees.value[leaves].T
        ]
        shard_ids = (
            serialized_nodes["bundle"][0].as_py() * n_outputs + np.arange(n_outputs)
        ) % n_shards
        return pa.table({"lot": shard_ids, "parcel": payloads})

    bucketed_df = node_parcels(nodes_df).withColumn(
        "bundle", F.expr(f"pmod(xxhash64(tree_no, piece_no), {n_buckets})")
    )
    buckets = bucketed_df.repartition(
        choose_task_count(nodes_df, n_buckets), "bundle"
    ).groupBy("bundle")
    boxes_df = buckets.applyInArrow(serialize_leaf_boxes, "lot long, parcel binary")
    boxes_df = boxes_df.selectExpr(
        "*", f"explode(sequence(1L, {n_coalitions})) AS set_no"
    )
    # Group rows to explain by the coalition's features, and background rows by the remaining features.
    group_keys = (
        "set_no",
        F.expr("n_rows > 0"),
        F.expr("cell & if(n_rows > 0, ~mask, mask)").alias("cell"),
    )
    cells_df = coalition_rows_df.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_rows")
    )
    cells_df = cells_df.selectExpr(
        "set_no", "cell", "n_rows", f"explode(sequence(0L, {n_shards - 1})) AS lot"
    )
    task_id = F.expr(f"int(lot * {n_coalitions} + set_no - 1)")
    n_tasks = n_shards * n_coalitions
    task_cells_df, task_boxes_df = (
        df.withColumn("task", task_id).repartitionById(n_tasks, "task")
        for df in (cells_df, boxes_df)
    )
    cogrouped = task_cells_df.groupBy("task").cogroup(task_boxes_df.groupBy("task"))
    schema = "set_no long, cell long, lot long, worth double"
    partials_df = cogrouped.applyInArrow(
        lambda cells, boxes: _compute_partial_coalition_values(grid, cells, boxes),
        schema,
    )
    output_sums = [
        F.expr(f"sum(if(lot % {n_outputs} = {k}, worth, 0))") for k in range(n_outputs)
    ]
    return partials_df.groupBy("set_no", "cell").agg(
        F.array(*output_sums).alias("worths")
    )


def _compute_leaf_bounds(subtrees: Pieces, grid: Grid) -> tuple[np.ndarray, np.ndarray]:
    """Return the reachable leaves and their half-open ``[start, end)`` cell ranges, by input and leaf."""
    split_cells = np.zeros(len(subtrees.feature), np.int16)
    for feature, bin_edges in enumerate(grid.ends):
        split_cells[subtrees.feature == feature] = (
            np.searchsorted(bin_edges, subtrees.high[subtrees.feature == feature]) + 1
        )
    nodes = subtrees.roots
    bounds = np.zeros((2, len(grid.sizes), len(subtrees.roots)), np.int16)
    leaves_by_depth = []
    bounds[1] = np.array(grid.sizes)[:, None]
    while len(nodes):
        is_leaf = subtrees.feature[nodes] == LEAF
        is_reachable = (bounds[0] < bounds[1]).all(axis=0)
        leaves_by_depth.append(
            (
                nodes[is_leaf & is_reachable],
                bounds.compress(is_leaf & is_reachable, axis=2),
            )
        )
        nodes = nodes[~is_leaf]
        left = bounds.compress(~is_leaf, axis=2)
        right = left.copy()
        split_index = (subtrees.feature[nodes], np.arange(len(nodes)))
        left[1][split_index] = np.minimum(left[1][split_index], split_cells[nodes])
        right[0][split_index] = np.maximum(right[0][split_index], split_cells[nodes])
        nodes = np.append(subtrees.left[nodes], subtrees.left[nodes] + 1)
        bounds = np.dstack([left, right])
    return tuple(map(partial(np.concatenate, axis=-1), zip(*leaves_by_depth)))


def _compute_partial_coalition_values(
    grid: Grid, cells: pa.Table, boxes: pa.Table
) -> pa.Table:
    """Compute what one shard of leaves contributes to one coalition's value, for each cell with a row to explain."""
    n_rows = cells["n_rows"].to_numpy()
    cell_ids = cells["cell"].to_numpy()
    coalition_id = cells["set_no"][0].as_py()
    inputs = range(len(grid.sizes))
    is_foreground = n_rows == 0
    background_table, value_table = (
        _SummedAreaTable(
            grid, [j for j in inputs if coalition_id >> j & 1 == is_member]
        )
        for is_member in (0, 1)
    )
    background_table.flat[
        background_table.places(cell_ids[~is_foreground], offset=1)
    ] = n_rows[~is_foreground]
    background_table.accumulate()
    for bounds, leaf_values in map(from_parcel, boxes["parcel"]):
        contributions = leaf_values * sum(
            sign * background_table.flat[indices]
            for sign, indices in background_table.corners(bounds[::-1])
        )
        for sign, indices in value_table.corners(bounds):
            np.add.at(value_table.flat, indices, sign * contributions)
    value_table.accumulate()
    coalition_values = pa.array(
        value_table.flat[value_table.places(cell_ids[is_foreground], offset=0)]
        / n_rows.sum()
    )
    return (
        cells.select(["set_no", "cell", "lot"])
        .filter(is_foreground)
        .append_column("worth", coalition_values)
    )


class _SummedAreaTable:
    """Summed-area table over the given ``features``, with one entry per grid vertex."""

    def __init__(self, grid: Grid, features: Sequence[int]) -> None:
        self.features = features
        self.table = np.zeros([grid.sizes[feature] + 1 for feature in features])
        self.flat, self.strides = (
            self.table.ravel(),
            np.array(self.table.strides) // self.table.itemsize,
        )

    def places(self, cell_ids: np.ndarray, offset: int) -> np.ndarray:
        """Return the index in ``flat`` of each cell's lower corner, or of its upper corner if ``offset`` is 1."""
        coordinates = (
            cell_ids[:, None] >> _CELL_BITS * np.array(self.features)
            & (1 << _CELL_BITS) - 1
        )
        return (coordinates + offset) @ self.strides

    def corners(self, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the inclusion-exclusion sign and the indices in ``flat`` for each corner of the given boxes.

        The sign flips once for each feature on which the corner uses ``bounds[1]``.
        """
        axis_offsets = [
            bounds[:, feature] * stride
            for feature, stride in zip(self.features, self.strides)
        ]
        for sides in product((0, 1), repeat=len(axis_offsets)):
            yield (-1) ** sum(sides), sum(
                offsets[side] for offsets, side in zip(axis_offsets, sides)
            )

    def accumulate(self) -> None:
        """Compute inclusive prefix sums along every axis, in place."""
        for subarray in self.table if self.table.ndim > 1 else ():
            for axis in range(subarray.ndim):
                np.cumsum(subarray, axis, out=subarray)
        for i in range(1, len(self.table)):
            self.table[i] += self.table[i - 1]
