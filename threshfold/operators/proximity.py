"""Nearest-neighbor distances from homes to points of interest (POIs), and area aggregates for maps.

Both input tables have ``latitude`` and ``longitude`` in degrees and a region column.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.functions.cells import finite_or_null, is_finite
from threshfold.functions.columns import nested_literal
from threshfold.functions.geo import chord_to_km, is_valid_position, to_unit_sphere
from threshfold.operators.batches import to_list_array, to_matrix
from threshfold.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    join_lookup,
    join_materialized_lookup,
    fits_in_memory,
)
from threshfold.operators.tiles import choose_task_count, cogroup_cross_tiles
from threshfold.scratch import checkpoint

ROWS_PER_CHUNK = 500_000
# Edge length of the cubic cells at each grid level, in Earth radii: from about 200 meters to larger than the globe.
CELL_SIZES = tuple(8.0**power for power in range(-5, 2))
# Buffer around each cell, as a fraction of its edge length. POIs in the buffer are also assigned to the cell.
CELL_MARGIN = 0.25

_BRUTE_FORCE_MAX_PAIRS = 1 << 16


def distance_column(kind: str) -> str:
    """Return the name of the column that holds the distance to the nearest POI of ``kind``."""
    return f"dist_{kind}_km"


def with_nearest_distances(
    points: DataFrame,
    pois: DataFrame,
    key: str,
    region_col: str,
    kind: str,
    default_distances: Mapping[str, float],
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
    piece_rows: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add the exact great-circle distance to the nearest POI of each kind in the point's region.

    ``default_distances`` maps each kind to the distance to use when a region has no POI of that kind. Points
    with invalid coordinates get nulls. If the estimated size of the POIs is at most ``max_bytes``, they are
    broadcast and the points are not shuffled. Otherwise the search runs over progressively coarser spatial grids.
    """
    position = F.when(
        is_valid_position("latitude", "longitude"),
        F.array(*to_unit_sphere("latitude", "longitude")),
    )
    kind_index = (
        F.array_position(
            nested_literal(list(default_distances), "array<string>"), F.col(kind)
        )
        - 1
    )
    candidates = pois.select(
        F.col(region_col).alias("region"),
        kind_index.alias("kind_no"),
        position.alias("position"),
    )
    candidates = candidates.where(
        "region IS NOT NULL AND kind_no >= 0 AND position IS NOT NULL"
    )
    with_positions = points.withColumn("_position", position)
    if fits_in_memory(candidates, max_bytes):
        with_chords = _find_nearest_by_broadcast(
            with_positions, candidates, region_col, len(default_distances)
        )
    else:
        with_chords = _find_nearest_by_grid_levels(
            with_positions,
            candidates,
            key,
            region_col,
            len(default_distances),
            piece_rows,
        )
    distance_cols = []
    for index, (name, default) in enumerate(default_distances.items()):
        nearest_km = F.coalesce(
            chord_to_km(finite_or_null(F.get("_chords", index))), F.lit(default)
        )
        distance_cols.append(
            F.when(F.col("_position").isNotNull(), nearest_km).alias(
                distance_column(name)
            )
        )
    overwritten_cols = set(map(distance_column, default_distances))
    return with_chords.select(
        *[name for name in points.columns if name not in overwritten_cols],
        *distance_cols,
    )


def _find_nearest_by_broadcast(
    points: DataFrame, pois: DataFrame, region_col: str, n_kinds: int
) -> DataFrame:
    poi_table, pois_by_region = pois.toArrow(), {}
    if poi_table.num_rows:
        poi_positions = to_matrix(poi_table["position"])
        kinds = poi_table["kind_no"].to_numpy()
        pois_by_region = {
            region: (poi_positions[indices], kinds[indices])
            for region, indices in _group_indices_by_value(poi_table["region"]).items()
        }
    broadcast_pois = points.sparkSession.sparkContext.broadcast(pois_by_region)

    def compute_nearest_chords(regions: pa.Array, positions: pa.Array) -> pa.Array:
        chords = np.full((len(regions), n_kinds), np.inf)
        valid_indices = np.flatnonzero(positions.is_valid())
        for region, group_indices in _group_indices_by_value(
            regions.take(valid_indices)
        ).items():
            if region in broadcast_pois.value:
                indices = valid_indices[group_indices]
                chords[indices] = _nearest_chord_distances_by_kind(
                    to_matrix(positions.take(indices)),
                    *broadcast_pois.value[region],
                    n_kinds,
                )
        return to_list_array(chords)

    return points.withColumn(
        "_chords",
        F.arrow_udf(compute_nearest_chords, "array<double>")(region_col, "_position"),
    )


def _find_nearest_by_grid_levels(
    points: DataFrame,
    pois: DataFrame,
    key: str,
    region_col: str,
    n_kinds: int,
    piece_rows: int,
) -> DataFrame:
    """Find each point's nearest POI of each kind by searching progressively coarser grids.

    A match no farther away than the cell margin is guaranteed to be the nearest, which resolves that kind for
    the point. Only points with unresolved kinds, listed in ``open``, are searched at the next level.
    """
    pois = checkpoint(
        pois.distinct().withColumn("id", F.xxhash64("kind_no", "position"))
    )
    queries = (
        points.select(key, region_col, "_position")
        .toDF("id", "region", "position")
        .where("position IS NOT NULL")
    )
    queries = join_lookup(
        queries,
        pois.groupBy("region").agg(F.collect_set("kind_no").alias("open")),
        ["region"],
    )
    queries = checkpoint(
        queries.withColumn("_chords", F.array_repeat(F.lit(np.inf), n_kinds))
    )
    resolved_dfs = []
    for cell_size in CELL_SIZES[_choose_initial_grid_level(pois, piece_rows) :]:
        min_chords_sql = (
            "zip_with(_chords, nvl(found, _chords), (old, new) -> least(old, new))"
        )
        queries = queries.join(
            _search_cells(queries, pois, cell_size, n_kinds, piece_rows), "id", "left"
        )
        queries = queries.withColumn("_chords", F.expr(min_chords_sql)).drop("found")
        queries = checkpoint(
            queries.withColumn(
                "open",
                F.expr(f"filter(open, k -> _chords[k] > {cell_size * CELL_MARGIN}D)"),
            )
        )
        resolved_dfs.append(queries.where("size(open) = 0"))
        if (queries := queries.where("size(open) > 0")).isEmpty():
            break
    return points.join(
        reduce(DataFrame.union, resolved_dfs, queries).select(
            F.col("id").alias(key), "_chords"
        ),
        key,
        "left",
    )


def _choose_initial_grid_level(pois: DataFrame, piece_rows: int) -> int:
    """Return the coarsest grid level at which the average POI's cell holds at most ``piece_rows`` POIs, or 0 if none."""
    pois_by_level = pois.select(
        "*",
        F.posexplode(nested_literal(CELL_SIZES, "array<double>")).alias("ring", "side"),
    )
    cell_counts = pois_by_level.groupBy(
        "ring", "region", F.expr("transform(position, x -> floor(x / side))")
    ).count()
    occupancy_by_level = (
        cell_counts.groupBy("ring")
        .agg(F.expr("sum(double(count) * count) / sum(count)"))
        .collect()
    )
    return max(
        (level for level, occupancy in occupancy_by_level if occupancy <= piece_rows),
        default=0,
    )


def _cell(cell_size: float, shift: tuple[float, ...] = (0, 0, 0)) -> Column:
    grid_coords = [
        F.floor(F.col("position")[axis] / cell_size + shift[axis]).alias(name)
        for axis, name in enumerate("xyz")
    ]
    return F.struct("region", *grid_coords)


def _search_cells(
    queries: DataFrame, pois: DataFrame, cell_size: float, n_kinds: int, piece_rows: int
) -> DataFrame:
    """Return each query point's minimum chord distance per kind within its buffered cell, as ``found``.

    Cells with no POIs of an unresolved kind produce no rows. Dense cells are split into tiles.
    """
    queries = queries.select("id", "position", "open", _cell(cell_size).alias("cell"))
    n_chunks = F.ceil(F.count("*") / piece_rows)
    unresolved_kinds = F.array_distinct(F.flatten(F.collect_set("open")))
    query_cells = queries.groupBy("cell").agg(
        n_chunks.alias("across"), unresolved_kinds.alias("kinds")
    )
    overlapping_cells = F.array_distinct(
        F.array(
            *[
                _cell(cell_size, shift)
                for shift in product((-CELL_MARGIN, CELL_MARGIN), repeat=3)
            ]
        )
    )
    pois = join_lookup(
        pois.withColumn("cell", F.explode(overlapping_cells)), query_cells, ["cell"]
    )
    pois = pois.where("array_contains(kinds, kind_no)")
    tile_grid = checkpoint(pois.groupBy("cell", "across").agg(n_chunks.alias("down")))
    n_tasks = choose_task_count(
        tile_grid, tile_grid.selectExpr("coalesce(sum(across * down), 0)").first()[0]
    )

    def compute_tile_chords(query_table: pa.Table, poi_table: pa.Table) -> pa.Table:
        chords = np.full((query_table.num_rows, n_kinds), np.inf)
        if query_table.num_rows and poi_table.num_rows:
            positions = (
                to_matrix(table["position"]) for table in (query_table, poi_table)
            )
            chords = _nearest_chord_distances_by_kind(
                *positions, poi_table["kind_no"].to_numpy(), n_kinds
            )
        return pa.table({"id": query_table["id"], "chords": to_list_array(chords)})

    cogroup_inputs = (
        join_materialized_lookup(df, tile_grid, ["cell"])
        for df in (queries.drop("open"), pois.drop("across", "kinds", "region"))
    )
    tiles = cogroup_cross_tiles(
        *cogroup_inputs, (F.col("across"), F.col("down")), n_tasks, ["cell"]
    )
    tile_results = tiles.applyInArrow(
        compute_tile_chords,
        f"id {queries.schema['id'].dataType.simpleString()}, chords array<double>",
    )
    min_chords = F.array(*[F.min(F.get("chords", index)) for index in range(n_kinds)])
    return tile_results.groupBy("id").agg(min_chords.alias("found"))


def _group_indices_by_value(column: pa.Array | pa.ChunkedArray) -> dict:
    values = pd.Series(column.to_pandas())
    return values.groupby(values).indices


def _nearest_chord_distances_by_kind(
    points: np.ndarray, pois: np.ndarray, kinds: np.ndarray, n_kinds: int
) -> np.ndarray:
    return np.column_stack(
        [
            _nearest_chord_distances(points, pois[kinds == kind])
            for kind in range(n_kinds)
        ]
    )


def _nearest_chord_distances(points: np.ndarray, pois: np.ndarray) -> np.ndarray:
    """Return the Euclidean (chord) distance from each point to its nearest POI.

    Recursively bisects the points along their widest axis, pruning POIs that cannot be nearest to any point in a half.
    """
    if not len(pois):
        return np.full(len(points), np.inf)
    bbox_min = points.min(axis=0)
    bbox_max = points.max(axis=0)
    offsets = pois - (bbox_min + bbox_max) / 2
    dist_to_center = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
    pois = pois[
        dist_to_center <= dist_to_center.min() + np.linalg.norm(bbox_max - bbox_min)
    ]
    if len(points) == 1 or len(points) * len(pois) <= _BRUTE_FORCE_MAX_PAIRS:
        # Move the origin to a POI to keep the dot products small, so cancellation does not lose meter-level precision.
        shifted_pois = pois - pois[0]
        shifted_points = points - pois[0]
        scores = shifted_points @ shifted_pois.T
        scores -= np.einsum("ij,ij->i", shifted_pois, shifted_pois) / 2
        return np.linalg.norm(points - pois[scores.argmax(axis=1)], axis=1)
    chords = np.empty(len(points))
    for indices in np.array_split(
        np.argsort(points[:, np.argmax(bbox_max - bbox_min)]), 2
    ):
        chords[indices] = _nearest_chord_distances(points[indices], pois)
    return chords


def filter_to_region_bounds(
    points: DataFrame, pois: DataFrame, region_col: str
) -> DataFrame:
    """Filter to points that lie inside the bounding box of their region's POIs."""
    bounding_boxes = (
        pois.where(is_finite("latitude") & is_finite("longitude"))
        .groupBy(region_col)
        .agg(
            F.expr("min(latitude) AS _south"),
            F.expr("max(latitude) AS _north"),
            F.expr("min(longitude) AS _west"),
            F.expr("max(longitude) AS _east"),
        )
    )
    within_bounds = (
        "latitude BETWEEN _south AND _north AND longitude BETWEEN _west AND _east"
    )
    return (
        join_lookup(points, bounding_boxes, [region_col])
        .where(within_bounds)
        .select(*points.columns)
    )


def aggregate_prices_by_area(
    points: DataFrame, price_col: str, by: list[str]
) -> DataFrame:
    """Compute each area's listing count, mean coordinates, and the count and mean of its finite prices."""
    return points.groupBy(*by).agg(
        F.count("*").alias("n_listings"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
        F.count(finite_or_null(price_col)).alias("n_priced"),
        F.avg(finite_or_null(price_col)).alias("mean_price"),
    )
