"""Blocked pairwise comparison of two sets of rows, without materializing a row per pair.

Each side is partitioned into blocks of bounded size. Every pair of blocks forms a tile, which a single task
processes as dense matrices. A tile returns only its reduced result, such as the top matches or a histogram.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from threshfold.operators.batches import to_list_array
from threshfold.operators.joins import join_lookup
from threshfold.parallel import run_concurrently
from threshfold.scratch import checkpoint, new_scratch_path

ROWS_PER_BLOCK = 32_768
# Above this average replication factor, rows are persisted once and read by each tile instead of being shuffled.
MAX_REPLICATION = 4
# Per-tile partial result for each row of ``materialize_distinct_vectors``, aggregated by ``with_summed_partials``.
PARTIALS_SCHEMA = "id array<double>, part_no long, part array<double>"

_MIN_ROWS_PER_BLOCK = 512
_CHUNK_CELLS = 1 << 20
_MAX_TASKS = 100_000


def choose_block_count(
    n_rows: int, target_blocks: int = 1, rows_per_block: int = ROWS_PER_BLOCK
) -> int:
    """Return a block count that respects ``rows_per_block``.

    The count is raised toward ``target_blocks`` as long as each block stays large enough to justify a task.
    """
    return max(
        math.ceil(n_rows / rows_per_block),
        min(target_blocks, n_rows // _MIN_ROWS_PER_BLOCK),
        1,
    )


def choose_task_count(df: DataFrame, n_tiles: int) -> int:
    """Return the number of tasks to use for ``n_tiles`` tiles.

    Tiles are compute-heavy relative to their size in bytes, so the count is not left to adaptive query execution.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n_tiles, max(cores, n_tiles // 4), _MAX_TASKS))


def cogroup_cross_tiles(
    left: DataFrame,
    right: DataFrame,
    block_counts: tuple[Column, Column],
    n_tasks: int,
    by: Sequence[str] = (),
) -> PandasCogroupedOps:
    """Cogroup both sides so that each left-right row pair within a group falls in exactly one tile.

    Both DataFrames must have an ``id`` column.
    """
    block_cols = ("_left_piece", "_right_piece")
    grouped_sides = []
    for side, df in enumerate((left, right)):
        # Re-alias the columns: if both sides derive from the same table, Spark cannot tell them apart in a cogroup.
        blocked_df = df.toDF(*df.columns).withColumn(
            block_cols[side], assign_block_id(block_counts[side])
        )
        replicated_df = blocked_df.withColumn(
            block_cols[1 - side], _explode_block_ids(block_counts[1 - side])
        )
        grouped_sides.append(
            _group_round_robin(
                replicated_df,
                [*by, *block_cols],
                F.col(block_cols[0]) * block_counts[1] + F.col(block_cols[1]),
                n_tasks,
            )
        )
    return grouped_sides[0].cogroup(grouped_sides[1])


def map_cross_tiles(
    left: DataFrame,
    right: DataFrame,
    reduce_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    left_block_size: int,
    right_block_size: int,
) -> DataFrame:
    """Apply ``reduce_fn`` to every tile of two materialized DataFrames, skipping tiles with an empty side.

    The block sizes are approximate row counts for each side of a tile.
    """
    spark = left.sparkSession
    n_left, n_right = run_concurrently(spark, [left.count, right.count])
    n_left_blocks = choose_block_count(n_left, 1, left_block_size)
    n_right_blocks = choose_block_count(
        n_right,
        math.ceil(spark.sparkContext.defaultParallelism / n_left_blocks),
        right_block_size,
    )

    def reduce_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            reduce_fn(left_block, right_block)
            if left_block.num_rows and right_block.num_rows
            else pa.table({})
        )

    tiles = cogroup_cross_tiles(
        left,
        right,
        (F.lit(n_left_blocks), F.lit(n_right_blocks)),
        choose_task_count(left, n_left_blocks * n_right_blocks),
    )
    return tiles.applyInArrow(reduce_tile, schema)


def materialize_distinct_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Checkpoint the distinct values of an array column as ``id``, with their row counts as ``n_rows``."""
    return checkpoint(
        df.groupBy(F.col(vector_col).cast("array<double>").alias("id")).agg(
            F.count("*").alias("n_rows")
        )
    )


def build_tile_partials(
    vectors: pa.Table, right_block: pa.Table, matrix: np.ndarray
) -> pa.Table:
    """Build one tile's ``PARTIALS_SCHEMA`` table from a matrix with one row per row of ``vectors``."""
    part_no = pa.repeat(right_block["_right_piece"][0], len(matrix))
    return pa.table(
        {"id": vectors["id"], "part_no": part_no, "part": to_list_array(matrix)}
    )


def with_summed_partials(
    df: DataFrame, vector_col: str, partials_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the elementwise sum of each row's vector partials, summed in the same order for every vector."""
    sorted_partials = F.expr(
        "sort_array(collect_list(struct(part_no, part))).part AS parts"
    )
    grouped_df = partials_df.groupBy(F.col("id").alias("_vector")).agg(sorted_partials)
    sum_expr = "aggregate(slice(parts, 2, size(parts)), parts[0], (sums, part) -> zip_with(sums, part, (a, b) -> a + b))"
    keyed_df = df.drop(output_col).withColumn(
        "_vector", F.col(vector_col).cast("array<double>")
    )
    return join_lookup(
        keyed_df,
        grouped_df.select("_vector", F.expr(sum_expr).alias(output_col)),
        ["_vector"],
        "left",
    ).drop("_vector")


def group_self_join_tiles(
    df: DataFrame, n_blocks: Column, n_tasks: int, by: Sequence[str] = ()
) -> GroupedData:
    """Group rows into tiles that cover every unordered pair within a group. Read each tile with ``split_tile``."""
    replicated_df = df.withColumn("_piece", assign_block_id(n_blocks)).withColumn(
        "_other", _explode_block_ids(n_blocks)
    )
    return group_selected_tiles(replicated_df, n_tasks, by)


def group_selected_tiles(
    replicated_df: DataFrame, n_tasks: int, by: Sequence[str] = ()
) -> GroupedData:
    """Group already replicated rows into tiles, as ``group_self_join_tiles`` does.

    Each row must have its block ID in ``_piece`` and appear once for each ``_other`` block it is compared with.
    """
    tiled_df = replicated_df.selectExpr(
        "*", "least(_piece, _other) AS _low", "greatest(_piece, _other) AS _high"
    )
    return _group_round_robin(
        tiled_df.drop("_other"),
        [*by, "_low", "_high"],
        F.expr("_high * (_high + 1) div 2 + _low"),
        n_tasks,
    )


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a ``group_self_join_tiles`` tile into its two blocks. A diagonal tile returns the same object twice."""
    if tile["_low"][0] == tile["_high"][0]:
        return tile, tile
    is_low = pc.equal(tile["_piece"], tile["_low"])
    return tile.filter(is_low), tile.filter(pc.invert(is_low))


def reduce_broadcast_blocks(
    df: DataFrame,
    n_blocks: int,
    reduce_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to the two blocks of every self-join tile of ``df``, without a shuffle.

    ``df`` is broadcast, so the caller must check its size first. A diagonal tile passes the same object twice.
    """
    spark = df.sparkSession
    n_tiles = n_blocks * (n_blocks + 1) // 2
    broadcast_table = spark.sparkContext.broadcast(df.toArrow())

    def get_block(block_id: int) -> pa.Table:
        return broadcast_table.value.take(
            np.arange(block_id, broadcast_table.value.num_rows, n_blocks)
        )

    def reduce_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_id in (
            tile_id for batch in batches for tile_id in batch["id"].to_pylist()
        ):
            high = (math.isqrt(8 * tile_id + 1) - 1) // 2
            low = tile_id - high * (high + 1) // 2
            right_block = get_block(high)
            yield from reduce_fn(
                right_block if low == high else get_block(low), right_block
            ).to_batches()

    return spark.range(
        0, n_tiles, numPartitions=choose_task_count(df, n_tiles)
    ).mapInArrow(reduce_tiles, schema)


def persist_blocks(df: DataFrame, block_id: Column, n_blocks: int) -> RDD:
    """Write the rows once to shared storage and return an RDD of (zero-based block ID, pickled Arrow table)."""

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table(
            {
                "piece": block["_piece"][:1],
                "rows": [pickle.dumps(block.combine_chunks())],
            }
        )

    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "pieces")
    partitioned_df = df.withColumn("_piece", block_id.cast("int")).repartitionById(
        n_blocks, "_piece"
    )
    partitioned_df.groupBy("_piece").applyInArrow(
        serialize_block, "piece int, rows binary"
    ).rdd.map(tuple).saveAsPickleFile(path, 1)
    return spark.sparkContext.pickleFile(path, 1)


def reduce_persisted_blocks(
    spark: SparkSession,
    block_rdds: tuple[RDD, RDD],
    tile_mask: np.ndarray,
    reduce_fn: Callable[[pa.Table, pa.Table], pa.Table],
    combine_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to the ``persist_blocks`` block pairs selected by ``tile_mask``, without replicating rows.

    Each task streams a subset of the right blocks against its left block and merges the results incrementally with
    ``combine_fn``. It holds two blocks in memory at a time, and the output does not grow with the number of tiles.
    """

    def reduce_partition(
        tiles: Iterator[tuple[tuple[int, bytes], tuple[int, bytes]]],
    ) -> Iterator[tuple[bytes]]:
        selected_tiles = (tile for tile in tiles if tile_mask[tile[0][0], tile[1][0]])
        for _, tile_group in groupby(selected_tiles, key=lambda tile: tile[0][0]):
            results = (
                reduce_fn(pickle.loads(left), pickle.loads(right))
                for (_, left), (_, right) in tile_group
            )
            yield (pickle.dumps(reduce(combine_fn, results)),)

    def deserialize_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            result_batch
            for batch in batches
            for payload in batch[0]
            for result_batch in pickle.loads(payload.as_py()).to_batches()
        )

    n_right_partitions = math.ceil(
        4 * spark.sparkContext.defaultParallelism / block_rdds[0].getNumPartitions()
    )
    results = (
        block_rdds[0]
        .cartesian(block_rdds[1].coalesce(n_right_partitions))
        .mapPartitions(reduce_partition)
    )
    return checkpoint(spark.createDataFrame(results, "rows binary")).mapInArrow(
        deserialize_results, schema
    )


def iter_matmul_chunks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``left @ right.T`` as (row slice, product) chunks small enough to stay in the CPU cache."""
    chunk_size = max(32, _CHUNK_CELLS // len(right))
    for start in range(0, len(left), chunk_size):
        row_slice = slice(start, start + chunk_size)
        yield row_slice, left[row_slice] @ right.T


def assign_block_id(n_blocks: Column) -> Column:
    """Assign each row to one of ``n_blocks`` blocks by hashing its ``id``."""
    return F.pmod(F.xxhash64("id"), n_blocks.cast("long"))


def _explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_blocks.cast("long") - 1))


def _group_round_robin(
    df: DataFrame, keys: Sequence[str], tile_id: Column, n_tasks: int
) -> GroupedData:
    """Assign each group's tiles to tasks round-robin, which balances better than hashing when there are few tiles."""
    task_offset = F.hash(*keys[:-2]) if keys[:-2] else F.lit(0)
    assigned_df = df.withColumn(
        "_task", F.pmod(tile_id + task_offset, F.lit(n_tasks)).cast("int")
    )
    return assigned_df.repartitionById(n_tasks, "_task").groupBy("_task", *keys)
