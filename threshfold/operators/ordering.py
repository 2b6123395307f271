"""Row positions, running totals and top-k within groups of any size.

A plain window function sends a whole group to one task. These operators instead split the sorted rows into
range partitions of bounded size and evaluate windows per cell, meaning one group's rows within one range
partition. One subtotal per cell is enough to carry results across partitions, and that step is skipped when
the input fits in a single partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threshfold.frames import create_local_df
from threshfold.functions.columns import ColumnOrName, quoted
from threshfold.operators.joins import join_lookup
from threshfold.scratch import checkpoint

RANGE_PARTITION_COLUMN = "_band"


def range_partition(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort ``df`` on ``by`` and ``order``, adding the partition ID as ``RANGE_PARTITION_COLUMN``.

    Spark picks the range boundaries by sampling, so the result is checkpointed to ensure that downstream
    readers and retried tasks all see the same partitions.
    """
    sort_keys = [*by, *order]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return checkpoint(
        sorted_df.withColumn(RANGE_PARTITION_COLUMN, F.spark_partition_id())
    )


def running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``<name>_running`` and group total ``<name>_total`` for each of ``columns``.

    ``order`` must be unique within a group. If ``df`` already has ``RANGE_PARTITION_COLUMN``, it is reused and
    must be non-decreasing along ``order``. The column is kept in the result for later passes.
    """
    cells = _Cells.of(df, order, by)
    running_window, full_window = _build_window_frames(
        ["_cell", RANGE_PARTITION_COLUMN], order, last=0
    )
    rows, output_cols = cells.rows, {}
    if cells.must_carry:
        subtotals = rows.groupBy(*by, RANGE_PARTITION_COLUMN).agg(
            *[F.sum(name).alias(name) for name in columns]
        )
        rows = cells.with_carries(_compute_partition_offsets(subtotals, columns, by))
    for name in columns:
        running = F.sum(name).over(running_window)
        total = F.sum(name).over(full_window)
        if cells.must_carry:
            running = running + F.coalesce(f"{name}_before", F.lit(0))
            total = F.coalesce(f"{name}_total", total)
        output_cols |= {f"{name}_running": running, f"{name}_total": total}
    return rows.withColumns(output_cols).drop(
        "_cell", *[f"{name}_before" for name in columns]
    )


def with_position(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_size``. ``order`` must be unique.

    Rows are shuffled only once, because positions are derived by offsetting row IDs within the sorted partitions.
    """
    cells = _Cells.of(df.drop(RANGE_PARTITION_COLUMN), order, by)
    input_cols = list(map(quoted, df.columns))
    if not cells.must_carry:
        running_count, total_count = (
            F.count("*").over(frame)
            for frame in _build_window_frames(["_cell"], order, last=0)
        )
        return cells.rows.select(
            *input_cols,
            (running_count - 1).alias("position"),
            total_count.alias("group_size"),
        )
    numbered = cells.rows.withColumn("_serial", F.monotonically_increasing_id())
    cell_counts = numbered.groupBy(*by, RANGE_PARTITION_COLUMN).agg(
        F.count("*").alias("_n"), F.min("_serial").alias("_first_serial")
    )
    offsets = _compute_partition_offsets(cell_counts, ["_n"], by)
    with_offsets = (
        join_lookup(numbered, offsets, [*by, RANGE_PARTITION_COLUMN])
        if by
        else numbered.join(F.broadcast(offsets), RANGE_PARTITION_COLUMN)
    )
    return with_offsets.selectExpr(
        *input_cols,
        "_n_before + _serial - _first_serial AS position",
        "_n_total AS group_size",
    )


def with_previous_value(
    df: DataFrame, order: Sequence[str], column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_previous``, the last non-null value among the group's preceding rows in ascending ``order``."""
    cells = _Cells.of(df, order, by)
    rows = cells.rows
    previous = F.last(column, ignorenulls=True).over(
        _build_window_frames(["_cell", RANGE_PARTITION_COLUMN], order, last=-1)[0]
    )
    if cells.must_carry:
        sort_key = F.when(F.col(column).isNotNull(), F.struct(*order))
        last_values = rows.groupBy(*by, RANGE_PARTITION_COLUMN).agg(
            F.max_by(column, sort_key).alias("_carried")
        )
        rows = cells.with_carries(_forward_fill_across_partitions(last_values, by))
        previous = F.coalesce(previous, "_carried")
    return rows.withColumn(f"{column}_previous", previous).drop("_cell", "_carried")


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based row number in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= k)


@dataclass(frozen=True)
class _Cells:
    """Range-partitioned rows with a null-safe ``_cell`` key made of the group columns and partition ID.

    ``n_bands`` is the number of range partitions, or None if the input already had ``RANGE_PARTITION_COLUMN``.
    """

    rows: DataFrame
    by: Sequence[str]
    n_bands: int | None

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str]
    ) -> "_Cells":
        n_partitions = None
        if RANGE_PARTITION_COLUMN not in df.columns:
            df = range_partition(df, order, by)
            n_partitions = df.rdd.getNumPartitions()
        return cls(
            df.withColumn("_cell", F.struct(*by, RANGE_PARTITION_COLUMN)),
            by,
            n_partitions,
        )

    @property
    def must_carry(self) -> bool:
        return self.n_bands is None or self.n_bands > 1

    def with_carries(self, cell_aggregates: DataFrame) -> DataFrame:
        """Join ``cell_aggregates`` to the rows of groups that span multiple cells; other rows get nulls.

        The result is partitioned for a window over cells.
        """
        if self.by:
            n_cells = F.count("*").over(Window.partitionBy(*self.by))
            cell_aggregates = (
                cell_aggregates.withColumn("_n_cells", n_cells)
                .filter("_n_cells > 1")
                .drop("_n_cells")
            )
        lookup = cell_aggregates.withColumn(
            "_cell", F.struct(*self.by, RANGE_PARTITION_COLUMN)
        ).drop(*self.by, RANGE_PARTITION_COLUMN)
        if self.n_bands is None:
            return self.rows.join(lookup.hint("merge"), "_cell", "left")
        # Only a range partition's first and last groups can span partitions, so it has at most two lookup rows.
        return self.rows.join(F.broadcast(lookup), "_cell", "left").repartitionById(
            self.n_bands, RANGE_PARTITION_COLUMN
        )


def _build_window_frames(
    by: Sequence[str], order: Sequence[ColumnOrName], last: int
) -> tuple:
    """Return two window specs: from the partition start to row offset ``last``, and over the whole partition."""
    window = Window.partitionBy(*by).orderBy(*order)
    return tuple(
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (last, Window.unboundedFollowing)
    )


def _compute_partition_offsets(
    subtotals: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """For each cell, compute the sums ``<name>_before`` over its group's earlier partitions and ``<name>_total`` over all.

    Without grouping columns there is one subtotal per partition, few enough to sum on the driver and broadcast.
    """
    if by:
        preceding_window, full_window = _build_window_frames(
            by, [RANGE_PARTITION_COLUMN], last=-1
        )
        offsets = subtotals.withColumns(
            {
                f"{name}_before": F.coalesce(
                    F.sum(name).over(preceding_window), F.lit(0)
                )
                for name in columns
            }
            | {f"{name}_total": F.sum(name).over(full_window) for name in columns}
        )
    else:
        subtotal_rows = sorted(subtotals.collect())
        rows = [list(subtotal) for subtotal in subtotal_rows]
        schema = subtotals.schema.toNullable()
        for name in columns:
            prefix_sums = list(
                accumulate(
                    (subtotal[name] or 0 for subtotal in subtotal_rows), initial=0
                )
            )
            data_type = schema[name].dataType
            schema = schema.add(f"{name}_before", data_type).add(
                f"{name}_total", data_type
            )
            for row, offset in zip(rows, prefix_sums):
                row += [offset, prefix_sums[-1]]
        offsets = create_local_df(subtotals.sparkSession, rows, schema)
    return offsets.drop(*columns)


def _forward_fill_across_partitions(
    last_values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace each cell's ``_carried`` with the last non-null value from its group's earlier partitions."""
    if by:
        return last_values.withColumn(
            "_carried",
            F.last("_carried", True).over(
                _build_window_frames(by, [RANGE_PARTITION_COLUMN], last=-1)[0]
            ),
        )
    value_by_partition = dict(sorted(last_values.collect()))
    filled = accumulate(
        value_by_partition.values(), lambda acc, x: acc if x is None else x
    )
    return create_local_df(
        last_values.sparkSession,
        zip(value_by_partition, [None, *filled]),
        last_values.schema.toNullable(),
    )
