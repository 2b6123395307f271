"""Materialization, join and ranking helpers that tolerate heavy skew, such as one key holding a third of the rows."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName
from threshfold.llm.texts import Texts, find_run_offsets, iter_bounded_slices
from threshfold.scratch import new_scratch_path

SHUFFLE_CLEANUP_CONFIG = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SPLITS_PER_PARTITION = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet on shared storage, clean up its upstream shuffle files, and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONFIG)
    spark.conf.set(SHUFFLE_CLEANUP_CONFIG, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONFIG, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[ColumnOrName],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting the join key with a hash of ``salt_cols`` to avoid skew.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead and no
    separate job is needed to detect hot keys.
    """
    n_salts = SPLITS_PER_PARTITION * get_shuffle_partitions(df)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)))
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_group_min(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the minimum of ``value_col`` per ``key`` as ``output_col``. ``key`` must not be null."""
    return salted_join(
        df,
        df.groupBy(key).agg(F.min(value_col).alias(output_col)),
        key,
        salt_cols or [value_col],
    )


def hash_range_bucket(hash_col: Column, n_buckets: Column | int) -> Column:
    """Map a uniform 64-bit hash to one of ``n_buckets`` equal-width ranges, preserving order."""
    return F.shiftright((F.shiftright(hash_col, 33) + (1 << 30)) * n_buckets, 31)


def with_rank(
    df: DataFrame,
    group_col: str,
    bucket: Column,
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row number per group, ordered by ``bucket`` then ``order_by``. Buckets split a group across tasks.

    ``group_col`` and ``bucket`` must not be null. ``df`` is read twice: to count each bucket and to number its rows.
    """
    bucketed = df.withColumn("_band", bucket)
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = bucketed.groupBy(group_col, "_band").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        group_col,
        "_band",
        F.coalesce(F.sum("_n").over(preceding_window), F.lit(0)).alias("_before"),
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(group_col, "_band").orderBy(*order_by))
        - 1
    )
    numbered = bucketed.withColumn("_inside", rank_in_bucket).join(
        offsets.hint("merge"), [group_col, "_band"]
    )
    return numbered.withColumn(output_col, F.col("_before") + F.col("_inside")).drop(
        "_band", "_before", "_inside"
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, payload_col: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of whole groups, each with about ``target_bytes`` of ``payload_col``.

    This amortizes per-group overhead: many small groups cost about as much to process as a few large ones.
    """
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        ).combine_chunks()
        group_offsets = find_run_offsets(table[key].to_numpy())
        split_points = [
            group_offsets[chunk.start]
            for chunk in iter_bounded_slices(
                Texts.of(table[payload_col]).offsets[group_offsets], target_bytes
            )
        ]
        for start, size in zip(split_points, np.diff(split_points)):
            yield table.slice(start, size)
        pending = table.slice(split_points[-1]) if split_points else None
    if pending:
        yield pending
