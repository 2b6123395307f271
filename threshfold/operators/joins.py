"""Join per-key lookup tables to a large table whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from threshfold.functions.columns import as_column
from threshfold.scratch import checkpoint

BROADCAST_THRESHOLD_BYTES = 64 << 20
BROADCAST_THRESHOLD_KEYS = 10_000
MAX_HOT_KEYS = 1000
NUM_SALTS = 256
_ROW_OVERHEAD_BYTES = 32


def fits_in_memory(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Scan ``df`` and return whether its estimated size is at most ``max_bytes``."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    row_bytes = sum(
        (F.coalesce(_estimate_variable_bytes(field), F.lit(0)) for field in df.schema),
        F.lit(fixed_bytes).cast("long"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _estimate_variable_bytes(field: StructField) -> Column:
    column = as_column(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(column)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.size(column) * 8
    return (
        F.lit(0)
        if isinstance(data_type, AtomicType)
        else F.octet_length(column.cast("string"))
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_keys: int | None = None,
) -> DataFrame:
    """Materialize ``lookup`` once and join it to ``df``; see ``join_materialized_lookup``.

    Pass ``max_keys`` when the lookup has a few numeric columns and a known upper bound on its key count, for
    example when it is keyed by a table's column names. If the bound is at most ``BROADCAST_THRESHOLD_KEYS``,
    the lookup is broadcast without checkpointing or size estimation.
    """
    if on and max_keys is not None and max_keys <= BROADCAST_THRESHOLD_KEYS:
        return (
            _with_join_key(df, on)
            .join(F.broadcast(_with_join_key(lookup, on).drop(*on)), "_key", how)
            .drop("_key")
        )
    return join_materialized_lookup(df, checkpoint(lookup) if on else lookup, on, how)


def join_materialized_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join a materialized ``lookup`` with one row per key to ``df``, using null-safe key equality.

    The lookup is broadcast if its estimated size is at most ``max_bytes``. Otherwise a shuffle join is used,
    with the most frequent keys of ``df`` salted across tasks. If ``on`` is empty, the lookup is treated as a
    single row of global aggregates, which are added as literal columns.
    """
    if not on:
        json_row = lookup.select(F.to_json(F.struct("*"))).first()
        values = F.from_json(F.lit(json_row[0] if json_row else "{}"), lookup.schema)
        return df.withColumns({name: values[name] for name in lookup.columns})
    can_broadcast = fits_in_memory(lookup, max_bytes)
    df, lookup = _with_join_key(df, on), _with_join_key(lookup, on).drop(*on)
    joined = (
        df.join(F.broadcast(lookup), "_key", how)
        if can_broadcast
        else _salted_join(df, lookup, how)
    )
    return joined.drop("_key")


def _with_join_key(df: DataFrame, on: Sequence[str]) -> DataFrame:
    return df.withColumn("_key", F.struct(*on))


def _salted_join(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join on ``_key``, salting hot keys to mitigate skew.

    The salt hashes each row's values and source partition ID, so duplicate rows are also spread across tasks.
    """
    top_key_counts = (
        df.groupBy("_key").count().orderBy(F.desc("count"), "_key").limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        checkpoint(
            top_key_counts.select(
                "_key", F.least("count", F.lit(NUM_SALTS)).alias("_salts")
            )
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    hashable_cols = [
        as_column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    salted_df = df.join(hot_keys, "_key", "left").withColumn(
        "_salt", F.pmod(row_hash, n_salts)
    )
    replicated_lookup = lookup.join(hot_keys, "_key", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_lookup.drop("_salts").hint("merge"), ["_key", "_salt"], how)
        .drop("_salt")
    )
