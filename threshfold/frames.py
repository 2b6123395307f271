"""DataFrame helpers for repartitioning, validating columns, and moving small datasets to and from the driver."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 100_000


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive per-row work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() <= parallelism
        and 0 < len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism)
    return df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count so AQE doesn't coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing every required column missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows as a local relation, which needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def collect_records(
    summary_df: DataFrame, limit: int = MAX_SUMMARY_ROWS
) -> list[dict[str, Any]]:
    """Collect a summary DataFrame as a list of dicts. Raise ``ValueError`` if it has more than ``limit`` rows."""
    rows = summary_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected a summary of at most {limit} rows with columns {summary_df.columns}"
        )
    return [row.asDict(recursive=True) for row in rows]


def collect_single_record(summary_df: DataFrame) -> dict[str, Any]:
    """Collect the single row of a global aggregate as a dict, or return an empty dict if there are no rows."""
    return next(iter(collect_records(summary_df, limit=1)), {})
