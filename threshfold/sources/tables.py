"""Reader for directories of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")
