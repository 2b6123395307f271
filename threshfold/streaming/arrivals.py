"""Shared streaming helpers for reading a landing directory and starting a checkpointed query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threshfold.sources import files

MAX_BATCH_BYTES = 256 << 30


def read_file_stream(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``source`` and its subdirectories in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(files.require_path(spark, source), recursiveFileLookup=True)


def start_stream(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start the query, resuming from the checkpoint under ``output`` if there is one.

    With a ``trigger_interval`` such as ``"1 minute"`` it keeps running; otherwise it processes available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
