"""Score a stream of prediction requests with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threshfold.models.scoring import score_requests
from threshfold.streaming.arrivals import read_file_stream, start_stream

REQUEST_SCHEMA = "request_id long, received_at timestamp_ntz, features array<double>"
RESPONSE_SCHEMA = (
    "request_id long, status string, predicted int, probabilities array<double>"
)


def answer_requests(
    spark: SparkSession,
    source: str,
    model_path: str,
    output: str,
    n_features: int = 4,
    retry_horizon: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Validate incoming requests, score them with a saved or ONNX classifier and append the responses.

    An invalid request gets its rejection reason as ``status``. Requests are deduplicated by ``request_id``, and by
    default every ID stays in state, so a retry is dropped however late it arrives. If producers guarantee a maximum
    delay, pass it as ``retry_horizon`` to set a watermark that evicts older IDs.
    """
    requests_df = read_file_stream(spark, source, REQUEST_SCHEMA)
    if retry_horizon:
        with_event_time_df = requests_df.withColumn(
            "received_at", F.col("received_at").cast("timestamp")
        )
        deduped_df = with_event_time_df.withWatermark(
            "received_at", retry_horizon
        ).dropDuplicatesWithinWatermark(["request_id"])
    else:
        deduped_df = requests_df.dropDuplicates(["request_id"])
    responses_df = score_requests(
        deduped_df.drop("received_at"), model_path, n_features
    )
    return start_stream(
        responses_df.writeStream.format("parquet").option("path", f"{output}/answers"),
        output,
        every,
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read all responses committed by the stream."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{output}/answers")
