"""Update the sequential-test stopping decision for each running experiment as exposures arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threshfold.jobs.experiments import EXPERIMENT_KEYS, EXPOSURE_SCHEMA
from threshfold.operators.experiments import (
    InterimAnalysisSchedule,
    compute_interim_moments,
    compute_sequential_decisions,
    get_current_decisions,
    with_treatment_flag,
)
from threshfold.scratch import cached
from threshfold.sources.keyed_table import KeyedTable, hash_partition
from threshfold.streaming.arrivals import read_file_stream, start_stream

_NUM_PARTITIONS = 4


def monitor_experiments(
    spark: SparkSession,
    source: str,
    output: str,
    start: str,
    peeks: int = 5,
    period_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each experiment's first due interim analysis that crosses the stopping boundary, or else its latest due one.

    An analysis is due once any experiment has an exposure dated on or after the last day of its period. An experiment
    with no effect therefore reports ``continue`` until the final analysis is due, and advances even without new rows.

    The streaming state holds the user deduplication keys and a few moments per arm and analysis. There is no watermark:
    a late exposure counts towards the analysis that its date falls in, and may revise an earlier decision.
    """
    schedule = InterimAnalysisSchedule(start, peeks, period_days)
    deduped_df = with_treatment_flag(
        read_file_stream(spark, source, EXPOSURE_SCHEMA)
    ).dropDuplicates([*EXPERIMENT_KEYS, "user_id"])

    def upsert_batch(moments_df: DataFrame, batch_id: int) -> None:
        with cached(moments_df):
            latest_day = moments_df.selectExpr("nvl(max(last_day), -1)").first()[0]
            due_analyses_df = compute_sequential_decisions(
                moments_df, EXPERIMENT_KEYS, schedule
            ).filter(f"peek_no <= {schedule.peeks_due(latest_day)}")
            decisions_df = get_current_decisions(
                due_analyses_df, EXPERIMENT_KEYS
            ).withColumn("batch_id", F.lit(batch_id).cast("long"))
            _get_decisions_table(moments_df.sparkSession, output).upsert(decisions_df)

    writer = compute_interim_moments(
        deduped_df, "exposed_at", EXPERIMENT_KEYS, schedule
    ).writeStream.outputMode("complete")
    return start_stream(writer.foreachBatch(upsert_batch), output, every)


def read_decisions(spark: SparkSession, output: str) -> DataFrame:
    """Read the current decision for each experiment."""
    return _get_decisions_table(spark, output).read().drop("batch_id")


def _get_decisions_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/decisions",
        EXPERIMENT_KEYS,
        "batch_id",
        hash_partition(EXPERIMENT_KEYS, _NUM_PARTITIONS),
    )
