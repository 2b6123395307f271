"""SparkSession builder with recommended defaults. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs cycle through more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Use RocksDB because streaming state retains every key seen, which outgrows the executor heap on production data.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("threshfold").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    local_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    for key, value in (
        local_settings if sc.master.startswith("local") else CLUSTER_SETTINGS
    ).items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
