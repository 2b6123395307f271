"""Reader for plain-text corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.functions.cells import strip_space
from threshfold.sources import files

LINE_ORDER_COLUMNS = ("file_path", "block_start", "serial")


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the trimmed, non-blank lines of UTF-8 files into a ``text`` column.

    Sorting by ``LINE_ORDER_COLUMNS`` orders rows by file path and line position, however Spark splits the files.
    """
    lines_df = spark.read.text(
        files.require_path(spark, source), recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("serial"),
        strip_space(F.make_valid_utf8("value")).alias("text"),
    )
    return lines_df.filter("text != ''")
