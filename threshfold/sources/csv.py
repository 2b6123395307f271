"""Read CSV files as raw strings or typed columns, write CSV output, and compute file fingerprints.

Spark can split a file across tasks only if every line is a complete record; otherwise it silently corrupts multiline
records. A cheap pre-scan therefore looks for lines with unbalanced quotes. Lines can be checked independently, because
the first unbalanced line in a file always starts at a record boundary. Only the flagged files are parsed in multiline
mode, each by a single task.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.operators.cleaning import conform_to_schema, normalize_column_names
from threshfold.sources import files

# RFC 4180: quotes inside a field are doubled, backslashes are literal, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
MAX_WHOLE_FILE_BYTES = 128 << 20
_READ_CHUNK_BYTES = 8 << 20
# As in the CSV parser, a field is quoted only if it starts with a quote, so a value like 5" nails is unquoted.
_UNCLOSED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNBALANCED_LINE_PATTERN = rf'\A\ufeff?(?:(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_FIELD_PATTERN}\z'


def compute_line_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return ``path``, ``n_lines`` and ``has_cell_breaks`` (has multiline fields) for each non-empty file."""
    lines_df = spark.read.text(
        files.require_path(spark, source), recursiveFileLookup=True
    )
    is_unbalanced = F.col("value").contains('"') & F.col("value").rlike(
        _UNBALANCED_LINE_PATTERN
    )
    lines_by_file = lines_df.groupBy(F.col("_metadata.file_path").alias("path"))
    return lines_by_file.agg(
        F.count("*").alias("n_lines"), F.bool_or(is_unbalanced).alias("has_cell_breaks")
    )


def read_csv(
    spark: SparkSession,
    source: str,
    multiline: bool | None = None,
    typed: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as string columns with snake_case names. Undecodable bytes are replaced.

    All files must have the same header. Set ``multiline`` to declare whether fields may contain line breaks and skip
    the detection scan. ``typed`` infers the schema at the cost of an extra pass. With ``strict``, a record with too
    many or too few fields fails the job instead of being truncated or padded with nulls.
    """
    options = CSV_OPTIONS | {"enforceSchema": False, "recursiveFileLookup": True}
    options |= {"mode": "FAILFAST", "columnPruning": False} if strict else {}
    multiline_hashes = (
        _find_multiline_file_hashes(spark, source) if multiline is None else []
    )
    reader = spark.read.options(
        **options, multiLine=bool(multiline or multiline_hashes)
    )
    df = reader.csv(files.require_path(spark, source), inferSchema=typed)
    if multiline_hashes:
        # Spark pushes the path filter down to the file listing, so no file is opened by both readers.
        is_multiline = F.expr(
            f"xxhash64(_metadata.file_path) IN ({', '.join(map(str, multiline_hashes))})"
        )
        single_line_df = spark.read.options(**options).csv(source, df.schema)
        df = df.filter(is_multiline).union(single_line_df.filter(~is_multiline))
    return normalize_column_names(df)


def read_typed_csv(
    spark: SparkSession,
    source: str,
    schema: str,
    required: Sequence[str] | None = None,
    defaults: Mapping[str, Any] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV source and conform it to ``schema`` by header name, ignoring column order and case.

    A record with too many or too few fields fails the job. See ``cleaning.conform_to_schema``.
    """
    return conform_to_schema(
        read_csv(spark, source, multiline, strict=True), schema, required, defaults
    )


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip through ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(output_dir)


def compute_file_fingerprints(
    spark: SparkSession, source: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return ``path``, ``n_bytes`` and ``sha256`` per file. Files over ``whole_file_bytes`` are hashed in chunks."""
    files_df = spark.read.format("binaryFile").load(
        files.require_path(spark, source), recursiveFileLookup=True
    )
    files_df = files_df.withColumnRenamed("length", "n_bytes")
    is_small = F.col("n_bytes") <= whole_file_bytes
    small_df = files_df.filter(is_small).select(
        "path", "n_bytes", F.sha2("content", 256).alias("sha256")
    )
    large_df = (
        files_df.filter(~is_small)
        .select("path", "n_bytes")
        .mapInArrow(_hash_file_streams, small_df.schema)
    )
    return small_df.unionByName(large_df)


def _find_multiline_file_hashes(spark: SparkSession, source: str) -> list[int]:
    """Collect the path hashes of multiline files. These use less driver memory than Spark's own file listing."""
    return (
        compute_line_stats(spark, source)
        .filter("has_cell_breaks")
        .select(F.xxhash64("path"))
        .toArrow()[0]
        .to_pylist()
    )


def _hash_file_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = []
        for uri in batch["path"].to_pylist():
            filesystem, path = files.within_task(uri)
            hasher = hashlib.sha256()
            with filesystem.open_input_stream(path, compression=None) as stream:
                while chunk := stream.read(_READ_CHUNK_BYTES):
                    hasher.update(chunk)
            digests.append(hasher.hexdigest())
        yield batch.append_column("sha256", pa.array(digests, pa.string()))
