"""Distributed file listing and reading, for directory trees whose listing would not fit in driver memory.

Tasks access files through PyArrow, so any file system that it supports can be used.
"""

import math
from collections.abc import Iterator, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from threshfold.frames import create_local_df, repartition_by_keys
from threshfold.scratch import checkpoint
from threshfold.sources import files

# Each task reads about TARGET_TASK_BYTES, including a fixed open cost per file, and emits batches of about BATCH_BYTES.
TARGET_TASK_BYTES = 128 << 20
FILE_OPEN_COST_BYTES = 32 << 10
BATCH_BYTES = 16 << 20

_MANIFEST_SCHEMA = pa.schema({"path": pa.string(), "n_bytes": pa.int64()})


def list_files(
    spark: SparkSession, root_dir: str, suffixes: Sequence[str] = ("",)
) -> DataFrame:
    """Return the ``path`` and ``n_bytes`` of all files under ``root_dir`` whose names end with one of ``suffixes``.

    The tree is traversed breadth-first, listing each level's directories in parallel. As in Spark's own readers, names
    that start with a dot or an underscore are skipped. Raises ``FileNotFoundError`` if ``root_dir`` does not exist.
    """

    def should_include(entry: fs.FileInfo) -> bool:
        matches = (
            entry.base_name.endswith(tuple(suffixes))
            if entry.is_file
            else entry.type == fs.FileType.Directory
        )
        return matches and not entry.base_name.startswith((".", "_"))

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (
            parent for batch in batches for parent in batch["path"].to_pylist()
        ):
            filesystem, dir_path = files.within_task(parent)
            entries = list(
                filter(
                    should_include, filesystem.get_file_info(fs.FileSelector(dir_path))
                )
            )
            paths = [f"{parent}/{entry.base_name}" for entry in entries]
            sizes = [entry.size for entry in entries]
            yield pa.record_batch([paths, sizes], schema=_MANIFEST_SCHEMA)

    dirs_df = create_local_df(
        spark,
        zip(files.glob_paths(spark, files.require_path(spark, root_dir))),
        "path string",
    )
    file_dfs = []
    while not dirs_df.isEmpty():
        entries_df = checkpoint(
            repartition_by_keys(dirs_df, "path").mapInArrow(
                list_dirs, "path string, n_bytes long"
            )
        )
        file_dfs.append(entries_df.filter("n_bytes IS NOT NULL"))
        dirs_df = entries_df.filter("n_bytes IS NULL")
    return reduce(DataFrame.union, file_dfs)


def with_content(manifest_df: DataFrame) -> DataFrame:
    """Add each file's ``content`` to a materialized ``path``/``n_bytes`` manifest, spreading reads evenly across tasks."""
    total_cost_bytes = (
        manifest_df.agg(F.sum(F.col("n_bytes") + FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    parallelism = manifest_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        math.ceil(total_cost_bytes / TARGET_TASK_BYTES),
        min(parallelism, total_cost_bytes // BATCH_BYTES),
    )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_dir = cache(files.within_task)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                parent, _, filename = path.rpartition("/")
                filesystem, dir_path = resolve_dir(parent)
                with filesystem.open_input_stream(
                    f"{dir_path}/{filename}", compression=None
                ) as stream:
                    contents.append(stream.read())
                if (
                    buffered_bytes := buffered_bytes + len(contents[-1])
                ) >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = StructType([*manifest_df.schema, StructField("content", BinaryType())])
    return manifest_df.repartition(num_partitions, "path").mapInArrow(
        read_contents, schema
    )
