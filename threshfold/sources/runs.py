"""Versioned job outputs, stored as numbered run directories.

A job writes all its output to a new ``run-<number>-<id>`` directory and commits it by writing a completion marker last.
Readers use the latest complete run, so a rerun replaces the output atomically, failed runs are never visible, and jobs
never have to delete anything. Expiring old runs is left to the storage retention policy.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threshfold.functions.columns import quoted
from threshfold.parallel import map_concurrently
from threshfold.sources import files

COMPLETE_MARKER = "_COMPLETE"
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Run:
    """The output directory of a single job run."""

    spark: SparkSession
    folder: str

    @property
    def name(self) -> str:
        """The base name of the run directory. Names sort in run order."""
        return self.folder.rsplit("/", 1)[1]

    def path(self, name: str) -> str:
        """Return the path of the output ``name`` within this run."""
        return f"{self.folder}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        # Save the schema separately, since an empty partitioned table has no data files to infer it from.
        files.write_json(
            self.spark, self.path(f"{name}/{SCHEMA_FILE}"), df.schema.jsonValue()
        )
        return self._read(name, df.schema)

    def write_tables(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> list[DataFrame]:
        """Build and write independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write_table(name, builders[name]()), builders
        )

    def schema(self, name: str) -> StructType:
        """Read the saved schema of a table."""
        return StructType.fromJson(
            files.read_json(self.spark, self.path(f"{name}/{SCHEMA_FILE}"))
        )

    def table(self, name: str) -> DataFrame:
        """Read a table written by this run."""
        return self._read(name, self.schema(name))

    def write_json_lines(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as JSON Lines. Use this for results that grow with the input data."""
        df.write.json(self.path(name), ignoreNullFields=False)

    def write_report(self, report: dict[str, Any], name: str = "report") -> None:
        """Write settings and summary metrics as a single JSON file."""
        files.write_json(self.spark, self.path(f"{name}.json"), report)

    def report(self, name: str = "report") -> dict[str, Any]:
        """Read a JSON report written by this run."""
        return files.read_json(self.spark, self.path(f"{name}.json"))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*map(quoted, schema.names))
        )


@contextmanager
def new_run(spark: SparkSession, output: str) -> Iterator[Run]:
    """Start the next run under ``output`` and commit it if the block exits without an exception."""
    last_run_number = next(
        (
            int(run_dir.rsplit("-", 2)[1])
            for run_dir in _iter_run_paths_newest_first(spark, output)
        ),
        0,
    )
    run = Run(spark, f"{output}/run-{last_run_number + 1:08d}-{uuid.uuid4().hex[:8]}")
    yield run
    files.write_bytes(spark, run.path(COMPLETE_MARKER), b"")


def list_complete_runs(spark: SparkSession, output: str) -> list[Run]:
    """Return the complete runs under ``output``, oldest first."""
    marker_paths = files.glob_paths(spark, f"{output}/run-*/{COMPLETE_MARKER}")
    return [Run(spark, marker_path.rsplit("/", 1)[0]) for marker_path in marker_paths]


def find_latest_run(spark: SparkSession, output: str) -> Run | None:
    """Return the latest complete run under ``output``, or ``None``. Older run directories are not accessed."""
    runs = (
        Run(spark, run_dir) for run_dir in _iter_run_paths_newest_first(spark, output)
    )
    return next(
        (run for run in runs if files.exists(spark, run.path(COMPLETE_MARKER))), None
    )


def require_latest_run(spark: SparkSession, output: str) -> Run:
    """Return the latest complete run under ``output``, or raise ``FileNotFoundError`` if there is none."""
    run = find_latest_run(spark, output)
    if run is None:
        raise FileNotFoundError(f"No complete run under {output}")
    return run


def _iter_run_paths_newest_first(spark: SparkSession, output: str) -> Iterator[str]:
    return files.iter_glob_reversed(spark, f"{output}/run-[0-9]*-*")
