"""A partitioned Parquet table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import collect_records, create_local_df
from threshfold.operators.cleaning import get_latest_per_key
from threshfold.scratch import cached
from threshfold.sources.runs import (
    Run,
    list_complete_runs,
    find_latest_run,
    require_latest_run,
    new_run,
)

_PARTITION_COLUMN = "table_section"


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the row with the highest ``version`` for each ``key``.

    Rows are partitioned by the integer expression ``section``, which must be a function of the key. Each upsert
    commits a run that rewrites only the affected partitions and maps every partition to the run that stores it.
    Upserts are idempotent and order-independent, but concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    version: str
    section: Column

    def upsert(self, updates_df: DataFrame) -> None:
        """Merge ``updates_df`` into the table."""
        previous_run = find_latest_run(self.spark, self.folder)
        run_by_partition = previous_run.report("sections") if previous_run else {}
        with cached(updates_df):
            affected_partitions = [
                str(row[_PARTITION_COLUMN])
                for row in collect_records(
                    updates_df.select(self._section()).distinct()
                )
            ]
            existing_partitions = {
                partition: run_by_partition[partition]
                for partition in affected_partitions
                if partition in run_by_partition
            }
            merged_df = (
                updates_df.unionByName(self._read(previous_run, existing_partitions))
                if existing_partitions
                else updates_df
            )
            merged_df = get_latest_per_key(merged_df, self.key, [self.version]).select(
                "*", self._section()
            )
            with new_run(self.spark, self.folder) as run:
                run.write_table(
                    "rows",
                    merged_df.repartitionByRange(_PARTITION_COLUMN, *self.key),
                    partition_by=[_PARTITION_COLUMN],
                )
                run.write_report(
                    run_by_partition | dict.fromkeys(affected_partitions, run.name),
                    "sections",
                )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        run = require_latest_run(self.spark, self.folder)
        return self._read(run, run.report("sections"))

    def superseded_runs(self) -> list[str]:
        """Return the run directories that the current snapshot no longer references. A retention job may delete them."""
        *older_runs, latest_run = list_complete_runs(self.spark, self.folder)
        referenced_runs = set(latest_run.report("sections").values())
        return [run.folder for run in older_runs if run.name not in referenced_runs]

    def _section(self) -> Column:
        return self.section.cast("long").alias(_PARTITION_COLUMN)

    def _read(self, run: Run, run_by_partition: dict[str, str]) -> DataFrame:
        paths = [
            f"{self.folder}/{run_name}/rows/{_PARTITION_COLUMN}={partition}"
            for partition, run_name in run_by_partition.items()
        ]
        schema = run.schema("rows")
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )
        return df.drop(_PARTITION_COLUMN)


def hash_partition(key: Sequence[str], num_partitions: int) -> Column:
    """Return an expression that hashes the ``key`` columns evenly into ``num_partitions`` partitions."""
    return F.pmod(F.xxhash64(*key), F.lit(num_partitions))
