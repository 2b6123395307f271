"""Checkpointing and caching helpers for intermediate results.

Checkpoints and scratch files are written to the shared directory set in ``spark.checkpoint.dir``, so they survive
executor loss.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlsplit(configured_dir).path.rstrip("/") not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="threshfold-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitions and their row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost cache blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class IterativeState:
    """Holds the ``rows`` of an iterative fit, keeping storage bounded regardless of the number of updates.

    Uses an RDD because a cached DataFrame would nest all earlier query plans. The RDD is checkpointed every
    ``checkpoint_interval`` updates, and this object's previous checkpoint is deleted once the new one is materialized.
    """

    def __init__(self, rows: RDD, checkpoint_interval: int) -> None:
        self.rows = rows
        self._interval = checkpoint_interval
        self._n_updates = 0
        self._cached: list[RDD] = []
        self._own_checkpoint: str | None = None

    def update(self, partition_fn: Callable) -> None:
        """Apply ``partition_fn`` to every partition, and unpersist any RDD older than this update's input."""
        if self.rows.isCheckpointed() and self._n_updates:
            self._remove_checkpoint()
            self._own_checkpoint = self.rows.getCheckpointFile()
        if len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        # Rows are already pickled. A serialized storage level would compress them and decompress them on every pass.
        self.rows = self.rows.mapPartitions(partition_fn).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._n_updates += 1
        self._cached.append(self.rows)
        if self._n_updates % self._interval == 0:
            self.rows.checkpoint()

    def close(self) -> None:
        """Unpersist the cached RDDs and delete the tracked checkpoint. ``rows`` cannot be read afterwards."""
        while self._cached:
            self._cached.pop().unpersist()
        self._remove_checkpoint()

    def _remove_checkpoint(self) -> None:
        if self._own_checkpoint:
            sc = self.rows.context
            checkpoint_path = sc._jvm.org.apache.hadoop.fs.Path(self._own_checkpoint)
            checkpoint_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )
            self._own_checkpoint = None
