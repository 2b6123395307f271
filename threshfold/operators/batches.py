"""Matrix operations on Arrow batches: conversions and table-wide reductions."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Summary = TypeVar("Summary")

MERGE_FAN_IN = 32
# Approximate batch size for transferring images, tensors and whole documents to and from Python workers.
MAX_BATCH_BYTES = 2 << 20
BATCH_BYTES_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    Each chained Python step has its own worker holding several copies of a batch, so Spark's default of 64 MB adds
    up to gigabytes. The setting is read at execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG, MAX_BATCH_BYTES)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(column), len(values) // len(column))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def nonzero_indices_per_row(matrix: np.ndarray) -> pa.ListArray:
    """Return the column indices of the true entries in each row of a boolean matrix."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(matrix.sum(axis=1))), matrix.nonzero()[1].copy()
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def serialize_compressed(obj: Any) -> bytes:
    """Serialize arrays or tables to one compressed binary value, which Spark transfers far more cheaply than rows."""
    pickled = pickle.dumps(obj, pickle.HIGHEST_PROTOCOL)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def from_parcel(parcel: pa.Scalar) -> Any:
    """Deserialize a binary value produced by ``serialize_compressed``."""
    buffer = parcel.as_buffer()
    return pickle.loads(pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "zstd"))


def reduce_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Summary],
    combine: Callable[[Summary, Summary], Summary],
) -> Summary | None:
    """Compute a fixed-size summary of each batch of ``df`` and combine them. Return None if ``df`` is empty.

    Each task emits one partial result. With many tasks, these are merged by tree reduction on the executors so
    that no process receives more than ``MERGE_FAN_IN`` of them.
    """

    def combine_all(summaries: Iterable[Summary]) -> Summary | None:
        acc = None
        for summary in summaries:
            acc = summary if acc is None else combine(acc, summary)
        return acc

    def to_batches(summary: Summary | None) -> Iterator[pa.RecordBatch]:
        if summary is not None:
            yield pa.record_batch({"summary": [pickle.dumps(summary)]})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_batches(
            combine_all(summarize(batch) for batch in batches if batch.num_rows)
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            combine_all(
                pickle.loads(payload.as_py())
                for batch in batches
                for payload in batch["summary"]
            )
        )

    partials = df.mapInArrow(summarize_partition, "summary binary")
    n_partitions = partials.rdd.getNumPartitions()
    while n_partitions > MERGE_FAN_IN:
        n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
        bucketed = partials.withColumn("target", F.spark_partition_id() % n_partitions)
        partials = bucketed.repartitionById(n_partitions, "target").mapInArrow(
            merge_partials, "summary binary"
        )
    return combine_all(pickle.loads(row.summary) for row in partials.collect())


def reduce_by_key(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Iterable[tuple[Hashable, Summary]]],
    combine: Callable[[Summary, Summary], Summary],
    finalize: Callable[[Hashable, Summary], Any],
) -> dict[Hashable, Any]:
    """Reduce like ``reduce_batches`` for a few keys with large summaries, collecting only the ``finalize`` results."""

    def combine_by_key(
        pairs: Iterable[tuple[Hashable, Summary]],
    ) -> Iterable[tuple[Hashable, Summary]]:
        acc = {}
        for key, summary in pairs:
            acc[key] = combine(acc[key], summary) if key in acc else summary
        return acc.items()

    def to_batches(pairs: Iterable[tuple[Hashable, Any]]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"key": [repr(pair[0])], "pair": [pickle.dumps(pair)]})
            for pair in pairs
        )

    def merge_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterable[tuple[Hashable, Summary]]:
        return combine_by_key(
            pickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["pair"]
        )

    schema = "key string, pair binary"
    n_partitions = partials_per_key = max(df.rdd.getNumPartitions(), 1)
    partials = df.mapInArrow(
        lambda batches: to_batches(
            combine_by_key(p for batch in batches for p in summarize(batch))
        ),
        schema,
    )
    while partials_per_key > MERGE_FAN_IN:
        partials_per_key = math.ceil(partials_per_key / MERGE_FAN_IN)
        bucketed = partials.withColumn(
            "part", F.spark_partition_id() % partials_per_key
        ).repartition(n_partitions, "key", "part")
        partials = bucketed.mapInArrow(
            lambda batches: to_batches(merge_partials(batches)), schema
        )
    by_key = partials.repartition(n_partitions, "key")
    results = by_key.mapInArrow(
        lambda batches: to_batches(
            (k, finalize(k, total)) for k, total in merge_partials(batches)
        ),
        schema,
    )
    return dict(pickle.loads(row.pair) for row in results.collect())


def compute_r_factor(
    df: DataFrame,
    vector: Column,
    expand: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray | None:
    """Return the QR factor R of the expanded vectors with an intercept column prepended, or None if ``df`` is empty.

    This small square matrix encodes the count, means and covariances without the precision loss of summing
    squares. Partial factors are merged by stacking and factorizing them again (tall-skinny QR).
    """

    def factorize(*blocks: np.ndarray) -> np.ndarray:
        n_cols = blocks[0].shape[1]
        return np.linalg.qr(np.vstack([*blocks, np.zeros((n_cols, n_cols))]), mode="r")

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        return factorize(
            np.column_stack([np.ones(batch.num_rows), expand(to_matrix(batch[0]))])
        )

    return reduce_batches(df.select(vector), summarize, factorize)


def moments_from_r_factor(r_factor: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and centred cross-product matrix from the output of ``compute_r_factor``."""
    return (
        round(r_factor[0, 0] ** 2),
        r_factor[0, 1:] / r_factor[0, 0],
        r_factor[1:, 1:].T @ r_factor[1:, 1:],
    )
