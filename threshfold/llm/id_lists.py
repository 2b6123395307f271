"""Streaming hashes of id lists that are too large to fit in a single row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_BATCH_ROWS = 10_000


def hash_id_lists(df: DataFrame, key: Sequence[str], ids_col: str) -> DataFrame:
    """Return the ``sha256`` of each ``key``'s ids, formatted as comma-separated decimals in ascending order.

    A list may span several rows, whose ``ids_col`` arrays must be sorted, non-empty and non-overlapping. SHA-256 is
    sequential, so all rows for a key are streamed through one task, which holds only one batch in memory at a time.
    """
    ids_csv = F.array_join(F.col(ids_col).cast("array<string>"), ",").alias("sha256")
    sorted_df = (
        df.repartition(*key)
        .sortWithinPartitions(*key, F.col(ids_col)[0])
        .select(*key, ids_csv)
    )
    schema = to_arrow_schema(sorted_df.schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key_values, group in groupby(rows, itemgetter(slice(-1))):
            hasher = hashlib.sha256(next(group)[-1].encode())
            for row in group:
                hasher.update(f",{row[-1]}".encode())
            yield *key_values, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    return sorted_df.mapInArrow(hash_partition, sorted_df.schema)
