"""Pack token ids into fixed-length training rows using best-fit-decreasing bin packing (Ding et al., 2024).

Concatenating documents and splitting at the row length would fragment most of them. This module splits only
documents longer than a row, and packs the resulting pieces into rows with very little padding.
"""

import io
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.frames import require_columns, repartition_small_scan
from threshfold.llm import storage
from threshfold.llm.texts import (
    Texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segmented_arange,
    find_run_offsets,
    iter_bounded_slices,
    sanitize_text,
)
from threshfold.llm.tokens import ByteTokenizer, TokenCodec
from threshfold.sources import files
from threshfold.sources.runs import Run, new_run

SEQUENCE_SCHEMA = (
    "part int, shard_no int, row_no int, n_tokens int, doc_ids array<long>, piece_nos array<int>, "
    "cu_seqlens array<int>, ids_crc32 long, file string"
)


class CapacityTree:
    """Segment tree that indexes open rows by free space, for best-fit lookups in logarithmic time."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free_space: int) -> None:
        """Register ``row`` with its remaining ``free_space``. Full rows are ignored."""
        if free_space:
            self._rows[free_space].append(row)
            self._refresh(free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the best-fit (row, free_space) for ``size``, or return None if no row has enough space."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        value = free_space if self._rows[free_space] else 0
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's assigned row. Sizes must be from 1 to ``capacity``; ties are placed in input order."""
    tree = CapacityTree(capacity)
    assignments = np.empty(len(sizes), np.int64)
    n_rows = 0
    order = np.argsort(-sizes, kind="stable")
    for piece_idx, size in zip(order.tolist(), sizes[order].tolist()):
        row, free_space = tree.take_tightest(size) or (n_rows, capacity)
        assignments[piece_idx], n_rows = row, max(n_rows, row + 1)
        tree.add(row, free_space - size)
    return assignments


@dataclass(frozen=True)
class Shard:
    """Packed sequences and their segment layout, ready to load for training.

    ``input_ids`` and ``position_ids`` have one row per sequence; positions restart at 0 for each segment.
    ``cu_seqlens`` holds the segment offsets in the flattened matrix, in the format expected by variable-length
    attention. A row's padding is a separate segment, flagged in ``is_padding``.
    """

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    is_padding: np.ndarray

    def save(self, stem: str) -> None:
        """Write ``input_ids`` to ``<stem>.npy``, which can be memory-mapped, and the other arrays to ``<stem>.npz``."""
        layout_buffer = io.BytesIO()
        np.savez_compressed(
            layout_buffer,
            **{
                name: array for name, array in vars(self).items() if name != "input_ids"
            },
        )
        with storage.create(f"{stem}.npy") as ids_file, storage.create(
            f"{stem}.npz"
        ) as layout_file:
            np.save(ids_file, self.input_ids)
            layout_file.write(layout_buffer.getbuffer())

    @classmethod
    def load(cls, stem: str) -> "Shard":
        """Load a shard written by ``save``."""
        with storage.open_file(f"{stem}.npy") as ids_file, storage.open_file(
            f"{stem}.npz"
        ) as layout_file:
            return cls(np.load(ids_file), **np.load(layout_file))


def pack_documents(
    docs: DataFrame,
    rank_file: str,
    output: str,
    row_tokens: int = 2048,
    shard_tokens: int = 1 << 23,
) -> Run:
    """Tokenize documents and write them as packed matrices under ``shards/``, indexed by the ``sequences`` table.

    Each document ends with an EOS token, the first id not used by the rank file, which is also the padding token.
    Documents longer than ``row_tokens`` are split into numbered pieces, never truncated. Each task packs about
    ``shard_tokens`` consecutive tokens at a time, so packing needs no shuffle and any upstream mixing order is
    preserved across shards. Which documents share a row therefore depends on the input partitioning.

    ``sequences`` has one row per matrix row: the ``doc_ids`` and ``piece_nos`` of its segments, their cumulative
    lengths, a checksum of its token ids, and the ``file`` for ``Shard.load``.

    Null or empty text produces only the EOS token. Duplicate rows are each packed, and a null ``doc_id`` stays null.
    Pieces of equal length are placed in input order. Empty input writes no shards. Other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"])
    if row_tokens < 1:
        raise ValueError("row_tokens must be at least 1")
    tokenizer = ByteTokenizer(docs.sparkSession, rank_file)
    with new_run(docs.sparkSession, output) as run:
        shard_dir = files.qualify_path(run.spark, run.path("shards"))

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for shard_no, (doc_ids, tokens) in enumerate(
                _tokenize_into_shards(batches, tokenizer.codec, shard_tokens)
            ):
                shard, columns = _pack_shard(
                    doc_ids, tokens, row_tokens, tokenizer.codec.n_ids
                )
                filename = storage.make_unique_filename(
                    f"{partition_id:06d}-{shard_no:04d}"
                )
                n_rows = len(shard.input_ids)
                shard.save(f"{shard_dir}/{filename}")
                shard_keys = {
                    "part": np.full(n_rows, partition_id, np.int32),
                    "shard_no": np.full(n_rows, shard_no, np.int32),
                }
                yield pa.record_batch(
                    shard_keys | columns | {"file": [filename] * n_rows}
                )

        texts = repartition_small_scan(docs).select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        )
        run.write_table("sequences", texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA))
        run.write_report(
            {
                "rank_file": rank_file,
                "row_tokens": row_tokens,
                "end_id": tokenizer.codec.n_ids,
            }
        )
    return run


def _tokenize_into_shards(
    batches: Iterator[pa.RecordBatch], codec: TokenCodec, shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Tokenize documents and yield them in groups of about ``shard_tokens`` tokens, without splitting any document."""
    token_dtype = np.dtype("<u2" if codec.n_ids < 1 << 16 else "<u4")
    doc_ids, tokens, n_tokens = [], [], 0
    for batch in batches:
        for row_slice in iter_bounded_slices(Texts.of(batch["text"]).offsets):
            for doc_id, text in zip(*batch[row_slice].to_pydict().values()):
                doc_ids.append(doc_id)
                tokens.append(
                    np.concatenate(
                        [codec.encode(text), [codec.n_ids]],
                        dtype=token_dtype,
                        casting="unsafe",
                    )
                )
                n_tokens += len(tokens[-1])
                if n_tokens >= shard_tokens:
                    yield doc_ids, tokens
                    doc_ids, tokens, n_tokens = [], [], 0
    if tokens:
        yield doc_ids, tokens


def _pack_shard(
    doc_ids: list[int | None], tokens: list[np.ndarray], row_tokens: int, pad_id: int
) -> tuple[Shard, dict]:
    """Pack tokenized documents into a shard and return it with its per-row metadata columns."""
    pieces = [
        ids[start : start + row_tokens]
        for ids in tokens
        for start in range(0, len(ids), row_tokens)
    ]
    n_pieces = np.array([-(-len(ids) // row_tokens) for ids in tokens])
    sizes = np.array(list(map(len, pieces)))
    assignments = best_fit_decreasing(sizes, row_tokens)
    order = np.lexsort([-sizes, assignments])
    row_offsets = find_run_offsets(assignments[order])

    input_ids = np.full((len(row_offsets) - 1, row_tokens), pad_id, tokens[0].dtype)
    position_ids = np.empty(input_ids.shape, np.min_scalar_type(row_tokens))
    row_cu_seqlens, segments = [], []
    for row, piece_indices in enumerate(np.split(order, row_offsets[1:-1])):
        row_cu_seqlens.append(sizes_to_offsets(sizes[piece_indices]))
        padding = row_tokens - row_cu_seqlens[-1][-1]
        input_ids[row, : row_tokens - padding] = np.concatenate(
            [pieces[piece_idx] for piece_idx in piece_indices]
        )
        position_ids[row] = segmented_arange(np.append(sizes[piece_indices], padding))
        segments += [(size, False) for size in sizes[piece_indices]] + [
            (padding, True)
        ] * bool(padding)
    lengths, is_padding = map(np.array, zip(*segments))

    piece_doc_ids = pa.array(doc_ids, pa.int64()).take(
        offsets_to_segment_ids(sizes_to_offsets(n_pieces))[order]
    )
    columns = {
        "row_no": np.arange(len(input_ids), dtype=np.int32),
        "n_tokens": np.array([offsets[-1] for offsets in row_cu_seqlens], np.int32),
        "doc_ids": pa.ListArray.from_arrays(row_offsets, piece_doc_ids),
        "piece_nos": pa.ListArray.from_arrays(
            row_offsets, segmented_arange(n_pieces)[order].astype(np.int32)
        ),
        "cu_seqlens": pa.array(
            [offsets.tolist() for offsets in row_cu_seqlens], pa.list_(pa.int32())
        ),
        "ids_crc32": pa.array(map(zlib.crc32, input_ids), pa.int64()),
    }
    return (
        Shard(input_ids, position_ids, sizes_to_offsets(lengths), is_padding),
        columns,
    )
