"""Flat byte-array representation of texts, for vectorized numpy operations over thousands of texts at a time."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column

SLICE_BYTES = 1 << 20


def to_utf8_bytes(text: ColumnOrName = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(as_column(text), F.lit("")).cast("binary")


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Make text safe to decode in Python: replace null with an empty string and malformed bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        offsets = np.frombuffer(array.buffers()[1], np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``ids`` index into ``vocabulary``, and ``offsets`` mark where each text's ids start."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.LargeBinaryArray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split texts into words on ASCII whitespace (space and bytes 9 to 13)."""
        is_word_byte = (texts.data != 32) & ((texts.data < 9) | (texts.data > 13))
        follows_boundary = np.concatenate([[True], ~is_word_byte])
        follows_boundary[texts.offsets] = True
        is_start = is_word_byte & follows_boundary[:-1]
        word_bytes = texts.data[is_word_byte]
        encoded = Texts(
            word_bytes,
            np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes)),
        ).to_arrow()
        encoded = encoded.dictionary_encode()
        offsets = np.searchsorted(np.flatnonzero(is_start), texts.offsets)
        return cls(
            encoded.indices.to_numpy().astype(np.int64), offsets, encoded.dictionary
        )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array with the given offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segmented_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each of ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal consecutive rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_bounded_slices(
    offsets: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most ``limit``.

    An oversized item gets its own slice and is never split.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
