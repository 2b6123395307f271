"""Document fingerprinting with content-defined chunking (FastCDC; Xia et al., 2016).

A gear hash of the last 16 bytes determines chunk boundaries, so an insertion only shifts nearby boundaries. A
fingerprint is the set of a text's chunks, each encoded as a 64-bit integer that packs a digest and the chunk length.

The column functions are row-wise: duplicate rows get identical results, other columns are unchanged, and empty input
gives empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column
from threshfold.functions.randomness import splitmix64_mix
from threshfold.llm.shuffles import salted_join
from threshfold.llm.texts import (
    Texts,
    sizes_to_offsets,
    iter_bounded_slices,
    to_utf8_bytes,
)

LENGTH_BITS = 12
LENGTH_MASK = (1 << LENGTH_BITS) - 1
GEAR_SHIFT = 2
WINDOW_BYTES = 32 // GEAR_SHIFT
GEAR_TABLE = (splitmix64_mix(np.arange(256)) >> 32).astype(np.uint32)


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk size settings, in bytes.

    Normalised chunking makes a cut point ``2 ** normalization`` times less likely before ``normal_bytes`` and that
    many times more likely after it, which concentrates chunk sizes around ``normal_bytes``.
    """

    min_bytes: int = 16
    normal_bytes: int = 48
    max_bytes: int = 256
    normalization: int = 1

    def __post_init__(self) -> None:
        if (
            not WINDOW_BYTES
            <= self.min_bytes
            <= self.normal_bytes
            <= self.max_bytes
            <= LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must rise from at least {WINDOW_BYTES} to at most {LENGTH_MASK} bytes"
            )

    def split(self, texts: Texts) -> Iterator[list[bytes]]:
        """Yield the list of chunks for each text."""
        hashes = _gear_hashes(texts.data)
        data = texts.data.tobytes()
        threshold = (1 << 32) // self.normal_bytes
        find_strict = (hashes < threshold >> self.normalization).tobytes().find
        find_loose = (hashes < threshold << self.normalization).tobytes().find
        min_offset = self.min_bytes - 1
        normal_offset = self.normal_bytes - 1
        max_offset = self.max_bytes
        for start, end in zip(texts.offsets.tolist(), texts.offsets[1:].tolist()):
            chunks = []
            while start < end:
                boundary = find_strict(1, start + min_offset, start + normal_offset) + 1
                boundary = (
                    boundary
                    or find_loose(1, start + normal_offset, start + max_offset) + 1
                    or start + max_offset
                )
                chunks.append(data[start : boundary if boundary < end else end])
                start = boundary
            yield chunks


def fingerprint(
    text: ColumnOrName = "text", chunking: ChunkingSettings = ChunkingSettings()
) -> Column:
    """Return the sorted, distinct chunk digests of a text of any length. Null and empty texts give an empty array."""

    @F.arrow_udf("array<long>")
    def chunk_digests(texts: pa.Array) -> pa.Array:
        batches = (
            Texts.of(texts[row_slice])
            for row_slice in iter_bounded_slices(Texts.of(texts).offsets, 1 << 17)
        )
        digests = [
            _hash_distinct_chunks(chunks)
            for batch in batches
            for chunks in chunking.split(batch)
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, digests))), np.concatenate(digests)
        )

    return chunk_digests(to_utf8_bytes(text))


def fingerprint_to_hex(chunks: ColumnOrName) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    return F.lower(
        F.array_join(
            F.transform(as_column(chunks), lambda chunk: F.lpad(F.hex(chunk), 16, "0")),
            "",
        )
    )


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Return the fraction of chunks in ``query`` that also occur in ``reference``, weighted by byte length.

    The result is 1 for identical texts, including two empty ones, and 0 when exactly one is empty.
    """
    query = as_column(query)
    reference = as_column(reference)
    ratio = F.try_divide(
        _sum_chunk_bytes(F.array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def pair_containment(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute containment in both directions for each (``doc_id``, ``other_id``) row of ``pairs``.

    ``contained`` is the containment of ``doc_id`` in ``other_id``, and ``contains`` is the reverse. ``fingerprints``
    (``doc_id``, ``chunks``) must be materialized and have unique ids. A document may appear in any number of pairs.
    Both scores are null if either id is null or has no fingerprint.
    """
    doc_chunks = fingerprints.select("doc_id", "chunks")
    joined = pairs.select("doc_id", "other_id")
    joined = salted_join(
        joined, doc_chunks.toDF("doc_id", "own"), "doc_id", ["other_id"], "left"
    )
    joined = salted_join(
        joined, doc_chunks.toDF("other_id", "other"), "other_id", ["doc_id"], "left"
    )
    both_matched = F.col("own").isNotNull() & F.col("other").isNotNull()
    scores = {
        "contained": containment("own", "other"),
        "contains": containment("other", "own"),
    }
    return joined.select(
        "doc_id",
        "other_id",
        *[F.when(both_matched, score).alias(name) for name, score in scores.items()],
    )


def _sum_chunk_bytes(chunks: Column) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK),
    )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << GEAR_SHIFT) + GEAR_TABLE[byte]`` at every byte position.

    Doubles the window on each pass to avoid looping over the bytes.
    """
    hashes, width = GEAR_TABLE[data], 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << (GEAR_SHIFT * width)
        width *= 2
    return hashes


def _hash_distinct_chunks(chunks: list[bytes]) -> np.ndarray:
    distinct = set(chunks)
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    ).view(np.int64)
    return np.sort(
        digests & ~LENGTH_MASK
        | np.fromiter(map(len, distinct), np.int64, len(distinct))
    )
