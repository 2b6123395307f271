"""Exact substring deduplication across documents, using run-length indexes.

An index of the whole corpus would not fit in memory, so the corpus is partitioned to co-locate equal substrings:

1. Each window of ``min_bytes`` gets an anchor, the minimum hash of its half-length substrings (a minimizer), so equal
   windows have equal anchors. An anchor shared by several documents is assigned a partition key, ``home``, derived
   from its first occurrence. The passages with the same ``home`` form a group.
2. Consecutive windows with the same ``home`` form a passage. Copies of a substring land in the same group, so groups
   are small and highly repetitive. Identical passages are deduplicated, keeping the smallest document id.
3. Each task builds a run-length index over several groups and uses its matching statistics to find long matches.
4. The matched spans are joined back to the documents and removed.

Anchors and ``home`` keys only control partitioning. A hash collision costs time but cannot cause a missed match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from threshfold.frames import (
    require_columns,
    repartition_small_scan,
    repartition_by_keys,
)
from threshfold.functions.randomness import splitmix64_mix
from threshfold.llm.run_index import MAX_SYMBOLS, RunLengthIndex
from threshfold.llm.shuffles import (
    salted_join,
    get_shuffle_partitions,
    materialize,
    rebatch_by_group,
    with_group_min,
)
from threshfold.llm.texts import (
    Texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    iter_bounded_slices,
    to_utf8_bytes,
)
from threshfold.operators.joins import join_materialized_lookup
from threshfold.scratch import checkpoint

RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
INDEX_BYTES = 1 << 19
HOME_ANCHORS = 48
PASSAGE_WINDOWS = 2048
_HASH_BATCH_SIZE = 1 << 15
_MAX_RANK = np.iinfo(np.int64).max
# Record layouts: a block sends one occurrence per distinct anchor, and receives one assignment per shared anchor.
_ANCHOR_OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("anchor_no", "<u4")])
_ANCHOR_ASSIGNMENT_DTYPE = np.dtype([("anchor_no", "<u4"), ("home", "<u4")])
_SHARED_IN_BLOCK_FLAG = np.uint32(1 << 31)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, max_home_bytes: int = MAX_SYMBOLS - 1
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and the ``kept``
    bytes, which may end inside a UTF-8 character. Matches are computed on the original input and never cross document
    boundaries.

    A ``home`` group with more than ``max_home_bytes`` of distinct passages, e.g. around a very common line, is too
    large to index. It is exploded into individual windows and deduplicated by aggregation, with the same result.

    Null texts are treated as empty, and long texts are not truncated. Rows with the same ``doc_id``, including
    duplicate rows, are not deduplicated against each other, nor is a text against itself. Null ids sort last. Empty
    input gives an empty result. Other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"])
    if min_bytes < 16 or max_home_bytes >= MAX_SYMBOLS:
        raise ValueError(
            f"min_bytes must be at least 16, and max_home_bytes below {MAX_SYMBOLS}"
        )
    texts = repartition_small_scan(docs).select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
    )
    blocks = texts.mapInArrow(_compress_blocks, "n_bytes long, documents binary")
    blocks = checkpoint(blocks.withColumn("block", F.monotonically_increasing_id()))

    occurrences = materialize(_find_candidate_passages(blocks, min_bytes), "passages")
    distinct_passages = occurrences.groupBy("digest", "home", "passage").agg(
        F.min("rank").alias("first_rank")
    )
    distinct_passages = materialize(distinct_passages, "distinct-passages")
    duplicate_spans = _find_duplicate_spans(
        distinct_passages, min_bytes, max_home_bytes
    ).groupBy("digest")
    duplicate_spans = duplicate_spans.agg(
        F.collect_list(F.struct("start", "stop")).alias("marks")
    )
    span_lookup = materialize(
        distinct_passages.select("digest", "first_rank").join(
            duplicate_spans, "digest", "left"
        ),
        "marks",
    )

    joined = salted_join(
        occurrences.drop("home", "passage"), span_lookup, "digest", ["block", "offset"]
    )
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("stop"))
    )
    matched_spans = F.when(F.col("rank") > F.col("first_rank"), full_span).otherwise(
        F.col("marks")
    )
    spans = joined.select("block", "offset", F.inline(matched_spans))
    spans = materialize(
        spans.selectExpr("block", "offset + start AS start", "offset + stop AS stop"),
        "spans",
    )
    return (
        _group_by_block(blocks)
        .cogroup(_group_by_block(spans))
        .applyInArrow(_remove_block_spans, RESULT_SCHEMA)
    )


def _group_by_block(df: DataFrame) -> GroupedData:
    return repartition_by_keys(df, "block").groupBy("block")


def _find_candidate_passages(blocks: DataFrame, min_bytes: int) -> DataFrame:
    """Return every passage occurrence whose anchors also appear in another document."""
    total_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(blocks), math.ceil(total_bytes / BUCKET_BYTES)
    )

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _DocumentBlock(batch.slice(row, 1)).sightings(
                    min_bytes, n_buckets
                )

    def extract_passages(block: pa.Table, assignments: pa.Table) -> pa.Table:
        return _DocumentBlock(block).passages(
            _unpack_records(assignments["records"], _ANCHOR_ASSIGNMENT_DTYPE), min_bytes
        )

    anchor_occurrences = blocks.mapInArrow(
        extract_anchors, "bucket int, records binary, block long"
    )
    assignments = anchor_occurrences.repartitionById(n_buckets, "bucket").mapInArrow(
        _find_shared_anchor_locations, "block long, records binary"
    )
    schema = "block long, offset long, size long, rank long, home long, passage binary"
    passages = (
        _group_by_block(blocks)
        .cogroup(_group_by_block(assignments))
        .applyInArrow(extract_passages, schema)
    )
    return passages.withColumn(
        "digest", F.unhex(F.substring(F.sha2("passage", 256), 1, 32))
    )


def _find_duplicate_spans(
    distinct_passages: DataFrame, min_bytes: int, max_home_bytes: int
) -> DataFrame:
    """Return the byte ranges of each distinct passage that match a passage from an earlier document."""

    def find_group_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in rebatch_by_group(batches, "home", "passage", INDEX_BYTES):
            n_passages = np.diff(find_run_offsets(groups["home"].to_numpy()))
            if not (groups := groups.filter(np.repeat(n_passages > 1, n_passages))):
                continue
            index = RunLengthIndex.build(Texts.of(groups["passage"]))
            lengths = index.matching_statistics(
                groups["first_rank"].to_numpy(), min_bytes
            )
            matches = np.flatnonzero(lengths)
            starts, stops = _merge_intervals(matches, matches + lengths[matches])
            row = np.searchsorted(index.offsets, starts, "right") - 1
            ranges = {
                "start": starts - index.offsets[row],
                "stop": stops - index.offsets[row],
            }
            yield from pa.table(
                {"digest": groups["digest"].take(row)} | ranges
            ).to_batches()

    group_sizes = distinct_passages.groupBy("home").agg(
        F.sum(F.length("passage") + 1).alias("n_bytes")
    )
    oversized_groups = materialize(
        group_sizes.filter(F.col("n_bytes") > max_home_bytes).select("home"),
        "crowded-homes",
    )
    partitioned = repartition_by_keys(
        join_materialized_lookup(
            distinct_passages, oversized_groups, ["home"], "left_anti"
        ),
        "home",
    ).sortWithinPartitions("home")
    index_matches = partitioned.mapInArrow(
        find_group_matches, "digest binary, start long, stop long"
    )

    starts = F.explode(F.sequence(F.lit(0), F.length("passage") - min_bytes))
    windows = join_materialized_lookup(
        distinct_passages, oversized_groups, ["home"]
    ).withColumn("start", starts)
    windows = windows.selectExpr(
        "digest",
        "first_rank",
        "start",
        f"substr(passage, start + 1, {min_bytes}) AS window",
    )
    duplicate_windows = with_group_min(
        windows, "window", "first_rank", "earliest"
    ).filter("first_rank > earliest")
    return index_matches.union(
        duplicate_windows.select("digest", "start", F.col("start") + min_bytes)
    )


def _compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack whole documents into compressed blocks, which shuffle cheaply and give each byte a compact address."""
    for batch in batches:
        offsets = Texts.of(batch["text"]).offsets
        for doc_slice in iter_bounded_slices(offsets, BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[doc_slice])
            size = offsets[doc_slice.stop] - offsets[doc_slice.start]
            yield pa.record_batch(
                {"n_bytes": [size], "documents": [sink.getvalue().to_pybytes()]}
            )


class _DocumentBlock:
    """The decompressed documents of a single block."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        documents = pa.ipc.open_stream(
            row["documents"][0].as_py(), options=options
        ).read_next_batch()
        self.number = row["block"][0].as_py()
        self.doc_ids = documents["doc_id"]
        self.texts = Texts.of(documents["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the block-local index of the document containing each byte position."""
        return np.searchsorted(self.texts.offsets, positions, "right") - 1

    def anchors(self, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each run of windows with the same anchor."""
        data = self.texts.data
        offsets = self.texts.offsets
        window_anchors = np.zeros(len(data), np.uint64)
        for start in range(0, len(data) - min_bytes + 1, _HASH_BATCH_SIZE):
            minimizers = _compute_minimizers(
                data[start : start + _HASH_BATCH_SIZE + min_bytes - 1], min_bytes
            )
            window_anchors[start : start + len(minimizers)] = minimizers
        n_windows = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
        counts = np.column_stack([n_windows, np.diff(offsets) - n_windows]).ravel()
        is_window = np.repeat(np.tile([True, False], len(n_windows)), counts)
        run_offsets = find_run_offsets(window_anchors, is_window)
        is_valid = is_window[run_offsets[:-1]]
        return (
            run_offsets[:-1][is_valid],
            np.diff(run_offsets)[is_valid],
            splitmix64_mix(window_anchors[run_offsets[:-1][is_valid]]),
        )

    def sightings(self, min_bytes: int, n_buckets: int) -> pa.RecordBatch:
        """Return the block's anchors, one row per hash bucket, deduplicated so a hot anchor is shuffled only once."""
        starts, _, anchors = self.anchors(min_bytes)
        encoded = pa.array(anchors).dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct_anchors = encoded.dictionary.to_numpy()
        doc_indices = self.document_at(starts)
        representative_docs = np.empty(len(distinct_anchors), np.int64)
        representative_docs[codes] = doc_indices
        records = np.empty(len(distinct_anchors), _ANCHOR_OCCURRENCE_DTYPE)
        records["tag"], records["anchor_no"] = distinct_anchors.astype(
            np.uint32
        ), np.arange(len(distinct_anchors))
        records["anchor_no"][
            codes[doc_indices != representative_docs[codes]]
        ] |= _SHARED_IN_BLOCK_FLAG
        buckets, packed = _pack_records_by_key(
            ((distinct_anchors >> 32) * n_buckets >> 32).astype(np.int32), records
        )
        return pa.record_batch(
            {
                "bucket": buckets,
                "records": packed,
                "block": np.full(len(buckets), self.number),
            }
        )

    def passages(self, assignments: np.ndarray, min_bytes: int) -> pa.Table:
        """Return the maximal runs of windows with the same ``home``, split into at most ``PASSAGE_WINDOWS`` each."""
        starts, n_windows, anchors = self.anchors(min_bytes)
        group_by_anchor = np.full(len(anchors), -1)
        group_by_anchor[assignments["anchor_no"]] = assignments["home"]
        group_ids = group_by_anchor[
            pa.array(anchors).dictionary_encode().indices.to_numpy()
        ]
        run_offsets = find_run_offsets(group_ids, self.document_at(starts))
        runs = np.column_stack(
            [
                starts[run_offsets[:-1]],
                (starts + n_windows)[run_offsets[1:] - 1],
                group_ids[run_offsets[:-1]],
            ]
        )
        chunks = [
            (start, min(start + PASSAGE_WINDOWS, run_stop) + min_bytes - 1, group_id)
            for run_start, run_stop, group_id in runs[runs[:, 2] >= 0].tolist()
            for start in range(run_start, run_stop, PASSAGE_WINDOWS)
        ]
        data, (offset, end, group_id) = (
            self.texts.data.tobytes(),
            np.array(chunks, np.int64).reshape(-1, 3).T,
        )
        rank = self.doc_ids.fill_null(_MAX_RANK).take(self.document_at(offset))
        passages = pa.array(
            [data[start:stop] for start, stop, _ in chunks], pa.binary()
        )
        location_cols = {
            "block": np.full(len(chunks), self.number),
            "offset": offset,
            "size": end - offset,
        }
        return pa.table(
            location_cols | {"rank": rank, "home": group_id, "passage": passages}
        )


def _compute_minimizers(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    n_words = min_bytes // 16
    hashes = np.zeros(len(words) - 8 * (n_words - 1), np.uint64)
    for shift in range(0, 8 * n_words, 8):
        hashes = (hashes ^ words[shift : shift + len(hashes)]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes ^= hashes >> 32
    covered, width = 1, min_bytes - 8 * n_words + 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _find_shared_anchor_locations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign a ``home`` to each anchor in one bucket that occurs in several documents, emitting one row per block."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).sort_by("block")
    records = _unpack_records(table["records"], _ANCHOR_OCCURRENCE_DTYPE)
    block_ids = np.repeat(
        table["block"].to_numpy(),
        Texts.of(table["records"]).lengths // _ANCHOR_OCCURRENCE_DTYPE.itemsize,
    )
    order = _stable_argsort(records["tag"])
    run_offsets = find_run_offsets(records["tag"][order])
    first_indices = order[run_offsets[:-1]]
    sizes = np.diff(run_offsets)
    is_shared = (sizes > 1) | (
        records["anchor_no"][first_indices] >= _SHARED_IN_BLOCK_FLAG
    )
    shared_indices = order[np.repeat(is_shared, sizes)]
    first_indices = first_indices[is_shared]
    anchor_no = records["anchor_no"] & ~_SHARED_IN_BLOCK_FLAG
    group_ids = splitmix64_mix(
        splitmix64_mix(block_ids[first_indices])
        + anchor_no[first_indices] // HOME_ANCHORS
    ).astype(np.uint32)
    assignments = np.empty(len(shared_indices), _ANCHOR_ASSIGNMENT_DTYPE)
    assignments["anchor_no"], assignments["home"] = anchor_no[
        shared_indices
    ], np.repeat(group_ids, sizes[is_shared])
    distinct_blocks, codes = np.unique(block_ids[shared_indices], return_inverse=True)
    distinct_codes, packed = _pack_records_by_key(codes, assignments)
    yield pa.record_batch({"block": distinct_blocks[distinct_codes], "records": packed})


def _remove_block_spans(row: pa.Table, spans: pa.Table) -> pa.Table:
    block = _DocumentBlock(row)
    data = block.texts.data
    offsets = block.texts.offsets
    # Shift each span by its document index so that spans from adjacent documents are not merged.
    shifts = block.document_at(spans["start"].to_numpy())
    starts, stops = _merge_intervals(
        spans["start"].to_numpy() + shifts, spans["stop"].to_numpy() + shifts
    )
    span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    doc_indices = offsets_to_segment_ids(span_offsets)
    starts = starts - doc_indices
    stops = stops - doc_indices
    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    kept_bytes = (
        Texts(data[keep_mask], offsets - sizes_to_offsets(stops - starts)[span_offsets])
        .to_arrow()
        .cast(pa.binary())
    )
    ranges = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], stops - offsets[doc_indices]], ["start", "stop"]
    )
    removed_ranges = pa.ListArray.from_arrays(span_offsets, ranges)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(offsets),
            "removed": removed_ranges,
            "kept": kept_bytes,
        }
    )


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of non-negative 32-bit keys. Several times faster than ``argsort``."""
    return np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    ).astype(np.uint32)


def _pack_records_by_key(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each distinct key with its records as one binary value. One row per record would triple shuffle size."""
    order = _stable_argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    packed = Texts(records[order].view(np.uint8), run_offsets * records.itemsize)
    return keys[order[run_offsets[:-1]]], packed.to_arrow().cast(pa.binary())


def _unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
