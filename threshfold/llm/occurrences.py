"""Frequent n-gram mining with SETM, the set-oriented algorithm of Houtsma and Swami (1995).

For each n-gram length, an occurrence table (piece, position, group) is materialized, sorted by piece and position.
A piece is a delimiter-separated span of text, and a group is a distinct n-gram. Groups are counted across the corpus,
the table is semi-joined with the frequent groups, and the result is merge-joined with itself on the same piece and
adjacent position to produce the table for the next length. The input text is scanned only once.

An occurrence table has roughly one row per word, so it is stored as small columnar chunks, each covering a few
megabytes of text. A piece never spans chunks, so the merge join needs no shuffle. Counts are pre-aggregated per chunk:
even the most common n-gram shuffles only one partial count per chunk, and the semi-join operates on groups rather
than individual occurrences.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.frames import repartition_small_scan
from threshfold.functions.randomness import splitmix64_mix
from threshfold.llm.shuffles import get_shuffle_partitions, materialize
from threshfold.llm.texts import (
    Texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segmented_arange,
    find_run_offsets,
    iter_bounded_slices,
)

# Delimiters that split text into pieces. N-grams never span a delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
CHUNK_BYTES = 8 << 20
# Target number of partial counts per stripe (a hash partition aggregated by one task).
GROUPS_PER_STRIPE = 1 << 20

_MIN_GROUPS_PER_STRIPE = 1 << 15
_CHUNKS_PER_TASK = 4
_CHUNK_SCHEMA = "occurrences binary, groups binary, n_groups long"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "occurrences": pa.binary(),
        "groups": pa.binary(),
        "n_groups": pa.int64(),
    }
)
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(
        PHRASE_DELIMITERS + WORD_SEPARATORS,
        b"\n" * len(PHRASE_DELIMITERS) + b" " * len(WORD_SEPARATORS),
    ).lower(),
    np.uint8,
)


def find_frequent_ngrams(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    chunk_bytes: int = CHUNK_BYTES,
    groups_per_stripe: int = GROUPS_PER_STRIPE,
) -> list[DataFrame]:
    """Return a DataFrame (``id``, ``head``, ``tail``, ``n``) of frequent n-grams per length from 1 to ``max_words``.

    ``texts`` must have non-null binary columns ``lang`` and ``text``. For unigrams, ``head`` is the language and
    ``tail`` is the word; an empty ``tail`` marks the language's total word count. For longer n-grams, ``head`` and
    ``tail`` are the ids of the (n-1)-word prefix and suffix in the previous DataFrame.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                Texts.of(batch["text"]).offsets, chunk_bytes
            ):
                yield _build_unigram_chunk(
                    batch["lang"][row_slice], Texts.of(batch["text"][row_slice])
                )

    chunks = (
        repartition_small_scan(texts)
        .mapInArrow(split_into_chunks, _CHUNK_SCHEMA)
        .withColumn("chunk", F.monotonically_increasing_id())
    )
    ngram_dfs = []
    for length in range(1, max_words + 1):
        chunks = materialize(
            chunks.drop("occurrences") if length == max_words else chunks, "occurrences"
        )
        n_chunks, n_groups = chunks.selectExpr(
            "count(*)", "nvl(sum(n_groups), 0)"
        ).first()
        n_partitions = get_shuffle_partitions(chunks)
        n_stripes = max(
            1,
            math.ceil(n_groups / groups_per_stripe),
            min(n_partitions, n_groups // _MIN_GROUPS_PER_STRIPE),
        )
        counts_df = materialize(
            _count_groups(
                chunks, "long" if ngram_dfs else "binary", min_count, n_stripes
            ),
            "frequent-groups",
        )
        ngram_dfs.append(
            counts_df.filter("chunk IS NULL").selectExpr(
                "inline(arrays_zip(id, head, tail, n))"
            )
        )
        if length < max_words:
            n_tasks = max(1, min(n_partitions, n_chunks), n_chunks // _CHUNKS_PER_TASK)
            chunks = _extend_ngrams(
                chunks, counts_df.filter("chunk IS NOT NULL"), n_tasks
            )
    return ngram_dfs


def _build_unigram_chunk(langs: pa.Array, texts: Texts) -> pa.RecordBatch:
    """Build a chunk of unigram occurrences, lowercasing ASCII letters only."""
    data = _NORMALIZATION_TABLE[texts.data]
    is_word_byte = (data != ord(" ")) & (data != ord("\n"))
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[texts.offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    word_starts = np.flatnonzero(is_word_start)
    words = (
        Texts(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        .to_arrow()
        .dictionary_encode()
    )
    text_starts = np.searchsorted(word_starts, texts.offsets)
    piece_starts = np.union1d(
        text_starts, np.searchsorted(word_starts, np.flatnonzero(data == ord("\n")))
    )
    langs = langs.dictionary_encode()
    group_idx, groups = _aggregate_pair_counts(
        langs.take(offsets_to_segment_ids(text_starts)), words
    )
    word_counts = np.bincount(langs.indices, np.diff(text_starts)).astype(np.int64)
    lang_totals = pa.table(
        [langs.dictionary, [b""] * len(word_counts), word_counts], schema=groups.schema
    )
    return _build_chunk(
        offsets_to_segment_ids(piece_starts),
        segmented_arange(np.diff(piece_starts)),
        group_idx,
        pa.concat_tables([groups, lang_totals]),
    )


def _aggregate_pair_counts(
    head: pa.DictionaryArray, tail: pa.DictionaryArray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, pa.Table]:
    """Group by (``head``, ``tail``) and return each row's group index and a table of total counts per group."""
    n_tails = len(tail.dictionary)
    pairs, group_idx = np.unique(
        head.indices.to_numpy() * np.int64(n_tails) + tail.indices.to_numpy(),
        return_inverse=True,
    )
    keys = {
        "head": head.dictionary.take(pairs // max(n_tails, 1)),
        "tail": tail.dictionary.take(pairs % max(n_tails, 1)),
    }
    return group_idx, pa.table(
        keys | {"n": np.bincount(group_idx, counts).astype(np.int64)}
    )


def _build_chunk(
    piece: np.ndarray, position: np.ndarray, group_idx: np.ndarray, groups: pa.Table
) -> pa.RecordBatch:
    occurrences = pa.table({"piece": piece, "position": position, "group": group_idx})
    return pa.record_batch(
        {
            "occurrences": [_serialize_table(occurrences)],
            "groups": [_serialize_table(groups)],
            "n_groups": [len(groups)],
        }
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in table.schema
        if pa.types.is_integer(field.type)
    }
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=False, column_encoding=encodings
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(use_threads=False)


def _count_groups(
    chunks: DataFrame, key_type: str, min_count: int, n_stripes: int
) -> DataFrame:
    """Hash-partition the per-chunk partial counts into stripes by key, then sum them.

    Each stripe emits one row with a null ``chunk`` that lists its frequent groups, plus one row per chunk that maps
    the chunk-local ``group`` indices of those groups to their global ``id``.
    """

    def assign_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, payload in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            groups = _deserialize_table(payload)
            stripe_ids = splitmix64_mix(
                _hash_column(groups["head"])
                + splitmix64_mix(_hash_column(groups["tail"]))
            ) % np.uint64(n_stripes)
            indexed_groups = groups.append_column(
                "group", pa.array(np.arange(len(groups), dtype=np.int32))
            )
            by_stripe = _collect_lists_by_key(
                indexed_groups, "stripe", stripe_ids.astype(np.int32)
            )
            yield from by_stripe.append_column(
                "chunk", pa.repeat(chunk_id, len(by_stripe))
            ).to_batches()

    def aggregate_stripe(stripe: pa.Table) -> pa.Table:
        head, tail, counts, local_group_idx = (
            stripe[name].combine_chunks().flatten()
            for name in ("head", "tail", "n", "group")
        )
        group_idx, totals = _aggregate_pair_counts(
            head.dictionary_encode(), tail.dictionary_encode(), counts.to_numpy()
        )
        is_frequent = totals["n"].to_numpy() >= min_count
        global_ids = np.cumsum(is_frequent) * n_stripes + stripe["stripe"][0].as_py()
        frequent_groups = totals.append_column("id", pa.array(global_ids)).filter(
            is_frequent
        )
        row_mask = is_frequent[group_idx]
        chunk_ids = np.repeat(
            stripe["chunk"].to_numpy(), pc.list_value_length(stripe["n"])
        )
        id_mapping = _collect_lists_by_key(
            pa.table({"group": local_group_idx, "id": global_ids[group_idx]}).filter(
                row_mask
            ),
            "chunk",
            chunk_ids[row_mask],
        )
        summary_row = _collect_lists_by_key(
            frequent_groups, "chunk", np.zeros(len(frequent_groups))
        ).drop_columns("chunk")
        return pa.concat_tables([id_mapping, summary_row], promote_options="default")

    counts_schema = f"head array<{key_type}>, tail array<{key_type}>, n array<long>"
    partial_counts = chunks.select("chunk", "groups").mapInArrow(
        assign_stripes, f"stripe int, {counts_schema}, group array<int>, chunk long"
    )
    stripes = partial_counts.repartitionById(n_stripes, "stripe").groupBy("stripe")
    return stripes.applyInArrow(
        aggregate_stripe,
        f"chunk long, group array<int>, id array<long>, {counts_schema}",
    )


def _hash_column(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_integer(column.type):
        return column.to_numpy().astype(np.uint64)
    values = column.combine_chunks().dictionary_encode()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.dictionary.to_pylist()), np.uint64
    )[values.indices]


def _collect_lists_by_key(table: pa.Table, key_name: str, key: np.ndarray) -> pa.Table:
    """Group by ``key`` and collect each column's values into a list."""
    order = np.argsort(key, kind="stable")
    offsets = find_run_offsets(key[order]) if len(key) else sizes_to_offsets([])
    columns = {key_name: key[order[offsets[:-1]]]}
    for field, column in zip(table.schema, table.take(order).columns):
        values = column.cast(pa.binary()) if field.type == pa.large_binary() else column
        columns[field.name] = pa.ListArray.from_arrays(offsets, values.combine_chunks())
    return pa.table(columns)


def _extend_ngrams(
    chunks: DataFrame, frequent_ids: DataFrame, n_tasks: int
) -> DataFrame:
    """Build the occurrence chunks for (n+1)-grams whose n-word prefix and suffix are both frequent."""

    def extend_chunk(chunk: pa.Table, id_mapping: pa.Table) -> pa.Table:
        global_ids = np.full(chunk["n_groups"][0].as_py(), -1)
        global_ids[pc.list_flatten(id_mapping["group"]).to_numpy()] = pc.list_flatten(
            id_mapping["id"]
        ).to_numpy()
        piece, position, group_idx = (
            column.to_numpy()
            for column in _deserialize_table(chunk["occurrences"][0]).columns
        )
        frequent_idx = np.flatnonzero(global_ids[group_idx] >= 0)
        piece = piece[frequent_idx]
        position = position[frequent_idx]
        ngram_ids = global_ids[group_idx[frequent_idx]]
        # This is a self-join on a sorted table, so each row can only match the next row.
        left_idx = np.flatnonzero(
            (piece[1:] == piece[:-1]) & (position[1:] == position[:-1] + 1)
        )
        if not len(left_idx):
            return _CHUNK_ARROW_SCHEMA.empty_table()
        ngrams = pa.array(ngram_ids).dictionary_encode()
        extended_chunk = _build_chunk(
            piece[left_idx],
            position[left_idx],
            *_aggregate_pair_counts(ngrams.take(left_idx), ngrams.take(left_idx + 1)),
        )
        return pa.Table.from_batches([extended_chunk]).add_column(
            0, "chunk", chunk["chunk"]
        )

    cogroup_inputs = chunks.select(
        "chunk", "occurrences", "n_groups"
    ), frequent_ids.select("chunk", "group", "id")
    grouped_chunks, grouped_ids = (
        df.repartition(n_tasks, "chunk").groupBy("chunk") for df in cogroup_inputs
    )
    return grouped_chunks.cogroup(grouped_ids).applyInArrow(
        extend_chunk, f"chunk long, {_CHUNK_SCHEMA}"
    )
