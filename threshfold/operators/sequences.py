"""Padding and packing of token ids for sequence models, and language model perplexity."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column
from threshfold.operators.batches import limit_arrow_batch_bytes, to_list_array
from threshfold.operators.ordering import RANGE_PARTITION_COLUMN, range_partition

PAD_ID, BEGIN_ID, END_ID = 0, 1, 2
NUM_RESERVED_IDS = 3
MAX_LOG_PERPLEXITY = 20

_CHUNKS_PER_BATCH = 8192


class _PartitionSpan(NamedTuple):
    """A partition's start and end offsets in the token stream, plus the lookahead tokens that follow it."""

    start: int
    end: int
    lookahead: np.ndarray


def pad_and_mask(df: DataFrame, tokens: str, length: int = 128) -> DataFrame:
    """Replace ``tokens`` with fixed-length ``input_ids``, including begin and end ids, and an ``attention_mask``."""
    max_tokens = length - 2
    padded_df = df.withColumn(tokens, F.coalesce(tokens, F.array())).selectExpr(
        "*",
        f"greatest({max_tokens} - size({tokens}), 0) AS _spare",
        f"concat(array({BEGIN_ID}), slice({tokens}, 1, {max_tokens}), array({END_ID}), array_repeat({PAD_ID}, _spare))"
        " AS input_ids",
        f"concat(array_repeat(1, {length} - _spare), array_repeat(0, _spare)) AS attention_mask",
        f"size({tokens}) > {max_tokens} AS truncated",
    )
    return padded_df.drop(tokens, "_spare")


def pack_sequences(
    documents: DataFrame,
    order: Sequence[str],
    tokens: ColumnOrName,
    length: int = 64,
    validation_share: float = 0.1,
) -> DataFrame:
    """Concatenate the documents' tokens, each followed by the end id, and chunk them into next-token examples.

    The last ``validation_share`` of the stream is the validation ``split``. Chunk c of a split has ``input_ids``
    starting at ``c * length`` and ``target_ids`` shifted by one, padded at the end of the split; leftover tokens
    are dropped. Sorting the documents is the only shuffle of the data: each task needs just its stream offset and
    the next partition's first tokens. If ``tokens`` is an expression, the sort shuffles its inputs, not the ids.
    """
    limit_arrow_batch_bytes(documents.sparkSession)
    ids = F.concat(
        F.coalesce(as_column(tokens), F.array()), F.array(F.lit(END_ID))
    ).cast("array<int>")
    tokens_df = range_partition(documents, order).select(
        RANGE_PARTITION_COLUMN, ids.alias("ids")
    )
    spans = _compute_partition_spans(tokens_df, length)
    total_tokens = max((span.end for span in spans.values()), default=0)
    train_end = total_tokens - max(
        1, int(total_tokens * Fraction(str(validation_share)))
    )
    splits = {"train": (0, train_end), "validation": (train_end, total_tokens)}

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = None
        start = 0
        buffer = np.empty(0, np.int32)
        for batch in filter(len, batches):
            if span is None:
                span = spans[batch[RANGE_PARTITION_COLUMN][0].as_py()]
                start = span.start
            buffer = np.concatenate([buffer, batch["ids"].flatten().to_numpy()])
            yield from _chunks(buffer, start, splits, length)
            consumed = max(0, len(buffer) - length)
            start = start + consumed
            buffer = buffer[consumed:]
        if span is not None:
            yield from _chunks(
                np.concatenate([buffer, span.lookahead]), start, splits, length
            )

    return tokens_df.mapInArrow(
        chunk_partition,
        "split string, chunk_no long, input_ids array<int>, target_ids array<int>",
    )


def _compute_partition_spans(
    tokens_df: DataFrame, length: int
) -> dict[int, _PartitionSpan]:
    """Return the span of each partition.

    Every document has at least one token, so a partition's first ``length`` rows cover its first ``length`` tokens.
    """
    numbered_df = tokens_df.selectExpr(
        "*", "monotonically_increasing_id() & (shiftleft(1L, 33) - 1) AS row_no"
    )
    head_expr = (
        f"if(row_no < {length}, struct(row_no, slice(ids, 1, {length}) AS ids), NULL)"
    )
    summary_df = numbered_df.groupBy(RANGE_PARTITION_COLUMN).agg(
        F.expr("sum(size(ids))"),
        F.expr(
            f"slice(flatten(sort_array(collect_list({head_expr})).ids), 1, {length})"
        ),
    )
    partitions = sorted(summary_df.collect(), reverse=True)
    spans = {}
    end = sum(size for _, size, _ in partitions)
    lookahead = [PAD_ID] * length
    for partition_id, size, head_ids in partitions:
        spans[partition_id] = _PartitionSpan(
            end - size, end, np.array(lookahead, np.int32)
        )
        end = end - size
        lookahead = (head_ids + lookahead)[:length]
    return spans


def _chunks(
    ids: np.ndarray, start: int, splits: dict[str, tuple[int, int]], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the chunks fully contained in ``ids``, which begins at stream offset ``start``."""
    for name, (split_start, split_end) in splits.items():
        num_chunks = (
            max(1, (split_end - split_start) // length)
            if split_end > split_start
            else 0
        )
        first_chunk = max(0, -((split_start - start) // length))
        stop_chunk = min(
            num_chunks, -((split_start - start - len(ids) + length) // length)
        )
        for batch_start in range(first_chunk, stop_chunk, _CHUNKS_PER_BATCH):
            chunk_ids = np.arange(
                batch_start, min(stop_chunk, batch_start + _CHUNKS_PER_BATCH)
            )
            rows = sliding_window_view(ids, length + 1)[
                split_start + chunk_ids * length - start
            ]
            rows[-1, split_end - split_start - chunk_ids[-1] * length :] = PAD_ID
            columns = [
                pa.repeat(name, len(rows)),
                chunk_ids,
                to_list_array(rows[:, :-1]),
                to_list_array(rows[:, 1:]),
            ]
            yield pa.record_batch(
                columns, ["split", "chunk_no", "input_ids", "target_ids"]
            )


def perplexity(
    losses: DataFrame, loss: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Aggregate token losses into ``n_tokens``, ``mean_loss`` and capped ``perplexity``, weighted by ``weight``."""
    token_count = F.col(weight) if weight else F.lit(1)
    mean_loss_df = losses.groupBy(*by).agg(
        F.sum(token_count).alias("n_tokens"),
        F.try_divide(F.sum(F.col(loss) * token_count), F.sum(token_count)).alias(
            "mean_loss"
        ),
    )
    capped_loss = (
        f"if(mean_loss > {MAX_LOG_PERPLEXITY}, {MAX_LOG_PERPLEXITY}, mean_loss)"
    )
    return mean_loss_df.selectExpr("*", f"exp({capped_loss}) AS perplexity")
