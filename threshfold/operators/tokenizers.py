"""Tokenize text into the token IDs and attention masks that text models take as input."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column
from threshfold.operators import subwords
from threshfold.operators.batches import to_list_array
from threshfold.operators.sequences import NUM_RESERVED_IDS, pad_and_mask
from threshfold.sources import files

BYTE_TOKENIZER = "bytes"


def tokenize_bytes(text: ColumnOrName) -> Column:
    """Return one token ID per UTF-8 byte, offset by the number of reserved IDs. Null text yields no tokens."""

    def tokenize(texts: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy())).astype(
            np.int32
        )
        values = np.frombuffer(b"".join(texts.to_pylist()), np.uint8).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values + NUM_RESERVED_IDS)

    return F.arrow_udf(tokenize, "array<int>")(
        F.coalesce(as_column(text), F.lit("")).cast("binary")
    )


def with_token_inputs(
    df: DataFrame, text: ColumnOrName, tokenizer: str, max_length: int
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, padded or truncated to ``max_length``, and a ``truncated`` flag.

    ``tokenizer`` is either ``bytes`` or the path to a JSON file containing a vocabulary trained by this library or a
    Hugging Face ``tokenizers`` tokenizer, which defines its own special token IDs. Null text is treated as empty.
    """
    if max_length < 2:
        raise ValueError("The input length must leave room for the begin and end ids")
    spark = df.sparkSession
    text = F.make_valid_utf8(F.coalesce(as_column(text), F.lit("")))
    if tokenizer == BYTE_TOKENIZER:
        tokens = tokenize_bytes(text)
    elif "model" in json.loads(tokenizer_json := files.read_bytes(spark, tokenizer)):
        return _with_pretrained_token_inputs(df, text, tokenizer_json, max_length)
    else:
        tokens = subwords.encode(text, subwords.Vocabulary.load(spark, tokenizer))
    return pad_and_mask(df.withColumn("_tokens", tokens), "_tokens", max_length)


def _with_pretrained_token_inputs(
    df: DataFrame, text: Column, tokenizer_json: bytes, max_length: int
) -> DataFrame:
    broadcast_json = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(broadcast_json.value)
        tokenizer.encode_special_tokens = True
        tokenizer.enable_truncation(max_length)
        tokenizer.enable_padding(
            **(tokenizer.padding or {})
            | {"length": max_length, "pad_to_multiple_of": None}
        )
        for texts in batches:
            encodings = tokenizer.encode_batch(texts.to_pylist())
            ids, masks, truncated = zip(
                *(
                    (enc.ids, enc.attention_mask, bool(enc.overflowing))
                    for enc in encodings
                )
            )
            columns = (
                to_list_array(np.array(ids, np.int32)),
                to_list_array(np.array(masks, np.int32)),
                pa.array(truncated),
            )
            yield pa.StructArray.from_arrays(
                columns, ["input_ids", "attention_mask", "truncated"]
            )

    inputs = F.arrow_udf(
        tokenize, "input_ids array<int>, attention_mask array<int>, truncated boolean"
    )(text)
    return df.withColumn("_inputs", inputs).select("*", "_inputs.*").drop("_inputs")
