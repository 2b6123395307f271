"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column
from threshfold.llm.texts import (
    Texts,
    sizes_to_offsets,
    iter_bounded_slices,
    sanitize_text,
)
from threshfold.sources import files

# The GPT-2 pre-tokenization pattern. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions that are SPLIT_PATTERN match boundaries in any context: before whitespace that follows non-whitespace,
# and (for scripts without spaces) before punctuation that follows a letter or digit.
SAFE_BOUNDARY_PATTERN = (
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[.,;:!?/。，、])"
)
CHUNK_CHARS = 1 << 15
MAX_RANK_FILE_BYTES = 64 << 20


def split_at_safe_boundaries(
    text: str, chunk_chars: int = CHUNK_CHARS
) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters, preserving its tokenization."""
    start = 0
    while len(text) - start > chunk_chars and (
        match := regex.search(SAFE_BOUNDARY_PATTERN, text, pos=start + chunk_chars)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


class TokenCodec:
    """Per-task BPE encoder and decoder, built from the contents of a rank file."""

    def __init__(self, rank_file: bytes, chunk_chars: int = CHUNK_CHARS) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.n_ids = max(self.ranks.values()) + 1
        self.chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids. Strings that look like special tokens are treated as ordinary text."""
        chunks = split_at_safe_boundaries(text, self.chunk_chars)
        return np.concatenate(
            [np.array(self._encode_chunk(chunk), np.int32) for chunk in chunks]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.n_ids))
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_chunk(self, chunk: str) -> Sequence[int]:
        if len(chunk) <= 2 * self.chunk_chars:
            return self._splitting.encode_ordinary(chunk)
        # The pattern's lookahead overflows tiktoken's backtracking stack on very long runs of whitespace.
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in self._unsplit.encode_ordinary(match[0])
        ]

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [token_by_rank.get(rank) for rank in range(self.n_ids)], pa.binary()
        )


class ByteTokenizer:
    """Column functions for BPE tokenization. The rank file is read once and broadcast, so executors need no local copy.

    Each row is processed independently and other columns are unaffected: duplicate rows get identical ids, and empty
    input produces empty output.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, chunk_chars: int = CHUNK_CHARS
    ) -> None:
        """Load ``rank_file``, a local path or URI of a file with one base64 token and its rank per line."""
        if chunk_chars < 1:
            raise ValueError("chunk_chars must be at least 1")
        uri = (
            rank_file
            if urlsplit(rank_file).scheme
            else f"file:{Path(rank_file).resolve()}"
        )
        self._content: Broadcast = spark.sparkContext.broadcast(
            files.read_bytes(spark, uri, MAX_RANK_FILE_BYTES)
        )
        self._chunk_chars = chunk_chars

    @cached_property
    def codec(self) -> TokenCodec:
        """The codec, built lazily in each task."""
        return TokenCodec(self._content.value, self._chunk_chars)

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text of any length as token ids, without truncation. Null and empty texts produce an empty array."""

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(self._encode_slices(texts)))

        return token_ids(sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to raw bytes, which may end mid-character. The result is null if any id is unknown."""

        @F.arrow_udf("binary")
        def token_bytes(id_lists: pa.Array) -> pa.Array:
            row_slices = iter_bounded_slices(
                sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            )
            return pa.concat_arrays(
                [self.codec.decode(id_lists[row_slice]) for row_slice in row_slices]
            )

        return token_bytes(as_column(ids))

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of ``token_ids`` and ``decoded`` bytes."""

        @F.arrow_udf("token_ids array<int>, decoded binary")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for ids in self._encode_slices(texts):
                    yield pa.StructArray.from_arrays(
                        [ids, self.codec.decode(ids)], ["token_ids", "decoded"]
                    )

        return encode_and_decode.asNondeterministic()(sanitize_text(text))

    def _encode_slices(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        for row_slice in iter_bounded_slices(Texts.of(texts).offsets):
            id_arrays = list(map(self.codec.encode, texts[row_slice].to_pylist()))
            yield pa.ListArray.from_arrays(
                sizes_to_offsets(list(map(len, id_arrays))), np.concatenate(id_arrays)
            )
