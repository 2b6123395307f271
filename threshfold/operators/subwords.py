"""Byte-pair encoding (BPE; Sennrich et al. 2016): vocabulary training, encoding and decoding."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.functions.cells import words
from threshfold.functions.columns import ColumnOrName, as_column, nested_literal
from threshfold.operators.batches import reduce_batches
from threshfold.operators.sequences import END_ID, PAD_ID, NUM_RESERVED_IDS
from threshfold.operators.splits import take_first_rows
from threshfold.parallel import run_concurrently
from threshfold.scratch import checkpoint
from threshfold.sources import files

WORD_START = "▁"
NUM_COMMON_WORDS = 50_000

_MAX_COMMON_WORD_LENGTH = 64
_GAP_SENTINEL = -1

SymbolPair = tuple[str, str]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE alphabet and its ordered merges, each with the pair's frequency at the time it was selected."""

    alphabet: list[str]
    merges: list[tuple[str, str, int]]

    @property
    def pieces(self) -> list[str]:
        """The token strings in id order, starting at id ``NUM_RESERVED_IDS``."""
        return list(
            dict.fromkeys(
                [*self.alphabet, *[left + right for left, right, _ in self.merges]]
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as a JSON file."""
        files.write_json(
            spark, path, {"alphabet": self.alphabet, "merges": self.merges}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a vocabulary written by ``save``."""
        data = files.read_json(spark, path)
        return cls(data["alphabet"], [tuple(merge) for merge in data["merges"]])


class _LinkedSymbols:
    """An array-backed doubly linked list of the symbols of distinct words, so that merges can be vectorized."""

    def __init__(
        self,
        texts: Sequence[str],
        alphabet: Sequence[str],
        counts: Sequence[int] | int = 1,
    ) -> None:
        self.pieces = [""] * NUM_RESERVED_IDS + list(alphabet)
        self.numbers = {piece: token_id for token_id, piece in enumerate(self.pieces)}
        joined = "".join(f"{WORD_START}{text} " for text in texts)
        code_points, inverse = np.unique(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), return_inverse=True
        )
        lookup = self.numbers | {" ": _GAP_SENTINEL}
        self.symbols = np.array(
            [lookup.get(chr(code_point), PAD_ID) for code_point in code_points],
            np.int32,
        )[inverse]
        self.word = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in texts])
        self.weight = np.broadcast_to(counts, len(texts))[self.word]
        self.next = np.arange(len(joined)) + 1
        self.previous = np.arange(len(joined)) - 1

    def pair_counts(self, positions: np.ndarray | None = None) -> Counter:
        """Count the symbol pairs that start at ``positions`` (all by default), weighted by word frequency."""
        positions = (
            np.arange(len(self.symbols)) if positions is None else np.unique(positions)
        )
        positions = positions[self.symbols[positions] > PAD_ID]
        positions = positions[self.symbols[self.next[positions]] > PAD_ID]
        vocab_size = len(self.pieces)
        pair_codes = (
            self.symbols[positions].astype(np.int64) * vocab_size
            + self.symbols[self.next[positions]]
        )
        unique_codes, inverse = np.unique(pair_codes, return_inverse=True)
        totals = np.bincount(inverse, self.weight[positions]).astype(np.int64)
        pairs = (
            (self.pieces[code // vocab_size], self.pieces[code % vocab_size])
            for code in unique_codes.tolist()
        )
        return Counter(dict(zip(pairs, totals.tolist())))

    def find(self, pair: SymbolPair) -> np.ndarray:
        """Return the start positions of non-overlapping occurrences of ``pair``, scanning left to right."""
        left = self.numbers[pair[0]]
        right = self.numbers[pair[1]]
        positions = np.flatnonzero(self.symbols == left)
        positions = positions[self.symbols[self.next[positions]] == right]
        if left == right and len(positions):
            index = np.arange(len(positions))
            is_run_start = np.append(True, self.next[positions[:-1]] != positions[1:])
            positions = positions[
                (index - np.maximum.accumulate(index * is_run_start)) % 2 == 0
            ]
        return positions

    def join(self, pair: SymbolPair, positions: np.ndarray) -> None:
        """Replace ``pair`` with a single merged symbol at each of the ``positions`` returned by ``find``."""
        piece = pair[0] + pair[1]
        if piece not in self.numbers:
            self.numbers[piece] = len(self.pieces)
            self.pieces.append(piece)
        right_positions = self.next[positions]
        self.symbols[positions], self.symbols[right_positions] = (
            self.numbers[piece],
            _GAP_SENTINEL,
        )
        self.next[positions] = self.next[right_positions]
        self.previous[self.next[positions]] = positions

    def merge(self, pair: SymbolPair) -> Counter:
        """Merge all occurrences of ``pair`` and return the pair count deltas."""
        positions = self.find(pair)
        counts_before = self.pair_counts(
            np.concatenate([self.previous[positions], positions, self.next[positions]])
        )
        self.join(pair, positions)
        delta = self.pair_counts(np.concatenate([self.previous[positions], positions]))
        delta.subtract(counts_before)
        return delta


def learn_vocabulary(
    corpus: DataFrame,
    text: str,
    size: int = 500,
    coverage: float = 0.98,
    common_words: int = NUM_COMMON_WORDS,
) -> Vocabulary:
    """Learn the exact greedy BPE merges over the whole corpus in a few passes, rather than one Spark job per merge.

    The driver proposes a full merge list from the ``common_words`` most frequent words. The executors replay
    it on the remaining words and return each merge's pair count deltas, which feed into the next proposal.
    Counts are exact along the common prefix of consecutive proposals, so each pass finalizes at least one
    more merge, and the fixed point is the exact merge list.
    """
    counts_df = checkpoint(
        corpus.select(F.explode_outer(words(text)).alias("word"))
        .groupBy("word")
        .count()
        .dropna()
    )
    is_short = F.length("word") <= _MAX_COMMON_WORD_LENGTH
    common_df = take_first_rows(
        counts_df.filter(is_short), [-F.col("count"), "word"], common_words
    ).drop("sample_no")
    common_rows, alphabet = run_concurrently(
        corpus.sparkSession,
        [common_df.collect, lambda: _select_alphabet(counts_df, coverage)],
    )
    remaining_df = counts_df
    if common_rows:
        word, count = common_rows[-1]
        remaining_df = counts_df.filter(
            ~is_short
            | (F.col("count") < count)
            | (F.col("count") == count) & (F.col("word") > word)
        )
    max_merges = size - NUM_RESERVED_IDS - len(alphabet)
    replayed_pairs, deltas = None, [Counter()]
    while True:
        symbols = _LinkedSymbols(
            [row[0] for row in common_rows], alphabet, [row[1] for row in common_rows]
        )
        merges = _propose_merges(symbols, max_merges, replayed_pairs or [], deltas)
        pairs = [(left, right) for left, right, _ in merges]
        if pairs == replayed_pairs:
            break
        replayed_pairs = pairs
        deltas = _replay_merges(remaining_df, alphabet, pairs)
        if deltas is None:
            break
    return Vocabulary(alphabet, merges)


def _select_alphabet(counts_df: DataFrame, coverage: float) -> list[str]:
    """Select the most frequent characters until they account for ``coverage`` of the text.

    Collecting the character counts to the driver is safe because Unicode bounds their number.
    """
    characters = F.regexp_extract_all(
        F.concat(F.lit(WORD_START), "word"), F.lit("(?s)."), 0
    )
    char_counts_df = (
        counts_df.select(F.explode_outer(characters).alias("character"), "count")
        .groupBy("character")
        .sum("count")
    )
    ranked = sorted(char_counts_df.collect(), key=lambda row: (-row[1], row[0]))
    total = sum(count for _, count in ranked)
    covered = 0
    alphabet = []
    for character, count in ranked:
        if covered / total >= coverage:
            break
        alphabet.append(character)
        covered += count
    return alphabet


def _propose_merges(
    symbols: _LinkedSymbols,
    max_merges: int,
    replayed_pairs: Sequence[SymbolPair],
    deltas: Sequence[Counter],
) -> list[tuple[str, str, int]]:
    """Select merges greedily, using the last replay's deltas for the pair counts of the remaining words."""
    counts = symbols.pair_counts()
    counts.update(deltas[0])
    pending_deltas: dict[SymbolPair, list[Counter]] = {}
    for pair, delta in zip(replayed_pairs, deltas[1:]):
        pending_deltas.setdefault(pair, []).append(delta)
    merges = []
    while (
        len(merges) < max_merges and (max_count := max(counts.values(), default=0)) > 0
    ):
        pair = min(pair for pair, count in counts.items() if count == max_count)
        if pair[0] in symbols.numbers and pair[1] in symbols.numbers:
            merges.append((*pair, max_count))
            counts.update(symbols.merge(pair))
            counts.update(
                pending_deltas[pair].pop(0) if pending_deltas.get(pair) else {}
            )
        del counts[pair]
    return merges


def _replay_merges(
    counts_df: DataFrame, alphabet: list[str], pairs: list[SymbolPair]
) -> list[Counter] | None:
    """Return the initial pair counts followed by each merge's deltas, or None if there are no words."""

    def replay_batch(batch: pa.RecordBatch) -> list[Counter]:
        symbols = _LinkedSymbols(
            batch["word"].to_pylist(), alphabet, batch["count"].to_numpy()
        )
        return [symbols.pair_counts(), *map(symbols.merge, pairs)]

    def combine(acc: list[Counter], other: list[Counter]) -> list[Counter]:
        for total, partial in zip(acc, other):
            total.update(partial)
        return acc

    return reduce_batches(counts_df, replay_batch, combine)


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Characters outside the alphabet map to id 0, and null text to an empty array."""
    alphabet = vocabulary.alphabet
    pairs = [(left, right) for left, right, _ in vocabulary.merges]

    def encode_batch(word_lists: pa.Array) -> pa.Array:
        flat_words = word_lists.flatten().dictionary_encode()
        linked_symbols = _LinkedSymbols(flat_words.dictionary.to_pylist(), alphabet)
        for pair in pairs:
            linked_symbols.join(pair, linked_symbols.find(pair))
        is_token = linked_symbols.symbols != _GAP_SENTINEL
        sizes = np.bincount(
            linked_symbols.word[is_token], minlength=len(flat_words.dictionary)
        )
        ids_by_word = pa.ListArray.from_arrays(
            _sizes_to_offsets(sizes), linked_symbols.symbols[is_token]
        ).take(flat_words.indices)
        word_offsets = _sizes_to_offsets(
            pc.list_value_length(word_lists).fill_null(0).to_numpy()
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        )

    return F.arrow_udf(encode_batch, "array<int>")(words(text))


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, with a space before each word, a newline for the end id, and no other reserved ids."""
    reserved_pieces = [
        "\n" if token_id == END_ID else "" for token_id in range(NUM_RESERVED_IDS)
    ]
    lookup = nested_literal(
        reserved_pieces
        + [piece.replace(WORD_START, " ") for piece in vocabulary.pieces],
        "array<string>",
    )
    return F.array_join(
        F.transform(as_column(ids), lambda token_id: F.get(lookup, token_id)), ""
    )
