"""Helpers for building small synthetic test corpora."""

import base64
import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_rows
from threshfold.frames import create_local_df
from threshfold.llm.queries import get_default_rank_file
from threshfold.llm.tokens import SPLIT_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
COMMON_WORDS = {
    "en": "the of and to in is that it for was".split(),
    "de": "der die und den von zu das mit für".split(),
}
SYLLABLES = "ba ko ri tem sul ar ne pi dor ä ul ven".split()
# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "rank",
    "draw",
    "name",
    "version",
    "digest",
    "label",
    "kept",
    "_salt",
    "_band",
    "a.b c",
)


def prose(seed: int, n_words: int = 200, lang: str = "en") -> str:
    """Generate synthetic sentences in which about a third of the words are stop words of ``lang``."""
    rng, words = random.Random(seed), []
    for index in range(n_words):
        is_common = rng.random() < 0.35
        word = (
            rng.choice(COMMON_WORDS[lang])
            if is_common
            else "".join(rng.choices(SYLLABLES, k=rng.randint(3, 4)))
        )
        words.append(
            word.capitalize() if index % 12 == 0 else word + "." * (index % 12 == 11)
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of English documents from a single source, numbered from 0 unless ``ids`` is given."""
    return create_local_df(
        spark,
        [(i, text, "en", "web") for i, text in zip(ids or range(len(texts)), texts)],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    rows = [(i, prose(i), "en", f"source{i % 2}") for i in range(10, 20)] + [
        (1, None, "en", "source0"),
        (2, "", None, None),
        (3, " \n\t ", "en", "source1"),
        (4, prose(4, 60_000), "en", None),
        (5, prose(5), None, "source0"),
        (5, prose(5), None, "source0"),
        (6, prose(6), "en", "source1"),
        (6, prose(7), "en", "source1"),
        (-7, prose(10), "en", "source1"),
        (None, prose(8), "en", "source0"),
        (None, prose(11), "en", "source0"),
        (None, None, None, None),
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that its values are unique."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


@cache
def plain_encoding() -> tiktoken.Encoding:
    """Return a reference tiktoken encoding that does not chunk long texts."""
    lines = map(bytes.split, Path(get_default_rank_file()).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
