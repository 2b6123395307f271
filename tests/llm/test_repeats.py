import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_rows, get_tables_dir
from threshfold.llm import repeats
from threshfold.llm.queries import repeated_substrings
from threshfold.llm.run_index import RunLengthIndex
from threshfold.llm.texts import Texts
from threshfold.sources.tables import read_table


def brute_force_remove_repeats(docs: list[dict], width: int = 50) -> list[dict]:
    ranked_texts = [
        (
            math.inf if doc["doc_id"] is None else doc["doc_id"],
            (doc["text"] or "").encode(),
        )
        for doc in docs
    ]
    min_rank_by_window, results = {}, []
    for rank, text in sorted(ranked_texts, reverse=True):
        min_rank_by_window |= {
            text[offset : offset + width]: rank
            for offset in range(len(text) - width + 1)
        }
    for doc, (rank, text) in zip(docs, ranked_texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - width + 1):
            if min_rank_by_window[text[offset : offset + width]] < rank:
                duplicate_mask[offset : offset + width] = b"x" * width
        removed_spans = [
            {"start": span.start(), "stop": span.end()}
            for span in re.finditer(b"x+", duplicate_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            {
                "doc_id": doc["doc_id"],
                "n_bytes": len(text),
                "removed": removed_spans,
                "kept": retained_bytes,
            }
        )
    return results


def assert_matches_brute_force(docs, width=50, **options):
    actual = collect_rows(repeats.remove_repeats(docs, width, **options))
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(collect_rows(docs), width), key=repr
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("ab\0", max_size=40), st.integers(0, 4)),
        min_size=1,
        max_size=7,
    )
)
def test_matching_statistics_match_brute_force(passages):
    texts, ranks = zip(*passages)
    actual = RunLengthIndex.build(Texts.of(pa.array(texts))).matching_statistics(
        np.array(ranks), 1
    )
    expected = []
    for text, rank in passages:
        earlier_text = "|".join(
            other_text for other_text, other_rank in passages if other_rank < rank
        )
        for offset in range(len(text) + 1):
            expected.append(
                max(
                    n
                    for n in range(len(text) - offset + 1)
                    if text[offset : offset + n] in earlier_text
                )
            )
    assert actual.tolist() == expected


def test_duplicate_texts_add_at_most_two_runs():
    single_index, duplicated_index = (
        RunLengthIndex.build(Texts.of(pa.array([prose(1)] * n))) for n in (1, 100)
    )
    assert len(duplicated_index.run_starts) <= len(single_index.run_starts) + 2


@pytest.mark.parametrize(
    "width, max_home_bytes", [(50, 2**20), (50, 1500), (17, 2**20)]
)
def test_synthetic_repeats_match_brute_force(
    spark, many_bands, monkeypatch, width, max_home_bytes
):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 5000)
    base, shared_line = prose(0, 400), prose(1, 14)
    texts = [
        base,
        base,
        base + base,
        "ab" * 4000,
        "ba" * 3000 + "c",
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "é" * 30 + "è",
    ]
    texts += [replace_random_words(base, seed, seed) for seed in range(30)]
    texts += [
        f"{prose(seed, 20)}\n{shared_line}\n{prose(-seed, 20)}" for seed in range(2, 90)
    ]
    texts += [
        base[start : start + size]
        for start in range(0, 900, 61)
        for size in (30, 49, 50, 51)
    ]
    docs = make_documents(spark, texts, random.Random(0).sample(range(999), len(texts)))
    assert_matches_brute_force(docs, width, max_home_bytes=max_home_bytes)


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    for df in (docs, docs.filter("text IS NULL"), docs.filter("doc_id > 99")):
        assert_matches_brute_force(df)


def test_query_matches_brute_force(spark):
    tables_dir = get_tables_dir("sf0.01")
    actual = collect_by_id(repeated_substrings(spark, tables_dir))
    for doc in brute_force_remove_repeats(
        collect_rows(read_table(spark, tables_dir, "documents"))
    ):
        expected_stats = [
            doc["n_bytes"],
            doc["n_bytes"] - len(doc["kept"]),
            len(doc["removed"]),
        ]
        assert list(actual[doc["doc_id"]].values())[1:] == [
            *expected_stats,
            hashlib.sha256(doc["kept"]).hexdigest(),
        ]
