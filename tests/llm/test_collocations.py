"""Tests for collocation mining. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, make_documents, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    get_tables_dir,
)
from threshfold.frames import create_local_df
from threshfold.llm import collocations
from threshfold.llm.collocations import select_top_collocations, mine_collocations
from threshfold.llm.occurrences import find_frequent_ngrams
from threshfold.llm.queries import phrase_collocations
from threshfold.llm.statements import PHRASE_COLLOCATIONS_SQL


def reference_collocations(docs, max_words=3, min_count=10, per_language=10**9):
    """Compute the expected collocations by counting every n-gram and applying the definitions directly."""
    counts, word_totals = Counter(), Counter()
    for doc in collect_rows(docs):
        lang = "und" if doc["lang"] is None else doc["lang"]
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (doc["text"] or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            word_totals[lang] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, phrase)
                    for phrase in zip(*(words[i:] for i in range(length)))
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if stop - start < len(words)
        and 100 * count >= 50 * counts[lang, words[start:stop]]
    }
    rows = []
    for (lang, words), count in candidates.items():
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (split[0] * split[1]), k, *split)
            for k, split in enumerate(splits)
        )
        if (lang, words) not in subsumed:
            rows.append(
                (lang, " ".join(words), count, left, right, word_totals[lang], score)
            )
    ranks, result = Counter(), []
    for lang, *values in sorted(
        rows, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        result.append(
            dict(
                zip(
                    ["lang", "rank", "phrase", "a", "l", "r", "n", "score"],
                    [lang, ranks[lang], *values],
                )
            )
        )
    return [row for row in result if row["rank"] <= per_language]


@pytest.fixture(scope="module")
def babble(spark):
    rng = random.Random(3)
    tokens = [
        "a ",
        "A ",
        "b\t",
        "É ",
        "é ",
        "c  ",
        "New York City ",
        "new york ",
        "😀 ",
        "x y ",
        *".,;:!?\n\v\f\r",
    ]
    texts = [
        "".join(rng.choices(tokens, [6] * 10 + [1] * 10, k=rng.randrange(90)))
        for _ in range(120)
    ]
    langs = ["en", None, "und", "a b"]
    return create_local_df(
        spark,
        [(i, text, langs[i % 4], "") for i, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


@pytest.mark.parametrize(
    "max_words, min_count, chunk_bytes", [(3, 10, 1 << 20), (5, 3, 700)]
)
def test_mined_collocations_match_reference(babble, max_words, min_count, chunk_bytes):
    collocations_df = mine_collocations(
        babble, max_words, min_count, chunk_bytes=chunk_bytes
    )
    for per_language in (10**9, 7):
        expected = reference_collocations(babble, max_words, min_count, per_language)
        assert_same_rows(
            collect_rows(select_top_collocations(collocations_df, per_language)),
            expected,
        )
    assert len(expected) == 21


def test_ngram_counts_are_independent_of_stripe_size(babble):
    texts_df = babble.selectExpr("binary('en') AS lang", "binary(text) AS text")
    single_stripe_df, multi_stripe_df = (
        find_frequent_ngrams(texts_df, 2, 5, 2000, stripe_groups)[1]
        for stripe_groups in (10**6, 100)
    )
    assert (
        len({row["id"] for row in collect_rows(multi_stripe_df)})
        == multi_stripe_df.count()
        > 50
    )
    assert sorted(row["n"] for row in collect_rows(single_stripe_df)) == sorted(
        row["n"] for row in collect_rows(multi_stripe_df)
    )


def test_counts_overlapping_ngrams_and_splits_on_punctuation(spark):
    collocations_df = mine_collocations(
        make_documents(spark, ["ha ha ha ha. ho ho, ho", "ho"]),
        max_words=2,
        min_count=2,
    )
    assert collect_rows(collocations_df) == [
        {
            "lang": "en",
            "phrase": "ha ha",
            "a": 3,
            "l": 4,
            "r": 4,
            "n": 8,
            "score": 562_500,
        }
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**14 + 1
    schema = "lang string, phrase string, n long, prefix_counts array<long>, suffix_counts array<long>"
    phrases_df = create_local_df(
        spark,
        [("en", "x y z", count, [count, count + 2, count], [count, count + 1, count])],
        schema,
    )
    (row,) = collect_rows(collocations._score_phrases(phrases_df))
    assert (row["score"], row["l"], row["r"]) == (999_999, count, count + 1)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(
        collect_rows(select_top_collocations(mine_collocations(docs), 10**9)),
        reference_collocations(docs),
    )
    assert collect_rows(mine_collocations(docs.filter("doc_id > 99"))) == []
    assert (
        collect_rows(
            mine_collocations(make_documents(spark, [None, "", "...", "alone"]))
        )
        == []
    )


def test_query_matches_reference_sql(spark):
    sf_dir = get_tables_dir("sf0.01")
    assert_same_rows(
        collect_rows(phrase_collocations(spark, sf_dir)),
        run_duckdb_query(PHRASE_COLLOCATIONS_SQL, sf_dir),
    )
