import math
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    COMMON_WORDS,
    DOCUMENT_SCHEMA,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import (
    to_sorted_pandas,
    get_physical_plan,
    collect_rows,
    get_tables_dir,
)
from threshfold.frames import create_local_df
from threshfold.llm.quality import (
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from threshfold.llm.queries import divergence_quality
from threshfold.sources.tables import read_table


def reference_quality_counts(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0d]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (i, prose(i, lang=lang), lang, "web")
        for lang in COMMON_WORDS
        for i in range(30)
    ]
    return fit_references(create_local_df(spark, rows, DOCUMENT_SCHEMA))


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon_distance(np.array([[3, 0], [0, 5], [2, 2]]), [1, 0])
    np.testing.assert_allclose(distances, [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_basic_counts_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "é",
        "😀",
        "#<",
        " ",
        "\x1c",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)
    ] + [None, "a a a a", "a b a b a"]
    for row in collect_rows(
        evaluate_quality(make_documents(spark, texts), references=[])
    ):
        assert reference_quality_counts(row["text"]).items() <= row["quality"].items()
        assert row["quality"]["kept"] != row["quality"]["base_failed"]


def test_references_contain_common_words_per_language(references):
    assert [reference.lang for reference in references] == [*sorted(COMMON_WORDS), "*"]
    for reference in references[:-1]:
        expected_words = COMMON_WORDS[reference.lang]
        assert set(reference.common_words[: len(expected_words)]) == set(expected_words)
        assert sum(reference.word_shares[: len(expected_words)]) == pytest.approx(
            0.35, abs=0.03
        )


def test_smallest_of_hundreds_of_languages_is_still_evaluated(spark):
    rows = [(i, prose(i, 1100), f"dialect{i}", "web") for i in range(300)] + [
        (300, prose(0, 1000, "de"), "de", "web")
    ]
    references = fit_references(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    texts = [prose(1, lang="de"), prose(2, lang="de").upper()]
    docs = create_local_df(
        spark, [(i, text, "de", "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    quality_df = evaluate_quality(docs, references).select(
        "doc_id", "quality.reference_lang", "quality.reason"
    )
    assert len(references) == 302 and sorted(quality_df.collect()) == [
        (0, "de", None),
        (1, "de", "characters"),
    ]


def test_junk_is_rejected_regardless_of_language_tag_or_corpus_size(spark):
    def make_numeric_text(n_words):
        return " ".join(map(str, random.Random(n_words).sample(range(10**6), n_words)))

    keywords = " ".join(word for word in prose(3, 600).split() if len(word) > 5)
    caseless_text = "".join(
        chr(0x915 + ord(char) % 32) if char.isalpha() else char for char in prose(4)
    )
    junk_rows = [
        (make_numeric_text(900), "xx"),
        (make_numeric_text(5000), "yy"),
        *[(keywords, tag) for tag in ("EN", "en-US", "", "und")],
    ]
    clean_rows = [
        (prose(1, lang="de"), "de"),
        (caseless_text, "hi"),
        *[(prose(i), "en") for i in range(30)],
    ]
    for rows, n_junk in (
        (junk_rows + clean_rows, len(junk_rows)),
        ([(make_numeric_text(60), "xx"), *clean_rows[2:5]], 1),
    ):
        docs = create_local_df(
            spark, [(i, *row, "web") for i, row in enumerate(rows)], DOCUMENT_SCHEMA
        )
        assert sorted(collect_by_id(drop_low_quality(docs))) == list(
            range(n_junk, len(rows))
        )


def test_distances_and_filter_decisions_match_reference_implementation(
    spark, references
):
    def js_distance(counts, reference_probs):
        pairs = [
            (count / sum(counts), prob) for count, prob in zip(counts, reference_probs)
        ]
        return math.sqrt(
            sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p)
            / 2
        )

    def exceeds_threshold(distance, threshold, counts, min_count):
        return sum(counts) >= min_count and distance**2 > threshold**2 + (
            len(counts) - 1
        ) / (8 * math.log(2) * sum(counts))

    def compare_to_reference(text, reference):
        category_counts = Counter(
            "symbol" if char in "#*$%&|<>" else unicodedata.category(char)
            for char in text
        )
        class_counts = [
            category_counts[category]
            for category in ("Ll", "Lu", "Lo", "Nd", "Zs", "Po", "symbol", "So")
        ]
        term_counts = Counter(word.strip(".").lower() for word in text.split())
        word_counts = [term_counts[word] for word in reference.common_words]
        word_counts.append(term_counts.total() - sum(word_counts))
        char_distance = js_distance(class_counts, reference.class_shares)
        word_distance = js_distance(word_counts, reference.word_shares)
        return (
            char_distance,
            word_distance,
            not (
                exceeds_threshold(char_distance, 0.16, class_counts, 200)
                or exceeds_threshold(word_distance, 0.27, word_counts, 80)
            ),
        )

    rng, texts = random.Random(2), []
    for seed in range(120):
        noise_template, noise_rate = (
            rng.choice(["{}7", "#{}", "漢{}", "😀{}", "xx{}"]),
            rng.random(),
        )
        words = prose(seed, rng.randrange(60, 400), rng.choice(["en", "de"])).split()
        texts.append(
            " ".join(
                noise_template.format(word) if rng.random() < noise_rate else word
                for word in words
            )
        )
    rows = collect_rows(
        evaluate_quality(make_documents(spark, texts), references).select(
            "text", "quality.*"
        )
    )
    for row in rows:
        expected = min(
            (
                compare_to_reference(row["text"], reference)
                for reference in references[:-1]
            ),
            key=lambda d: d[0] + d[1],
        )
        assert (
            row["char_distance"],
            row["word_distance"],
            row["kept"],
        ) == pytest.approx(expected)
    assert {row["reason"] for row in rows} == {None, "characters", "words"}


def test_rejection_reasons_and_minimum_lengths(spark, references):
    keywords = [word for word in prose(3, 600).split() if len(word) > 5]
    cases = [
        (prose(100), "en", None),
        (prose(101, lang="de"), "en", None),
        (prose(102, lang="de"), None, None),
        (prose(103, 49), "en", "too_short"),
        (prose(104, 30) * 4, "en", "repetitive"),
        (prose(105).upper(), "en", "characters"),
        (prose(106).replace(" ", " | ### "), None, "characters"),
        (" ".join(keywords), "en", "words"),
        (" ".join(keywords[:79]), "en", None),
        (" ".join(keywords), "a language without reference", None),
    ]
    docs = create_local_df(
        spark,
        [(i, text, lang, "web") for i, (text, lang, _) in enumerate(cases)],
        DOCUMENT_SCHEMA,
    )
    quality_df = evaluate_quality(docs, references).select("doc_id", "quality.*")
    results = collect_by_id(quality_df)
    assert [results[i]["reason"] for i in range(len(cases))] == [
        reason for *_, reason in cases
    ]
    assert results[1]["reference_lang"] == "de" and "Exchange" not in get_physical_plan(
        quality_df
    )


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    filtered_df = drop_low_quality(
        docs.withColumnRenamed("label", "quality")
    ).withColumnRenamed("quality", "label")
    assert collect_rows(filtered_df) == [
        row for row in collect_rows(docs) if (row["text"] or "").strip()
    ]
    assert drop_low_quality(docs.where("doc_id > 99")).count() == 0


def test_filter_decisions_agree_with_unseen_labels(spark):
    tables_dir = get_tables_dir("sf0.01")
    labeled_df = divergence_quality(spark, tables_dir).join(
        read_table(spark, tables_dir, "labels"), "doc_id"
    )
    pass_rates = (
        to_sorted_pandas(labeled_df.where("NOT base_failed"), "doc_id")
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
