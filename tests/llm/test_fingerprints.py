import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_rows
from threshfold.frames import create_local_df
from threshfold.llm.fingerprints import (
    GEAR_TABLE,
    LENGTH_MASK,
    ChunkingSettings,
    containment,
    fingerprint,
    fingerprint_to_hex,
    pair_containment,
)
from threshfold.llm.texts import Texts


def reference_chunks(data: bytes, settings: ChunkingSettings) -> list[bytes]:
    chunks = []
    start = 0
    rolling_hash = 0
    threshold = 2**32 // settings.normal_bytes
    for end, byte in enumerate(data, 1):
        rolling_hash = (4 * rolling_hash + int(GEAR_TABLE[byte])) % 2**32
        size = end - start
        is_boundary = rolling_hash < (
            threshold // 2 if size < settings.normal_bytes else threshold * 2
        )
        if (
            size >= settings.min_bytes
            and is_boundary
            or size == settings.max_bytes
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def test_chunks_match_reference_gear_hash():
    texts = [prose(seed, seed * 9).encode() for seed in range(40)] + [b"a" * 1000, b"x"]
    assert list(ChunkingSettings().split(Texts.of(pa.array(texts)))) == [
        reference_chunks(text, ChunkingSettings()) for text in texts
    ]


def test_normalization_reduces_chunk_size_variance():
    texts = Texts.of(pa.array([prose(1, 30_000)]))
    baseline_std, normalized_std = (
        np.std(list(map(len, next(ChunkingSettings(normalization=n).split(texts)))))
        for n in (0, 2)
    )
    assert normalized_std < baseline_std / 2
    with pytest.raises(ValueError):
        ChunkingSettings(min_bytes=4)


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = prose(1, 2000)
    other_texts = [
        text,
        "A new start. " + text,
        text[: len(text) // 2],
        prose(2, 2000),
        None,
    ]
    base = fingerprint(F.lit(text))
    other = fingerprint("text")
    scores_df = make_documents(spark, other_texts).select(
        containment(base, other), containment(other, base), containment(other, other)
    )
    expected = [[1, 1, 1], [1, 1, 1], [0.5, 1, 1], [0, 0, 1], [0, 0, 1]]
    np.testing.assert_allclose(
        list(map(tuple, scores_df.collect())), expected, atol=0.025
    )


def test_containment_matches_shared_byte_ratio_of_reference_chunks(spark):
    text = prose(1, 900) * 2
    other_texts = [
        replace_random_words(text, 2, 40),
        text[:2000] + prose(3, 500),
        text[777:],
        prose(4),
    ]
    base_chunks, *other_chunk_sets = (
        set(reference_chunks(doc.encode(), ChunkingSettings()))
        for doc in [text, *other_texts]
    )
    actual = (
        make_documents(spark, other_texts)
        .select(containment(fingerprint(F.lit(text)), fingerprint("text")))
        .collect()
    )
    expected = [
        sum(map(len, base_chunks & chunks)) / sum(map(len, base_chunks))
        for chunks in other_chunk_sets
    ]
    assert [ratio for (ratio,) in actual] == pytest.approx(expected)


def test_pair_containment_scores_pairs_and_returns_null_for_unmatched_ids(spark):
    fingerprints_df = make_documents(spark, [prose(1, 2000), prose(1, 500)]).withColumn(
        "chunks", fingerprint()
    )
    pairs_df = create_local_df(
        spark, [(1, 0), (1, 7), (None, 0)], "doc_id long, other_id long"
    )
    actual = {
        row[:2]: row[2:]
        for row in pair_containment(fingerprints_df, pairs_df).collect()
    }
    assert actual == {
        (1, 0): pytest.approx((1, 0.25), abs=0.06),
        (1, 7): (None, None),
        (None, 0): (None, None),
    }


def test_handles_edge_cases_and_empty_input(spark):
    docs = (
        make_edge_case_documents(spark)
        .withColumn("chunks", fingerprint())
        .withColumn("written", fingerprint_to_hex("chunks"))
    )
    rows = collect_rows(docs)
    for row in rows:
        assert sum(chunk & LENGTH_MASK for chunk in row["chunks"]) == len(
            (row["text"] or "").encode()
        )
        assert row["written"] == np.array(row["chunks"], ">i8").tobytes().hex()
    assert len({row["written"] for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )
    assert collect_rows(docs.filter("doc_id > 99")) == []
