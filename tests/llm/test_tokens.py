import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    plain_encoding,
)
from tests.support import collect_rows, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.llm.queries import byte_pair_round_trip, get_default_rank_file
from threshfold.llm.tokens import ByteTokenizer, split_at_safe_boundaries
from threshfold.sources.tables import read_table


@settings(deadline=None, database=None, max_examples=500)
@given(st.text(" \n\t \x1c\x85　'sll.,a1é日。😀", max_size=60), st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_tokens(text, chunk_chars):
    encode = plain_encoding().encode_ordinary
    assert [
        token
        for chunk in split_at_safe_boundaries(text, chunk_chars)
        for token in encode(chunk)
    ] == encode(text)


def test_edge_case_rows_match_tiktoken(spark):
    tokenizer = ByteTokenizer(spark, get_default_rank_file(), chunk_chars=100)
    extra_docs = make_documents(
        spark,
        ["<|endoftext|> isn't special", "ab" * 500 + "  x", "日本語。" * 200, "\x00﻿"],
    )
    docs = make_edge_case_documents(spark).unionByName(
        extra_docs, allowMissingColumns=True
    )
    rows = collect_rows(
        docs.withColumn("ids", tokenizer.encode()).withColumn(
            "decoded", tokenizer.decode("ids")
        )
    )
    assert len(rows) == docs.count()
    for row in rows:
        assert row["ids"] == plain_encoding().encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert collect_rows(docs.filter("doc_id > 99").select(tokenizer.round_trip())) == []


def test_very_long_whitespace_run_round_trips(spark):
    text = "a" + " " * 1_200_000 + "b"
    (row,) = collect_rows(
        make_documents(spark, [text]).select(
            ByteTokenizer(spark, get_default_rank_file()).round_trip().alias("t")
        )
    )
    assert row["t"]["decoded"] == text.encode()


def test_decode_returns_raw_bytes_or_null(spark):
    lead_byte_token = plain_encoding().encode_single_token(b"\xf0")
    token_ids_df = create_local_df(
        spark,
        [
            ([lead_byte_token],),
            ([],),
            (None,),
            ([lead_byte_token, None],),
            ([-1],),
            ([10**6],),
        ],
        "ids array<long>",
    )
    decoded = collect_rows(
        token_ids_df.select(
            ByteTokenizer(spark, get_default_rank_file()).decode("ids").alias("bytes")
        )
    )
    assert [row["bytes"] for row in decoded] == [b"\xf0", b"", None, None, None, None]


def test_query_digests_match_tiktoken(spark):
    tables_dir = get_tables_dir("sf0.001")
    results = collect_by_id(byte_pair_round_trip(spark, tables_dir))
    for doc_id, doc in collect_by_id(
        read_table(spark, tables_dir, "documents")
    ).items():
        token_ids = plain_encoding().encode_ordinary(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        ]
        assert list(results[doc_id].values()) == [doc_id, len(token_ids), *digests]
