import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_documents, plain_encoding
from tests.support import to_sorted_pandas, collect_rows, get_tables_dir
from threshfold.llm.packing import Shard, best_fit_decreasing, pack_documents
from threshfold.llm.queries import best_fit_sequences, get_default_rank_file


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_tree_search_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_loads = [load for load in loads if load + size <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + size)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes), capacity), sizes)
    ) == sorted(loads)


def test_shards_contain_all_tokens_of_edge_case_documents(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    row_tokens = 256
    run = pack_documents(
        docs,
        get_default_rank_file(),
        str(tmp_path),
        row_tokens=row_tokens,
        shard_tokens=1500,
    )
    end_id = run.report()["end_id"]
    actual = Counter()
    expected = Counter()
    for doc in collect_rows(docs):
        ids = (*plain_encoding().encode_ordinary(doc["text"] or ""), end_id)
        expected.update(
            (doc["doc_id"], offset // row_tokens, ids[offset : offset + row_tokens])
            for offset in range(0, len(ids), row_tokens)
        )
    sequences = collect_rows(run.table("sequences"))
    shards = {
        file: Shard.load(run.path(f"shards/{file}"))
        for file in {row["file"] for row in sequences}
    }
    for row in sequences:
        ids, boundaries = (
            shards[row["file"]].input_ids[row["row_no"]],
            row["cu_seqlens"],
        )
        pieces = [
            tuple(ids[start:stop].tolist())
            for start, stop in zip(boundaries, boundaries[1:])
        ]
        actual.update(zip(row["doc_ids"], row["piece_nos"], pieces))
        assert (
            zlib.crc32(ids) == row["ids_crc32"]
            and (ids[row["n_tokens"] :] == end_id).all()
        )
    assert actual == expected and len(shards) > 3
    for shard in shards.values():
        positions = np.concatenate(
            [np.arange(size) for size in np.diff(shard.cu_seqlens)]
        )
        np.testing.assert_array_equal(shard.position_ids.ravel(), positions)
    n_non_padding_tokens = sum(
        np.diff(shard.cu_seqlens)[~shard.is_padding].sum() for shard in shards.values()
    )
    assert n_non_padding_tokens == sum(row["n_tokens"] for row in sequences)


def test_handles_empty_input(spark, tmp_path):
    run = pack_documents(
        make_edge_case_documents(spark).where("doc_id > 99"),
        get_default_rank_file(),
        str(tmp_path),
    )
    assert run.table("sequences").count() == 0


def test_query_has_low_padding_overhead(spark):
    sequences = to_sorted_pandas(
        best_fit_sequences(spark, get_tables_dir("sf0.01")),
        "part",
        "shard_no",
        "row_no",
    )
    assert (
        sequences.n_tokens.mean() > 0.97 * 2048
        and len(set(np.concatenate(sequences.doc_ids))) == 1000
    )
