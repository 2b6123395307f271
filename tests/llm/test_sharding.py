import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_by_id, make_edge_case_documents
from tests.support import get_physical_plan, collect_rows, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.llm.queries import balanced_shards
from threshfold.llm.sharding import (
    assign_shards,
    build_group_edges,
    compute_move_quotas,
)
from threshfold.sources.tables import read_table

LINK_SCHEMA = "doc_id long, other_id long"


def assert_balanced(rows, n_shards):
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_move_quotas_match_known_values():
    requested_moves = {(0, 1): 5, (1, 0): 2, (2, 1): 1, (1, 2): 0}
    assert compute_move_quotas(
        requested_moves, favoured={(2, 1): 1}, room=[0, 2, 0]
    ) == {(0, 1): 3, (1, 0): 2, (2, 1): 1}
    assert compute_move_quotas({(0, 1): 4}, favoured={}, room=[0, 0]) == {}
    cyclic_moves = {(0, 1): 4, (1, 2): 3, (2, 0): 5, (2, 3): 9}
    assert compute_move_quotas(cyclic_moves, favoured={}, room=[0] * 4) == {
        (0, 1): 3,
        (1, 2): 3,
        (2, 0): 3,
    }


@given(
    st.dictionaries(
        st.permutations(range(5)).map(lambda order: tuple(order[:2])), st.integers(1, 9)
    )
)
def test_quotas_between_full_shards_conserve_flow_and_leave_no_residual_cycle(
    requested_moves,
):
    quotas = compute_move_quotas(requested_moves, {}, [0] * 5)
    assert quotas <= Counter(requested_moves)
    assert all(
        sum(n * ((a == shard) - (b == shard)) for (a, b), n in quotas.items()) == 0
        for shard in range(5)
    )
    residual_edges = set(Counter(requested_moves) - quotas)
    for _ in range(5):
        residual_edges = {
            (a, b)
            for a, b in residual_edges
            if any(b == source for source, _ in residual_edges)
        }
    assert not residual_edges


def test_edge_cut_is_minimal_among_balanced_partitions(spark):
    ids = random.Random(2).sample(range(12), 12)
    edges = [pair for half in (ids[:6], ids[6:]) for pair in combinations(half, 2)][
        2:
    ] + list(zip(ids[:2], ids[6:]))
    assignments = collect_by_id(
        assign_shards(
            spark.range(12).toDF("doc_id"),
            create_local_df(spark, edges, LINK_SCHEMA),
            2,
        )
    )
    min_cut = min(
        sum((a in half) != (b in half) for a, b in edges)
        for half in combinations(range(12), 6)
    )
    assert (
        sum(assignments[a]["shard"] != assignments[b]["shard"] for a, b in edges)
        == min_cut
    )


def test_groups_and_communities_that_exactly_fill_shards_are_colocated(spark):
    docs = spark.range(3200).selectExpr("id AS doc_id", "id % 800 AS key")
    rows = collect_rows(assign_shards(docs, build_group_edges(docs, "key"), 16))
    assert_balanced(rows, 16)
    assert len({(row["key"], row["shard"]) for row in rows}) == 800
    rng = random.Random(3)
    edges = [
        (i, i % 16 + 16 * rng.randrange(200)) for i in range(3200) for _ in range(6)
    ]
    assignments = collect_by_id(
        assign_shards(docs, create_local_df(spark, edges, LINK_SCHEMA), 16)
    )
    assert (
        sum(assignments[a]["shard"] != assignments[b]["shard"] for a, b in edges)
        < len(edges) / 10
    )


def test_label_propagation_reduces_edge_cut_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (i, i // 50 * 50 + rng.randrange(50)) for i in range(200) for _ in range(6)
    ]
    cut_sizes = []
    for n_passes in (0, 10):
        assignments = collect_by_id(
            assign_shards(
                spark.range(200).toDF("doc_id"),
                create_local_df(spark, edges, LINK_SCHEMA),
                4,
                n_passes,
            )
        )
        assert_balanced(assignments.values(), 4)
        cut_sizes.append(
            sum(assignments[a]["shard"] != assignments[b]["shard"] for a, b in edges)
        )
    assert cut_sizes[1] < cut_sizes[0] / 2


def test_oversized_group_is_split_and_small_groups_are_colocated(spark, many_bands):
    key_expr = "CASE WHEN id < 300 THEN 0 WHEN id < 600 THEN id div 3 END AS key"
    docs = spark.range(901).selectExpr("id AS doc_id", key_expr)
    rows = collect_rows(assign_shards(docs, build_group_edges(docs, "key"), 8))
    assert_balanced(rows, 8)
    shard_counts_by_key = defaultdict(Counter)
    for row in rows:
        shard_counts_by_key[row["key"]][row["shard"]] += 1
    assert (
        all(len(shard_counts_by_key[key]) == 1 for key in range(100, 200))
        and max(shard_counts_by_key[0].values()) > 60
    )


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    edges_df = create_local_df(
        spark,
        [(10, 11), (11, 10), (10, 11), (12, 12), (13, None), (14, 999), (5, 6)],
        LINK_SCHEMA,
    )
    sharded_df = assign_shards(docs.withColumn("shard", docs.source), edges_df, 3)
    rows = collect_rows(sharded_df)
    assert_balanced(rows, 3)
    assert len({row["shard"] for row in rows if row["doc_id"] in (10, 11)}) == 1
    assert sorted(map(repr, collect_rows(sharded_df.drop("shard", "slot")))) == sorted(
        map(repr, collect_rows(docs))
    )
    assert collect_rows(assign_shards(docs.where("doc_id > 99"), edges_df, 3)) == []


def test_query_colocates_duplicate_texts_without_python_udfs(spark):
    tables_dir = get_tables_dir("sf0.01")
    result_df = balanced_shards(spark, tables_dir)
    shards_by_text = defaultdict(set)
    assignments = collect_by_id(result_df)
    for doc in collect_rows(read_table(spark, tables_dir, "documents")):
        row = assignments[doc["doc_id"]]
        text = doc["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 1,
            zlib.crc32(text),
            "rows",
        )
        shards_by_text[text].add(row["shard"])
    assert_balanced(assignments.values(), 16)
    assert set(map(len, shards_by_text.values())) == {1} and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result_df)
    )
