import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_rows, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.llm.chosen_paths import Forest
from threshfold.llm.components import connected_components
from threshfold.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    split_oversized_bundles,
)
from threshfold.llm.queries import chosen_path_groups
from threshfold.sources.tables import read_table


def reference_component_ids(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force_duplicate_groups(docs, shingle_words):
    shingles, inverted_index = {}, defaultdict(list)
    for doc in collect_rows(docs):
        words = (doc["text"] or "").encode().lower().split()
        shingles[doc["doc_id"]] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(1, len(words) - shingle_words + 1))
        } - {()}
        for shingle in shingles[doc["doc_id"]]:
            inverted_index[shingle].append(doc["doc_id"])
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in reference_component_ids(shingles, edges).items()
    }


@pytest.mark.parametrize("task_edges", [60, 1000])
def test_connected_components_on_chain_star_and_random_graphs(spark, task_edges):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 400)
    edges = list(zip(ids[:99], ids[1:100])) + [(10_000, leaf) for leaf in ids[100:200]]
    edges += [tuple(rng.choices(ids[200:], k=2)) for _ in range(120)]
    actual = dict(
        connected_components(
            create_local_df(spark, edges, "a long, b long"), task_edges
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in reference_component_ids([*ids, 10_000], edges).items()
        if node != root
    }


def test_higher_recall_requires_more_trees():
    assert (
        Forest.for_recall(80, 0.9, 1).n_trees < Forest.for_recall(80, 0.9999, 1).n_trees
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(600):
        words = [f"w{pair_id}x{index}" for index in range(54 + pair_id % 2)]
        texts += [" ".join(words), " ".join(words[:44])]
    groups = collect_by_id(find_near_duplicate_groups(make_documents(spark, texts)))
    assert [doc_id for doc_id in sorted(groups) if not groups[doc_id]["kept"]] == list(
        range(1, 1200, 4)
    )


@pytest.mark.parametrize("task_bytes", [1 << 24, 100_000])
def test_skewed_groups_and_chains_match_brute_force(spark, task_bytes):
    base_text = prose(0, 300)
    chain_words = prose(1, 900).split()
    # The text with the smallest id is too dissimilar from the near-duplicates to be their representative.
    texts = [replace_random_words(base_text, 999, 9)] + [
        replace_random_words(base_text, seed, 1 + seed % 2) for seed in range(200)
    ]
    texts += [replace_random_words(base_text, seed, 7) for seed in range(200, 230)] + [
        prose(2)
    ] * 100
    texts += [
        " ".join(chain_words[start : start + 300])
        for start in random.Random(0).sample(range(0, 600, 25), 24)
    ]
    texts += [prose(3, 80) + " " + prose(seed, 25) for seed in range(10, 90)]
    texts += [
        "Two WORDS",
        "two\twords",
        "two words more",
        "ÄB",
        "äb",
        "a a a a a a",
        "a a a a",
    ]
    docs = make_documents(spark, texts)
    assert collect_by_id(
        find_near_duplicate_groups(docs, 4, task_bytes=task_bytes)
    ) == brute_force_duplicate_groups(docs, 4)


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    expected = [-7, 1, 2, 3, 4, 5, 6, *range(11, 20), None, None, None]
    assert sorted(
        map(repr, (row["doc_id"] for row in collect_rows(deduplicated_df)))
    ) == sorted(map(repr, expected))
    assert collect_rows(drop_near_duplicates(docs.filter("doc_id > 99"))) == []


def test_query_matches_brute_force(spark):
    sf_dir = get_tables_dir("sf0.01")
    assert collect_by_id(
        chosen_path_groups(spark, sf_dir)
    ) == brute_force_duplicate_groups(read_table(spark, sf_dir, "documents"), 4)


def test_splits_only_oversized_bundles(spark):
    # Eight nodes that share the same five members, and eight that share only one member.
    overlapping_rows = [
        (1, node, doc_id, 10) for node in range(8) for doc_id in range(5)
    ]
    star_rows = [
        (2, node, 99 if index == 0 else 100 * node + index, 10)
        for node in range(8, 16)
        for index in range(5)
    ]
    members_df = create_local_df(
        spark,
        overlapping_rows + star_rows,
        "bundle long, node long, doc_id long, weight int",
    )
    split_rows = split_oversized_bundles(members_df, max_weight=150).collect()
    assert sorted(row[1:] for row in split_rows) == sorted(
        row[1:] for row in overlapping_rows + star_rows
    )
    bundles = [
        sorted({row.node for row in split_rows if row.bundle == bundle_id})
        for bundle_id in {row.bundle for row in split_rows}
    ]
    assert sorted(bundles) == [list(range(8)), *([node] for node in range(8, 16))]
