"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import assert_same_rows, collect_rows
from threshfold.frames import create_local_df
from threshfold.llm.id_lists import hash_id_lists
from threshfold.llm.prefix_trie import prefix_trie
from threshfold.llm.range_minimum import SparseTable

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def build_turn_sequences(rows):
    """Map each conversation id to an ordered tuple of its (role, text) pairs."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie(sequences, count_tokens=len):
    """Build the expected trie nodes by brute force, each with the ids of the conversations that end at it."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(
                [turns[: depth + 1]] if depth < len(turns) else []
            )
    nodes = {}
    for prefix in sorted(members, key=len, reverse=True):
        child_nodes, n_tokens = [nodes[child] for child in children[prefix]], (
            count_tokens(prefix[-1][1]) if prefix else 0
        )
        nodes[prefix] = {
            "conv_id": members[prefix][0],
            "depth": len(prefix),
            "parent_conv_id": members[prefix[:-1]][0] if prefix else None,
            "n_tokens": n_tokens,
            "n_convs": len(members[prefix]),
            "n_children": len(child_nodes),
            "n_leaves": sum(node["n_leaves"] for node in child_nodes) or 1,
            "saved_tokens": (len(members[prefix]) - 1) * n_tokens
            + sum(node["saved_tokens"] for node in child_nodes),
            "ends": [
                conv_id for conv_id in members[prefix] if sequences[conv_id] == prefix
            ],
        }
    return list(nodes.values())


def collect_nodes_with_ends(trie):
    ends = defaultdict(list)
    for row in sorted(collect_rows(trie.ends), key=lambda row: row["members"]):
        ends[row["conv_id"], row["depth"]] += row["members"]
    return [
        node | {"ends": ends[node["conv_id"], node["depth"]]}
        for node in collect_rows(trie.nodes)
    ]


def make_branching_conversations(n_conversations):
    """Generate turn rows where about a third of conversations are duplicates and the rest extend a prefix of an earlier one."""
    rng = random.Random(1)
    chats = [[("user", "hi"), ("assistant", "héllo")] * 3]
    for _ in range(n_conversations - 1):
        new_turns = [
            (rng.choice(["user", "tool"]), "x" * rng.randrange(3))
            for _ in range(rng.randrange(1, 5))
        ]
        chats.append(
            chats[0]
            if rng.random() < 1 / 3
            else rng.choice(chats)[: rng.randrange(12)] + new_turns
        )
    ids = rng.sample(range(-500, 500), n_conversations)
    return [
        (conv_id, 10 * turn, *message)
        for conv_id, chat in zip(ids, chats)
        for turn, message in enumerate(chat)
    ]


@given(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.integers(0, 6))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    positions = np.arange(len(values) + 1)
    low_indices = [index for index, value in enumerate(values) if value < threshold]
    assert table.reach_left(positions, threshold).tolist() == [
        max([0] + [i + 1 for i in low_indices if i < p]) for p in positions
    ]
    assert table.reach_right(positions, threshold).tolist() == [
        min(i for i in [*low_indices, len(values)] if i >= p) for p in positions
    ]
    starts, stops = np.triu_indices(len(values) + 1, 1)
    assert table.minimum(starts, stops).tolist() == [
        min(values[start:stop]) for start, stop in zip(starts, stops)
    ]


@pytest.mark.parametrize("segment_turns, block_rows", [(128, 8192), (3, 7), (1, 2)])
def test_trie_matches_reference_across_segment_and_block_sizes(
    spark, many_bands, segment_turns, block_rows
):
    rows = make_branching_conversations(150)
    empty_convs_df = create_local_df(
        spark, [(-900,), (900,), (900,), (None,)], "conv_id long"
    )
    trie = prefix_trie(
        create_local_df(spark, rows, TURN_SCHEMA),
        empty_convs_df,
        None,
        segment_turns,
        block_rows,
    )
    assert_same_rows(
        collect_nodes_with_ends(trie),
        reference_trie(build_turn_sequences(rows) | {-900: (), 900: ()}),
    )
    assert max(len(row["members"]) for row in collect_rows(trie.ends)) <= block_rows


def test_handles_edge_cases_and_custom_token_counts(spark):
    long_text = "many words " * 100_000
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", long_text),
            (2, 5, "", ""),
            (2, 6, "user", long_text),
        ],
        *[
            (3, 0, "user", "b"),
            (3, 0, "user", "a"),
            (3, 0, "tool", "c"),
            (3, 0, "user", "a"),
        ],
        *[
            (4, 1, "tool", "c"),
            (4, 2, "user", "a"),
            (4, 3, "user", "a"),
            (4, 4, "user", "b"),
        ],
        *[(5, 0, "ab", "c"), (6, 0, "a", "bc"), (None, 0, "user", "nobody's")],
    ]
    conflicting_names = [
        *CONFLICTING_COLUMN_NAMES,
        "count",
        "n",
        "place",
        "base",
        "block",
    ]
    turns_df = create_local_df(spark, rows, TURN_SCHEMA).withColumns(
        {name: F.lit(name) for name in conflicting_names}
    )
    trie = prefix_trie(turns_df, tokens=F.regexp_count("text", F.lit(r"\S+")))
    assert_same_rows(
        collect_nodes_with_ends(trie),
        reference_trie(build_turn_sequences(rows), lambda text: len(text.split())),
    )


def test_empty_input_has_no_root_node(spark):
    assert (
        collect_nodes_with_ends(prefix_trie(create_local_df(spark, [], TURN_SCHEMA)))
        == []
    )


def test_chunked_id_list_has_same_digest_as_full_list(spark):
    chunks_df = create_local_df(
        spark,
        [(1, [10, 11]), (2, [7]), (1, [-3, 2, 9]), (1, [100])],
        "key long, ids array<long>",
    )
    serialized_ids = {1: b"-3,2,9,10,11,100", 2: b"7"}
    expected = [
        {"key": key, "sha256": hashlib.sha256(text).hexdigest()}
        for key, text in serialized_ids.items()
    ]
    assert_same_rows(collect_rows(hash_id_lists(chunks_df, ["key"], "ids")), expected)
