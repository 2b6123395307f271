import math
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_edge_case_documents
from tests.support import to_sorted_pandas, collect_rows, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.llm import mixing, pfair
from threshfold.llm.queries import pfair_mix
from threshfold.llm.shuffles import materialize


def compute_max_lag(sources: list, weights: dict) -> Fraction:
    counts = Counter()
    total_weight = sum(weights.values())
    max_lag = Fraction(0)
    for step, source in enumerate(sources, 1):
        counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(counts[name] - Fraction(weight * step, total_weight))
                for name, weight in weights.items()
            ),
        )
    return max_lag


def make_corpus(spark, **sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return create_local_df(spark, enumerate(sources), "doc_id long, source string")


def collect_flattened_rows(schedule_df):
    return collect_rows(schedule_df.select("row.*", *schedule_df.columns[1:]))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8).filter(sum))
def test_source_lag_stays_below_one_block(weights):
    sources = [
        source
        for _, source, *_ in pfair.earliest_deadline_first(
            weights, range(2 * sum(weights))
        )
    ]
    assert compute_max_lag(sources, dict(enumerate(weights))) < 1


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 300), min_size=1, max_size=12).filter(
        sum
    ),
    st.lists(st.integers(0, 600), max_size=12),
)
def test_per_frame_schedule_matches_single_pass(weights, boundaries):
    blocks, pending = [], []
    for frame in (range(*bounds) for bounds in pairwise([0, *sorted(boundaries), 600])):
        blocks += pfair.earliest_deadline_first(weights, frame, pending)
        pending = pfair.waiting_after(
            pending, pfair.compute_frame_steps(weights, frame)
        )
    assert blocks == list(pfair.earliest_deadline_first(weights, range(600)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 15), min_size=1, max_size=6).filter(sum))
def test_schedule_matches_brute_force(weights):
    shares = {
        source: Fraction(weight, sum(weights))
        for source, weight in enumerate(weights)
        if weight
    }
    blocks = {
        (math.ceil((j + 1) / share), source, j, j // share)
        for source, share in shares.items()
        for j in range(60)
    }
    for slot, scheduled_block in enumerate(
        pfair.earliest_deadline_first(weights, range(60))
    ):
        assert scheduled_block == min(block for block in blocks if block[3] <= slot)
        blocks.remove(scheduled_block)


def test_schedule_and_weights_match_known_values():
    assert [
        source for _, source, *_ in pfair.earliest_deadline_first([3, 2, 1], range(6))
    ] == [0, 1, 0, 1, 0, 2]
    assert mixing.to_integer_weights([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert mixing.compute_tempered_weights(
        {"a": 256, "b": 43, "c": 1}, max_epochs=2
    ) == {"a": 160, "b": 66, "c": 2}
    with pytest.raises(ValueError):
        mixing.to_integer_weights([1, -1])


@pytest.mark.parametrize("block_rows, max_epochs", [(1, 1), (4, 3)])
def test_mix_follows_weights_at_every_prefix(spark, many_bands, block_rows, max_epochs):
    docs = make_corpus(spark, web=900, books=40, code=200, spam=30)
    weights = {"web": 5, "books": 2, "code": 4}
    rows = collect_flattened_rows(
        mixing.schedule_mix(docs, weights, block_rows, max_epochs)
    )
    scheduled_rows = sorted(
        (row for row in rows if row["slot"] is not None),
        key=lambda row: row["position"],
    )
    assert [row["position"] for row in scheduled_rows] == list(
        range(len(scheduled_rows))
    )
    assert (
        compute_max_lag(
            [row["source"] for row in scheduled_rows[::block_rows]], weights
        )
        < 1
    )
    assert all(
        row["release"] <= row["slot"] < row["deadline"] for row in scheduled_rows
    )
    doc_counts = Counter(row["doc_id"] for row in scheduled_rows)
    assert (
        {doc_counts[doc_id] for doc_id in range(900, 940)}
        == {max_epochs}
        == {max(doc_counts.values())}
    )
    assert {row["doc_id"] for row in rows} == set(range(1170))


def test_tiny_source_keeps_its_share_in_large_mix(spark):
    sizes = {"web": 100_003, "books": 30_011, "letters": 1}
    mixed_df = mixing.schedule_mix(make_corpus(spark, **sizes), sizes).select(
        "row.source", "slot"
    )
    mixed_df = to_sorted_pandas(mixed_df, "slot")
    total = sum(sizes.values())
    assert mixed_df.slot.tolist() == list(range(total))
    for name, size in sizes.items():
        assert (
            (mixed_df.source == name).cumsum() * total - (mixed_df.slot + 1) * size
        ).abs().max() < total


def test_full_rows_are_shuffled_once(spark, capsys):
    mixing.schedule_mix(
        make_corpus(spark, web=30, books=10), {"web": 2, "books": 1}
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+]: (.*)", capsys.readouterr().out
    )
    assert sum("row#" in columns for columns in exchange_inputs) == 1


def test_mix_order_is_independent_of_partitioning(spark):
    docs = make_corpus(spark, web=300, books=100)
    weights = {"web": 2, "books": 1}
    rows, repartitioned_rows = (
        collect_rows(mixing.sort_by_mix_order(mixing.schedule_mix(df, weights)))
        for df in (docs, docs.repartition(7))
    )
    assert (
        rows == repartitioned_rows
        and compute_max_lag([row["source"] for row in rows], weights) < 1
    )


def test_mix_order_is_recovered_from_materialized_files(spark):
    mixed_df = mixing.sort_by_mix_order(
        mixing.schedule_mix(
            make_corpus(spark, web=300, books=100), {"web": 3, "books": 1}
        )
    )
    positioned_rows = collect_rows(
        mixing.with_stored_position(materialize(mixed_df, "mix")).orderBy("position")
    )
    assert positioned_rows == [
        row | {"position": position}
        for position, row in enumerate(collect_rows(mixed_df))
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = mixing.sort_by_mix_order(
        mixing.schedule_mix(docs, mixing.count_rows_by_source(docs))
    )
    assert sorted(map(repr, collect_rows(mixed_df))) == sorted(
        map(repr, collect_rows(docs))
    )
    assert mixing.schedule_mix(docs.limit(0), {}).count() == 0
    assert {
        row["slot"] for row in collect_rows(mixing.schedule_mix(docs, {"absent": 1}))
    } == {None}


def test_query_covers_every_document(spark):
    rows = collect_rows(pfair_mix(spark, get_tables_dir("sf0.001")))
    slots = sorted(row["slot"] for row in rows if row["slot"] is not None)
    assert (
        slots == list(range(len(slots))) and len({row["doc_id"] for row in rows}) == 200
    )
