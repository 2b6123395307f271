"""Tests for ordering, quantile, join and reduce operators on both their small-data and large-data code paths."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    get_physical_plan,
    collect_rows,
)
from threshfold.frames import collect_records, create_local_df
from threshfold.operators.batches import (
    moments_from_r_factor,
    reduce_by_key,
    compute_r_factor,
)
from threshfold.operators.joins import join_materialized_lookup, fits_in_memory
from threshfold.operators.ordering import (
    running_totals,
    top_k_per_group,
    with_position,
    with_previous_value,
)
from threshfold.operators.quantiles import compute_exact_quantiles
from threshfold.scratch import _get_local_temp_dir, new_scratch_path


@pytest.fixture
def skewed(spark, random):
    groups = random.choice(["hot", "a", "b", None], 300, p=[0.7, 0.1, 0.1, 0.1])
    rows = zip(
        groups, random.permutation(300).tolist(), random.integers(-5, 9, 300).tolist()
    )
    return create_local_df(spark, rows, "g string, t long, x long")


@pytest.mark.parametrize("by", [[], ["g"]])
def test_position_running_total_and_lag_match_pandas(skewed, any_bands, by):
    expected = to_sorted_pandas(skewed, "t")
    groups = expected.groupby(
        expected.g.fillna("none") if by else np.zeros(len(expected))
    ).x

    positions = to_sorted_pandas(with_position(skewed, [F.desc("t")], by), "t")
    assert positions.position.tolist() == groups.cumcount(ascending=False).tolist()
    assert positions.group_size.tolist() == groups.transform("size").tolist()

    totals = to_sorted_pandas(running_totals(skewed, ["t"], ["x"], by), "t")
    assert totals.x_running.tolist() == groups.cumsum().tolist()
    assert totals.x_total.tolist() == groups.transform("sum").tolist()

    np.testing.assert_array_equal(
        to_sorted_pandas(with_previous_value(skewed, ["t"], "x", by), "t").x_previous,
        groups.shift(),
    )


def test_ordering_operators_handle_empty_input(skewed, any_bands):
    empty_df = skewed.where("t < 0")
    assert (
        with_position(empty_df, ["t"]).count()
        == running_totals(empty_df, ["t"], ["x"], ["g"]).count()
        == 0
    )


def test_skewed_group_is_split_across_bands(skewed, many_bands):
    assert (
        running_totals(skewed, ["t"], ["x"], ["g"])
        .where("g = 'hot'")
        .select("_band")
        .distinct()
        .count()
        > 1
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(
        top_k_per_group(skewed, ["g"], ["t"], 3, "rank")
    )


def test_exact_quantiles_interpolate_and_ignore_null_and_non_finite_values(
    spark, random, any_bands
):
    values = random.integers(0, 40, 211).astype(float)
    df = create_local_df(
        spark, [(x,) for x in [*values, None, math.nan, math.inf]], "x double"
    )
    probabilities = [0, 0.05, 0.3, 0.5, 0.99, 1]
    np.testing.assert_allclose(
        compute_exact_quantiles(df, "x", probabilities).first().quantiles,
        np.quantile(values, probabilities),
    )


def test_interpolated_quantile_exactly_equals_decimal_value(spark):
    assert compute_exact_quantiles(
        create_local_df(spark, [(0.1,), (0.5,)], "x double"), "x", [0.5]
    ).first().quantiles == [0.3]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_broadcast_join(spark, skewed, how):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("a", 2), (None, 3), ("absent", 4)], "g string, y int"
    )
    salted_df, broadcast_df = (
        join_materialized_lookup(skewed, lookup_df, ["g"], how, max_bytes)
        for max_bytes in (0, 10_000)
    )
    assert "SortMergeJoin" in get_physical_plan(
        salted_df
    ) and "SortMergeJoin" not in get_physical_plan(broadcast_df)
    assert_same_rows(collect_rows(salted_df), collect_rows(broadcast_df))
    unmatched_count = skewed.where("g = 'b'").count()
    assert (
        salted_df.count()
        == {"inner": 300 - unmatched_count, "left": 300, "left_anti": unmatched_count}[
            how
        ]
    )


def test_salted_join_distributes_hot_key_from_single_input_partition(
    spark, skewed, many_bands
):
    lookup_df = create_local_df(spark, [("hot", 1)], "g string, y int")
    joined_df = join_materialized_lookup(
        skewed.coalesce(1), lookup_df, ["g"], max_bytes=0
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() == 4


def test_reduce_by_key_sums_correctly_with_tree_reduction(spark):
    def key_by_remainder(batch):
        return ((value % 3, value) for value in batch["id"].to_pylist())

    totals = reduce_by_key(
        spark.range(0, 90, 1, 40),
        key_by_remainder,
        int.__add__,
        lambda key, total: total - 30 * key,
    )
    assert totals == {0: 1305, 1: 1305, 2: 1305}


def test_size_checks_enforce_byte_and_row_limits(spark):
    wide_df = spark.range(3).select(F.repeat(F.lit("x"), 1000))
    assert fits_in_memory(wide_df, 4000) and not fits_in_memory(wide_df, 2000)
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_records(wide_df, limit=2)


def test_moments_are_accurate_with_tree_reduction_and_large_offset(spark, random):
    x = random.normal(size=(200, 3)) + 1e6
    df = create_local_df(
        spark, [(row,) for row in x.tolist()], "x array<double>"
    ).repartition(40)
    n, means, cross_products = moments_from_r_factor(compute_r_factor(df, F.col("x")))
    assert n == 200
    np.testing.assert_allclose(means, x.mean(axis=0))
    np.testing.assert_allclose(cross_products / 199, pd.DataFrame(x).cov(), atol=1e-8)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        _get_local_temp_dir("yarn")
