import pytest

from tests.support import to_sorted_pandas, get_physical_plan, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.operators import splits
from threshfold.plans.splits import preview_samples, shuffled_batches, stratified_split


@pytest.fixture
def labelled(spark):
    return spark.range(1003).selectExpr("id", "int(id % 7 = 0) AS label")


def test_random_split_is_exact_and_independent_of_partitioning(labelled):
    def run_split(df, seed=42):
        return to_sorted_pandas(
            splits.random_split(df, ["id"], 0.15, 0.15, ["label"], seed), "id"
        )

    baseline = run_split(labelled)
    for _, stratum in baseline.groupby("label"):
        assert (
            abs(
                stratum.split.value_counts()[["test", "validation"]]
                - 0.15 * len(stratum)
            ).max()
            <= 0.5
        )
    assert baseline.equals(run_split(labelled.repartition(7))) and not baseline.equals(
        run_split(labelled, seed=1)
    )


def test_cut_point_search_matches_sort_and_avoids_shuffle(
    spark, many_bands, monkeypatch
):
    df = spark.range(20_003).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id % 3 = 0 THEN 'a' END AS label"
    )
    search_based_df = splits.assign_folds(
        splits.random_split(df, ["id"], 0.15, 0.3, ["label"]), ["id"], 7
    )
    assert "Exchange" not in get_physical_plan(search_based_df)
    monkeypatch.setattr(splits, "MAX_SEARCHED_STRATA", 0)
    sort_based_df = splits.assign_folds(
        splits.random_split(df, ["id"], 0.15, 0.3, ["label"]), ["id"], 7
    )
    assert to_sorted_pandas(search_based_df, "id").equals(
        to_sorted_pandas(sort_based_df, "id")
    )


def test_folds_are_balanced_within_strata(labelled):
    sizes = (
        to_sorted_pandas(splits.assign_folds(labelled, ["id"], 5, ["label"]), "id")
        .groupby(["label", "fold"])
        .size()
    )
    assert (
        len(sizes) == 10
        and (sizes.groupby("label").max() - sizes.groupby("label").min()).max() <= 1
    )


def test_random_split_rejects_invalid_fractions(labelled):
    with pytest.raises(ValueError):
        splits.random_split(labelled, ["id"], 0.6, 0.4)


def test_ordered_split_is_unaffected_by_floating_point_error(spark):
    sizes = dict(
        splits.ordered_split(spark.range(10), ["id"], 0.1, 0.2)
        .groupBy("split")
        .count()
        .collect()
    )
    assert sizes == {"train": 7, "validation": 2, "test": 1}
    assert splits.hold_out_tail(spark.range(3), ["id"]).where(
        "split = 'validation'"
    ).collect() == [(2, "validation")]


def test_leave_last_out_always_keeps_a_train_row(spark):
    events_df = create_local_df(
        spark,
        [(key, user, 0) for key, user in enumerate("abbcccc")],
        "key int, user string, time int",
    )
    assignments = to_sorted_pandas(
        splits.leave_last_out(events_df, "user", "time", "key"), "key"
    ).split.tolist()
    assert assignments == [
        "train",
        "train",
        "validation",
        "train",
        "train",
        "validation",
        "test",
    ]


@pytest.mark.parametrize("size, n", [(1, 5), (4, 9), (100, 7), (10, 1)])
def test_sample_evenly_spaced_rows(spark, size, n):
    sample_size = min(size, n)
    expected = [
        (i, i * (size - 1) // max(sample_size - 1, 1)) for i in range(sample_size)
    ]
    assert (
        sorted(splits.sample_evenly_spaced_rows(spark.range(size), ["id"], n).collect())
        == expected
    )


def test_batches_are_full_contiguous_and_uncorrelated_with_ids(spark, many_bands):
    batches = to_sorted_pandas(
        shuffled_batches(spark, get_tables_dir("sf0.01")), "batch_no", "slot"
    )
    assert (batches.batch_no * 256 + batches.slot).tolist() == list(
        range(len(batches))
    ) and batches.interaction_id.is_unique
    assert abs(batches.interaction_id.corr(batches.batch_no)) < 0.03


def test_stratified_split_and_preview_queries(spark):
    assert set(
        to_sorted_pandas(
            stratified_split(spark, get_tables_dir("sf0.001")), "split"
        ).split
    ) == {"train", "validation", "test"}
    samples = to_sorted_pandas(
        preview_samples(spark, get_tables_dir("sf0.01")), "sample_kind", "sample_no"
    ).groupby("sample_kind")
    assert samples.listing_id.nunique().to_dict() == {
        "first": 5,
        "random": 1500,
        "spaced": 60,
    }
    assert samples.get_group("first").listing_id.is_monotonic_increasing
    assert samples.get_group("spaced").price_lakh.is_monotonic_increasing
