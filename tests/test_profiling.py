import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import to_sorted_pandas, collect_rows, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.jobs.snapshots import compare_snapshots, profile_table
from threshfold.operators.normality import shapiro_wilk_test
from threshfold.plans.profiling import (
    dataset_fingerprint,
    normality_by_station,
    typed_readings,
)

SNAPSHOT_SCHEMA = """`rain.mm` string, seen timestamp_ntz, wet string, sky string, note string, snow string,
            flag boolean, level int"""


def make_snapshot(spark, random, shift=0):
    rows = [
        (
            "thirty" if i == 0 else f" {random.normal(20 + shift, 3):.2f}",
            datetime(2024, 1, 1) + timedelta(minutes=i + 30 * shift),
            ["Yes", "no", "YES"][i % 3],
            ["clear", "haze", "rain", "NA"][i % 4],
            f"gauge number {i} was read today",
            "-",
            i % 2 == 0,
            i,
        )
        for i in range(200)
    ]
    return create_local_df(spark, rows + rows[:5], SNAPSHOT_SCHEMA)


def test_profile_table_with_mixed_column_types(spark, random, tmp_path):
    run = profile_table(make_snapshot(spark, random), str(tmp_path))
    assert dict(
        run.table("columns").select("column_name", "column_type").collect()
    ) == {
        "rain.mm": "numeric",
        "seen": "datetime",
        "wet": "boolean",
        "sky": "categorical",
        "note": "text",
        "snow": "empty",
        "flag": "boolean",
        "level": "numeric",
    }
    assert run.table("totals").select(
        "n_rows", "duplicate_rows", "missing_cells"
    ).first() == (205, 5, 256)
    assert run.table("quantiles").where("column_name = 'level'").first().p50 == 99.5
    assert run.table("correlations").count() == 4
    assert {row.column_name for row in run.table("top_values").collect()} == {
        "wet",
        "sky",
        "flag",
    }


def test_profile_table_without_numeric_columns(spark, tmp_path):
    run = profile_table(
        create_local_df(spark, [("a",), ("b",), ("c",)], "name string"), str(tmp_path)
    )
    assert run.table("quantiles").count() == run.table("correlations").count() == 0


def test_compare_snapshots_flags_only_injected_drift(spark, random, tmp_path):
    current_df = make_snapshot(spark, random, shift=4).drop("flag")
    current_df = current_df.toDF(
        "rain.mm", "seen", "wet", "sky", "note", "extra", "snow"
    )
    run = compare_snapshots(current_df, make_snapshot(spark, random), str(tmp_path))
    drift = {row["column_name"]: row for row in collect_rows(run.table("drift"))}
    assert {
        name for name, row in drift.items() if row["psi_label"] == "severe_drift"
    } == {"rain.mm", "seen", "snow"}
    assert (
        drift["snow"]["psi"] == 1
        and drift["rain.mm"]["ks_stat"] > 0.4
        and drift["sky"]["psi"] == 0
    )
    assert run.report("summary")["columns_per_label"] == {
        "no_drift": 3,
        "moderate_drift": 0,
        "severe_drift": 3,
    }


def test_shapiro_wilk_matches_reference_values_and_is_null_when_undefined(spark):
    samples = {
        "weights": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
        "three": [1, 2, 4],
        "two": [1, 2],
        "flat": [5] * 9,
        "huge": range(5001),
    }
    df = create_local_df(
        spark,
        [(name, float(x)) for name, xs in samples.items() for x in xs],
        "g string, x double",
    )
    results = {
        name: stats for name, *stats in shapiro_wilk_test(df, "x", ["g"]).collect()
    }
    assert results["weights"] == pytest.approx([11, 0.78881, 0.006704], abs=1e-5)
    assert results["three"] == pytest.approx([3, 27 / 28, 0.63689], abs=1e-5)
    assert [results[name] for name in ("two", "flat", "huge")] == [
        [2, None, None],
        [9, None, None],
        [5001, None, None],
    ]


@pytest.mark.parametrize("size", [5, 9, 60])
def test_shapiro_wilk_p_values_are_uniform_for_normal_samples(spark, random, size):
    rows = [(group, x) for group in range(600) for x in random.normal(size=size)]
    p_values = np.sort(
        to_sorted_pandas(
            shapiro_wilk_test(
                create_local_df(spark, rows, "g int, x double"), "x", ["g"]
            ),
            "g",
        ).p_value
    )
    assert np.abs(p_values - np.linspace(0, 1, 600)).max() < 0.07


def test_normality_returns_one_row_per_snapshot_and_station(spark):
    stations = to_sorted_pandas(
        normality_by_station(spark, get_tables_dir("sf0.01")), "station_id"
    )
    assert not stations.duplicated(["snapshot_name", "station_id"]).any()
    assert (
        stations.w_statistic.dropna().between(0, 1).all()
        and stations.p_value.notna().any()
    )


def test_readings_are_cast_to_inferred_types(spark):
    dtypes = dict(typed_readings(spark, get_tables_dir("sf0.001")).dtypes)
    assert (dtypes["obs_date"], dtypes["rainfall_mm"], dtypes["district"]) == (
        "date",
        "double",
        "string",
    )
