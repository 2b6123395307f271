"""Test that streaming jobs match their batch equivalents across restarts, duplicates and late-arriving rows."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, collect_rows, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.jobs.experiments import EXPERIMENT_KEYS, EXPOSURE_SCHEMA
from threshfold.operators.experiments import get_current_decisions
from threshfold.plans.experiments import WEEKLY_PEEK_SCHEDULE, ab_sequential_peeks
from threshfold.sources.tables import read_table
from threshfold.streaming.drift import monitor_drift, read_monthly_drift
from threshfold.streaming.experiments import monitor_experiments, read_decisions


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "output")


def test_streaming_decisions_match_batch_replay(spark, folders):
    source, output = folders
    exposures_df = read_table(spark, get_tables_dir("sf0.01"), "exposures")
    for batch_filter in ("exposed_at >= '2024-03-15'", "exposed_at < '2024-03-25'"):
        exposures_df.filter(batch_filter).write.parquet(source, mode="append")
        monitor_experiments(
            spark, source, output, WEEKLY_PEEK_SCHEDULE.start
        ).awaitTermination()
    expected_df = get_current_decisions(
        ab_sequential_peeks(spark, get_tables_dir("sf0.01")), EXPERIMENT_KEYS
    )
    assert_same_rows(
        collect_rows(read_decisions(spark, output)), collect_rows(expected_df)
    )


def test_peek_is_evaluated_once_any_experiment_reaches_its_last_day(spark, folders):
    source, output = folders

    def make_exposures(experiment_id, effect, user_ids):
        assignments = [(user_id, user_id % 2, user_id // 2 % 2) for user_id in user_ids]
        arm_names = ("control", "treatment_1")
        exposed_at = datetime(2024, 3, 5)
        return [
            (
                user_id,
                experiment_id,
                arm_names[arm],
                None,
                noise + arm * effect,
                exposed_at,
            )
            for user_id, arm, noise in assignments
        ]

    def process_batch(rows):
        create_local_df(spark, rows, EXPOSURE_SCHEMA).write.parquet(
            source, mode="append"
        )
        monitor_experiments(spark, source, output, "2024-03-04").awaitTermination()
        return sorted(
            read_decisions(spark, output)
            .select("experiment_id", "peek_no", "decision")
            .collect()
        )

    before_first_peek_row = (1, 3, "control", None, 1.0, datetime(2024, 3, 9, 23, 59))
    nan_metric_row = (2, 3, "control", None, math.nan, datetime(2024, 5, 1))
    assert (
        process_batch(
            [
                *make_exposures(1, 0.0, range(4)),
                *make_exposures(2, 0.0, range(4)),
                before_first_peek_row,
                nan_metric_row,
            ]
        )
        == []
    )
    before_final_peek_row = (3, 3, "control", None, 1.0, datetime(2024, 4, 6, 23, 59))
    assert process_batch([before_final_peek_row]) == [
        (1, 4, "continue"),
        (2, 4, "continue"),
    ]
    final_peek_row = (4, 3, "control", None, 1.0, datetime(2024, 4, 7))
    late_rows = make_exposures(2, 9.0, range(4, 200))
    assert process_batch([final_peek_row, *late_rows]) == [
        (1, 5, "stop_for_futility"),
        (2, 1, "stop_for_effect"),
    ]


def test_drift_monitor_keeps_initial_baseline_and_counts_late_rows(spark, folders):
    source, output = folders
    schema = "day string, rain string, snow string"
    baseline_df = create_local_df(
        spark, [(None, str(x), "NA") for x in (1, 2, 3, 4)], schema
    )
    batches = [
        [("2024-02-01", "1", "5"), ("2024/03/09", "9", None)],
        [("2024-02-28", " 4", None), ("2024-02-30", "4", None)],
    ]
    for batch, reference_df in zip(batches, (baseline_df, baseline_df.limit(0))):
        create_local_df(spark, batch, schema).write.parquet(source, mode="append")
        monitor_drift(
            reference_df, source, output, "day", ["rain", "snow"], bins=2
        ).awaitTermination()
    expected_psi = 0.5 * math.log(2) + (1e-6 - 0.5) * math.log(2e-6)
    assert sorted(read_monthly_drift(spark, output).collect()) == [
        (date(2024, 2, 1), "rain", 2, 0, "no_drift"),
        (date(2024, 2, 1), "snow", 1, 0, "no_drift"),
        (date(2024, 3, 1), "rain", 1, pytest.approx(expected_psi), "severe_drift"),
    ]
