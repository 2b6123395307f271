import math

import numpy as np
import pytest

from tests.support import get_tables_dir
from threshfold.frames import create_local_df
from threshfold.jobs.experiments import report_experiments
from threshfold.operators import experiments
from threshfold.sources.tables import read_table


def make_experiment_arms(spark, **samples):
    rows = [
        (name, variant, float(x))
        for name, arms in samples.items()
        for variant, outcomes in zip(("control", "treatment_1"), arms)
        for x in outcomes
    ]
    invalid_rows = [
        (name, variant, x)
        for name in samples
        for variant, x in ((None, 1.0), ("control", math.nan))
    ]
    return experiments.with_treatment_flag(
        create_local_df(
            spark, rows + invalid_rows, "e string, variant_name string, outcome double"
        )
    )


def reference_student_tail(t, dof):
    angle = np.linspace(0, np.pi / 2, 2_000_001)
    density = np.cos(angle) ** (dof - 1)
    return density[angle >= np.arctan(abs(t) / np.sqrt(dof))].sum() / density.sum()


def test_significance_tests_match_direct_computation(spark, random, many_bands):
    control = random.poisson(1.0, 80)
    treated = random.poisson(1.6, 55)
    results_df = experiments.run_significance_tests(
        make_experiment_arms(spark, a=(control, treated)), ["e"]
    )
    results = {row.test_name: row for row in results_df.collect()}

    squared_std_errors = np.array([control.var(ddof=1) / 80, treated.var(ddof=1) / 55])
    t = (treated.mean() - control.mean()) / math.sqrt(squared_std_errors.sum())
    assert results["welch_ttest"].statistic == pytest.approx(t)
    dof = squared_std_errors.sum() ** 2 / (squared_std_errors**2 @ [1 / 79, 1 / 54])
    assert results["welch_ttest"].p_value == pytest.approx(
        reference_student_tail(t, dof), rel=1e-4
    )
    assert results["welch_ttest"].ci_upper - results[
        "welch_ttest"
    ].effect == pytest.approx(1.96 * math.sqrt(squared_std_errors.sum()))

    observed_counts = np.array(
        [[np.sum(x > 0), np.sum(x <= 0)] for x in (control, treated)]
    )
    expected_counts = (
        np.outer(observed_counts.sum(axis=1), observed_counts.sum(axis=0)) / 135
    )
    chi2 = np.sum((observed_counts - expected_counts) ** 2 / expected_counts)
    assert results["chi_square"][4:6] == pytest.approx(
        (chi2, math.erfc(math.sqrt(chi2 / 2)))
    )

    u = np.sum(np.sign(treated[:, None] - control) + 1) / 2
    tie_counts = np.bincount(np.concatenate([control, treated]))
    u_std = math.sqrt(
        80 * 55 / 12 * (136 - np.sum(tie_counts**3 - tie_counts) / (135 * 134))
    )
    assert results["mann_whitney"][4:6] == pytest.approx(
        (u, math.erfc((abs(u - 2200) - 0.5) / u_std / math.sqrt(2)))
    )


def test_undefined_statistics_are_null_and_undersized_experiments_are_excluded(spark):
    rows = experiments.run_significance_tests(
        make_experiment_arms(spark, flat=([0, 0], [0, 0, 0]), tiny=([1], [0, 1])), ["e"]
    ).collect()
    assert [(row.e, row.statistic, row.p_value, row.significant) for row in rows] == [
        ("flat", None, None, False)
    ] * 3


def test_treatment_flag_filters_to_control_and_selected_variant(spark):
    exposures_df = create_local_df(
        spark,
        [("control", 0.0), ("a", 1.0), ("b", 2.0)],
        "variant_name string, outcome double",
    )
    assert experiments.with_treatment_flag(exposures_df, treatment="b").collect() == [
        ("control", 0, False),
        ("b", 2, True),
    ]


def test_beta_posteriors_and_superiority_probability(spark):
    arms_df = make_experiment_arms(
        spark,
        big=([1] * 50 + [0] * 950, [1] * 80 + [0] * 920),
        small=([0], [1]),
        lone=([1], []),
    )
    big, small = sorted(
        experiments.with_superiority_probability(
            experiments.compute_beta_posteriors(arms_df, ["e"])
        ).collect()
    )
    assert big[1:5] == (51, 951, 81, 921) and big.p_superior > 0.99
    assert (big.credible_lower, big.credible_upper) == pytest.approx(
        (0.0084, 0.0517), abs=5e-4
    )
    assert small.p_superior == pytest.approx(5 / 6, abs=0.005)


def test_report_includes_all_analyses_per_experiment(spark, tmp_path):
    run = report_experiments(
        read_table(spark, get_tables_dir("sf0.01"), "exposures"), str(tmp_path)
    )
    documents = (
        spark.read.json(run.path("experiments")).filter("tests IS NOT NULL").collect()
    )
    assert documents and all(
        len(d.tests) == 3 and d.adjusted and d.sequential and d.bayesian
        for d in documents
    )
    assert run.report()["settings"]["start"] == "2024-03-04"
