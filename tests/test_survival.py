import numpy as np
import pytest

from tests.support import to_sorted_pandas
from threshfold.frames import create_local_df
from threshfold.models import cox
from threshfold.operators import survival


def efron_objective(beta, x, duration, event):
    hazard = np.exp(x @ beta)
    log_likelihood = (x @ beta) @ event
    for time in np.unique(duration[event == 1]):
        event_mask = (duration == time) & (event == 1)
        fractions = np.arange(event_mask.sum()) / event_mask.sum()
        log_likelihood -= np.log(
            hazard[duration >= time].sum() - fractions * hazard[event_mask].sum()
        ).sum()
    return log_likelihood / len(x) - 0.05 * np.sum((beta * x.std(axis=0, ddof=1)) ** 2)


@pytest.mark.parametrize("borders", [1024, 3])
def test_cox_fit_maximises_penalised_likelihood(spark, random, borders):
    charge = random.normal(50, 10, 300)
    plan = random.choice(["a", "b", "c", None], 300)
    duration = np.ceil(
        random.exponential(8 * np.exp(-0.04 * (charge - 50) + (plan == "b")))
    ).astype(int)
    event = (random.random(300) < 0.7).astype(int)
    rows = zip(duration.tolist(), event.tolist(), charge, [1.0] * 300, plan)
    df = create_local_df(
        spark, rows, "duration int, event int, charge double, flat double, plan string"
    )
    model = cox.fit_cox(df, ["charge", "flat"], ["plan"], borders=borders)
    assert list(model.coefficients) == ["charge", "plan_b", "plan_c"]
    beta = np.array(list(model.coefficients.values()))
    x = np.column_stack([charge, plan == "b", plan == "c"])
    for delta in 1e-6 * np.eye(3):
        loglik_plus, loglik_minus = (
            efron_objective(beta + sign * delta, x, duration, event) for sign in (1, -1)
        )
        assert (loglik_plus - loglik_minus) / 2e-6 == pytest.approx(0, abs=1e-7)
    assert (
        survival.compute_concordance_index(model.transform(df), "partial_hazard")
        .first()
        .c_index
        > 0.6
    )


def test_quadrature_for_large_tie_groups_matches_exact_sum():
    fractions, weights = cox._compute_tie_fractions(3_000_000)
    exact_fractions = np.arange(3_000_000) / 3_000_000
    for power in (1, 2):
        assert weights @ (1 - fractions) ** -power == pytest.approx(
            np.sum((1 - exact_fractions) ** -power), rel=1e-10
        )


def test_cox_fit_rejects_duration_as_covariate(spark):
    with pytest.raises(ValueError):
        cox.fit_cox(spark.range(1), ["duration"])


def test_concordance_counts_match_brute_force(spark, random, any_bands):
    duration = random.integers(0, 60, 200) / 2
    event = random.integers(0, 2, 200)
    risk = random.integers(0, 12, 200)
    df = create_local_df(
        spark,
        zip(duration, event.tolist(), risk.tolist()),
        "duration double, event int, risk int",
    )
    survives_longer = (duration > duration[:, None]) | (
        duration == duration[:, None]
    ) & (event == 0)
    risk_diffs = (risk[:, None] - risk)[survives_longer & (event[:, None] == 1)]
    assert survival.compute_concordance_index(df, "risk").first()[:3] == (
        len(risk_diffs),
        np.sum(risk_diffs > 0),
        np.sum(risk_diffs == 0),
    )
    assert survival.compute_concordance_index(
        df.where("event = 0"), "risk"
    ).first() == (0, 0, 0, None)


def test_kaplan_meier_handles_survival_of_exactly_half_and_zero(spark, any_bands):
    df = create_local_df(
        spark, [(0, 0), *[(t, 1) for t in range(1, 7)]], "duration int, event int"
    )
    curve = to_sorted_pandas(survival.kaplan_meier(df), "duration")
    np.testing.assert_allclose(curve.survival, np.arange(6, -1, -1) / 6)
    assert (
        curve.ci_lower.iloc[[0, -1]].tolist()
        == curve.ci_upper.iloc[[0, -1]].tolist()
        == [1, 0]
    )
    summary = survival.summarize_lifetimes(df).first()
    assert (
        summary.median,
        summary.trapezoid_mean,
        summary.restricted_mean,
    ) == pytest.approx((3, 3, 3.5))
