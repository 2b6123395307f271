"""Train churn models on a billing export and select subscribers for a retention campaign."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.frames import collect_single_record, collect_records
from threshfold.functions.cells import parse_boolean_flag
from threshfold.functions.randomness import DEFAULT_SEED
from threshfold.models.base import save_and_reload
from threshfold.models.classifiers import (
    Forest,
    Logistic,
    Problem,
    fit_classifier,
    fit_classifiers,
)
from threshfold.models.cox import fit_cox
from threshfold.operators.classification import (
    compute_binary_metrics,
    count_labels_by_score,
)
from threshfold.operators.cleaning import union_sources
from threshfold.operators.harmonize import (
    SUBSCRIBER_CATEGORICAL_COLUMNS,
    SUBSCRIBER_NUMERIC_COLUMNS,
    build_subscriber_features,
)
from threshfold.operators.splits import random_split
from threshfold.operators.survival import (
    compute_concordance_index,
    kaplan_meier,
    summarize_lifetimes,
)
from threshfold.operators.targeting import (
    OFFER_COST,
    OFFER_PRICE_FACTOR,
    with_expected_value,
)
from threshfold.parallel import run_concurrently
from threshfold.scratch import checkpoint
from threshfold.sources.runs import Run, new_run

_ID_COLUMN = "subscriber_id"


def _build_churn_problem(seed: int = DEFAULT_SEED) -> Problem:
    """Define the churn classification problem, excluding tenure and total charges to avoid target leakage."""
    return Problem(
        [_ID_COLUMN],
        "churned",
        2,
        SUBSCRIBER_NUMERIC_COLUMNS,
        SUBSCRIBER_CATEGORICAL_COLUMNS,
        seed=seed,
    )


def fit_churn_model(subscribers: DataFrame, output: str, c: float = 1.0) -> Run:
    """Fit a logistic churn model to convergence on all rows. Writes ``model``, and ``scores`` from the reloaded model."""
    spark = subscribers.sparkSession
    labeled_df = subscribers.withColumn("churned", parse_boolean_flag("churn"))
    model = fit_classifier(labeled_df, _build_churn_problem(), Logistic(c))
    with new_run(spark, output) as run:
        scored_df = save_and_reload(spark, model, run.path("model")).transform(
            labeled_df
        )
        run.write_table(
            "scores",
            scored_df.selectExpr(_ID_COLUMN, "churned", "probabilities[1] AS p_churn"),
        )
    return run


def plan_retention_campaign(
    subscribers: DataFrame,
    output: str,
    test_share: float = 0.2,
    offer_cost: float = OFFER_COST,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Fit churn and survival models, and target test subscribers for whom a discount has positive expected value.

    Writes ``campaign``, the best classifier as ``model``, the training set's ``survival_curve`` and
    ``report.json``, which includes the hazard coefficients.
    """
    spark = subscribers.sparkSession
    features_df = checkpoint(
        random_split(
            build_subscriber_features(subscribers),
            [_ID_COLUMN],
            test_share,
            strata=["churned"],
            seed=seed,
        )
    )
    lifetimes_df = features_df.filter("tenure >= 0").selectExpr(
        "*", "tenure AS duration", "churned AS event"
    )
    train_df = lifetimes_df.filter("split = 'train'")
    test_df = lifetimes_df.filter("split = 'test'")
    with new_run(spark, output) as run:
        tasks = [
            lambda: _run_retention_campaign(run, features_df, offer_cost, seed),
            lambda: _fit_hazard_model(train_df, test_df),
            lambda: collect_single_record(summarize_lifetimes(train_df)),
            lambda: run.write_table("survival_curve", kaplan_meier(train_df)),
        ]
        campaign_report, hazard_report, lifetime_summary, _ = run_concurrently(
            spark, tasks
        )
        settings = {"test_share": test_share, "offer_cost": offer_cost, "seed": seed}
        run.write_report(
            {
                "settings": settings,
                **campaign_report,
                "lifetime": lifetime_summary,
                "hazards": hazard_report,
            }
        )
    return run


def _run_retention_campaign(
    run: Run, features_df: DataFrame, offer_cost: float, seed: int
) -> dict[str, Any]:
    estimators = {
        "logistic": Logistic(),
        "forest": Forest(n_trees=200, max_depth=10, min_leaf_rows=5),
    }
    models = fit_classifiers(
        features_df.filter("split = 'train'"), _build_churn_problem(seed), estimators
    )

    def with_churn_probability(
        df: DataFrame, model_name: str, output_col: str
    ) -> DataFrame:
        return (
            models[model_name]
            .transform(df)
            .select(*df.columns, F.get("probabilities", 1).alias(output_col))
        )

    test_df = features_df.filter("split = 'test'")
    metrics = _compute_test_metrics(
        union_sources(
            {name: with_churn_probability(test_df, name, "p") for name in models},
            "model_name",
        )
    )
    best_model_name = max(
        models, key=lambda name: metrics.get(name, {}).get("roc_auc") or 0
    )
    models[best_model_name].save(run.path("model"))
    offer_price = F.col("monthly_charges") * OFFER_PRICE_FACTOR
    discounted_df = with_churn_probability(
        features_df, best_model_name, "p_churn"
    ).withColumn("monthly_charges", offer_price)
    scored_df = with_churn_probability(discounted_df, best_model_name, "p_offer")
    expected_value_df = with_expected_value(
        scored_df,
        F.col("p_churn"),
        F.col("p_offer"),
        F.col("total_charges"),
        offer_cost,
    )
    campaign_df = expected_value_df.selectExpr(
        _ID_COLUMN,
        "churned",
        "total_charges AS lifetime_value",
        "split",
        f"'{best_model_name}' AS model_name",
        "p_churn",
        "p_offer",
        "expected_value",
        "split = 'test' AND expected_value > 0 AS targeted",
    )
    targeted_df = run.write_table("campaign", campaign_df).filter("targeted")
    totals_df = targeted_df.selectExpr(
        "count(*) AS n_targeted", "nvl(sum(expected_value), 0) AS expected_return"
    )
    return {
        "classifiers": metrics,
        "best": best_model_name,
        "targeting": collect_single_record(totals_df),
    }


def _compute_test_metrics(scored_df: DataFrame) -> dict[str, dict[str, Any]]:
    counts_df = checkpoint(
        count_labels_by_score(scored_df, "churned", "p", ["model_name"])
    )
    threshold_metrics_df = counts_df.groupBy("model_name").agg(
        F.expr(
            "sum(if(score > 0.5, n_positive, n_negative)) / sum(n_positive + n_negative) AS accuracy"
        ),
        F.expr(
            "2 * sum(if(score > 0.5, n_positive, 0))"
            " / greatest(sum(n_positive + if(score > 0.5, n_positive + n_negative, 0)), 1) AS f1"
        ),
    )
    metrics_df = compute_binary_metrics(counts_df, ["model_name"]).join(
        threshold_metrics_df, "model_name"
    )
    return {row.pop("model_name"): row for row in collect_records(metrics_df)}


def _fit_hazard_model(train_df: DataFrame, test_df: DataFrame) -> dict[str, Any]:
    model = fit_cox(
        train_df, SUBSCRIBER_NUMERIC_COLUMNS, SUBSCRIBER_CATEGORICAL_COLUMNS
    )
    c_index = collect_single_record(
        compute_concordance_index(model.transform(test_df), "partial_hazard")
    )["c_index"]
    return {"coefficients": model.coefficients, "test_concordance": c_index}
