"""Classifier evaluation metrics computed from prediction tables.

Binary metrics take the output of ``count_labels_by_score``, so tied scores are aggregated before the shuffle and
every threshold is exact. Multiclass metrics take a label column and an array of per-class scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threshfold.functions.arrays import argmax, array_sum, log_sum_exp
from threshfold.functions.columns import quoted
from threshfold.operators.joins import join_lookup
from threshfold.operators.ordering import running_totals, with_position
from threshfold.operators.quantiles import (
    bin_index,
    equal_frequency_probabilities,
    compute_exact_quantiles,
)
from threshfold.scratch import checkpoint

PROBABILITY_FLOOR = 1e-15
BASE_BRIER_FLOOR = 1e-12

# With scores in descending order, each negative counts the positives ranked above it plus half of the tied ones.
_AUC_SQL = """try_divide(sum(n_negative * (n_positive_running - n_positive / 2D)),
                     double(sum(n_positive)) * sum(n_negative))"""


def count_labels_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows of class 1 (``n_positive``) and class 0 (``n_negative``) per group and distinct ``score``."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("n_positive"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
    )


def _accumulate_by_descending_score(
    counts: DataFrame, by: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    return running_totals(
        counts, [F.desc("score")], ["n_positive", "n_negative", *extra_columns], by
    )


def compute_roc_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as an inclusive threshold."""
    return _accumulate_by_descending_score(
        counts.withColumn("point", F.lit(1)), by, ["point"]
    ).selectExpr(
        *map(quoted, by),
        "point_running AS point_no",
        "score AS threshold",
        "n_positive_running AS true_positives",
        "n_negative_running AS false_positives",
        "try_divide(n_positive_running, n_positive_total) AS tpr",
        "try_divide(n_negative_running, n_negative_total) AS fpr",
    )


def compute_binary_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC, average precision, log loss, Brier score and Brier skill score."""
    precision_sql = "n_positive_running / (n_positive_running + n_negative_running)"
    log_loss_sql = f"""-n_positive * ln(greatest(score, {PROBABILITY_FLOOR}))
                   - n_negative * ln(greatest(1 - score, {PROBABILITY_FLOOR}))"""
    n_examples_sql = "sum(n_positive + n_negative)"
    metrics = (
        _accumulate_by_descending_score(counts, by)
        .groupBy(*by)
        .agg(
            F.expr(f"{n_examples_sql} AS n_examples"),
            F.expr(f"sum(n_positive) / {n_examples_sql} AS base_rate"),
            F.expr(f"{_AUC_SQL} AS roc_auc"),
            F.expr(
                f"try_divide(sum(n_positive * ({precision_sql})), sum(n_positive)) AS average_precision"
            ),
            F.expr(f"sum({log_loss_sql}) / {n_examples_sql} AS log_loss"),
            brier_score(F.col("score")).alias("brier"),
        )
    )
    brier_skill_sql = f"1 - brier / greatest(base_rate * (1 - base_rate), {BASE_BRIER_FLOOR}) AS brier_skill"
    return metrics.selectExpr("*", brier_skill_sql)


def brier_score(probability: Column) -> Column:
    """Return the mean squared error of ``probability`` as an aggregate over ``count_labels_by_score`` output."""
    squared_errors = (
        F.col("n_positive") * (1 - probability) ** 2
        + F.col("n_negative") * probability**2
    )
    return F.sum(squared_errors) / F.expr("sum(n_positive + n_negative)")


def compute_calibration_curve(
    counts: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in right-closed quantile bins."""
    counts = checkpoint(counts.selectExpr("*", "n_positive + n_negative AS n"))
    with_quantiles = join_lookup(
        counts,
        compute_exact_quantiles(
            counts, "score", equal_frequency_probabilities(bins), by, weight="n"
        ),
        by,
    )
    bin_no = bin_index(F.col("score"), F.col("quantiles"), right_closed=True)
    return with_quantiles.groupBy(*by, bin_no.alias("bin_no")).agg(
        F.expr("sum(n) AS n_examples"),
        F.expr("sum(score * n) / sum(n) AS mean_score"),
        F.expr("sum(n_positive) / sum(n) AS positive_rate"),
    )


def compute_confusion_matrix(
    df: DataFrame, label: str, scores: str, n_classes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``true_class`` and ``predicted_class``, including zero counts."""
    cell_index = (F.col(label) * n_classes + argmax(scores)).cast("int").alias("cell")
    counts = df.groupBy(*by, cell_index).count()
    count_maps = counts.groupBy(*by).agg(
        F.expr("map_from_entries(collect_list(struct(cell, count))) AS counts")
    )
    return count_maps.selectExpr(
        "*", f"explode(sequence(0, {n_classes**2 - 1})) AS cell"
    ).selectExpr(
        *map(quoted, by),
        f"int(cell div {n_classes}) AS true_class",
        f"cell % {n_classes} AS predicted_class",
        "coalesce(try_element_at(counts, cell), 0) AS n_examples",
    )


def compute_multiclass_metrics(
    df: DataFrame,
    label: str,
    scores: str,
    by: Sequence[str] = (),
    logits: bool = False,
    top: int = 3,
) -> DataFrame:
    """Compute accuracy, top-k accuracy, macro precision, recall and F1, and log loss.

    ``scores`` holds probabilities, or logits if ``logits`` is true. Ties resolve to the lower class index. Macro
    averages cover the classes that occur as true or predicted labels, with 0/0 treated as 0.
    """
    true_class = F.col(label).cast("int")
    true_score = F.get(scores, true_class)
    true_rank = F.size(
        F.filter(
            scores,
            lambda score, index: (score > true_score)
            | ((score == true_score) & (index < true_class)),
        )
    )
    loss = (
        log_sum_exp(scores) - true_score
        if logits
        else -F.log(F.greatest(true_score, F.lit(PROBABILITY_FLOOR)))
    )
    confusion_counts = df.groupBy(
        *by, true_class.alias("truth"), argmax(scores).alias("guess")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(true_rank < top).alias("n_top"),
        F.sum(loss).alias("loss"),
    )
    unpivoted = confusion_counts.selectExpr(
        "*", "stack(2, truth, true, guess, false) AS (class, actual)"
    )
    per_class = unpivoted.groupBy(*by, "class").agg(
        F.expr("sum(if(actual, n, 0)) AS n_true"),
        F.expr("sum(if(actual, 0, n)) AS n_guessed"),
        F.expr("sum(if(actual AND truth = guess, n, 0)) AS n_right"),
        F.expr("sum(if(actual, n_top, 0)) AS n_top"),
        F.expr("sum(if(actual, loss, 0)) AS loss"),
    )
    return per_class.groupBy(*by).agg(
        F.expr("sum(n_true) AS n_examples"),
        F.expr("sum(n_right) / sum(n_true) AS accuracy"),
        F.expr(f"sum(n_top) / sum(n_true) AS top{top}_accuracy"),
        F.expr("avg(n_right / greatest(n_guessed, 1)) AS macro_precision"),
        F.expr("avg(n_right / greatest(n_true, 1)) AS macro_recall"),
        F.expr("avg(2 * n_right / (n_true + n_guessed)) AS macro_f1"),
        F.expr("sum(loss) / sum(n_true) AS log_loss"),
    )


def compute_one_vs_rest_auc(
    df: DataFrame, label: str, probabilities: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC of each class, with probabilities rounded to nine decimal places."""
    exploded = df.select(
        *by, label, F.posexplode(probabilities).alias("class_no", "_probability")
    )
    binarized = exploded.withColumns(
        {
            label: (F.col(label) == F.col("class_no")).cast("int"),
            "_probability": F.expr("rint(_probability * 1e9)"),
        }
    )
    group_keys = [*by, "class_no"]
    return (
        _accumulate_by_descending_score(
            count_labels_by_score(binarized, label, "_probability", group_keys),
            group_keys,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
            F.expr(f"{_AUC_SQL} AS auc"),
        )
    )


def with_macro_auc(per_class: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``macro_auc``, the mean AUC over each group's classes, or null if any class has a null AUC."""
    window = Window.partitionBy(*by)
    all_defined = F.count("auc").over(window) == F.count("*").over(window)
    return per_class.withColumn(
        "macro_auc", F.when(all_defined, F.avg("auc").over(window))
    )


def rank_models(metrics: DataFrame, name: str) -> DataFrame:
    """Add a 1-based ``model_rank``, ordered by descending accuracy, then descending macro F1, then ``name``."""
    # Round F1 because floating-point summation order can make equal values differ in their last bits.
    ranked = with_position(
        metrics, [F.desc("accuracy"), F.round("macro_f1", 12).desc(), name]
    )
    return ranked.selectExpr("*", "int(position + 1) AS model_rank").drop(
        "position", "group_size"
    )


def compute_model_agreement(
    df: DataFrame, example: str, model: str, scores: str
) -> DataFrame:
    """Compute agreement metrics for each pair of models over the examples that both have scored.

    ``df`` has one row per example and model, so the rows per self-join key are bounded by the number of models.
    """
    predictions = df.select(example, model, scores, argmax(scores).alias("_label"))
    left, right = (
        predictions.toDF(example, f"model_{side}", f"scores_{side}", f"label_{side}")
        for side in "ab"
    )
    paired = left.join(right, example).filter("model_a < model_b")
    score_diffs = paired.selectExpr(
        "*", "zip_with(scores_a, scores_b, (a, b) -> abs(a - b)) AS gaps"
    )
    pair_metrics = score_diffs.groupBy("model_a", "model_b").agg(
        F.expr("count(*) AS n_shared"),
        F.expr("avg(double(label_a = label_b)) AS label_agreement"),
        F.expr("max(array_max(gaps)) AS max_abs_diff"),
        (F.sum(array_sum("gaps")) / F.sum(F.size("gaps"))).alias("mean_abs_diff"),
    )
    model_counts = predictions.groupBy(model).count()
    with_counts = pair_metrics.join(
        model_counts.toDF("model_a", "n_a"), "model_a"
    ).join(model_counts.toDF("model_b", "n_b"), "model_b")
    return with_counts.selectExpr(
        "model_a",
        "model_b",
        "n_shared",
        "n_a - n_shared AS n_only_a",
        "n_b - n_shared AS n_only_b",
        "label_agreement",
        "max_abs_diff",
        "mean_abs_diff",
    )
