import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_pandas
from threshfold.frames import create_local_df
from threshfold.operators import classification, targeting
from threshfold.operators.sequences import perplexity


def compute_score_counts(spark, rows):
    return classification.count_labels_by_score(
        create_local_df(spark, rows, "g string, y int, p double"), "y", "p", ["g"]
    )


def test_auc_is_null_for_single_class(spark):
    metrics = classification.compute_binary_metrics(
        compute_score_counts(spark, [("m", 0, 0.2), ("m", 0, 1.0)]), ["g"]
    ).first()
    assert (metrics.roc_auc, metrics.average_precision) == (
        None,
        None,
    ) and math.isfinite(metrics.log_loss)


def test_targeting_stops_at_max_cumulative_return(spark):
    customers_df = create_local_df(
        spark, enumerate([0.5, 0.05, 0.4, 0.0]), "id int, gain double"
    )
    expected_value_df = targeting.with_expected_value(
        customers_df, F.col("gain"), F.lit(0.0), F.lit(100)
    )
    policy = to_sorted_pandas(
        targeting.apply_targeting_policy(expected_value_df, "id"), "priority"
    )
    assert policy.id[policy.targeted].tolist() == [
        0,
        2,
    ] and policy.cumulative_return.tolist() == [40, 70, 65, 55]


def test_perplexity_is_capped(spark):
    losses_df = create_local_df(
        spark, [("a", 1.0), ("a", 3.0), ("b", 50.0)], "g string, loss double"
    )
    assert to_sorted_pandas(
        perplexity(losses_df, "loss", ["g"]), "g"
    ).perplexity.tolist() == pytest.approx(np.exp([2, 20]))
