"""Uplift-based customer targeting for retention offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.operators.ordering import running_totals

OFFER_COST = 10.0
# The offer reduces the monthly charge to this fraction of the original.
OFFER_PRICE_FACTOR = 0.9


def with_expected_value(
    df: DataFrame,
    p_untreated: Column,
    p_treated: Column,
    value: Column,
    offer_cost: float = OFFER_COST,
) -> DataFrame:
    """Add the offer's ``uplift`` (reduction in churn probability) and its ``expected_value`` net of cost."""
    uplift = p_untreated - p_treated
    return df.withColumns(
        {"uplift": uplift, "expected_value": uplift * value - offer_cost}
    )


def apply_targeting_policy(scored_df: DataFrame, key: str) -> DataFrame:
    """Rank customers by descending expected value, adding ``priority``, ``cumulative_return`` and ``targeted``.

    The cumulative return peaks at the last customer with a positive expected value, so exactly the customers
    with positive values are targeted.
    """
    prepared_df = scored_df.selectExpr(
        "*", "1 AS _customer", "round(expected_value, 9) AS _worth"
    )
    ranked_df = running_totals(
        prepared_df, [F.desc("_worth"), key], ["_customer", "expected_value"]
    )
    return ranked_df.select(
        *scored_df.columns,
        F.col("_customer_running").alias("priority"),
        F.col("expected_value_running").alias("cumulative_return"),
        F.expr("expected_value > 0 AS targeted"),
    )
