"""Dataset splitting, batching and preview sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from threshfold.functions.cells import is_finite, parse_boolean_flag
from threshfold.operators import splits
from threshfold.operators.cleaning import union_sources
from threshfold.sources.tables import read_table


def read_user_interactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated interactions with a non-null ``user_id``, selecting the ID columns and ``columns``."""
    interactions = read_table(spark, data_dir, "interactions").filter(
        "user_id IS NOT NULL"
    )
    return interactions.select(
        "interaction_id", "user_id", "item_id", *columns
    ).distinct()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split subscribers 70/15/15, stratified by churn label with exact proportions in each stratum."""
    labels = read_table(spark, data_dir, "subscribers").select(
        "subscriber_id", parse_boolean_flag("churn").alias("churned")
    )
    return splits.random_split(
        labels, ["subscriber_id"], 0.15, 0.15, strata=["churned"]
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all interactions 80/10/10 by event time."""
    order_cols = ["event_time", "interaction_id"]
    interactions = (
        read_table(spark, data_dir, "interactions").select(*order_cols).distinct()
    )
    return splits.ordered_split(interactions, order_cols).drop("event_time")


def leave_last_out_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's last interaction for testing and the second-to-last for validation."""
    interactions = read_user_interactions(spark, data_dir, "event_time")
    split_df = splits.leave_last_out(
        interactions, "user_id", "event_time", "interaction_id"
    )
    return split_df.select("interaction_id", "user_id", "item_id", "split")


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign user interactions to deterministically shuffled batches of 256."""
    return splits.assign_shuffled_batches(
        read_user_interactions(spark, data_dir), ["interaction_id"]
    )


def preview_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-N, evenly spaced and random samples of the priced listings, for tables and charts."""
    listings = (
        read_table(spark, data_dir, "listings")
        .select("listing_id", "price_lakh")
        .filter(is_finite("price_lakh"))
    )
    samples = {
        "first": splits.take_first_rows(listings, ["listing_id"], 5),
        "spaced": splits.sample_evenly_spaced_rows(
            listings, ["price_lakh", "listing_id"], 60
        ),
        "random": splits.sample_random_rows(listings, ["listing_id"], 1500),
    }
    return union_sources(samples, "sample_kind").select(
        "sample_kind", "sample_no", *listings.columns
    )
