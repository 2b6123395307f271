"""Feature engineering queries for passengers, subscribers and housing listings."""

from pyspark.sql import DataFrame, SparkSession

from threshfold.functions.cells import calendar_parts
from threshfold.jobs.features import apply_features, fit_features
from threshfold.jobs.housing import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    with_amenity_distances,
)
from threshfold.models.encoding import fit_encoder, with_polynomial_terms
from threshfold.operators import harmonize
from threshfold.operators.proximity import (
    aggregate_prices_by_area,
    filter_to_region_bounds,
)
from threshfold.scratch import new_scratch_path
from threshfold.sources.tables import read_table

IS_TRAIN = "coalesce(listed_at < TIMESTAMP_NTZ'2024-10-01', false) AS is_train"


def harmonize_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map both liner passenger manifest formats to a common feature schema."""
    return harmonize.build_liner_features(
        read_table(spark, data_dir, "passengers").filter("manifest != 'starship'")
    )


def harmonize_voyagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the starship passenger manifest to the liner feature schema."""
    return harmonize.build_starship_features(
        read_table(spark, data_dir, "passengers").filter("manifest = 'starship'")
    )


def harmonize_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the billing export to typed churn features."""
    features = harmonize.build_subscriber_features(
        read_table(spark, data_dir, "subscribers")
    ).fillna({"tenure": 0})
    return features.withColumnsRenamed(
        {"tenure": "tenure_months", "contract": "contract_type"}
    )


def nearest_amenity_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's distance to the nearest amenity of each type."""
    location_cols = ["metro", "latitude", "longitude"]
    listings = read_table(spark, data_dir, "listings").select(
        "listing_id", *location_cols
    )
    return with_amenity_distances(
        listings, read_table(spark, data_dir, "amenities")
    ).drop(*location_cols)


def locality_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each locality's coordinates and mean price, excluding listings outside their metro's bounds."""
    listings, amenities = (
        read_table(spark, data_dir, name) for name in ("listings", "amenities")
    )
    in_bounds_df = filter_to_region_bounds(listings, amenities, "metro")
    return aggregate_prices_by_area(
        in_bounds_df.fillna({"locality": "unknown"}),
        "price_lakh",
        ["metro", "locality"],
    )


def tabular_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and one-hot encode all listings using an encoder fitted on those listed before October 2024."""
    listings = read_table(spark, data_dir, "listings").selectExpr("*", IS_TRAIN)
    encoder = fit_encoder(
        listings.filter("is_train"), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    return encoder.transform(listings).select(
        "listing_id", "is_train", "scaled", "one_hot"
    )


def polynomial_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's calendar features and scaled second-degree polynomial terms."""
    listings = with_polynomial_terms(
        read_table(spark, data_dir, "listings"), ["area_sqft", "bedrooms", "age_years"]
    )
    calendar_cols = calendar_parts("listed_at", "listed")
    return listings.withColumns(calendar_cols).select(
        "listing_id", *calendar_cols, "terms"
    )


def auto_feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all listings with a saved second-degree transformer fitted only on those listed before October 2024."""
    listings = read_table(spark, data_dir, "listings").selectExpr("*", IS_TRAIN)
    passthrough_cols = ["listing_id", "is_train"]
    fit_run = fit_features(
        listings.filter("is_train"),
        new_scratch_path(spark, "transformer"),
        "price_lakh",
        exclude=passthrough_cols,
    )
    return apply_features(
        listings,
        fit_run.path("model"),
        new_scratch_path(spark, "features"),
        passthrough_cols,
    ).table("features")
