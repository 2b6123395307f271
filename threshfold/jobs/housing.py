"""Load home listings and train a price model with an 80% prediction interval."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import collect_single_record, repartition_small_scan
from threshfold.functions.cells import is_finite
from threshfold.functions.losses import BAND_QUANTILES
from threshfold.functions.randomness import DEFAULT_SEED
from threshfold.models.boosting import fit_boosted_trees
from threshfold.models.encoding import fit_encoder
from threshfold.models.trees import TreeSettings
from threshfold.operators.cleaning import conform_to_schema, union_sources
from threshfold.operators.proximity import distance_column, with_nearest_distances
from threshfold.operators.regression import quantile_report, repair_quantiles
from threshfold.operators.splits import random_split
from threshfold.parallel import run_concurrently
from threshfold.scratch import checkpoint
from threshfold.sources.csv import compute_file_fingerprints, read_typed_csv
from threshfold.sources.runs import Run, new_run

LISTING_SCHEMA = """listing_id long, metro string, locality string, latitude double, longitude double, area_sqft int,
                    bedrooms int, bathrooms int, age_years int, floor_no int, total_floors int, property_type string,
                    furnishing string, price_lakh double"""
REQUIRED_COLUMNS = ("listing_id", "latitude", "longitude", "price_lakh")
# Default values, used only when a column is missing from the source entirely.
LISTING_DEFAULTS = {
    "locality": "unknown",
    "area_sqft": 800,
    "bedrooms": 2,
    "bathrooms": 2,
    "age_years": 10,
    "floor_no": 1,
    "total_floors": 7,
    "property_type": "Apartment",
    "furnishing": "Unfurnished",
}
# Fallback distance in kilometres per amenity type, used when a metro has no amenity of that type.
AMENITY_DEFAULTS = {
    "metro_station": 2.0,
    "hospital": 1.5,
    "school": 1.0,
    "park": 0.8,
    "mall": 2.0,
    "bus_stop": 0.4,
    "commercial_hub": 2.5,
}
NUMERIC_FEATURES = (
    "area_sqft",
    "bedrooms",
    "bathrooms",
    "age_years",
    "floor_no",
    "total_floors",
)
CATEGORICAL_FEATURES = ("metro", "locality", "property_type", "furnishing")
PRICE_TREE_SETTINGS = TreeSettings(
    loss="quantile", n_trees=300, learning_rate=0.05, max_depth=4, min_leaf_rows=20
)


def load_listings(
    spark: SparkSession,
    sources: Mapping[str, str],
    output: str,
    multiline: bool | None = None,
) -> Run:
    """Union named CSV sources with varying schemas. Writes ``listings``, and ``files`` with each file's SHA-256.

    A malformed record fails the job. If ``multiline`` is None, files are scanned to detect line breaks within fields.
    """
    source_dfs = {
        name: read_typed_csv(
            spark, path, LISTING_SCHEMA, REQUIRED_COLUMNS, LISTING_DEFAULTS, multiline
        )
        for name, path in sources.items()
    }
    fingerprint_dfs = {
        name: compute_file_fingerprints(spark, path) for name, path in sources.items()
    }
    with new_run(spark, output) as run:
        run.write_tables(
            {
                "listings": lambda: union_sources(source_dfs),
                "files": lambda: union_sources(fingerprint_dfs),
            }
        )
    return run


def with_amenity_distances(listings: DataFrame, amenities: DataFrame) -> DataFrame:
    """Add each listing's distance to the nearest point amenity of each type in the same metro."""
    point_amenities_df = amenities.filter("geometry_type = 'Point'")
    return with_nearest_distances(
        listings,
        point_amenities_df,
        "listing_id",
        "metro",
        "amenity_kind",
        AMENITY_DEFAULTS,
    )


def learn_price_intervals(
    listings: DataFrame,
    amenities: DataFrame,
    output: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Fit models for the 10%, 50% and 90% price quantiles from listing features and amenity distances.

    Writes ``predictions``, ``model`` and ``report.json`` with the test losses and prediction interval metrics.
    """
    spark = listings.sparkSession
    key_cols = ["listing_id"]
    conformed_df = conform_to_schema(
        listings, LISTING_SCHEMA, ["listing_id", "price_lakh"], LISTING_DEFAULTS
    )
    labeled_df = random_split(
        conformed_df.filter(is_finite("price_lakh")), key_cols, test_share, seed=seed
    )
    features_df = checkpoint(
        with_amenity_distances(repartition_small_scan(labeled_df), amenities)
    )
    train_df = features_df.filter("split = 'train'")
    numeric_cols = [
        "latitude",
        "longitude",
        *NUMERIC_FEATURES,
        *map(distance_column, AMENITY_DEFAULTS),
    ]
    encoder = fit_encoder(train_df, numeric_cols, CATEGORICAL_FEATURES)
    quantile_settings = [
        replace(PRICE_TREE_SETTINGS, target=quantile)
        for quantile in BAND_QUANTILES.values()
    ]
    tree_model = fit_boosted_trees(
        encoder.transform(train_df),
        key_cols,
        "price_lakh",
        encoder.category_counts,
        quantile_settings,
        seed,
    )
    model = PipelineModel([encoder, tree_model])
    quantile_cols = [
        F.get("margins", index).alias(name) for index, name in enumerate(BAND_QUANTILES)
    ]
    raw_predictions_df = checkpoint(
        model.transform(features_df).select(
            *key_cols, "price_lakh", "split", *quantile_cols
        )
    )
    with new_run(spark, output) as run:
        tasks = [
            lambda: collect_single_record(
                quantile_report(
                    raw_predictions_df.filter("split = 'test'"), "price_lakh"
                )
            ),
            lambda: run.write_table(
                "predictions", repair_quantiles(raw_predictions_df)
            ),
            lambda: model.save(run.path("model")),
        ]
        test_metrics, *_ = run_concurrently(spark, tasks)
        run.write_report(
            {"settings": {"test_share": test_share, "seed": seed}, "test": test_metrics}
        )
    return run
