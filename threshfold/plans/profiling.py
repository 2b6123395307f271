"""Data profiling and drift detection queries over the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import repartition_small_scan
from threshfold.functions.cells import clean_cell, parse_number
from threshfold.jobs.housing import NUMERIC_FEATURES
from threshfold.jobs.snapshots import compare_snapshots, profile_table
from threshfold.operators import drift, profiling
from threshfold.operators.cleaning import clean_cells, with_missing_flags, union_sources
from threshfold.operators.harmonize import PRICE_COLUMNS
from threshfold.operators.normality import shapiro_wilk_test
from threshfold.operators.quantiles import unpivot_numeric_columns
from threshfold.scratch import new_scratch_path
from threshfold.sources.tables import read_table

SNAPSHOT_KEY = ["snapshot_name"]
MEASUREMENTS = ("rainfall_mm", "temperature_c", "humidity_pct")
READING_CATEGORICAL_COLUMNS = (
    "district",
    "state_name",
    "season",
    "station_id",
    "is_coastal",
    "remarks",
    "recorded_by",
)
LISTING_NUMERIC_COLUMNS = (*NUMERIC_FEATURES, "price_lakh")


def snapshot_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in each weather snapshot and profile its values."""
    readings = repartition_small_scan(read_table(spark, data_dir, "station_readings"))
    return profile_table(
        readings, new_scratch_path(spark, "profile"), SNAPSHOT_KEY
    ).table("columns")


def snapshot_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's drift between the baseline and current weather snapshots."""
    readings = read_table(spark, data_dir, "station_readings")
    snapshots = [
        readings.filter(F.col("snapshot_name") == name).drop("snapshot_name")
        for name in ("current", "baseline")
    ]
    return compare_snapshots(*snapshots, new_scratch_path(spark, "drift")).table(
        "drift"
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, duplicate rows and missing values in each weather snapshot."""
    cleaned_df = clean_cells(
        read_table(spark, data_dir, "station_readings"), SNAPSHOT_KEY
    )
    return profiling.table_totals(profiling.count_copies(cleaned_df), SNAPSHOT_KEY)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column in each weather snapshot."""
    readings = read_table(spark, data_dir, "station_readings").select(
        *SNAPSHOT_KEY, *READING_CATEGORICAL_COLUMNS
    )
    return profiling.top_values(
        profiling.value_counts(clean_cells(readings, SNAPSHOT_KEY), SNAPSHOT_KEY),
        SNAPSHOT_KEY,
    )


def daily_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weather readings per snapshot and calendar day."""
    counts = profiling.daily_counts(
        read_table(spark, data_dir, "station_readings"), "obs_date", SNAPSHOT_KEY
    )
    return counts.withColumnRenamed("day", "obs_day")


def normality_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Shapiro-Wilk normality test on each station's temperatures in each snapshot."""
    readings = read_table(spark, data_dir, "station_readings").select(
        *SNAPSHOT_KEY,
        clean_cell("station_id").alias("station_id"),
        parse_number("temperature_c").alias("temperature")
    )
    return shapiro_wilk_test(
        readings.filter("station_id IS NOT NULL"),
        "temperature",
        [*SNAPSHOT_KEY, "station_id"],
    )


def ks_drift_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test between the snapshots for each district and measurement."""
    readings = read_table(spark, data_dir, "station_readings").filter(
        "snapshot_name IN ('baseline', 'current')"
    )
    parsed_df = readings.withColumns(
        {"district": clean_cell("district")}
        | {c: parse_number(c) for c in MEASUREMENTS}
    )
    unpivoted_df = unpivot_numeric_columns(
        parsed_df.filter("district IS NOT NULL"),
        MEASUREMENTS,
        [*SNAPSHOT_KEY, "district"],
    )
    group_cols = ["district", "column_name"]
    counts = drift.compute_paired_counts(
        unpivoted_df, F.col("value"), F.col("snapshot_name") == "current", group_cols
    )
    return drift.kolmogorov_smirnov_test(
        drift.with_cumulative_distributions(counts, group_cols), group_cols
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and quantiles of the listings' numeric columns."""
    return profiling.numeric_summary(
        read_table(spark, data_dir, "listings"), LISTING_NUMERIC_COLUMNS
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximate profile of the price bar columns using sketches."""
    return profiling.sketch_summary(
        read_table(spark, data_dir, "price_bars"), [*PRICE_COLUMNS, "volume"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete correlations of the listings' numeric columns."""
    return profiling.correlations(
        read_table(spark, data_dir, "listings"),
        ["latitude", "longitude", *LISTING_NUMERIC_COLUMNS],
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each of the listings' numeric columns."""
    return profiling.histograms(
        read_table(spark, data_dir, "listings"), LISTING_NUMERIC_COLUMNS
    )


def missingness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the missing values in each listing."""
    location_cols = ["metro", "locality", "latitude", "longitude"]
    columns = [
        *location_cols,
        *NUMERIC_FEATURES,
        "property_type",
        "furnishing",
        "price_lakh",
        "listed_at",
    ]
    return with_missing_flags(
        read_table(spark, data_dir, "listings"), ["listing_id"], columns
    )


def model_role_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the modelling role of every column in the listings and subscribers tables."""
    roles = {
        name: profiling.model_roles(read_table(spark, data_dir, name))
        for name in ("listings", "subscribers")
    }
    return union_sources(roles, "table_name").select(
        "table_name", *roles["listings"].columns
    )


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the weather readings and cast numeric and date columns to their inferred types."""
    return profiling.coerce_types(
        clean_cells(
            repartition_small_scan(read_table(spark, data_dir, "station_readings")),
            SNAPSHOT_KEY,
        )
    )


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shape and content fingerprint of each training table, to be recorded with a model."""
    table_names = ("listings", "passengers", "specimens", "subscribers")
    fingerprints = {
        name: profiling.fingerprint(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_sources(fingerprints, "table_name").select(
        "table_name", "n_rows", "n_columns", "fingerprint"
    )
