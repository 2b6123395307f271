"""Normalize passenger manifests, billing exports and price bars to the schemas that the other operators expect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threshfold.functions.cells import (
    SPACE,
    WORD_CHARACTER,
    finite_or_zero,
    to_indicator,
    is_finite,
    map_values,
    nan_to_null,
    parse_number,
    strip_space,
    parse_boolean_flag,
)
from threshfold.operators.cleaning import get_latest_per_key
from threshfold.operators.joins import join_lookup

PASSENGER_NUMERIC_COLUMNS = (
    "age",
    "fare",
    "sibsp",
    "parch",
    "family_size",
    "fare_per_person",
)
PASSENGER_CATEGORICAL_COLUMNS = (
    "sex",
    "pclass",
    "embarked",
    "deck",
    "title",
    "alone",
    "is_child",
    "is_elderly",
)
ADULT_AGE, ELDERLY_AGE = 18, 60
TITLES = ("Mr", "Mrs", "Miss", "Ms", "Dr", "Master", "Rev")
SPENDING_COLUMNS = ("room_service", "food_court", "shopping_mall", "spa", "vr_deck")
# Maps alternative snake_case headers in passenger manifests to their canonical column names.
COLUMN_ALIASES = {
    "name": "full_name",
    "sib_sp": "sibsp",
    "siblings_spouses_aboard": "sibsp",
    "parents_children_aboard": "parch",
}

SUBSCRIBER_NUMERIC_COLUMNS = ("monthly_charges", "senior_citizen")
SUBSCRIBER_CATEGORICAL_COLUMNS = (
    "contract",
    "internet_service",
    "payment_method",
    "gender",
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_KEY = ("symbol", "trade_date")


def with_titles(df: DataFrame, name_col: str, layout_col: str) -> DataFrame:
    """Add ``title``, parsed from names formatted as "Last, Title. First".

    Layouts in which no name has that format are parsed as "Title. First" instead.
    """
    title_after_comma = _extract_first_match(name_col, rf",{SPACE}*+([^.]+)\.")
    leading_title = _extract_first_match(name_col, rf"\A({WORD_CHARACTER}+)\.")
    name_formats = df.groupBy(layout_col).agg(
        F.bool_or(title_after_comma.isNotNull()).alias("_surname_first")
    )
    title = F.when(F.col("_surname_first"), strip_space(title_after_comma)).otherwise(
        leading_title
    )
    return (
        join_lookup(df, name_formats, [layout_col])
        .withColumn("title", F.coalesce(title, F.lit("Unknown")))
        .drop("_surname_first")
    )


def _extract_first_match(column: str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(column, pattern, 1), F.lit(""))


def build_liner_features(passengers: DataFrame) -> DataFrame:
    """Map ocean liner manifests to the common passenger schema.

    The ``liner_short`` manifest has no embarkation port, so the port is imputed from passenger class.
    """
    filled = passengers.withColumnsRenamed(COLUMN_ALIASES).fillna(
        {"sibsp": 0, "parch": 0, "pclass": 3}
    )
    port = map_values("pclass", {1: "C", 2: "S", 3: "Q"}, "S")
    if "embarked" in filled.columns:
        port = F.when(F.col("manifest") == "liner_short", port).otherwise(
            F.coalesce("embarked", F.lit("S"))
        )
    mapped = with_titles(filled, "full_name", "manifest").withColumns(
        {
            "fare": nan_to_null("fare"),
            "sex": map_values(
                "sex", {"f": "female", "female": "female"}, "male", fold_case=True
            ),
            "embarked": port,
            "deck": map_values("pclass", {1: "A", 2: "D"}, "F"),
        }
    )
    return _with_family_and_age_features(mapped)


def build_starship_features(passengers: DataFrame) -> DataFrame:
    """Map starship manifests to the common passenger schema.

    Fare is derived from total spending, class from deck, and embarkation port from home planet.
    """
    deck = F.expr(
        r"CASE WHEN cabin IS NULL THEN 'U' WHEN cabin RLIKE r'\A\p{L}' THEN left(cabin, 1) ELSE 'F' END"
    )
    title = _extract_first_match(
        "full_name", f"(?<!{WORD_CHARACTER})({'|'.join(TITLES)})(?!{WORD_CHARACTER})"
    )
    mapped = passengers.withColumnsRenamed(COLUMN_ALIASES).withColumns(
        {
            "fare": sum(
                F.coalesce(nan_to_null(name), F.lit(0.0)) for name in SPENDING_COLUMNS
            ),
            "sibsp": to_indicator(F.col("vip")),
            "parch": 1 - to_indicator(F.col("cryo_sleep")),
            "sex": F.lit(None).cast("string"),
            "pclass": map_values(deck, {"A": 1, "B": 1, "T": 1, "C": 2, "D": 2}, 3),
            "embarked": map_values("home_planet", {"Europa": "C", "Mars": "Q"}, "S"),
            "deck": deck,
            "title": F.coalesce(title, F.lit("Unknown")),
            "survived": to_indicator(F.col("transported")),
        }
    )
    return _with_family_and_age_features(mapped)


def _with_family_and_age_features(passengers: DataFrame) -> DataFrame:
    features = passengers.withColumn("age", nan_to_null("age")).selectExpr(
        "*",
        "try_add(try_add(sibsp, parch), 1) AS family_size",
        "try_divide(fare, family_size) AS fare_per_person",
        "if(sibsp = 0 AND parch = 0, 1, 0) AS alone",
        f"if(age < {ADULT_AGE}, 1, 0) AS is_child",
        f"if(age >= {ELDERLY_AGE}, 1, 0) AS is_elderly",
    )
    return features.select(
        "passenger_id",
        *PASSENGER_NUMERIC_COLUMNS,
        *PASSENGER_CATEGORICAL_COLUMNS,
        "survived",
    )


def build_subscriber_features(billing_df: DataFrame) -> DataFrame:
    """Select subscriber features from a billing export, with numeric charges (0 if invalid) and a 0/1 ``churned`` flag."""
    return billing_df.select(
        "subscriber_id",
        "tenure",
        finite_or_zero("monthly_charges").alias("monthly_charges"),
        F.coalesce(parse_number("total_charges"), F.lit(0.0)).alias("total_charges"),
        "senior_citizen",
        *SUBSCRIBER_CATEGORICAL_COLUMNS,
        parse_boolean_flag("churn").alias("churned"),
    )


def build_subscriber_lifetimes(billing_df: DataFrame) -> DataFrame:
    """Filter to subscribers with non-negative tenure and add ``duration`` and ``event`` for the survival operators."""
    return billing_df.filter("tenure >= 0").withColumns(
        {"duration": F.col("tenure"), "event": parse_boolean_flag("churn")}
    )


def is_valid_bar() -> Column:
    """Return a predicate that is true for bars with finite OHLC prices, a positive close and a non-null volume."""
    is_valid = F.expr("close_price > 0 AND volume IS NOT NULL")
    for price_col in PRICE_COLUMNS:
        is_valid &= is_finite(price_col)
    return is_valid.eqNullSafe(True)


def get_latest_valid_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate to the latest bar per symbol and trade date, then drop invalid bars."""
    return (
        get_latest_per_key(bars, BAR_KEY, ["bar_id"])
        .filter(is_valid_bar())
        .drop("bar_id")
    )
