"""Column functions for cleaning and parsing scalar values. Invalid input yields null instead of raising."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from threshfold.functions.columns import ColumnOrName, as_column

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
# A letter, digit or underscore in any script, excluding combining marks.
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Strings parsed as a missing value and as boolean true, respectively.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "-", "null", "NULL", "None", "nan")
TRUE_TOKENS = ("yes", "true", "1")

DECIMAL_PATTERN = (
    rf"\A{SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){SPACE}*+\z"
)
DATE_PATTERN = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d\z"
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd[[ ]['T']HH:mm[:ss]]",
    "yyyy/MM/dd[ HH:mm[:ss]]",
    "d MMM yyyy",
    "MM/dd/yyyy",
)


def is_finite(value: ColumnOrName) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing non-finite values with null."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Cast to double, replacing null and non-finite values with 0."""
    return F.coalesce(finite_or_null(value), F.lit(0.0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(as_column(value), F.lit(None))


def strip_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = as_column(text)
    # Trimming by a character list is slow, so skip it when the text starts and ends with visible ASCII.
    is_trimmed = text.between("!", "~") & F.substring(
        text.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def clean_cell(text: ColumnOrName) -> Column:
    """Strip whitespace and replace missing-value tokens with null."""
    stripped = strip_space(text)
    return F.when(~stripped.isin(*MISSING_TOKENS), stripped)


def words(text: ColumnOrName) -> Column:
    """Split text into tokens on Unicode whitespace."""
    return F.regexp_extract_all(as_column(text), F.lit(NON_SPACE + "+"), 0)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional surrounding whitespace, sign and exponent."""
    number_text = F.nullif(
        F.regexp_extract(as_column(text), DECIMAL_PATTERN, 1), F.lit("")
    )
    return F.nullif(
        F.nullif(number_text.cast("double"), F.lit(float("inf"))), F.lit(float("-inf"))
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd or yyyy/MM/dd."""
    text = as_column(text)
    return F.when(
        text.rlike(DATE_PATTERN), F.translate(text, "/", "-").try_cast("date")
    )


def parse_timestamp(
    text: ColumnOrName, formats: Sequence[str] = TIMESTAMP_FORMATS
) -> Column:
    """Parse a timestamp using the first matching format in ``formats``."""
    stripped = strip_space(text)
    return F.coalesce(*[F.try_to_timestamp(stripped, F.lit(fmt)) for fmt in formats])


def to_indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def parse_boolean_flag(text: ColumnOrName) -> Column:
    """Return 1 for "yes", "true" or "1" (case-insensitive), and 0 otherwise."""
    return to_indicator(F.lower(as_column(text)).isin(*TRUE_TOKENS))


def map_values(
    value: ColumnOrName, mapping: Mapping, default: Any = None, fold_case: bool = False
) -> Column:
    """Look up values in a small ``mapping``, returning ``default`` for null and unmapped values."""
    key = F.lower(as_column(value)) if fold_case else as_column(value)
    lookup_map = F.create_map(
        *[F.lit(item) for pair in mapping.items() for item in pair]
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def calendar_parts(timestamp: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Extract year, month, day and weekday (Monday is 0) as ``<prefix>_<part>``. All are 0 for a null timestamp."""
    extractors = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "weekday": F.weekday,
    }
    timestamp_col = as_column(timestamp)
    return {
        f"{prefix}_{name}": F.coalesce(extract(timestamp_col), F.lit(0))
        for name, extract in extractors.items()
    }
