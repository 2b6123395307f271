"""Cleaning, deduplication and schema enforcement for raw input data."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from threshfold.frames import require_columns
from threshfold.functions.arrays import array_sum, vector_status
from threshfold.functions.cells import clean_cell, nan_to_null, parse_date, strip_space
from threshfold.functions.columns import as_column, nested_literal

_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?=[A-Z][a-z])")
_FLOAT_TYPES = (FloatType, DoubleType)


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``"FreeText Notes"`` to ``"free_text_notes"``."""
    words = re.findall(r"[A-Za-z0-9]+", _CAMEL_BOUNDARY.sub(" ", name))
    return "_".join(words).lower() or "unnamed_column"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to snake case, adding a numeric suffix to resolve collisions."""
    names: list[str] = []
    for base in map(snake_case, df.columns):
        name, suffix = base, 1
        while name in names:
            suffix += 1
            name = f"{base}_{suffix}"
        names.append(name)
    return df.toDF(*names)


def present_value(field: StructField) -> Column:
    """Return the column with NaN replaced by null, so that missing values are always null."""
    return (
        nan_to_null(field.name)
        if isinstance(field.dataType, _FLOAT_TYPES)
        else as_column(field.name)
    )


def clean_cells(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Trim strings and replace missing-value markers with null in all columns except ``exclude``."""

    def clean_column(field: StructField) -> Column:
        if field.name in exclude:
            return as_column(field.name)
        return (
            clean_cell(field.name)
            if isinstance(field.dataType, StringType)
            else present_value(field)
        )

    return df.select(*[clean_column(field).alias(field.name) for field in df.schema])


def clean_and_deduplicate(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Clean all columns except ``exclude``, then drop duplicate rows."""
    return clean_cells(df, exclude).distinct()


def conform_to_schema(
    df: DataFrame,
    schema: str,
    required: Sequence[str] | None = None,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema`` by name.

    A missing column is filled with its default, or null; a missing ``required`` column raises an error. If ``required``
    is None, all columns without a default are required. NaN and values that cannot be cast become null.
    """
    target_schema, defaults = StructType.fromDDL(schema), defaults or {}
    require_columns(
        df,
        (
            [name for name in target_schema.names if name not in defaults]
            if required is None
            else required
        ),
    )
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_column(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(defaults.get(field.name)).cast(field.dataType)
        value = as_column(field.name)
        if isinstance(source_types[field.name], StringType):
            value = _parse_text(value, field.dataType)
        value = value.try_cast(field.dataType)
        return nan_to_null(value) if isinstance(field.dataType, _FLOAT_TYPES) else value

    return df.select(*[cast_column(field).alias(field.name) for field in target_schema])


def _parse_text(text: Column, target_type: DataType) -> Column:
    if isinstance(target_type, StringType):
        return text
    text = strip_space(text)
    if isinstance(target_type, IntegralType):
        return F.regexp_replace(text, r"\.0*\z", "")
    if isinstance(target_type, DateType):
        return F.coalesce(parse_date(text), text.try_cast("date"))
    return text


def union_sources(
    sources: Mapping[str, DataFrame], source_column: str = "source_name"
) -> DataFrame:
    """Union tables with the same columns, keeping duplicates and recording each row's source in ``source_column``."""
    return reduce(
        DataFrame.unionByName,
        [df.withColumn(source_column, F.lit(name)) for name, df in sources.items()],
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` per key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*version)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*df.columns)


def index_known_labels(df: DataFrame, label: str, classes: Sequence[str]) -> DataFrame:
    """Lowercase the label, keep rows where it is in ``classes``, and add its index as ``label_idx``."""
    lowercase_label = F.lower(label)
    label_idx = (
        F.array_position(
            nested_literal(list(classes), "array<string>"), lowercase_label
        )
        - 1
    )
    return df.filter(lowercase_label.isin(*classes)).withColumns(
        {"label_idx": label_idx.cast("int"), label: lowercase_label}
    )


def split_invalid_vectors(
    df: DataFrame, vector: str, length: int, allow_zero: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a valid vector and rejected rows with a ``reason`` column."""
    validated = df.withColumn("reason", vector_status(vector, length, allow_zero))
    return validated.filter("reason = 'ok'").drop("reason"), validated.filter(
        "reason != 'ok'"
    )


def with_missing_flags(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each row's key, a ``missing_flags`` array with a 0/1 entry for each of ``columns``, and its sum ``n_missing``."""
    flags = F.array(
        *[present_value(df.schema[name]).isNull() for name in columns]
    ).cast("array<int>")
    flagged = df.select(*key, flags.alias("missing_flags"))
    return flagged.withColumn("n_missing", array_sum("missing_flags").cast("int"))
