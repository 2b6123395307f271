"""Helpers for quoting column names and embedding literals in query plans."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Resolve a string to the top-level column with that exact name, or return a Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal of any size in one call. The optimizer constant-folds it before any row is read."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
