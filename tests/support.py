"""Shared test helpers."""

import contextlib
import io
import math
import os
import struct
import zlib
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Rows = list[dict[str, Any]]


def get_tables_dir(scale: str) -> str:
    """Return the directory of Parquet tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def collect_rows(df: DataFrame) -> Rows:
    """Collect all rows to the driver as dictionaries."""
    return df.toArrow().to_pylist()


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Collect all rows into a pandas DataFrame sorted by ``sort_cols``."""
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def run_duckdb_query(query: str, tables_dir: str) -> Rows:
    """Run a DuckDB SQL query against the Parquet tables in ``tables_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-8) -> None:
    """Assert that two results are equal, ignoring row order and comparing floats within ``tolerance``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _sort_key(row: dict[str, Any]) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        round(value, 7) for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the area under the ROC curve, using average ranks for tied scores."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def encode_png(samples: np.ndarray, filter_type: int = 0) -> bytes:
    """Encode a height x width x channels byte array as a PNG, applying ``filter_type`` to every scanline."""
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    neighbours = np.stack([padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]])
    left, up, upper_left = neighbours
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    residuals = (samples - [0, left, up, (left + up) // 2, paeth][filter_type]).astype(
        np.uint8
    )
    scanlines = b"".join(
        bytes([filter_type]) + scanline.tobytes() for scanline in residuals
    )
    return build_png_from_scanlines(scanlines, width, height, channels)


def build_png_from_scanlines(
    scanlines: bytes,
    width: int,
    height: int,
    channels: int,
    depth: int = 8,
    interlaced: bool = False,
) -> bytes:
    """Build a PNG file from scanlines that are already prefixed with their filter type byte."""
    header = struct.pack(
        ">IIBBBBB",
        width,
        height,
        depth,
        {1: 0, 2: 4, 3: 2, 4: 6}[channels],
        0,
        0,
        interlaced,
    )
    chunks = {b"IHDR": header, b"IDAT": zlib.compress(scanlines), b"IEND": b""}
    encoded_chunks = [
        len(data).to_bytes(4)
        + chunk_type
        + data
        + zlib.crc32(chunk_type + data).to_bytes(4)
        for chunk_type, data in chunks.items()
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)
