"""Small-file I/O and directory listing on any file system available through the cluster's Hadoop configuration."""

import json
import math
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which may be a glob pattern, matches any file or directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(filesystem.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` unchanged, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def iter_glob_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the matches of ``glob_paths`` in reverse order, fetching each path lazily from the JVM."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(filesystem.globStatus(hadoop_path) or [])
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves to the same location on every executor."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def within_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path, for Python workers that cannot use the Hadoop API."""
    return fs.FileSystem.from_uri(
        uri
        if uri.startswith("/")
        else quote(uri.replace("s3a://", "s3://"), safe=":/@")
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails if the file already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 1 << 30) -> bytes:
    """Read a whole file, such as a model, into driver memory. Raises ``ValueError`` if it exceeds ``max_bytes``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, require_path(spark, path))
    if filesystem.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, data: Any) -> None:
    """Write ``data`` as strict JSON, converting NaN to null and infinities to strings."""
    write_bytes(
        spark,
        path,
        json.dumps(
            _to_json_safe(data), indent=2, ensure_ascii=False, default=str
        ).encode(),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a single JSON file."""
    return json.loads(read_bytes(spark, path))


def _to_json_safe(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return None if math.isnan(value) else json.dumps(value)
    return value


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
