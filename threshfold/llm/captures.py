"""Build a global index of web archives with an external merge sort.

Each archive is read by one task, which sorts its captures into a run. The captures are then range-partitioned by URL
key and timestamp, and the run segments in each bounded-size partition are merged with a loser tree (Knuth, 5.4.1).
"""

import datetime
import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import Any
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threshfold.frames import create_local_df
from threshfold.llm.shuffles import get_shuffle_partitions, materialize
from threshfold.llm.texts import segmented_arange, find_run_offsets
from threshfold.llm.warc import WarcRecord, read_records, write_archives
from threshfold.sources.runs import Run, new_run

CAPTURE_FIELDS = {
    "url_key": pa.string(),
    "timestamp": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
    "archive": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "run_position": pa.int64(),
}
SORT_COLUMNS = ("url_key", "timestamp", "page_id", "archive", "offset")
_DEFAULT_PORTS = {"http": 80, "https": 443}


def url_key(url: str) -> str:
    """The sort-friendly form of a URL: ``https://www.Example.com/a/?y=2&x=1#top`` gives ``com,example)/a?x=1&y=2``.

    A string that names no host is its own key, in lower case.
    """
    try:
        parts = urlsplit(url.lower())
        port = (
            ""
            if parts.port in (None, _DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return url.lower()
    if not parts.hostname:
        return url.lower()
    host = ",".join(
        reversed(re.sub(r"^www\d*\.", "", parts.hostname).strip(".").split("."))
    )
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return f"{host}{port}){parts.path.rstrip('/') or '/'}{'?' if query else ''}{query}"


def loser_tree_merge(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with one comparison per tree level for each item.

    Each internal node stores the run that lost its comparison, so advancing the winner only updates its path to the root.
    """
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or heads[run_a] < heads[run_b]
        )

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), (winner + n_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def build_sorted_runs(archives_df: DataFrame) -> DataFrame:
    """Read each file in the ``archive`` column and materialize its response and revisit records as one sorted run.

    A response's size and digest are computed from the bytes read, and a mismatched digest header fails the job.
    A revisit's size and digest come from its headers and describe the full payload.
    """

    def sort_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            records = (
                r
                for r in read_records(archive)
                if r.headers["warc-type"] in ("response", "revisit")
            )
            sorted_run = sorted(
                (_parse_capture(archive, record) for record in records), key=_sort_key
            )
            rows = [
                capture | {"run_position": position}
                for position, capture in enumerate(sorted_run)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(CAPTURE_FIELDS))

    paths_df = archives_df.select("archive").repartition(
        max(1, min(archives_df.count(), get_shuffle_partitions(archives_df)))
    )
    return materialize(
        paths_df.mapInArrow(
            sort_archives, from_arrow_schema(pa.schema(CAPTURE_FIELDS))
        ),
        "capture-runs",
    )


def merge_runs(runs_df: DataFrame, captures_per_range: int = 250_000) -> DataFrame:
    """Merge the output of ``build_sorted_runs`` into a global index of capture histories.

    ``index_position`` is the 0-based position by URL key and timestamp, and ``capture_no`` the position within each
    key. Ties are broken by ``page_id`` (nulls first), then by archive and offset. Range partitioning uses the full sort
    key, so one URL's history may span tasks, and each range holds at most about ``captures_per_range`` captures.
    """
    n_captures = runs_df.count()
    n_ranges = max(
        1,
        math.ceil(n_captures / captures_per_range),
        min(n_captures // 1000, get_shuffle_partitions(runs_df)),
    )
    partitioned_df = runs_df.repartitionByRange(n_ranges, *SORT_COLUMNS).withColumn(
        "range_no", F.spark_partition_id()
    )
    schema = partitioned_df.withColumns(
        {name: F.lit(0).cast("long") for name in ("index_position", "capture_no")}
    ).schema
    merged_df = materialize(
        partitioned_df.mapInArrow(_merge_range, schema), "capture-index"
    )

    is_first_key = F.col("index_position") == F.col("capture_no")
    global_positions = {
        "capture_no": F.col("capture_no")
        + F.when(is_first_key, F.col("captures_before")).otherwise(0),
        "index_position": F.col("index_position") + F.col("rows_before"),
    }
    index_df = merged_df.join(
        F.broadcast(_compute_range_offsets(merged_df)), "range_no"
    ).withColumns(global_positions)
    return index_df.drop("range_no", "run_position", "rows_before", "captures_before")


def archive_pages(pages: DataFrame, output: str) -> Run:
    """Write pages as deduplicated WARC files under ``archives/``, read them back, and write their merged ``index``."""
    with new_run(pages.sparkSession, output) as run:
        run.write_table(
            "index",
            merge_runs(build_sorted_runs(write_archives(pages, run.path("archives")))),
        )
    return run


def _parse_capture(archive: str, record: WarcRecord) -> dict[str, Any]:
    headers = record.headers
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    size = record.http_headers.get("content-length")
    if headers["warc-type"] == "response":
        expected_digest = digest
        digest = hashlib.sha256(record.payload).hexdigest()
        size = len(record.payload)
        if (
            algorithm == "sha256"
            and len(expected_digest) == len(digest)
            and expected_digest.lower() != digest
        ):
            raise ValueError(
                f"The payload at byte {record.offset} of {archive} does not match its digest"
            )
    int_fields = {
        "page_id": headers.get("page-id"),
        "payload_bytes": size,
        "refers_to": headers.get("refers-to-page-id"),
    }
    return {
        name: None if value is None else int(value)
        for name, value in int_fields.items()
    } | {
        "url_key": url_key(headers["warc-target-uri"]),
        "timestamp": datetime.datetime.fromisoformat(headers["warc-date"])
        .strftime("%Y%m%d%H%M%S")
        .zfill(14),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "payload_digest": digest,
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
    }


def _sort_key(capture: dict[str, Any]) -> tuple:
    return tuple(
        -math.inf if capture[name] is None else capture[name] for name in SORT_COLUMNS
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the run segments in one range partition. A segment fragmented by the shuffle is treated as several runs."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = [
        (*_sort_key(capture), row_index)
        for row_index, capture in enumerate(table.select(SORT_COLUMNS).to_pylist())
    ]
    run_offsets = find_run_offsets(
        table["archive"].to_numpy(),
        table["run_position"].to_numpy() - np.arange(len(keys)),
    )
    table = table.take(
        [
            key[-1]
            for key in loser_tree_merge(
                [keys[start:stop] for start, stop in zip(run_offsets, run_offsets[1:])]
            )
        ]
    )
    capture_no = segmented_arange(
        np.diff(find_run_offsets(table["url_key"].to_numpy()))
    )
    table = table.append_column("index_position", [np.arange(len(keys))]).append_column(
        "capture_no", [capture_no]
    )
    yield from table.to_batches()


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """For each range, count the rows in all preceding ranges and how many of them share its first URL key."""
    range_stats_df = merged_df.groupBy("range_no").agg(
        F.count("*"), F.min("url_key"), F.max(F.struct("url_key", "capture_no"))
    )
    rows = []
    rows_before = 0
    prev_key = None
    prev_key_count = 0
    for range_no, n_rows, first_key, (last_key, last_capture_no) in sorted(
        range_stats_df.collect()
    ):
        captures_before = prev_key_count if first_key == prev_key else 0
        rows.append((range_no, rows_before, captures_before))
        rows_before = rows_before + n_rows
        prev_key = last_key
        prev_key_count = (
            last_capture_no + 1 + (captures_before if last_key == first_key else 0)
        )
    return create_local_df(
        merged_df.sparkSession,
        rows,
        "range_no int, rows_before long, captures_before long",
    )
