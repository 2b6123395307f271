"""Read and write web archives (WARC 1.1, ISO 28500), with one gzip member per record."""

import datetime
import gzip
import uuid
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain, count
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.frames import require_columns, repartition_small_scan
from threshfold.llm import storage
from threshfold.llm.texts import Texts, iter_bounded_slices, to_utf8_bytes
from threshfold.operators.joins import join_lookup
from threshfold.sources import files

ARCHIVE_SCHEMA = "archive string, n_records long, n_bytes long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
_CAPTURE_COLUMNS = ("page_id", "url", "seconds")
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14


class WarcRecord(NamedTuple):
    """A parsed WARC record with the byte offset and length of its gzip member. Header names are lowercased."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    archive_records: int = 100_000,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new ``output_dir`` and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response record, and the rest as revisit records that reference it and store no payload. Archives roll over on
    reaching ``archive_bytes`` or ``archive_records``. Only archives listed in the returned DataFrame, which is also
    saved as ``manifest``, are complete.

    Null ``html`` becomes an empty payload, and long payloads are not truncated. A null URL becomes ``UNKNOWN_URL``.
    The capture time comes from the optional ``captured_at`` column and defaults to ``UNKNOWN_TIME``. Duplicate rows
    each get a record with its own record id, and all rows tied for the smallest page id are responses. Revisits of a
    duplicated response reference it by URI and date only. A page with a null id is a response and is never referenced.
    Empty input writes no archives. Other columns are ignored.
    """
    require_columns(pages, ["page_id", "url", "html"])
    output_dir = files.qualify_path(pages.sparkSession, output_dir)
    captured_at = (
        F.col("captured_at").try_cast("timestamp")
        if "captured_at" in pages.columns
        else F.lit(None)
    )
    records_df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        F.unix_seconds(F.coalesce(captured_at, F.lit(UNKNOWN_TIME))).alias("seconds"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    eligible_df = records_df.filter(
        (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
    )
    captures_df = eligible_df.groupBy("digest", *_CAPTURE_COLUMNS).agg(
        F.count("*").alias("n_rows")
    )
    digests_df = captures_df.groupBy("digest").agg(
        F.min(F.struct(*_CAPTURE_COLUMNS, "n_rows")), F.sum("n_rows")
    )
    originals_df = digests_df.toDF("digest", "first", "n").filter("n > 1").drop("n")
    records_df = join_lookup(
        repartition_small_scan(records_df), originals_df, ["digest"], "left"
    )
    original = F.when(F.col("page_id") > F.col("first.page_id"), F.col("first"))
    is_sole_original = F.col("first") == F.struct(
        *_CAPTURE_COLUMNS, F.expr("1L AS n_rows")
    )
    records_df = records_df.withColumns(
        {"original": original, "is_sole_original": is_sole_original}
    ).drop("first")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_bounded_slices(Texts.of(batch["payload"]).offsets)
        )
        members = (
            _build_page_record(page, output_dir)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_index, first_member in zip(count(), members):
            name = (
                storage.make_unique_filename(
                    f"{TaskContext.get().partitionId():06d}-{file_index:04d}"
                )
                + ".warc.gz"
            )
            with storage.create(f"{output_dir}/{name}") as archive:
                n_bytes = archive.write(_build_warcinfo_record(name))
                for n_records, member in enumerate(chain([first_member], members), 1):
                    n_bytes += archive.write(member)
                    if n_bytes >= archive_bytes or n_records >= archive_records:
                        break
            yield pa.record_batch(
                {
                    "archive": [f"{output_dir}/{name}"],
                    "n_records": [n_records],
                    "n_bytes": [n_bytes],
                }
            )

    records_df.mapInArrow(write_partition, ARCHIVE_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return pages.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{output_dir}/manifest"
    )


def read_records(archive_path: str, offset: int = 0) -> Iterator[WarcRecord]:
    """Stream the records of an archive, starting at byte ``offset``. Raises ``ValueError`` if it is truncated."""
    with storage.open_file(archive_path) as file:
        file.seek(offset)
        pending = b""
        while pending := pending or file.read(_READ_CHUNK_BYTES):
            decompressor, chunks, length = zlib.decompressobj(wbits=31), [], 0
            while not decompressor.eof:
                if not (pending := pending or file.read(_READ_CHUNK_BYTES)):
                    raise ValueError(
                        f"{archive_path} ends inside the record at byte {offset}"
                    )
                chunks.append(decompressor.decompress(pending))
                length, pending = (
                    length + len(pending) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
            headers, body = _split_headers(b"".join(chunks))
            block = body[: int(headers["content-length"])]
            is_http = headers.get("content-type", "").startswith("application/http")
            yield WarcRecord(
                offset,
                length,
                headers,
                *(_split_headers(block) if is_http else ({}, block)),
            )
            offset += length


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_HEADER_TERMINATOR)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _build_message(start_line: str, headers: Mapping[str, Any], body: bytes) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + body


def _build_gzip_member(headers: dict[str, Any], block: bytes) -> bytes:
    record = (
        _build_message("WARC/1.1", headers | {"Content-Length": len(block)}, block)
        + _HEADER_TERMINATOR
    )
    return gzip.compress(record, compresslevel=4, mtime=0)


def _make_record_id(name: str | None = None) -> str:
    """Return a deterministic record id derived from a unique ``name``, or a random id if no name is given."""
    return f"<{(uuid.uuid5(uuid.NAMESPACE_URL, name) if name else uuid.uuid4()).urn}>"


def _format_warc_date(epoch_seconds: int) -> str:
    return (
        (UNKNOWN_TIME + datetime.timedelta(seconds=epoch_seconds))
        .isoformat()
        .replace("+00:00", "Z")
    )


def _format_uri_and_date(page: Mapping[str, Any]) -> tuple[str, str]:
    return quote(page["url"], _URL_SAFE_CHARS), _format_warc_date(page["seconds"])


def _build_warcinfo_record(file_name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Filename": file_name,
    }
    now = int(datetime.datetime.now().timestamp())
    headers |= {
        "WARC-Date": _format_warc_date(now),
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: threshfold\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Mapping[str, Any], output_dir: str) -> bytes:
    """Build the gzipped response or revisit record for a page.

    The record id of a payload's sole original is derived from ``output_dir`` and the digest, so revisits can reference
    it without a lookup.
    """
    original = page["original"]
    digest = page["digest"]
    payload_key = f"{output_dir}#{digest}"
    headers = {"WARC-Type": "revisit" if original else "response"}
    headers |= {
        "WARC-Record-ID": _make_record_id(
            payload_key if page["is_sole_original"] else None
        )
    }
    headers |= zip(("WARC-Target-URI", "WARC-Date"), _format_uri_and_date(page))
    headers |= {"WARC-Payload-Digest": f"sha256:{digest}", "Page-Id": page["page_id"]}
    if original:
        headers |= {
            "WARC-Refers-To": (
                _make_record_id(payload_key) if original["n_rows"] == 1 else None
            )
        }
        headers |= zip(
            ("WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"),
            _format_uri_and_date(original),
        )
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "Refers-To-Page-Id": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else page["payload"]
    )
    return _build_gzip_member(
        headers | {"Content-Type": "application/http; msgtype=response"}, block
    )
