import datetime
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, prose
from tests.support import collect_rows, get_tables_dir
from threshfold.frames import create_local_df
from threshfold.llm.captures import (
    archive_pages,
    build_sorted_runs,
    loser_tree_merge,
    merge_runs,
    url_key,
)
from threshfold.llm.queries import capture_histories
from threshfold.llm.warc import read_records, write_archives
from threshfold.sources.tables import read_table

PAGE_SCHEMA = "page_id long, url string, html string"


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://www.Example.com:443/a/?y=2&x=1#top")
        == "com,example)/a?x=1&y=2"
    )
    assert url_key("http://blog.example.org:8080") == "org,example,blog:8080)/"
    assert url_key("http://[Broken") == "http://[broken"


def test_capture_histories_are_ordered_across_archives_and_ranges(spark, tmp_path):
    start = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    rows = [
        (
            i,
            f"http://site{0 if i % 3 else i % 37}.example/",
            f"page {i}",
            start + datetime.timedelta(days=i * 7 % 50),
        )
        for i in range(400)
    ]
    pages = create_local_df(spark, rows, f"{PAGE_SCHEMA}, captured_at timestamp")
    archives = write_archives(pages, str(tmp_path), archive_records=30)
    index = sorted(
        collect_rows(merge_runs(build_sorted_runs(archives), 40)),
        key=lambda row: row["index_position"],
    )
    assert archives.count() >= 14 and [row["index_position"] for row in index] == list(
        range(400)
    )
    expected = sorted(rows, key=lambda row: (url_key(row[1]), row[3], row[0]))
    assert [row["page_id"] for row in index] == [row[0] for row in expected]
    capture_counts = Counter()
    for row in index:
        assert row["capture_no"] == capture_counts[row["url_key"]]
        assert (
            next(read_records(row["archive"], row["offset"])).payload
            == f"page {row['page_id']}".encode()
        )
        capture_counts[row["url_key"]] += 1


def test_revisit_records_and_edge_case_rows(spark, tmp_path):
    # The WARC record embedded in a page and the header injected into a URL are synthetic inputs that test record framing.
    payload_100_bytes = "é" * 50
    nested_record = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" + prose(1, 50_000)
    cases = [
        (5, "http://a.example/", payload_100_bytes, 3),
        (3, "http://b.example/", payload_100_bytes, None),
        (3, "http://b.example/", payload_100_bytes, None),
        (None, "http://c.example/", payload_100_bytes, None),
        (6, None, "x" * 99, None),
        (7, "", "x" * 99, None),
        (8, "http://d.example/ü\r\nPage-Id: 1", None, None),
        (9, "http://e.example/", nested_record, None),
        (10, None, nested_record, 9),
    ]
    pages = create_local_df(
        spark, [case[:3] for case in cases], PAGE_SCHEMA
    ).withColumns({"digest": F.lit(1), "first": F.lit(2)})
    index = collect_rows(archive_pages(pages, str(tmp_path)).table("index"))
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, _, html, refers_to in cases
    ]
    assert Counter(tuple(map(row.get, fields)) for row in index) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, payload, refers_to in payloads
    )
    records = {
        row["page_id"]: next(read_records(row["archive"], row["offset"]))
        for row in index
    }
    assert (
        records[10].headers["warc-refers-to"] == records[9].headers["warc-record-id"]
        and not records[10].payload
    )
    assert (
        archive_pages(pages.filter("page_id > 99"), str(tmp_path))
        .table("index")
        .count()
        == 0
    )


def test_record_ids_are_unique_across_duplicate_rows_and_runs(spark, tmp_path):
    payload_a, payload_b = "a" * 100, "b" * 100
    rows = [
        (1, "http://a.example/", payload_a),
        *[(2, "http://b.example/", payload_a), (3, "http://c.example/", payload_b)] * 2,
    ]
    pages = create_local_df(
        spark,
        [*rows, (4, "http://d.example/", payload_b), *[(None, None, None)] * 2],
        PAGE_SCHEMA,
    )
    archives = [
        row["archive"]
        for run in "xy"
        for row in collect_rows(write_archives(pages, str(tmp_path / run)))
    ]
    headers = [
        record.headers for archive in archives for record in read_records(archive)
    ]
    headers_by_record_id = {fields["warc-record-id"]: fields for fields in headers}
    assert len(headers_by_record_id) == len(headers) == 16 + len(archives)
    revisits = [fields for fields in headers if fields["warc-type"] == "revisit"]
    target_page_ids = [
        headers_by_record_id.get(fields.get("warc-refers-to"), {}).get("page-id")
        for fields in revisits
    ]
    assert Counter(
        zip(
            target_page_ids,
            (fields["warc-refers-to-target-uri"] for fields in revisits),
        )
    ) == {
        ("1", "http://a.example/"): 4,
        (None, "http://c.example/"): 2,
    }


def test_corrupt_archives_raise(spark, tmp_path):
    archives = write_archives(
        create_local_df(spark, [(1, "http://a.example/", "genuine")], PAGE_SCHEMA),
        str(tmp_path),
    )
    path = Path(archives.first().archive.removeprefix("file:"))
    original_bytes = path.read_bytes()
    # Simulate two kinds of corruption: a truncated file and a modified payload.
    response = gzip.decompress(original_bytes).split(b"\r\n\r\n\r\n")[1]
    for corrupt_bytes in (
        original_bytes[:-9],
        gzip.compress(response.replace(b"genuine", b"altered")),
    ):
        path.write_bytes(corrupt_bytes)
        with pytest.raises(PySparkException, match="ends inside|does not match"):
            build_sorted_runs(archives)


def test_query_round_trips_every_page(spark):
    tables_dir = get_tables_dir("sf0.01")
    digests = {
        page_id: row["payload_digest"]
        for page_id, row in collect_by_id(
            capture_histories(spark, tables_dir), "page_id"
        ).items()
    }
    pages = collect_rows(read_table(spark, tables_dir, "pages"))
    assert digests == {
        page["page_id"]: hashlib.sha256(page["html"].encode()).hexdigest()
        for page in pages
    }
