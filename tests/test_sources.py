import csv
import gzip
import hashlib
import io
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from threshfold.frames import create_local_df
from threshfold.jobs.housing import load_listings
from threshfold.jobs.snapshots import ingest_snapshots
from threshfold.sources.csv import (
    compute_file_fingerprints,
    read_csv,
    compute_line_stats,
    write_csv,
)
from threshfold.sources.keyed_table import KeyedTable
from threshfold.sources.runs import require_latest_run, new_run
from threshfold.sources.text import LINE_ORDER_COLUMNS, read_lines


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    cells = [
        'say "hi", ok',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        " padded\t",
        "नमस्ते 😀",
        "#hash",
        None,
    ]
    df = create_local_df(
        spark,
        [(str(i), cell) for i, cell in enumerate(cells)],
        "id string, note string",
    )
    write_csv(df, str(tmp_path / "notes"))
    assert_same_rows(
        collect_rows(read_csv(spark, str(tmp_path / "notes"))), collect_rows(df)
    )


def test_only_multiline_csv_files_are_read_unsplit(spark, tmp_path):
    single_line_rows = [
        (str(i), f'a "quoted", long {"x" * i} cell') for i in range(200)
    ]
    multiline_rows = [(str(i), f'first\n{i},"second"\nthird') for i in range(200, 400)]
    input_files = (
        ("plain.csv", single_line_rows, open),
        ("it's 1.csv", multiline_rows, open),
        ("z.csv.gz", multiline_rows, gzip.open),
    )
    for name, rows, open_fn in input_files:
        with open_fn(tmp_path / name, "wt", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([("Id", "Note"), *rows])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = (
            read_csv(spark, str(tmp_path))
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(row[:2] for row in rows) == sorted(
        single_line_rows + multiline_rows * 2
    )
    partition_ids = [
        {row.task for row in rows if ("\n" in row.note) == is_multiline}
        for is_multiline in (False, True)
    ]
    assert len(partition_ids[0]) > 10 and len(partition_ids[1]) == 2


def test_line_stats_match_csv_parser(spark, tmp_path):
    lines = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product('a",', repeat=length)
    ]
    lines += ['5" nail,"opens', '"' + 'long ""' * 100_000 + '"', "a," * 100_000 + '"']
    for i, line in enumerate(lines):
        (tmp_path / f"{i}").write_text(f"{line}\nnext\n")
    csv.field_size_limit(1 << 20)
    expected = [
        (2, len(list(csv.reader(io.StringIO(f"{line}\nnext\n")))) == 1)
        for line in lines
    ]
    line_stats = sorted(
        compute_line_stats(spark, str(tmp_path)).collect(),
        key=lambda row: int(row.path.rpartition("/")[2]),
    )
    assert [row[1:] for row in line_stats] == expected


def test_load_listings_preserves_line_breaks_and_rejects_malformed_records(
    spark, tmp_path
):
    header = "listing_id,latitude,longitude,price_lakh,locality,extra\n"
    source = tmp_path / "a.csv"
    output = tmp_path / "output"
    source.write_text(header + '1,2,3,4,"Old\nTown",x\n2,2,3,4,Port,x\n')
    listings_df = load_listings(spark, {"a": str(source)}, str(output)).table(
        "listings"
    )
    assert sorted(listings_df.select("listing_id", "locality").collect()) == [
        (1, "Old\nTown"),
        (2, "Port"),
    ]
    source.write_text(header + "1,2,3,4,Old,Town,x\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_listings(spark, {"a": str(source)}, str(output))


def test_ingest_cleans_data_records_provenance_and_is_idempotent(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    content = b"ObsDate,Rain (mm),rain_mm\n2024-01-01, 3 ,NA\n2024-01-01,3,-\nbad\xffbyte,null,x\n"
    (tmp_path / "in.csv").write_bytes(content)
    source = str(tmp_path / "in.csv")
    output = str(tmp_path / "out")
    ingest_snapshots(spark, source, output)
    ingest_snapshots(spark, source, output)
    run = require_latest_run(spark, output)
    assert run.table("cleaned").columns == ["obs_date", "rain_mm", "rain_mm_2"]
    assert sorted(run.table("cleaned").collect()) == [
        ("2024-01-01", "3", None),
        ("bad�byte", None, "x"),
    ]
    assert (
        run.report("provenance")["n_rows"],
        run.report("provenance")["n_columns"],
    ) == (2, 3)
    for fingerprints_df in (
        run.table("files"),
        compute_file_fingerprints(spark, source, whole_file_bytes=1),
    ):
        assert [row.sha256 for row in fingerprints_df.collect()] == [
            hashlib.sha256(content).hexdigest()
        ]
    with pytest.raises(FileNotFoundError):
        ingest_snapshots(spark, str(tmp_path / "absent"), output)


def test_load_listings_applies_defaults_only_to_missing_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "price_lakh,Longitude,latitude,listing_id,bedrooms\nNaN,1.5,2.5,7,\n9,1,2,8,3.0\n"
    )
    (tmp_path / "b.csv").write_text("listing_id,latitude\n1,2\n")
    run = load_listings(spark, {"a": str(tmp_path / "a.csv")}, str(tmp_path / "out"))
    listings_df = run.table("listings").select(
        "listing_id", "price_lakh", "bedrooms", "bathrooms", "source_name"
    )
    assert sorted(listings_df.collect()) == [
        (7, None, None, 2, "a"),
        (8, 9.0, 3, 2, "a"),
    ]
    with pytest.raises(ValueError, match="longitude, price_lakh"):
        load_listings(spark, {"b": str(tmp_path / "b.csv")}, str(tmp_path / "out"))


def test_failed_run_is_not_visible_to_readers(spark, tmp_path):
    with new_run(spark, str(tmp_path)) as run:
        run.write_report({"ratio": float("inf"), "gap": float("nan")})
    with pytest.raises(ZeroDivisionError), new_run(spark, str(tmp_path)) as run:
        run.write_report({"ratio": 2})
        raise ZeroDivisionError
    assert require_latest_run(spark, str(tmp_path)).report() == {
        "ratio": "Infinity",
        "gap": None,
    }


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "version", F.col("k") % 2)
    for rows in (
        [(1, 5, "new"), (2, 1, "two")],
        [(1, 4, "stale"), (3, 1, "three")],
        [],
    ):
        table.upsert(create_local_df(spark, rows, "k int, version int, value string"))
    assert sorted(table.read().collect()) == [
        (1, 5, "new"),
        (2, 1, "two"),
        (3, 1, "three"),
    ]
    assert (
        len(list(tmp_path.glob("*/rows/*=0"))) == 1
        and len(list(tmp_path.glob("*/rows/*=1"))) == 2
    )
    assert table.superseded_runs() == []
    table.upsert(
        create_local_df(spark, [(2, 2, "newer")], "k int, version int, value string")
    )
    assert [run_dir.rsplit("-", 2)[1] for run_dir in table.superseded_runs()] == [
        "00000001",
        "00000003",
    ]


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    (tmp_path / "b.txt").write_bytes(b"last\r\n \n")
    (tmp_path / "a.txt").write_text("".join(f" line {n}\n\n" for n in range(300)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = [
            row.text
            for row in read_lines(spark, str(tmp_path))
            .orderBy(*LINE_ORDER_COLUMNS)
            .collect()
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines == [f"line {n}" for n in range(300)] + ["last"]
