"""Tests for reading CSV deliveries. All malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime

from smelthouse.schemas import (
    BIGINT,
    DATE,
    INT,
    LOCATIONS,
    TEXT,
    TIMESTAMP,
    table_schema,
)
from smelthouse.sources.archive import ARCHIVE_SCHEMA, parse_file_number, unpack_archive
from smelthouse.sources.csv_feeds import parse_lines
from smelthouse.sources.deliveries import Delivery
from tests.datasets import CLEAN_FEEDS, csv_line, write_csv
from tests.support import to_multiset, explain_plan, settings

CSV_SCHEMA = table_schema(
    small=INT, large=BIGINT, text=TEXT, day=DATE, moment=TIMESTAMP
)


def parse_and_collect(spark, lines):
    lines_df = spark.createDataFrame(
        [(line, line) for line in lines], "original string, line_text string"
    )
    return {row.original: row for row in parse_lines(lines_df, CSV_SCHEMA).collect()}


def test_parse_lines_reports_first_applicable_reject_reason(spark):
    expected_reasons = {
        ",,,,": None,
        "2147483647,-9223372036854775808,,,": None,
        "000000000000000000007,-0,,,": None,
        f",,{'😀' * 50},2024-02-29,0001-01-31 23:59:59": None,
        " ": "field_count",
        ",,,": "field_count",
        'x,,"a,b",,': "field_count",
        "2147483648,,,,": "bad_value",
        ",9223372036854775808,,,": "bad_value",
        "+5,,,,": "bad_value",
        " 5,,,,": "bad_value",
        "12.0,,,,": "bad_value",
        "-,,,,": "bad_value",
        "٣,,,,": "bad_value",
        ",,,2023-02-29,": "bad_value",
        ",,,2023-2-1,": "bad_value",
        ",,,0000-01-01,": "bad_value",
        ",,,2023-02-01 10:00:00,": "bad_value",
        ",,,,2023-02-01T10:00:00": "bad_value",
        ",,,,2023-02-01 24:00:00": "bad_value",
        ",,,,2023-02-01 10:00": "bad_value",
        ",,,,2023-02-01 ": "bad_value",
        f"x,,{'a' * 51},,": "bad_value",
        f",,{'a' * 50} ,,": "too_long",
    }
    assert {
        line: row.reason
        for line, row in parse_and_collect(spark, expected_reasons).items()
    } == expected_reasons


def test_parse_lines_preserves_values_and_nulls_fields_of_rejected_lines(spark):
    rows = parse_and_collect(spark, ['-7,, "q"\t,,2024-05-06', ",, ,,", "1,2,a,oops,"])
    assert [tuple(row)[:5] for row in rows.values()] == [
        (-7, None, ' "q"\t', None, datetime(2024, 5, 6)),
        (None, None, " ", None, None),
        (None, None, None, None, None),
    ]
    assert [row.line_text for row in rows.values()] == [None, None, "1,2,a,oops,"]


def test_only_first_line_of_each_file_is_skipped_as_header(spark, tmp_path, folder):
    feed_dir = tmp_path / "in box" / LOCATIONS
    long_file_lines = [f"KD-{n},DE" for n in range(900)]
    write_csv(feed_dir / "long.csv", long_file_lines, header="CID,CNTRY")
    write_csv(
        feed_dir / "repeats its header.csv", ["CID,CNTRY", "", "  "], header="CID,CNTRY"
    )
    write_csv(feed_dir / "empty_header.csv", ["KD-a,US"], header="")
    write_csv(feed_dir / "only_header.csv", [])
    for part in range(20):
        write_csv(feed_dir / "parts.csv" / f"part-{part}", ["KD-p,NZ"])
    (feed_dir / "unix.csv").write_text("﻿CID,CNTRY\nKD-u,Österreich", encoding="utf-8")

    # Use small splits and batches so that one task reads several files and one file spans several tasks.
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "100",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    delivery = Delivery(folder / "in box")
    with settings(spark, small_split_conf):
        lines_df = delivery.read(LOCATIONS)
        assert "Exchange" not in explain_plan(lines_df)
        assert to_multiset(
            lines_df.select("source_file", "cid", "cntry", "reason")
        ) == to_multiset(
            [
                *(("long.csv", *line.split(","), None) for line in long_file_lines),
                ("repeats its header.csv", "CID", "CNTRY", None),
                ("repeats its header.csv", None, None, "field_count"),
                ("empty_header.csv", "KD-a", "US", None),
                *[("parts.csv", "KD-p", "NZ", None)] * 20,
                ("unix.csv", "KD-u", "Österreich", None),
            ]
        )
    assert {feed: files.count for feed, files in delivery.inventory().items()} == {
        LOCATIONS: 6
    }


def test_unpacking_restores_each_file_byte_for_byte(spark, tmp_path, folder):
    lines = ["CID,CNTRY", ' KD-1,"日本"', "", "KD-2,"]
    rows = [(LOCATIONS, 7, number + 5, line) for number, line in enumerate(lines)]
    unpack_archive(
        spark.createDataFrame([*reversed(rows), ("other", 1, 1, "x")], ARCHIVE_SCHEMA),
        folder / "out",
    )
    (file,) = (tmp_path / "out").rglob("*.txt")
    assert file.read_bytes() == "".join(f"{line}\r\n" for line in lines).encode()


def test_large_archived_file_is_unpacked_in_parts_and_read_as_one_file(
    spark, tmp_path, folder
):
    rows = [(LOCATIONS, 7, number, f"KD-{number},DE") for number in range(9, 45)]
    delivery = unpack_archive(
        spark.createDataFrame(rows, ARCHIVE_SCHEMA), folder / "out", lines_per_part=10
    )

    assert len(list((tmp_path / "out").rglob("*.txt"))) == 5
    assert delivery.inventory()[LOCATIONS].count == 1
    result_df = delivery.read(LOCATIONS).select(parse_file_number("source_file"), "cid")
    assert to_multiset(result_df) == to_multiset(
        (7, f"KD-{number}") for number in range(10, 45)
    )


def test_reads_single_file_feed_from_source_system_directory(tmp_path, folder):
    for feed, rows in CLEAN_FEEDS.items():
        system, table = feed.split("_", 1)
        write_csv(
            tmp_path / f"source_{system}" / f"{table.upper()}.csv", map(csv_line, rows)
        )

    delivery = Delivery(folder)
    assert {
        feed: files.count for feed, files in delivery.inventory().items()
    } == dict.fromkeys(CLEAN_FEEDS, 1)
    assert {feed: to_multiset(rows) for feed, rows in delivery.tables().items()} == {
        feed: to_multiset(rows) for feed, rows in CLEAN_FEEDS.items()
    }


def test_embedded_carriage_returns_are_preserved(tmp_path, folder):
    write_csv(tmp_path / LOCATIONS / "export.csv", ["KD-1,Nor\rway", "KD-2,Perú\r", ""])
    (tmp_path / LOCATIONS / "unix.csv").write_bytes(b"header\nKD-3,Chile\n\nKD-4,Japan")
    accepted_df, rejected_df = Delivery(folder).separated(LOCATIONS)
    assert dict(accepted_df.collect()) == {
        "KD-1": "Nor\rway",
        "KD-2": "Perú\r",
        "KD-3": "Chile",
        "KD-4": "Japan",
    }
    assert rejected_df.isEmpty()


def test_empty_feed_directory_falls_back_to_single_file(tmp_path, folder):
    (tmp_path / LOCATIONS).mkdir()
    write_csv(tmp_path / "source_erp" / "loc_a101.csv", ["KD-1,DE"])
    assert Delivery(folder).tables().locations.collect() == [("KD-1", "DE")]
