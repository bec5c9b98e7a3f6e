"""Tests for WACZ round trips and byte-range reads. All pages and corrupt files are synthetic."""

import gzip
import json
import random
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from millrace.llm.archive_reader import find_packages, read_index, read_records
from millrace.llm.archive_writer import write_archives
from millrace.llm.plans import archived_pages
from millrace.llm.plans_sql import ARCHIVED_PAGES
from millrace.llm.zip_directory import BadArchive, read_directory
from millrace.session import session_settings
from tests.llm.support import (
    TABLE_SCHEMAS,
    generate_text,
    query_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    get_largest_task_share,
    collect_rows,
)

WARC_RESOURCE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n 5\r\n\r\nhello\r\n\r\n"
)


def write_third_party_package(
    path: Path,
    method: int = zipfile.ZIP_STORED,
    length: int = len(WARC_RESOURCE_RECORD),
):
    """Write a third-party-style package: a plain WARC file and a multi-member gzip index."""
    entries = [
        {"filename": "a.warc", "offset": str(n * length), "length": length}
        for n in (0, 1)
    ]
    lines = [f"test,example)/ 20260101 {json.dumps(entry)}\n" for entry in entries]
    with zipfile.ZipFile(path, "w") as package:
        package.comment = (
            b"a comment with PK\x05\x06 in it, long enough to pass for a record"
        )
        index = b"".join(
            gzip.compress(line.encode()) for line in ["!meta 0 {}\n", *lines]
        )
        package.writestr("indexes/index.cdx.gz", index)
        package.writestr("pages/ü.jsonl", "{}" * 999, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", WARC_RESOURCE_RECORD * 2, method)


def test_payloads_and_revisits_match_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        archived_pages(spark, corpus_dir), query_rows(corpus_dir, ARCHIVED_PAGES)
    )


def test_edge_case_pages_round_trip_through_valid_zip_files(
    spark, as_if_large, tmp_path
):
    url = "http://example.test/a"
    long_page = generate_text(random.Random(0), 200_000)
    rows = [
        (1, url, long_page),
        (2, url, long_page),
        (2, url, long_page),
        (None, url, long_page),
    ]
    pages_df = create_df(
        spark,
        [*rows, (3, None, None), (4, "a b\r\n", "\r\n\r\né")],
        TABLE_SCHEMAS["pages"],
    )
    output_dir = tmp_path / "an archive"
    captured_at = datetime(2026, 1, 2, tzinfo=UTC)
    packages_df = write_archives(
        with_conflicting_columns(pages_df),
        str(output_dir),
        captured_at,
        package_bytes=1,
    )
    records_df = read_records(read_index(packages_df))
    assert_rows_equal(
        records_df.select("page_id", "url", "record_type", "refers_to", "payload"),
        [
            (1, url, "revisit", 2, b""),
            *(
                (page_id, url, "response", None, long_page.encode())
                for page_id in (2, 2, None)
            ),
            (3, "about:blank", "response", None, b""),
            (4, "a%20b%0D%0A", "response", None, "\r\n\r\né".encode()),
        ],
    )
    assert_rows_equal(records_df.select("date").distinct(), [("2026-01-02T00:00:00Z",)])
    assert [zipfile.ZipFile(file).testzip() for file in output_dir.glob("*.wacz")] == [
        None
    ] * 6


def test_single_package_is_read_in_parallel_and_only_at_requested_ranges(
    spark, tmp_path
):
    rows = [(n, f"http://example.test/{n}", f"page {n}") for n in range(400)]
    pages_df = create_df(spark, rows, TABLE_SCHEMAS["pages"]).coalesce(1)
    index_df = read_index(write_archives(pages_df, str(tmp_path)))
    assert get_largest_task_share(read_records(index_df, split_bytes=1_000)) < 0.3

    (package,) = tmp_path.glob("*.wacz")
    content = bytearray(package.read_bytes())
    for _, url, offset, length in collect_rows(index_df):
        if url != rows[7][1]:
            content[offset : offset + length] = bytes(length)
    package.write_bytes(content)
    selected_df = read_records(index_df.filter(index_df.url == rows[7][1]))
    assert_rows_equal(selected_df.select("payload"), [(b"page 7",)])


def test_write_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    rows = [(n, None, "page") for n in range(2_000)]
    pages_df = (
        create_df(spark, rows, TABLE_SCHEMAS["pages"])
        .coalesce(2)
        .mapInArrow(fail_once, TABLE_SCHEMAS["pages"])
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        packages_df = write_archives(pages_df, str(tmp_path), package_bytes=20_000)
    assert_rows_equal(
        read_records(read_index(packages_df)).select("page_id"),
        [row[:1] for row in rows],
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_package(spark, tmp_path, monkeypatch, zip64):
    path = tmp_path / "other program.wacz"
    with monkeypatch.context() as patch:
        if zip64:
            patch.setattr(zipfile, "ZIP64_LIMIT", 20)
        write_third_party_package(path)
    assert (b"PK\x06\x06" in path.read_bytes()) == zip64
    with pa.OSFile(str(path)) as file:
        contents = [
            (member.name, b"".join(member.chunks(file)))
            for member in read_directory(file)
        ]
    assert contents[1:] == [
        ("pages/ü.jsonl", b"{}" * 999),
        ("archive/a.warc", WARC_RESOURCE_RECORD * 2),
    ]
    packages_df = find_packages(spark, str(tmp_path))
    records_df = read_records(read_index(packages_df.union(packages_df)))
    assert_rows_equal(
        records_df.select("record_type", "payload"), [("resource", b"hello")] * 2
    )


@pytest.mark.parametrize(
    "damage",
    [
        {"method": zipfile.ZIP_DEFLATED},
        {"length": 500},
        {"length": len(WARC_RESOURCE_RECORD) - 6},
    ],
)
def test_range_read_error_includes_package_name(spark, tmp_path, damage):
    write_third_party_package(tmp_path / "bad.wacz", **damage)
    with pytest.raises(PythonException, match="BadArchive: .*bad.wacz"):
        read_records(read_index(find_packages(spark, str(tmp_path)))).collect()


@pytest.mark.parametrize("kept", [0, 10, -5, -90])
def test_rejects_truncated_file(tmp_path, kept):
    write_third_party_package(tmp_path / "whole.wacz")
    with pytest.raises(BadArchive, match="cut off"):
        read_directory(pa.BufferReader((tmp_path / "whole.wacz").read_bytes()[:kept]))
