"""Tests for WACZ round trips and for reading archives written by Python's zipfile. All pages are synthetic."""

import gzip
import io
import json
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from pulselake.llm import zip_directory
from pulselake.llm.web_archives import (
    fetch_records,
    find_archives,
    list_records,
    resolve_revisits,
    write_archives,
)
from pulselake.storage.scratch import materialize
from tests.expected import assert_rows
from tests.feeds import make_df
from tests.llm.corpus import with_conflicting_columns

PAGES = {"page_id": "bigint", "url": "string", "html": "string"}
FAKE_ARCHIVE_MARKERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\0é"


def make_resource_record(url: str, content: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n\t{url}\r\nContent-Length: {len(content)}\r\n\r\n"
    return header.encode() + content + b"\r\n\r\n"


def make_index_line(url: str, filename: str, offset: int, length: int) -> str:
    return f"key 2024 {json.dumps({'url': url, 'filename': filename, 'offset': str(offset), 'length': length})}\n"


def test_pages_round_trip_and_only_large_duplicates_become_revisits(spark, tmp_path):
    long_html = "é" * 500
    short_html = "x" * 999
    huge_html = random.Random(1).randbytes(3_000_000).hex()
    htmls = [
        long_html,
        long_html,
        short_html,
        short_html,
        None,
        "",
        FAKE_ARCHIVE_MARKERS,
        huge_html,
        *[long_html] * 92,
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    archives_df = write_archives(
        make_df(spark, PAGES, rows).repartition(3),
        f"{tmp_path}/a b%",
        max_archive_bytes=5_000,
    )
    records_df = materialize(
        fetch_records(list_records(archives_df), bytes_per_lot=1_000)
    )
    assert archives_df.count() > 3
    assert_rows(
        records_df.filter("record_type = 'revisit'").select("payload").distinct(),
        [[b""]],
    )
    record_types = [
        "revisit" if html == long_html else "response" for html in htmls[:-1]
    ] + ["response"]
    expected = [
        (str(n), url, record_types[n], (html or "").encode()) for n, url, html in rows
    ]
    assert_rows(
        resolve_revisits(records_df).select(
            "page_key", "url", "record_type", "payload"
        ),
        expected,
    )


def test_archive_is_valid_zip_with_stored_warc_and_index(spark, tmp_path):
    write_archives(
        make_df(spark, PAGES, [(1, "https://www.Example.org/a?b", "<p>hi")]),
        str(tmp_path),
    )
    [path] = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        assert {member.compress_type for member in archive.infolist()} == {
            zipfile.ZIP_STORED
        }
        record = gzip.decompress(archive.read("archive/data.warc.gz"))
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(b"\r\n\r\n<p>hi\r\n\r\n")
        assert archive.read("indexes/index.cdxj").startswith(b"org,example,www)/a?b ")


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"empty": b"", "größe/a": b"stored " * 50, "b": b"deflated " * 50_000}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "b" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    file = pa.BufferReader(buffer.getvalue())
    assert {
        m.name: zip_directory.open_member(file, m).read()
        for m in zip_directory.iter_members(file)
    } == contents


def test_reads_only_requested_ranges_and_fully_scans_unindexed_members(spark, tmp_path):
    valid_record = gzip.compress(make_resource_record("wanted", b"one"))
    corrupt_record = b"deliberately damaged"
    index = make_index_line("damaged", "a.warc.gz", 0, len(corrupt_record))
    index += (
        make_index_line("wanted", "a.warc.gz", len(corrupt_record), len(valid_record))
        * 2
    )
    with zipfile.ZipFile(tmp_path / "crawl 1.wacz", "w") as archive:
        archive.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(f"!meta 0 {{}}\n{index}".encode()),
            zipfile.ZIP_DEFLATED,
        )
        archive.writestr("archive/a.warc.gz", corrupt_record + valid_record)
        archive.writestr(
            "archive/plain.warc",
            make_resource_record("second", b"two") + make_resource_record("third", b""),
        )
    ranges_df = list_records(find_archives(spark, str(tmp_path)))
    fetched_df = fetch_records(
        ranges_df.filter("url IS DISTINCT FROM 'damaged'")
    ).select("url", "payload")
    assert_rows(fetched_df, [("wanted", b"one"), ("second", b"two"), ("third", b"")])
    with pytest.raises(PythonException, match="crawl%201.wacz cannot be read"):
        fetch_records(ranges_df).collect()


@pytest.mark.parametrize("damage", ["cut short", "deflated"])
def test_truncated_or_deflated_archive_raises_with_filename(spark, tmp_path, damage):
    path = tmp_path / "bad.wacz"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("archive/a.warc", make_resource_record("url", b"content"))
    path.write_bytes(path.read_bytes()[: -5 if damage == "cut short" else None])
    with pytest.raises(PythonException, match="bad.wacz cannot be read"):
        list_records(find_archives(spark, str(tmp_path))).collect()


def test_handles_nulls_ties_conflicting_columns_and_orphaned_files(spark, tmp_path):
    long_html = "x" * 1000
    rows = [
        (7, "u", long_html),
        (7, "u", long_html),
        (None, None, long_html),
        (8, "two\r\nlines é", None),
    ]
    Path(tmp_path, "abandoned.wacz").write_bytes(b"half a package")
    archives_df = write_archives(
        with_conflicting_columns(make_df(spark, PAGES, rows), "payload", "original"),
        str(tmp_path),
    )
    expected = [("7", "u", "response")] * 2 + [(None, "about:blank", "revisit")]
    records_df = fetch_records(list_records(archives_df.union(archives_df))).select(
        "page_key", "url", "record_type"
    )
    assert_rows(records_df, [*expected, ("8", "two%0D%0Alines%20%C3%A9", "response")])


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(make_df(spark, PAGES, []), str(tmp_path))
    assert resolve_revisits(fetch_records(list_records(archives_df))).isEmpty()
    assert not list(tmp_path.iterdir())
