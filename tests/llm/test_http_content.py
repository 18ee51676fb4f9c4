"""Tests for decoding archived HTTP responses. All responses, including the malformed ones, are synthetic."""

import gzip
import zipfile
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import warc
from pulselake.llm.html_text import extract_text
from pulselake.llm.http_content import decode_content, parse_response
from pulselake.llm.web_archives import fetch_records, find_archives, list_records
from tests.expected import assert_rows
from tests.llm.corpus import with_conflicting_columns

PAGE = "<p>Größe: 5 €"
CHUNKED = "Transfer-Encoding: chunked"
GZIP = "Content-Encoding: GZIP"
DEFLATE = "content-encoding: deflate"


def make_response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def encode_chunked(body: bytes, chunk_size: int = 11) -> bytes:
    chunks = [
        body[offset : offset + chunk_size] for offset in range(0, len(body), chunk_size)
    ]
    return (
        b"".join(b"%x;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nTrailer: 1\r\n\r\n"
    )


def read_content(message: bytes) -> str | None:
    return parse_response(message, 1_000)[2]


@pytest.mark.parametrize(
    "message",
    [
        make_response(PAGE.encode()),
        make_response(PAGE.encode("cp1252")),
        make_response(
            PAGE.encode("cp1252"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        make_response(
            PAGE.encode("iso8859-15"),
            'Content-Type: text/html;\r\n charset="iso-8859-15"',
        ),
        make_response(PAGE.encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
        make_response(PAGE.encode(), "Content-Type: text/html; charset=unheard-of"),
        make_response(PAGE.encode(), "Content-Type: text/html; charset=base64"),
        make_response(encode_chunked(PAGE.encode(), 3), CHUNKED),
        make_response(
            encode_chunked(gzip.compress(PAGE.encode(), mtime=0)), CHUNKED, GZIP
        ),
        make_response(PAGE.encode(), CHUNKED, GZIP),
        make_response(zlib.compress(PAGE.encode()), DEFLATE),
        make_response(zlib.compress(PAGE.encode(), wbits=-zlib.MAX_WBITS), DEFLATE),
    ],
)
def test_decodes_charsets_compression_and_chunked_encoding(message):
    assert read_content(message) == PAGE


def test_uses_meta_charset_unless_header_specifies_one():
    page = "<META charset='koi8-r'>привет"
    assert read_content(make_response(page.encode("koi8-r"))) == page
    assert (
        read_content(
            make_response(
                page.encode("cp1251"), "Content-Type: text/html; charset=windows-1251"
            )
        )
        == page
    )
    assert (
        read_content(make_response("<meta charset=utf-16>é".encode()))
        == "<meta charset=utf-16>é"
    )


def test_content_is_none_for_unsupported_truncated_or_oversized_bodies():
    assert parse_response(
        make_response(b"\x89PNG", "Content-Type: image/png"), 1_000
    ) == (200, "image/png", None)
    assert read_content(make_response(b"?", "Content-Encoding: unknown")) is None
    assert read_content(make_response(gzip.compress(PAGE.encode())[:-12], GZIP)) is None
    assert read_content(make_response(gzip.compress(b"x" * 1_001), GZIP)) is None
    assert read_content(make_response(gzip.compress(b"x" * 1_000), GZIP)) == "x" * 1_000


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.binary(),
    st.lists(
        st.sampled_from([CHUNKED, GZIP, DEFLATE, "Content-Type: text/x;charset=utf-16"])
    ),
)
def test_arbitrary_bytes_do_not_raise(body, headers):
    for message in body, make_response(body, *headers):
        (read_content(message) or "").encode()


def test_extracts_text_from_web_archive(spark, tmp_path):
    long_text = "é" * 2_000_000
    responses_by_url = {
        "short": make_response(
            encode_chunked(gzip.compress(PAGE.encode("cp1252"))),
            CHUNKED,
            GZIP,
            "Content-Type: text/html",
        ),
        "long": make_response(gzip.compress(long_text.encode()), GZIP),
        "moved": b"HTTP/1.1 301 Moved\r\nLocation: short",
    }
    warc_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    records = [
        warc.serialise_record(warc_headers | {"WARC-Target-URI": url}, response, 1)
        for url, response in responses_by_url.items()
    ]
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as archive:
        archive.writestr(
            "a.warc.gz",
            b"".join(records)
            + warc.serialise_record({"WARC-Type": "resource"}, b"\nplain", 1),
        )
    pages_df = decode_content(
        fetch_records(list_records(find_archives(spark, str(tmp_path))))
    )
    expected = [
        ("short", 200, "text/html", "Größe: 5 €"),
        ("long", 200, None, long_text),
        ("moved", 301, None, ""),
    ]
    texts_df = extract_text(pages_df, html="content").select(
        "url", "status", "media_type", "text"
    )
    assert_rows(texts_df, [*expected, (None, None, None, "plain")])


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    nulls_df = spark.range(0, 2, 1, 1).selectExpr(
        "binary(NULL) AS http_head", "binary(NULL) AS payload"
    )
    assert_rows(
        decode_content(with_conflicting_columns(nulls_df, "content")).select(
            "status", "content"
        ),
        [(None, "")] * 2,
    )
    assert decode_content(nulls_df.limit(0)).isEmpty()
