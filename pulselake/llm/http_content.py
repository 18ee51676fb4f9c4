"""Decodes archived HTTP responses to text, following browser behaviour."""

import codecs
import io
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import annotate
from pulselake.llm.warc import read_headers, split_http

_STATUS = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_CHUNK_START = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15}) *(?:;[^\n]*)?\r?\n")
_CHARSET = r"""charset\s*=\s*["']?([\w.:-]+)"""
_HEADER_CHARSET = re.compile(_CHARSET, re.ASCII)
_META_CHARSET = re.compile(f"<meta[^>]*?{_CHARSET}", re.ASCII)
# From the HTML standard: the number of bytes to scan for a charset declaration, the byte order marks, and the
# encodings that browsers decode with a superset.
_DECLARATION_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}
# Allowlist of codec prefixes. Pages must not be able to select Python's other codecs, such as the escape codecs.
_WEB_CODECS = (
    "utf-8",
    "utf-16",
    "cp",
    "iso",
    "koi8",
    "mac",
    "gb",
    "big5",
    "euc",
    "tis",
)


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Other bodies pass through, since some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while match := _CHUNK_START.match(body, position):
        position = match.end() + int(match[1], 16)
        chunks.append(body[match.end() : position])
        if not chunks[-1]:
            return b"".join(chunks)
    return body if body[position:].strip() else b"".join(chunks)


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes | None:
    is_gzip = encoding in ("gzip", "x-gzip")
    if encoding in ("", "identity") or (is_gzip and not body.startswith(b"\x1f\x8b")):
        return body
    # Servers send "deflate" both with and without the zlib header.
    formats = (
        [16 + zlib.MAX_WBITS]
        if is_gzip
        else [zlib.MAX_WBITS, -zlib.MAX_WBITS] if encoding == "deflate" else []
    )
    for window_bits in formats:
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        return content if decompressor.eof and len(content) <= max_bytes else None
    return None


def _declared_codec(charset_match: re.Match | None) -> str | None:
    try:
        name = codecs.lookup(charset_match[1]).name if charset_match else ""
    except LookupError:
        return None
    name = _CHARSET_SUPERSETS.get(name, name)
    return name if name.startswith(_WEB_CODECS) else None


def _decode_text(content: bytes, content_type: str) -> str:
    bom_codec = next(
        (codec for bom, codec in _BYTE_ORDER_MARKS.items() if content.startswith(bom)),
        None,
    )
    # A meta tag that is readable as ASCII cannot be UTF-16, so treat that declaration as UTF-8.
    prefix = re.sub(
        "utf-16[lbe]*", "utf-8", content[:_DECLARATION_BYTES].lower().decode("latin-1")
    )
    charset = _declared_codec(_HEADER_CHARSET.search(content_type)) or _declared_codec(
        _META_CHARSET.search(prefix)
    )
    if bom_codec or charset:
        return content.decode(bom_codec or charset, "replace")
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("cp1252", "replace")


def parse_response(
    message: bytes, max_bytes: int
) -> tuple[int | None, str | None, str | None]:
    """Return the status code, media type and decoded text of an HTTP response; see `decode_content`."""
    head, body = split_http(message)
    head_stream = io.BytesIO(head)
    status = _STATUS.match(head_stream.readline())
    headers = {name: value.lower() for name, value in read_headers(head_stream).items()}
    media_type, _, parameters = map(
        str.strip, headers.get("content-type", "").partition(";")
    )
    content = None
    if (
        not media_type
        or media_type.startswith("text/")
        or media_type.endswith(("xml", "json"))
    ):
        body = (
            _decode_chunked(body)
            if "chunked" in headers.get("transfer-encoding", "")
            else body
        )
        content = _decompress(body, headers.get("content-encoding", ""), max_bytes)
    return (
        status and int(status[1]),
        media_type or None,
        None if content is None else _decode_text(content, parameters),
    )


def decode_content(
    records_df: DataFrame, *, max_inflated_bytes: int = 2**28
) -> DataFrame:
    """Add `status`, `media_type` and `content` (the full payload as text) to the output of `fetch_records`.

    Decodes chunked transfer encoding and decompresses gzip or deflate. The charset comes from the byte order mark,
    the header or a `meta` tag, in that order, falling back to UTF-8 if valid and Windows-1252 otherwise.
    Requires no shuffle.

    `content` is null for non-text media types, unsupported or corrupt compression, and decompression bombs
    (bodies that inflate to more than `max_inflated_bytes`). Records without an HTTP head get a null status and
    media type, and a null payload is treated as empty. Rows are decoded independently, so duplicates are
    preserved. Existing columns with the three output names are overwritten; all others are kept.
    """

    def decode_slice(messages: pa.Array) -> tuple:
        return tuple(
            zip(
                *(
                    parse_response(msg, max_inflated_bytes)
                    for msg in messages.to_pylist()
                ),
                strict=True,
            )
        )

    message = F.concat(
        F.coalesce("http_head", F.lit(b"\n\n")), F.coalesce("payload", F.lit(b""))
    )
    return annotate(
        records_df,
        message,
        {"status": "int", "media_type": "string", "content": "string"},
        decode_slice,
    )
