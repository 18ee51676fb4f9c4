"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from pulselake.llm.zip_directory import ArchiveError

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    headers: dict[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[bytes | None, bytes]:
        """Return the HTTP status line and headers (None for non-HTTP blocks) and the raw, undecoded payload."""
        is_http = (
            self.headers.get("content-type", "").lower().startswith("application/http")
        )
        return split_http(self.block) if is_http else (None, self.block)


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the first blank line, and its body."""
    separator = _END_OF_HTTP_HEADERS.search(message)
    end = separator.end() if separator else len(message)
    return message[:end], message[end:]


def serialise_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as a gzip member that can be decompressed independently."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    head = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        b"".join([head, block, b"\r\n\r\n"]), compression_level, 16 + zlib.MAX_WBITS
    )


def decompress_if_gzipped(stream: io.BufferedReader) -> BinaryIO:
    """Wrap the stream in a gzip reader if it is gzipped; otherwise return it unchanged."""
    return (
        gzip.GzipFile(fileobj=stream, mode="rb")
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def read_records(stream: io.BufferedReader) -> Iterator[Record]:
    """Yield records from a plain or gzipped stream, which must start and end on record boundaries."""
    content = decompress_if_gzipped(stream)
    for line in content:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"a record begins with {line[:40]!r}")
        headers = read_headers(content)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := content.read(int(length))) < int(
            length
        ):
            raise ArchiveError(
                f"the record {headers.get('warc-record-id')} is cut short or has no length"
            )
        yield Record(headers, block)


def read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the next blank line, keyed by lowercase name. Folded and repeated fields are joined."""
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and headers:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
