"""Locate ZIP members from the central directory without scanning the rest of the file."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

# ZIP record signatures and struct layouts; `x` skips unused fields.
_END = b"PK\x05\x06"
_END_LAYOUT = struct.Struct("<4s8xIIH")
_LOCATOR64 = b"PK\x06\x07"
_LOCATOR64_LAYOUT = struct.Struct("<4s4xQ4x")
_END64 = b"PK\x06\x06"
_END64_LAYOUT = struct.Struct("<4s36xQQ")
_ENTRY = b"PK\x01\x02"
_ENTRY_LAYOUT = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL = b"PK\x03\x04"
_LOCAL_LAYOUT = struct.Struct("<4s22xHH")
_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
STORED, DEFLATED = 0, 8

_MAX_COMMENT_BYTES = 0xFFFF
_READ_CHUNK_BYTES = 2**22


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its layout does not support range reads."""


class Member(NamedTuple):
    """A ZIP entry with its compression `method`, compressed `size` and local header offset."""

    name: str
    method: int
    size: int
    header_offset: int


class _ChunkStream(io.RawIOBase):
    """A readable stream over an iterator of byte strings."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def read_range(file: pa.NativeFile, offset: int, size: int) -> io.BufferedReader:
    """Return a stream over the given byte range, fetched in chunks of a few megabytes."""
    if offset < 0 or size < 0 or offset + size > file.size():
        raise ArchiveError(f"{size} bytes at {offset} lie outside the file")
    starts = range(offset, offset + size, _READ_CHUNK_BYTES)
    return io.BufferedReader(
        _ChunkStream(
            file.read_at(min(_READ_CHUNK_BYTES, starts.stop - pos), pos)
            for pos in starts
        )
    )


def _fields(data: bytes, signature: bytes, layout: struct.Struct) -> tuple:
    if len(data) < layout.size or not data.startswith(signature):
        raise ArchiveError(f"the ZIP record {signature!r} is missing")
    return layout.unpack_from(data)[1:]


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    start = max(
        file.size() - _MAX_COMMENT_BYTES - _END_LAYOUT.size - _LOCATOR64_LAYOUT.size, 0
    )
    tail = file.read_at(file.size() - start, start)
    pos = len(tail) - _END_LAYOUT.size + len(_END)
    # The signature can also appear in the archive comment, so only accept a record whose comment ends at EOF.
    while pos > 0 and (pos := tail.rfind(_END, 0, pos)) >= 0:
        size, offset, comment_length = _fields(tail[pos:], _END, _END_LAYOUT)
        if pos + _END_LAYOUT.size + comment_length == len(tail):
            locator = tail[max(pos - _LOCATOR64_LAYOUT.size, 0) : pos]
            if not locator.startswith(_LOCATOR64):
                return size, offset
            (end64_offset,) = _fields(locator, _LOCATOR64, _LOCATOR64_LAYOUT)
            return _fields(
                read_range(file, end64_offset, _END64_LAYOUT.size).read(),
                _END64,
                _END64_LAYOUT,
            )
    raise ArchiveError("there is no end of central directory")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = list(
                struct.unpack_from(f"<{min(size, len(extra) - 4) // 8}Q", extra, 4)
            )
        extra = extra[4 + size :]
    if values.count(_SEE_ZIP64) > len(zip64_values):
        raise ArchiveError("a ZIP64 extra field is missing or too short")
    return [zip64_values.pop(0) if value == _SEE_ZIP64 else value for value in values]


def iter_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the archive's members in central directory order."""
    directory_size, directory_offset = _locate_central_directory(file)
    directory = read_range(file, directory_offset, directory_size)
    while entry := directory.read(_ENTRY_LAYOUT.size):
        flags, method, compressed_size, uncompressed_size, *lengths, offset = _fields(
            entry, _ENTRY, _ENTRY_LAYOUT
        )
        name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED:
            raise ArchiveError(f"{name!r} is encrypted")
        _, compressed_size, offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, offset), extra
        )
        yield Member(
            name.decode("utf-8" if flags & _UTF8_NAME else "cp437"),
            method,
            compressed_size,
            offset,
        )


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Reads the local header, whose field lengths can differ from the directory's."""
    header = read_range(file, member.header_offset, _LOCAL_LAYOUT.size).read()
    return (
        member.header_offset + len(header) + sum(_fields(header, _LOCAL, _LOCAL_LAYOUT))
    )


def open_member(file: pa.NativeFile, member: Member) -> BinaryIO:
    """Open a stored or deflated member as a stream of uncompressed bytes."""
    stream = read_range(file, read_data_offset(file, member), member.size)
    if member.method == STORED:
        return stream
    if member.method != DEFLATED:
        raise ArchiveError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    inflater = zlib.decompressobj(-zlib.MAX_WBITS)
    return io.BufferedReader(
        _ChunkStream(map(inflater.decompress, iter(lambda: stream.read(2**14), b"")))
    )
