"""Read and write web archives in the ZIP-based WACZ format.

An archive contains WARC files, stored without ZIP compression, and CDXJ indexes with each record's offset. Reading
takes two steps: `list_records` parses the ZIP directories and indexes into a DataFrame of byte ranges, which can be
filtered, and `fetch_records` reads only those ranges. Nothing is extracted, and many tasks can read one archive in
parallel. Tasks open archives through `pyarrow.fs`, so any URI it supports is accepted.
"""

import base64
import datetime as dt
import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import warc
from pulselake.llm.batches import SLICE_BYTES, map_batches, sanitise_text
from pulselake.llm.zip_directory import (
    STORED,
    ArchiveError,
    read_data_offset,
    iter_members,
    open_member,
    read_range,
)
from pulselake.operators.frames import get_shuffle_partitions, union_by_name
from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import split_candidate_matches
from pulselake.storage.files import SharedPath
from pulselake.storage.scratch import materialize

_RANGE_COLUMNS = {
    "archive": "string",
    "offset": "bigint",
    "length": "bigint",
    "url": "string",
}
_RECORD_COLUMNS = {
    "archive": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "url": "string",
    "date": "string",
    "page_key": "string",
    "http_head": "binary",
    "payload": "binary",
}
_RECORD_HEADERS = (
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
    "warc-target-uri",
    "warc-date",
)
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HOST_AND_PATH = re.compile(r"[a-z][a-z0-9+.-]*://([^/?#]*)([^#]*)")
# The index is sorted in memory, so roll over to a new archive when it reaches this size.
_MAX_INDEX_BYTES = 32 * 2**20
_ROWS_PER_SLICE = 256


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[list]:
    """Transpose rows into columnar batches of a few megabytes. Assumes only the last field can be large."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1] or "") + 256
        if buffered_bytes >= 4 * SLICE_BYTES:
            yield list(zip(*buffered_rows, strict=True))
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield list(zip(*buffered_rows, strict=True))


def _record_id_and_uri(page: dict, digest: str) -> tuple[str, str]:
    """Return a page's record ID and target URI. Both are deterministic, so any task can compute them."""
    name = json.dumps([page["key"], page["url"], digest])
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", quote(
        page["url"] or "about:blank", _URI_PUNCTUATION
    )


def _build_page_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    payload = page["payload"]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    record_id, uri = _record_id_and_uri(page, digest)
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["key"] is not None:
        headers["WARC-Page-ID"] = quote(page["key"])
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not page["original"]:
        return headers, http_head.encode() + payload
    headers["WARC-Refers-To"], headers["WARC-Refers-To-Target-URI"] = (
        _record_id_and_uri(page["original"], digest)
    )
    return (
        headers
        | {"WARC-Refers-To-Date": date, "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE},
        http_head.encode(),
    )


def _format_cdxj_line(headers: dict[str, str], offset: int, length: int) -> str:
    """Format a CDXJ index line. The key reverses the host labels (SURT order) so a site's pages sort together."""
    url = headers["WARC-Target-URI"]
    parts = _HOST_AND_PATH.match(url.lower())
    key = (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}" if parts else url
    )
    entry = {
        "url": url,
        "filename": posixpath.basename(_WARC_MEMBER),
        "offset": offset,
        "length": length,
    }
    return f"{key} {re.sub('[^0-9]', '', headers['WARC-Date'])} {json.dumps(entry)}\n"


def _write_package(
    uri: str,
    records: Iterator[tuple[dict[str, str], bytes]],
    max_bytes: int,
    level: int,
) -> int:
    """Write records until the iterator is exhausted or a size limit is reached, and return the number written."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    index_lines = []
    warc_size = 0
    index_size = 0
    checksum = hashlib.sha256()
    with filesystem.open_output_stream(
        path, buffer_size=SLICE_BYTES
    ) as sink, zipfile.ZipFile(sink, "w") as archive:
        with archive.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for headers, block in records:
                data = warc.serialise_record(headers, block, level)
                member.write(data)
                checksum.update(data)
                index_lines.append(_format_cdxj_line(headers, warc_size, len(data)))
                warc_size, index_size = warc_size + len(data), index_size + len(
                    index_lines[-1]
                )
                if warc_size >= max_bytes or index_size >= _MAX_INDEX_BYTES:
                    break
        index = "".join(sorted(index_lines)).encode()
        archive.writestr(_INDEX_MEMBER, index)
        contents = (_WARC_MEMBER, checksum, warc_size), (
            _INDEX_MEMBER,
            hashlib.sha256(index),
            len(index),
        )
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{hasher.hexdigest()}",
                "bytes": length,
            }
            for name, hasher, length in contents
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original`, the key and URL of each duplicate's canonical page. Only duplicate payloads are shuffled."""
    eligible_payload = F.when(F.length("payload") >= min_bytes, F.col("payload"))
    hashed_df = pages.withColumn("sha256", F.unhex(F.sha2(eligible_payload, 256)))
    page_ref = F.struct("key", "url")
    groups_df = hashed_df.groupBy("sha256").agg(
        F.max(page_ref).alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = materialize(
        groups_df.filter(F.col("copies") > 1).drop("copies")
    ).filter(F.isnotnull("sha256"))
    candidates_df, unmatched_df = split_candidate_matches(
        hashed_df, duplicates_df, ["sha256"]
    )
    joined_df = lookup_join(candidates_df, duplicates_df, ["sha256"], "left")
    revisits_df = joined_df.withColumn(
        "original", F.when(F.col("original") != page_ref, F.col("original"))
    )
    return union_by_name(unmatched_df, revisits_df).drop("sha256")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 1000,
    max_archive_bytes: int = 2**30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per page to new archives in `folder`, and return each `archive` URI and `records` count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the greatest (key, URL) is
    written as a response, and the rest as revisits that refer to it and have no payload. Each task attempt uses
    unique file names and only successful attempts are returned, so the result covers each page exactly once, even
    after executor loss. Keep the result as the manifest, since the folder may also contain files from failed attempts.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and null keys sort lowest. Rows with the
    same key and URL as the response are also written as responses. Other columns are ignored, and empty input
    produces no archives.
    """
    output_dir = SharedPath(pages.sparkSession, folder)
    output_dir.make_folder()
    prefix = output_dir.arrow_uri
    date = f"{(captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (_build_page_record(page, date) for page in _iter_rows(batches))
        for first_record in records:
            uri = f"{prefix}/{uuid.uuid4().hex}.wacz"
            yield [uri], [
                _write_package(
                    uri,
                    chain([first_record], records),
                    max_archive_bytes,
                    compression_level,
                )
            ]

    payload = sanitise_text(html).cast("binary").alias("payload")
    selected_df = pages.select(
        F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload
    )
    casts = {
        "key": F.col("key").cast("string"),
        "original": F.col("original").cast("struct<key:string,url:string>"),
    }
    prepared_df = _with_originals(selected_df, min_revisit_bytes).withColumns(casts)
    return materialize(
        map_batches(
            prepared_df, {"archive": "string", "records": "bigint"}, write_partition
        )
    )


def find_archives(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """List the archive URIs in a folder as the `archive` column, without opening the files."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select(
        F.regexp_replace("_metadata.file_path", "^s3a:", "s3:").alias("archive")
    )


@contextmanager
def _open_archive(uri: str) -> Iterator[pa.NativeFile]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, LookupError, EOFError, zlib.error) as error:
            raise ArchiveError(f"{uri} cannot be read: {error}") from error


def _iter_record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int, str | None]]:
    """Yield (offset, length, URL) for each indexed record, then the full byte range of each unindexed WARC."""
    members = list(iter_members(file))
    warcs = {
        member.name: member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    if compressed := [
        name for name, member in warcs.items() if member.method != STORED
    ]:
        raise ArchiveError(
            f"{compressed[0]} is compressed by the ZIP file, so its records have no byte ranges"
        )
    data_offsets = {
        name: read_data_offset(file, member) for name, member in warcs.items()
    }
    by_name = {
        posixpath.basename(name): member for name, member in warcs.items()
    } | warcs
    unindexed = dict(warcs)
    for index in members:
        if index.name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            for line in warc.decompress_if_gzipped(open_member(file, index)):
                if b" {" in line and not line.startswith(b"!"):
                    entry = json.loads(line[line.index(b" {") :])
                    member, offset, length = (
                        by_name[entry["filename"]],
                        int(entry["offset"]),
                        int(entry["length"]),
                    )
                    if not 0 <= offset <= offset + length <= member.size:
                        raise ArchiveError(f"{index.name} points outside {member.name}")
                    unindexed.pop(member.name, None)
                    yield data_offsets[member.name] + offset, length, entry.get("url")
    yield from (
        (data_offsets[name], member.size, None) for name, member in unindexed.items()
    )


def list_records(archives: DataFrame) -> DataFrame:
    """Return the `archive`, `offset`, `length` and `url` of every record in the files listed in column `archive`.

    Only ZIP directories and indexes are read. An unindexed WARC member is returned as one range with a null URL.
    Null and duplicate URIs are dropped. A corrupt archive fails the job with an error that includes its URI.
    """

    def iter_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in _iter_rows(batches):
            with _open_archive(row["archive"]) as file:
                yield from (
                    (row["archive"], *record_range)
                    for record_range in _iter_record_ranges(file)
                )

    uris_df = (
        archives.select("archive")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession), "archive")
        .distinct()
    )
    return map_batches(
        uris_df,
        _RANGE_COLUMNS,
        lambda batches: _to_column_batches(iter_ranges(batches)),
    )


def _coalesce_ranges(rows: Iterable[dict]) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping ranges so they can be read in one request. Rows must be sorted by offset."""
    start = end = 0
    for row in rows:
        if row["offset"] > end:
            yield start, end - start
            start = row["offset"]
        end = max(end, row["offset"] + row["length"])
    yield start, end - start


def fetch_records(ranges: DataFrame, *, bytes_per_lot: int = 2**22) -> DataFrame:
    """Read the byte ranges from `list_records`, partitioned by archive and offset buckets of `bytes_per_lot`.

    Each row has `archive`, `record_type`, `record_id`, `refers_to`, `url`, `date`, `page_key`, and the raw
    `http_head` and `payload`. Missing fields are null. Ranges with a null archive, offset or length are skipped,
    and duplicate ranges are read once.
    """

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for archive, rows in groupby(_iter_rows(batches), itemgetter("archive")):
            with _open_archive(archive) as file:
                for offset, length in _coalesce_ranges(rows):
                    for record in warc.read_records(read_range(file, offset, length)):
                        fields, key = map(
                            record.headers.get, _RECORD_HEADERS
                        ), record.headers.get("warc-page-id")
                        yield archive, *fields, key and unquote(
                            key
                        ), *record.head_and_payload()

    offset_bucket = F.floor(F.col("offset") / bytes_per_lot)
    valid_df = ranges.select("archive", "offset", "length").dropna()
    partitioned_df = valid_df.repartition(
        get_shuffle_partitions(ranges.sparkSession), "archive", offset_bucket
    ).sortWithinPartitions(*valid_df.columns)
    return map_batches(
        partitioned_df,
        _RECORD_COLUMNS,
        lambda batches: _to_column_batches(iter_records(batches)),
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the response it refers to, or with nulls if that is not in `records`.

    `records` is scanned twice, so materialize it first. Replace payloads with digests if only digests are needed.
    """
    columns = list(columns)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records.filter(is_revisit)
    responses_df = records.filter(F.col("record_type") == "response").withColumn(
        "refers_to", F.col("record_id")
    )
    candidates_df, _ = split_candidate_matches(
        responses_df.select("refers_to", *columns), revisits_df, ["refers_to"]
    )
    resolved_df = lookup_join(
        revisits_df.drop(*columns),
        candidates_df.dropDuplicates(["refers_to"]),
        ["refers_to"],
        "left",
    )
    return union_by_name(records.filter(~is_revisit), resolved_df)
