"""Readers for the landing folder, where feeds are identified by file name.

Spark does not support file names that begin with `.` or `_` or contain a colon. These files are read from
copies whose paths contain the hex-encoded original name.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pulselake.functions.payloads import parse_csv_fields, parse_json_object
from pulselake.functions.times import time_from_seconds, utc_date, week_part
from pulselake.operators.frames import (
    Columns,
    compute_checksum,
    conform_to_schema,
    to_ddl,
    flatten_struct,
)
from pulselake.sources.listing import copy_files, list_files
from pulselake.storage import schemas
from pulselake.storage.files import SharedPath
from pulselake.storage.scratch import create_scratch_folder

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class Feed:
    """A source feed, defined by a case-sensitive file name pattern and a record schema."""

    name: str
    pattern: str
    fields: Columns

    @property
    def is_csv(self) -> bool:
        return self.pattern.endswith(".csv")


REGISTRATIONS = Feed(
    "registered_users", "*registered_users*.csv", schemas.REGISTRATION_FIELDS
)
GYM_LOGINS = Feed("gym_logins", "*gym_logins*.csv", schemas.GYM_LOGIN_FIELDS)
CALENDAR = Feed("date_lookup", "*date-lookup*.json", schemas.CALENDAR_FIELDS)
MESSAGES = Feed("multiplex", "*_*.json", schemas.MESSAGE_FIELDS)
FEEDS = (REGISTRATIONS, GYM_LOGINS, CALENDAR, MESSAGES)

_AWKWARD_NAME = r"^[._]|:"
_AWKWARD_FEED_FILE = "{[._]*,*:*}.{csv,json}"
_RECURSIVE = "recursiveFileLookup"
_PATH_STEP = "/[^/]"
# The CSV source is used only to drop blank lines and each file's header. A separator that never occurs in
# the data makes it return whole lines, so no line can exceed the parser's column limit.
_RAW_CSV_LINE_OPTIONS = {
    "schema": "value string",
    "header": True,
    "quote": "",
    "sep": f"\x1f{uuid4().hex}",
}


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the feed's files as one row per data line, adding `load_time` and `source_file`.

    Malformed fields become null; the line's other fields are preserved.
    """
    landing = SharedPath(spark, folder)
    lines = _read_landed_lines(spark.read, landing, feed)
    if landing.entry_like(_AWKWARD_FEED_FILE):
        copies = create_scratch_folder(spark, "landed")
        copy_awkward_files(spark, folder, copies, [feed])
        lines = lines.union(_read_copied_lines(spark.read, landing, copies, feed))
    return _parse_lines(lines, feed)


def stream_feed(
    spark: SparkSession, folder: str, copies: str, feed: Feed, max_files: int | None
) -> DataFrame:
    """Read the same rows as `read_feed` as a stream.

    Files with unsupported names are picked up once `copy_awkward_files` has copied them to `copies`.
    The `max_files` limit per micro-batch is split 90/10 between landing files and copies, with a minimum
    limit of one file each.
    """

    def build_reader(allocate_limit: Callable[[int], int]) -> DataStreamReader:
        # Uploads may keep an old modification time, and by default Spark skips files a week older than the latest.
        limits = (
            {"maxFilesPerTrigger": max(allocate_limit(max_files), 1)}
            if max_files
            else {}
        )
        return spark.readStream.options(maxFileAge="36500d", **limits)

    # Without recursive file lookup, a batch rereads all its files for each name that contains `[`, `{` or `*`.
    recursive_reader = build_reader(lambda n: n * 9 // 10).option(_RECURSIVE, True)
    landing = SharedPath(spark, folder)
    landed_lines = _read_landed_lines(recursive_reader, landing, feed)
    copied_lines = _read_copied_lines(
        build_reader(lambda n: n // 10), landing, copies, feed
    )
    return _parse_lines(landed_lines.union(copied_lines), feed)


def copy_awkward_files(
    spark: SparkSession, folder: str, copies: str, feeds: Iterable[Feed]
) -> None:
    """Copy files with unsupported names to hex-encoded paths in a per-feed folder under `copies`. Idempotent."""
    name = F.col("file_name")
    # Hex encoding doubles the length, so split the result into nested folders to stay within file name limits.
    hex_path = F.regexp_replace(F.hex(name), ".{1,200}", "$0/")
    paths = []
    for feed in feeds:
        SharedPath(spark, f"{copies}/{feed.name}").make_folder()
        paths.append(
            F.when(
                name_matches(name, feed.pattern),
                F.format_string(f"{feed.name}/%scopy", hex_path),
            )
        )
    if SharedPath(spark, folder).entry_like(_AWKWARD_FEED_FILE):
        unsupported_files = list_files(spark, folder).filter(name.rlike(_AWKWARD_NAME))
        copy_files(
            unsupported_files.withColumn(
                "path", F.explode(F.array_compact(F.array(*paths)))
            ),
            folder,
            copies,
        )


def _lines(reader: Reader, folder: str, feed: Feed) -> DataFrame:
    if feed.is_csv:
        return reader.csv(folder, **_RAW_CSV_LINE_OPTIONS)
    # Read as text, because Spark's JSON source would expand a top-level array into multiple rows.
    return reader.text(folder).filter(F.col("value").rlike(r"\S"))


def _read_landed_lines(reader: Reader, landing: SharedPath, feed: Feed) -> DataFrame:
    lines = _lines(reader.option("pathGlobFilter", feed.pattern), str(landing), feed)
    depth = len(re.findall(_PATH_STEP, landing.uri))
    is_top_level = F.regexp_count("_metadata.file_path", F.lit(_PATH_STEP)) == depth + 1
    filtered_lines = lines.filter(
        is_top_level & ~F.col("_metadata.file_name").rlike(_AWKWARD_NAME)
    )
    return filtered_lines.select(
        "value", F.col("_metadata.file_path").alias("source_file")
    )


def _read_copied_lines(
    reader: Reader, landing: SharedPath, copies: str, feed: Feed
) -> DataFrame:
    lines = _lines(reader.option(_RECURSIVE, True), f"{copies}/{feed.name}", feed)
    hex_name = F.translate(
        F.regexp_extract("_metadata.file_path", "((?:/[0-9A-F]+)+)/copy$", 1), "/", ""
    )
    name = F.replace(
        F.url_encode(F.unhex(hex_name).cast("string")), F.lit("+"), F.lit("%20")
    )
    return lines.select(
        "value", F.concat(F.lit(f"{landing.uri}/"), name).alias("source_file")
    )


def _parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    fields = (
        parse_csv_fields("value", list(feed.fields))
        if feed.is_csv
        else parse_json_object("value", to_ddl(feed.fields))
    )
    parsed_df = flatten_struct(
        lines.withColumn("load_time", F.current_timestamp()),
        fields,
        list(schemas.LINEAGE_COLUMNS),
    )
    typed_df = conform_to_schema(
        parsed_df, {**feed.fields, **schemas.LINEAGE_COLUMNS}, feed.name
    )
    return (
        with_partition_columns(typed_df)
        if feed.fields == schemas.MESSAGE_FIELDS
        else typed_df
    )


def with_partition_columns(messages: DataFrame) -> DataFrame:
    """Add `date` and `week_part` from each message's log arrival time, and convert empty topics to null."""
    date = utc_date(time_from_seconds(F.col("timestamp")))
    dated_df = messages.withColumns(
        {"topic": F.nullif("topic", F.lit("")), "date": date}
    )
    return dated_df.withColumn("week_part", week_part(F.col("date")))


def extract_file_name(source_file: Column | str) -> Column:
    """Extract the URL-decoded file name from a `source_file` URI."""
    encoded = F.substring_index(source_file, "/", -1)
    return F.coalesce(
        F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded
    )


def name_matches(file_name: Column, pattern: str) -> Column:
    """Return whether the entire file name matches a glob pattern. Only the `*` wildcard is supported."""
    return file_name.rlike(
        "(?s)^" + ".*".join(map(re.escape, pattern.split("*"))) + r"\z"
    )


def fingerprint_folder(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when a file in the folder is added, removed or modified."""
    return f"{folder} {compute_checksum(list_files(spark, folder))}"
