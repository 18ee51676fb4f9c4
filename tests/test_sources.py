"""Tests for reading landing files, messages and snapshots. The malformed lines are synthetic test data."""

import datetime as dt

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pulselake.functions.payloads import parse_json_object
from pulselake.jobs.bronze import run_bronze
from pulselake.operators.frames import SchemaError, to_ddl
from pulselake.quality.audits import audit_landing
from pulselake.quality.lineage import build_reconciliation_report
from pulselake.sources import landing as feeds
from pulselake.sources.archive import restore_files
from pulselake.sources.messages import BPM, PAYLOAD_FIELDS, parse_topic
from pulselake.sources.snapshot import Snapshot
from pulselake.storage.schemas import MESSAGE_FIELDS, MESSAGES_BZ
from pulselake.streaming.pipeline import run_streams
from tests.expected import assert_rows, collect_rows
from tests.feeds import (
    MESSAGES,
    make_df,
    json_lines,
    write_landing_file,
    make_bronze_df,
    message,
)

ARCHIVE = {"file_name": "string", "line_no": "bigint", "line": "string"}


def test_csv_reader_tolerates_malformed_lines(spark, landing):
    header = "mac_address,gym,login,logout"
    oversized_line = "A,1,2,3" + ',surplus,"a,b"' * 50_000
    lines = [
        "",
        header,
        "AA,5,1,2",
        '"a,""b",five,"", 2 ',
        "short",
        oversized_line,
        "," * 99_999,
        " ",
        header,
    ]
    write_landing_file(landing, "1-gym_logins.csv", lines)
    write_landing_file(landing, "2-GYM_LOGINS.csv", [header, "not,0,picked,up"])
    assert_rows(
        feeds.read_feed(spark, str(landing), feeds.GYM_LOGINS).select(
            *feeds.GYM_LOGINS.fields
        ),
        [
            ("AA", 5, "1", "2"),
            ('a,"b', None, None, " 2 "),
            ("short", None, None, None),
            ("A", 1, "2", "3"),
            (None, None, None, None),
            ("mac_address", None, "login", "logout"),
        ],
    )


def test_each_json_line_is_one_message(spark, landing):
    valid_line = '{"key":"k","value":{"a":1},"topic":"bpm","timestamp":1678442400}'
    write_landing_file(
        landing,
        "bpm_1.json",
        [
            valid_line,
            "",
            valid_line[:-5],
            f"[{valid_line},{valid_line}]",
            '{"topic":"","timestamp":"1"}',
        ],
    )
    write_landing_file(landing, "date-lookup.json", [valid_line])
    messages_df = feeds.read_feed(spark, str(landing), feeds.MESSAGES).select(
        "value", "topic", "date", "week_part"
    )
    assert_rows(
        messages_df,
        [('{"a":1}', "bpm", dt.date(2023, 3, 10), "2023-10"), *[[None] * 4] * 3],
    )


@pytest.fixture(params=[run_bronze, run_streams])
def load(request, lakehouse, landing):
    """Return a callable that ingests the landing folder twice, in batch or streaming mode."""
    return lambda: [request.param(lakehouse, str(landing)) for _ in range(2)]


def test_ingestion_preserves_all_files_lines_and_topics(lakehouse, landing, load):
    names = [
        "bpm_1.json",
        "_bpm_1.json",
        ".bpm_2.json",
        "_a=b.json",
        "_metadata.json",
        "T10:00 +é%_[1].json",
    ]
    names.append(f"_{'long' * 60}.json")
    topics = [
        "007",
        "a/b=é",
        "..",
        "x" * 250,
        "a\0b",
        "__HIVE_DEFAULT_PARTITION__",
        "~other",
        "a._COPYING_",
        "",
        None,
    ]
    for name in names:
        write_landing_file(
            landing,
            name,
            json_lines(MESSAGE_FIELDS, [message(topic, "{}") for topic in topics]),
        )
    write_landing_file(
        landing, "odd_1.json", ['{"key":"inj","topic":"bpm"}],"x":[', '{"topic":1.50}']
    )
    write_landing_file(
        landing,
        "gym_logins_2023-01-01T10:00.csv",
        ["", "header", "AA,5,1,2" + "," * 70_000],
    )
    write_landing_file(landing, "_registered_users.csv", ["header", "1,2,AA,3"])
    (landing / "loaded").mkdir()
    write_landing_file(landing / "loaded", "bpm_0.json", ["{}"])
    load()
    file_name = feeds.extract_file_name("source_file")
    expected = [(name, topic or None) for name in names for topic in topics]
    expected += [("odd_1.json", None), ("odd_1.json", "1.50")]
    assert_rows(lakehouse.read(MESSAGES_BZ.name).select(file_name, "topic"), expected)
    assert_rows(
        lakehouse.read("gym_logins_bz").select(file_name, "gym"),
        [("gym_logins_2023-01-01T10:00.csv", 5)],
    )
    assert_rows(
        lakehouse.read("registered_users_bz").select(file_name, "user_id"),
        [("_registered_users.csv", "1")],
    )


def test_each_landing_file_is_audited_exactly_once(spark, lakehouse, landing):
    for name in (
        "1-bpm_1.json._COPYING_",
        "_a=b.json",
        ".bpm_1.json",
        "gym_logins:1.csv",
        ".notes.crc",
    ):
        write_landing_file(landing, name, ["é"])
    write_landing_file(landing, "registered_users.csv", [])
    expected = [
        ("multiplex", 2, 6, 3),
        ("gym_logins", 1, 3, 3),
        ("registered_users", 1, 0, 0),
        ("ignored", 2, 6, 3),
    ]
    assert_rows(
        audit_landing(spark, str(landing)), [*expected, ("date_lookup", 0, 0, 0)]
    )
    file_counts_df = (
        build_reconciliation_report(lakehouse, str(landing))
        .filter("tier = 'raw'")
        .drop("tier")
    )
    assert_rows(file_counts_df, [("gym_login_files", 1), ("bpm_files", 1)])


def test_rows_include_load_time_and_source_file(spark, landing):
    name = "registered_users 50%+é.csv"
    write_landing_file(
        landing, name, ["header", "1001,5001,AA:BB:CC:DD:EE:FF,1678451681"]
    )
    start_time = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    registrations_df = feeds.read_feed(spark, str(landing), feeds.REGISTRATIONS)
    [(load_time, file_name)] = collect_rows(
        registrations_df.select("load_time", feeds.extract_file_name("source_file"))
    )
    assert load_time >= start_time
    assert file_name == name


@pytest.mark.parametrize("feed", feeds.FEEDS, ids=lambda feed: feed.name)
def test_feed_without_files_is_empty(spark, landing, feed):
    assert feeds.read_feed(spark, str(landing), feed).isEmpty()


def test_fingerprint_changes_only_when_files_change(spark, landing):
    write_landing_file(landing, "bpm_1.json", ["{}"])
    fingerprint = feeds.fingerprint_folder(spark, str(landing))
    assert feeds.fingerprint_folder(spark, str(landing)) == fingerprint
    for name in ("bpm_1.json", "_bpm_2.json"):
        write_landing_file(landing, name, ["{}", "{}"])
        assert fingerprint != (
            fingerprint := feeds.fingerprint_folder(spark, str(landing))
        )


def test_bpm_fast_path_matches_json_parser(spark):
    numbers = [
        "7",
        "70",
        "0",
        "07",
        "-7",
        "7.5",
        "7.",
        "7.50",
        "7e1",
        '"7"',
        "null",
        "9" * 19,
        "9" * 400,
    ]
    payloads = [
        f'{{"device_id":{a},"time":{b},"heartrate":{c}}}'
        for a in numbers
        for b in numbers
        for c in numbers
    ]
    messages_df = make_bronze_df(
        spark, MESSAGES, [message(BPM, payload) for payload in payloads]
    )
    parsed_df = messages_df.select(
        "value",
        parse_json_object("value", to_ddl(PAYLOAD_FIELDS[BPM])).alias("payload"),
    )
    assert_rows(
        parse_topic(messages_df, BPM, ["value"]),
        collect_rows(parsed_df.select("value", "payload.*")),
    )


def test_restore_files_preserves_line_order(spark, landing):
    long_file_df = (
        spark.range(25_000)
        .select(F.lit("long.txt"), "id", F.col("id").cast("string"))
        .toDF(*ARCHIVE)
    )
    short_file_df = make_df(
        spark, ARCHIVE, [("é 1%.gz", 2, ""), ("é 1%.gz", 1, ' "½",\t')]
    )
    restore_files(long_file_df.union(short_file_df).repartition(3), str(landing))
    restored = {
        file.name: file.read_text(encoding="utf-8")
        for file in landing.iterdir()
        if file.is_file()
    }
    assert restored == {
        "long.txt": "".join(f"{n}\n" for n in range(25_000)),
        "é 1%.gz": ' "½",\t\n\n',
    }


def test_restore_files_rejects_path_traversal(spark, landing):
    with pytest.raises(PythonException, match="not a plain file name"):
        restore_files(make_df(spark, ARCHIVE, [("../escaped", 1, "x")]), str(landing))
    assert not (landing.parent / "escaped").exists()


def test_snapshot_reports_missing_columns_and_tables(spark):
    snapshot = Snapshot(
        spark,
        {"gym_logins": make_df(spark, {"mac_address": "string", "gym": "bigint"}, [])},
    )
    with pytest.raises(
        SchemaError, match="gym_logins: login is missing; logout is missing"
    ):
        snapshot.gym_logins.count()
    with pytest.raises(LookupError, match="relay_messages"):
        snapshot.relay_messages.count()
