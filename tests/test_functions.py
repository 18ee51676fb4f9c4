"""Tests for parsing dirty text, epoch values and JSON. All malformed values are synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulselake.functions import bands, demographics, payloads, text, times
from tests.expected import collect_rows
from tests.feeds import make_df


@pytest.fixture
def check(spark):
    """Provide a helper asserting that a column function maps `cases` keys to their values and `null_cases` to null."""

    def assert_column_function(function, sql_type, cases, null_cases=()):
        expected = cases | dict.fromkeys(null_cases)
        input_df = make_df(spark, {"x": sql_type}, [[value] for value in expected])
        assert (
            dict(collect_rows(input_df.select("x", function(F.col("x")).alias("y"))))
            == expected
        )

    return assert_column_function


def test_integer_from_text(check):
    valid_cases = {
        "7": 7,
        " 007\t": 7,
        "+7": 7,
        "-7": -7,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    check(
        text.integer_from_text,
        "string",
        valid_cases,
        [None, "", "7.0", "1e3", "7 7", "٧", "7L", "9223372036854775808"],
    )
    check(
        lambda x: text.integer_from_text(x, "int"),
        "string",
        {"2147483647": 2**31 - 1},
        ["2147483648"],
    )


def test_decimal_from_text(check):
    valid_cases = {
        "1.5": 1.5,
        " .5 ": 0.5,
        "5.": 5.0,
        "-1E3": -1000.0,
        "1e999": float("inf"),
    }
    check(
        text.decimal_from_text,
        "string",
        valid_cases,
        ["", ".", "NaN", "Infinity", "1d", "1f", "0x10", "1,5", "1e"],
    )


def test_date_from_text(check):
    valid_cases = {" 2024-02-29 ": dt.date(2024, 2, 29)}
    check(
        text.date_from_text,
        "string",
        valid_cases,
        ["2023-02-29", "2023", "2023-1-5", "2023-01-05T00", "0000-01-01"],
    )


def test_birth_date_accepts_only_us_and_iso_formats(check):
    valid_cases = dict.fromkeys(["03/12/2005", "2005-03-12"], dt.date(2005, 3, 12))
    check(
        text.birth_date,
        "string",
        valid_cases,
        ["3/12/2005", "13/01/2005", "02/30/2005", " 03/12/2005", "03/12/2005\n"],
    )


def test_strict_cast_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        text.strict_cast(F.lit("7"), "binary")


def test_sql_string_round_trip(spark):
    unescaped = "it's a \\ 'path'"
    assert (
        spark.sql(f"SELECT {text.sql_string_literal(unescaped)}").first()[0]
        == unescaped
    )


def test_epoch_seconds_cover_1970_to_9999(check):
    valid_cases = {
        0.0: dt.datetime(1970, 1, 1),
        1678451681.9: dt.datetime(2023, 3, 10, 12, 34, 41),
        # Falls in the ambiguous hour when DST ends in the session time zone.
        1699165800.0: dt.datetime(2023, 11, 5, 6, 30),
        253402300799.0: dt.datetime(9999, 12, 31, 23, 59, 59),
    }
    check(
        times.time_from_seconds,
        "double",
        valid_cases,
        [None, -0.5, 253402300800.0, 1e300, float("inf")],
    )


def test_preserves_subsecond_precision(check):
    timestamp = dt.datetime(2023, 3, 10, 12, 34, 41, 523000)
    check(
        times.time_from_fractional_seconds,
        "double",
        {1678451681.523: timestamp},
        [-1e-6, 1e300],
    )
    check(times.time_from_millis, "bigint", {1678451681523: timestamp}, [-1, 2**63 - 1])


def test_date_conversions_use_utc(check):
    check(
        times.utc_date,
        "timestamp",
        {dt.datetime(2023, 3, 10, 0, 30): dt.date(2023, 3, 10)},
    )
    check(times.utc_midnight, "date", {dt.date(2023, 3, 10): dt.datetime(2023, 3, 10)})


def test_week_part_and_iso_week_differ_at_year_boundary(check):
    dates = dt.date(2023, 1, 1), dt.date(2023, 3, 10), dt.date(2024, 12, 30)
    check(
        times.week_part,
        "date",
        dict(zip(dates, ["2023-52", "2023-10", "2024-1"])),
        [None],
    )
    check(
        times.iso_week,
        "date",
        dict(zip(dates, ["2022-52", "2023-10", "2025-1"])),
        [None],
    )


def test_age_groups(check):
    groups = {
        -1: "under 18",
        17: "under 18",
        18: "18-34",
        34: "18-34",
        35: "35-49",
        50: "50-64",
        65: "65+",
    }
    check(demographics.age_group, "int", groups | {None: "65+"})


def test_bucketize_requires_increasing_edges(spark):
    with pytest.raises(ValueError, match="rising"):
        demographics.bucketize(F.lit(1), [5, 2], ["a", "b", "c"])


def test_day_count_age_and_calendar_age_can_differ_on_birthday(check):
    as_of = F.lit(dt.date(2023, 3, 12))
    birth_date = dt.date(2005, 3, 12)
    future_birth_date = dt.date(2023, 3, 13)
    check(
        lambda dob: demographics.day_count_age(dob, as_of),
        "date",
        {birth_date: 17, future_birth_date: -1},
    )
    check(
        lambda dob: demographics.calendar_age(dob, as_of),
        "date",
        {birth_date: 18, dt.date(2005, 3, 13): 17},
        [future_birth_date],
    )


def test_plausible_heart_rate_bounds_are_inclusive(check):
    check(
        bands.is_plausible,
        "double",
        {39.9: False, 40.0: True, 220.0: True, 220.1: False},
    )


def test_validates_mac_address_format(check):
    malformed = [
        "aa-bb-cc-dd-ee-ff",
        "aa:bb:cc:dd:ee",
        " aa:bb:cc:dd:ee:ff",
        "aa:bb:cc:dd:ee:fg",
    ]
    check(
        bands.is_well_formed_mac,
        "string",
        {"AA:bb:0C:dd:ee:ff": True} | dict.fromkeys(malformed, False),
    )


def test_json_type_mismatch_does_not_affect_other_fields(check):
    type_mismatches = [
        f'{{"n":{value},"s":"x"}}'
        for value in ('"1"', "1.0", "[1]", '{"n":1}', "true", "9" * 20)
    ]
    cases = dict.fromkeys(type_mismatches, {"n": None, "s": "x"})
    cases[' {"n":1,"N":2,"s":{"a":[1]}} '] = {"n": 1, "s": '{"a":[1]}'}
    check(
        lambda _: payloads.parse_json_object("x", "n bigint, s string"), "string", cases
    )


def test_json_string_field_preserves_number_formatting(check):
    values = ["1.50", "-0", "1E+2", '{"a":1e2,"b":"1.0\\"2","c":[0.10]}']
    cases = {
        f'{{"n":7,"inner":{{"s": {value}}}}}': {"n": 7, "inner": {"s": value}}
        for value in values
    }
    check(
        lambda _: payloads.parse_json_object("x", "n bigint, inner struct<s: string>"),
        "string",
        cases,
        ['{"s":01}'],
    )


def test_json_parsing_requires_single_complete_object(check):
    malformed = [
        None,
        "",
        "null",
        "7",
        '{"n":1',
        '{"n":1}x',
        '{"n":1}{"n":2}',
        '{"n":1},{"n":2}',
        '[{"n":1}]',
        "{'n':1}",
    ]
    malformed += ['{"n":1}],"x":[', '{"n":1}]}', '{"n":1},{}]}', '{"n":1},{"x":1']
    check(
        lambda _: payloads.parse_json_object("x", "n bigint").n,
        "string",
        {'{"n":1}': 1},
        malformed,
    )
