"""Builders for small test feeds. All users, devices and readings are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pulselake.operators.frames import Columns
from pulselake.storage import schemas

REGISTRATIONS = schemas.REGISTRATION_FIELDS | schemas.LINEAGE_COLUMNS
GYM_LOGINS = schemas.GYM_LOGIN_FIELDS | schemas.LINEAGE_COLUMNS
MESSAGES = schemas.MESSAGE_FIELDS | schemas.LINEAGE_COLUMNS

# Epoch seconds of 2023-01-10 00:00 UTC. The builders take times as offsets in seconds from this value.
ORIGIN = 1_673_308_800
AS_OF = dt.date(2023, 1, 31)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> dt.datetime:
    """Return the naive UTC datetime `seconds` after ORIGIN."""
    return (
        dt.datetime(1970, 1, 1)
        + dt.timedelta(seconds=ORIGIN)
        + dt.timedelta(seconds=seconds)
    )


def make_arrow_table(columns: Columns, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame, interpreting timestamps as UTC regardless of the session time zone."""
    return spark.createDataFrame(make_arrow_table(columns, rows))


def make_bronze_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence], load_day: int = 1
) -> DataFrame:
    """Create a Bronze DataFrame with lineage columns for a load `load_day` days after ORIGIN."""
    return make_df(
        spark,
        columns,
        [(*row, timestamp_at(load_day * 86_400), f"night-{load_day}") for row in rows],
    )


def message(topic: str | None, value: str | None, offset: int = 0) -> tuple:
    return "sender", value, topic, 0, offset, ORIGIN


def _payload(**fields) -> str:
    return json.dumps(fields, separators=(",", ":"))


def make_bpm_message(
    device_id: int | None, seconds: int, heart_rate: float | None
) -> tuple:
    return message(
        "bpm",
        _payload(device_id=device_id, time=ORIGIN + seconds, heartrate=heart_rate),
    )


def make_workout_message(
    user_id: int, action: str, seconds: float, session: int = 1, workout_id: int = 1
) -> tuple:
    ids = {"user_id": user_id, "workout_id": workout_id, "session_id": session}
    return message(
        "workout", _payload(**ids, timestamp=ORIGIN + seconds, action=action)
    )


def make_session_messages(
    user_id: int, start: float, end: float, number: int = 1
) -> list[tuple]:
    return [
        make_workout_message(user_id, "start", start, number),
        make_workout_message(user_id, "stop", end, number),
    ]


def make_cdc_message(
    user_id: int,
    update_type: str | None,
    seconds: float,
    city: str = "Oldtown",
    offset: int = 0,
) -> tuple:
    profile = {
        "dob": "03/12/1990",
        "sex": "F",
        "gender": "F",
        "first_name": "Ada",
        "last_name": "Example",
    }
    address = {
        "street_address": "1 Test Road",
        "city": city,
        "state": "North",
        "zip": 1000,
    }
    payload = _payload(
        user_id=user_id,
        update_type=update_type,
        timestamp=ORIGIN + seconds,
        **profile,
        address=address,
    )
    return message("user_info", payload, offset)


def registration(
    user_id: int | None, device_id: int | None, mac: str | None = None, seconds: int = 0
) -> tuple:
    return (
        None if user_id is None else str(user_id),
        device_id,
        mac,
        str(ORIGIN + seconds),
    )


def visit(mac: str | None, login: int, logout: int, gym: int = 1) -> tuple:
    return mac, gym, str(ORIGIN + login), str(ORIGIN + logout)


def csv_lines(fields: Columns, rows: Iterable[Sequence]) -> list[str]:
    return [
        ",".join("" if value is None else str(value) for value in row)
        for row in [list(fields), *rows]
    ]


def json_lines(fields: Columns, rows: Iterable[Sequence]) -> list[str]:
    return [_payload(**dict(zip(fields, row))) for row in rows]


def write_landing_file(landing_dir: Path, filename: str, lines: Iterable[str]) -> None:
    (landing_dir / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )


def write_member_files(landing_dir: Path, user_id: int) -> None:
    """Write one member's landing files: a registration, profile, gym visit, workout session and two BPM readings."""
    device_id = 100 + user_id
    mac = f"AA:BB:CC:00:00:{user_id:02}"
    messages = [
        make_cdc_message(user_id, "new", 0),
        *make_session_messages(user_id, 1800, 3600),
        make_bpm_message(device_id, 2000, 120.0),
    ]
    messages.append(make_bpm_message(device_id, 3000, 160.0))
    registrations = [registration(user_id, device_id, mac)]
    write_landing_file(
        landing_dir,
        f"{user_id}-registered_users.csv",
        csv_lines(schemas.REGISTRATION_FIELDS, registrations),
    )
    write_landing_file(
        landing_dir,
        f"{user_id}-gym_logins.csv",
        csv_lines(schemas.GYM_LOGIN_FIELDS, [visit(mac, 0, 5400)]),
    )
    write_landing_file(
        landing_dir,
        f"{user_id}-bpm_1.json",
        json_lines(schemas.MESSAGE_FIELDS, messages),
    )
