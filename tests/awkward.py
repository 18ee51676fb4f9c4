"""Generates a small random snapshot with far more edge cases than real feeds.

All data is synthetic, including the malformed text. IDs and timestamps have low cardinality, so ties,
shared devices and adjacent intervals are common. Keys are skewed: the first value of each accounts for
more than a third of the rows. Arrival order is independent of event time.
"""

import datetime as dt
import json
import random
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from pulselake.storage import schemas
from tests.feeds import (
    GYM_LOGINS,
    MESSAGES,
    ORIGIN,
    REGISTRATIONS,
    make_arrow_table,
    timestamp_at,
    csv_lines,
    json_lines,
)

DAY = 86_400
USERS = range(1, 13)
DEVICES = range(100, 108)
MACS = [
    "aa:bb:cc:00:00:01",
    "AA:BB:CC:00:00:01",
    "aa:bb:cc:00:00:02",
    "0d:0e:0f:00:00:03",
    " 0d-0e",
    "AA:B",
]
DAYS = [-8, -10, -9, -7, -6, -5, -3, 6, 7]
SECONDS = [
    0,
    1,
    59,
    60,
    299,
    300,
    301,
    600,
    601,
    900,
    1201,
    3599,
    3600,
    43_200,
    86_100,
    86_399,
]
LOAD_TIMES = [timestamp_at(day * DAY) for day in (-9, -8, -7, -6, -1, 9)]
MALFORMED_TEXT = [
    None,
    "",
    " ",
    "soon",
    "1e3",
    " 7 ",
    "007",
    "+3",
    "-5",
    "1.5",
    "9" * 20,
    f"{ORIGIN}000",
]
MALFORMED_FIELDS = [None, "7", "", 1.5, -1, 0, True, 10**15, [1], {"nested": 1}]
MALFORMED_PAYLOADS = [
    None,
    "",
    "link lost",
    "{}",
    "[]",
    "null",
    "7",
    '{"user_id":1',
    '[{"user_id":1,"device_id":100}]',
]


class _FeedGenerator(random.Random):
    def skewed(self, values: Sequence):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, value, replacements: Sequence = (None,)):
        return self.choice(replacements) if self.random() < 0.05 else value

    def epoch(self) -> int:
        return ORIGIN + self.skewed(DAYS) * DAY + self.choice(SECONDS)

    def with_repeats(self, make_row: Callable[[], tuple], count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5)

    def registration(self) -> tuple:
        user_id, registered_at = (
            self.mostly(str(value), MALFORMED_TEXT)
            for value in (self.skewed(USERS), self.epoch())
        )
        return (
            user_id,
            self.mostly(self.skewed(DEVICES)),
            self.mostly(self.skewed(MACS)),
            registered_at,
        )

    def visit(self) -> tuple:
        login = self.epoch()
        logout = login + self.choice([-60, 0, 1, 30, 90, 300, 600, 3600, DAY, 3 * DAY])
        timestamps = (
            self.mostly(self.choice(["{}", "{}.5", " {}e0"]).format(t), MALFORMED_TEXT)
            for t in (login, logout)
        )
        return (
            self.mostly(self.skewed(MACS)),
            self.mostly(self.skewed([1, 2, 3])),
            *timestamps,
        )

    def calendar_day(self) -> tuple:
        day = timestamp_at(self.choice(DAYS) * DAY).date()
        parts = [str(day), *day.strftime("%V %Y %m %w %d %j %Y-%V").split()]
        return tuple(
            self.mostly(part, [*MALFORMED_TEXT, "2023-02-30", f" {day} "])
            for part in parts
        )

    def bpm(self) -> dict:
        heart_rate = self.choice(
            [0, 20.5, 39.9, 40, 61.5, 95.0, 133.0, 170.2, 220, 220.1, 250.0]
        )
        return {
            "device_id": self.skewed([*DEVICES, 999]),
            "time": self.epoch(),
            "heartrate": heart_rate,
        }

    def workout(self) -> dict:
        return {
            "user_id": self.skewed([*USERS, 99]),
            "workout_id": self.skewed([1, 2]),
            "timestamp": self.epoch() + self.choice([0, 0, 0.5, 0.000001]),
            "action": self.mostly(self.choice(["start", "stop"]), ["pause", "START"]),
            "session_id": self.skewed([1, 2, 3]),
        }

    def user_info(self) -> dict:
        dob = self.choice(
            [
                "01/31/2005",
                "02/01/2005",
                "1958-01-31",
                "02/29/1980",
                "02/30/1980",
                "01/01/2030",
            ]
        )
        location = {
            "city": self.choice(["Åby", "åby", None]),
            "state": self.choice(["North", "South"]),
        }
        return {
            "user_id": self.skewed(USERS),
            "update_type": self.choice(
                ["new", "update", "update", "update", "delete", "DELETE"]
            ),
            "timestamp": ORIGIN + self.choice(DAYS) * DAY + self.choice([0, 0.25]),
            "dob": dob,
            **{
                name: self.choice(["F", "M", "f ", None])
                for name in ("sex", "gender", "first_name", "last_name")
            },
            "address": {
                "street_address": "1 Test Road",
                "zip": self.mostly(1000, MALFORMED_FIELDS),
                **location,
            },
        }

    def payload(self, fields: dict) -> str | None:
        fuzzed_fields = {
            name: self.mostly(value, MALFORMED_FIELDS) for name, value in fields.items()
        }
        text = json.dumps(fuzzed_fields, separators=(",", ":"))
        return self.mostly(
            text,
            [*MALFORMED_PAYLOADS, text[:-1], f"{text}{text}", f"{text} x", f" {text} "],
        )

    def envelope(self, topic: str | None, value: str | None) -> tuple:
        partition_and_offset = self.choice([0, 1]), self.randrange(-70, 400)
        key = str(self.skewed(DEVICES))
        received_at = self.mostly(self.epoch(), [None, -1, 10**15])
        return (
            self.mostly(key),
            value,
            topic,
            *map(self.mostly, partition_and_offset),
            received_at,
        )

    def message(self) -> tuple:
        topic = self.choices(["bpm", "workout", "user_info"], [10, 3, 2])[0]
        return self.envelope(
            self.mostly(topic, [None, "", "BPM", "a/b=c"]),
            self.payload(getattr(self, topic)()),
        )

    def relayed(self) -> tuple:
        inner_message = {
            "topic": self.choice(["bpm", ""]),
            "value": self.payload(self.bpm()),
            "timestamp": self.epoch() * 1000,
        }
        return self.envelope("relay", self.payload(inner_message))

    def forwarded(self, direct_message: tuple) -> tuple:
        """Return a relayed duplicate or near-duplicate of `direct_message`."""
        inner_message = {
            "topic": direct_message[2],
            "value": self.choice([direct_message[1], f"{direct_message[1]} "]),
        }
        return self.envelope(
            "relay", self.payload(inner_message | {"timestamp": self.epoch() * 1000})
        )

    def landed_lines(self) -> list[tuple]:
        files: dict[str, tuple[dt.datetime, list[str]]] = {
            "date-lookup.json": (
                LOAD_TIMES[0],
                json_lines(schemas.CALENDAR_FIELDS, [self.calendar_day()]),
            ),
            "closed gym_logins+%20.csv": (
                LOAD_TIMES[0],
                ["", "mac_address,gym,login,logout"],
            ),
            "GYM_LOGINS.CSV": (LOAD_TIMES[0], ["not,picked,up"]),
            ".upload.part": (LOAD_TIMES[-1], ["½"]),
        }
        for load_index, landed_at in enumerate(LOAD_TIMES[1::2]):
            users = csv_lines(
                schemas.REGISTRATION_FIELDS, self.with_repeats(self.registration, 10)
            )
            visits = csv_lines(
                schemas.GYM_LOGIN_FIELDS, self.with_repeats(self.visit, 30)
            )
            messages = json_lines(
                schemas.MESSAGE_FIELDS, self.with_repeats(self.message, 250)
            )
            files[f"registered_users {load_index}+%20é.csv"] = landed_at, [
                "",
                *users,
                users[0],
                '"8","x","a,b",""',
                "9",
                ",,,",
            ]
            files[f"gym_logins_{load_index}.csv"] = landed_at, [
                *visits,
                "  ",
                f"{visits[1]},surplus",
                "#aa, 2 ,1,2",
            ]
            files[f"bpm_{load_index}.json"] = landed_at, [
                *messages,
                "",
                messages[0][:40],
                "[]",
                '{"value":{"a":1},"key":7}',
            ]
            for name, lines in (
                ("registered_users.csv", users),
                ("gym_logins.csv", visits),
                ("bpm_.json", messages),
            ):
                files[["_a=", ".", "10:00 "][load_index] + name] = landed_at, lines[:4]
        files["bpm_9.json._COPYING_"] = LOAD_TIMES[0], messages[:1]
        return [
            (name, line_no, line, landed_at)
            for name, (landed_at, lines) in files.items()
            for line_no, line in enumerate(lines, 1)
        ]


def write_edge_case_snapshot(output_dir: Path, seed: int) -> None:
    """Generate the snapshot tables and write them to `output_dir` as Parquet files."""
    generator = _FeedGenerator(seed)

    def make_bronze_rows(make_row: Callable[[], tuple], count: int) -> list[tuple]:
        return [
            (*row, generator.choice(LOAD_TIMES), "made-up.file")
            for row in generator.with_repeats(make_row, count)
        ]

    landing_lines_schema = {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "landed_at": "timestamp",
    }
    tables = {
        "registered_users": (
            REGISTRATIONS,
            make_bronze_rows(generator.registration, 40),
        ),
        "gym_logins": (GYM_LOGINS, make_bronze_rows(generator.visit, 120)),
        "multiplex_messages": (
            MESSAGES,
            messages := make_bronze_rows(generator.message, 1200),
        ),
        "relay_messages": (MESSAGES, make_bronze_rows(generator.relayed, 150)),
        "date_lookup_raw": (
            schemas.CALENDAR_FIELDS,
            generator.with_repeats(generator.calendar_day, 20),
        ),
        "landing_lines": (landing_lines_schema, generator.landed_lines()),
        "relay_backlog": (
            MESSAGES,
            make_bronze_rows(
                lambda: generator.forwarded(generator.skewed(messages[:40])), 100
            ),
        ),
    }
    for name, (columns, rows) in tables.items():
        pq.write_table(
            make_arrow_table(columns, generator.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )
