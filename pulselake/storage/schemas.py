"""Table definitions. Writes are validated against these to prevent schema drift."""

from dataclasses import dataclass

from pulselake.operators.frames import Columns

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Tables outside the medallion layers: rejected records, sketches and incremental job state.
SUPPORT = "support"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Name, schema and partition layout of a table.

    Attributes:
        partition_by: Partition columns.
        free_text: Partition columns containing arbitrary producer text, which may be unsafe in a folder name.
        shard_by: Column from which a hidden partition column is derived, so that a merge reads and
            rewrites only the affected shards. Timestamps are bucketed by period and ids by range, so the
            number of shards grows with the data.
    """

    name: str
    layer: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    free_text: tuple[str, ...] = ()
    shard_by: str | None = None


SESSION_KEY = ("user_id", "workout_id", "session_id")

# Fields of the source feeds, in file order.
REGISTRATION_FIELDS = {
    "user_id": "string",
    "device_id": "bigint",
    "mac_address": "string",
    "registration_timestamp": "string",
}
GYM_LOGIN_FIELDS = {
    "mac_address": "string",
    "gym": "bigint",
    "login": "string",
    "logout": "string",
}
MESSAGE_FIELDS = {
    "key": "string",
    "value": "string",
    "topic": "string",
    "partition": "bigint",
    "offset": "bigint",
    "timestamp": "bigint",
}

# Types declared by the producers. Bronze stores several of these fields as strings to avoid data loss.
DECLARED_REGISTRATIONS = REGISTRATION_FIELDS | {
    "user_id": "bigint",
    "registration_timestamp": "double",
}
DECLARED_GYM_LOGINS = GYM_LOGIN_FIELDS | {"login": "double", "logout": "double"}

LINEAGE_COLUMNS = {"load_time": "timestamp", "source_file": "string"}
READING_COLUMNS = {"device_id": "bigint", "time": "timestamp", "heartrate": "double"}
SESSION_ID_COLUMNS = {"user_id": "bigint", "workout_id": "int", "session_id": "int"}
SESSION_COLUMNS = SESSION_ID_COLUMNS | {
    "start_time": "timestamp",
    "end_time": "timestamp",
}
DEMOGRAPHIC_COLUMNS = {
    "age_group": "string",
    "gender": "string",
    "city": "string",
    "state": "string",
}
BPM_STATS_COLUMNS = {
    "min_bpm": "double",
    "avg_bpm": "double",
    "max_bpm": "double",
    "num_recordings": "bigint",
}

REGISTERED_USERS_BZ = TableSpec(
    "registered_users_bz", BRONZE, REGISTRATION_FIELDS | LINEAGE_COLUMNS
)
GYM_LOGINS_BZ = TableSpec("gym_logins_bz", BRONZE, GYM_LOGIN_FIELDS | LINEAGE_COLUMNS)
MESSAGES_BZ = TableSpec(
    "kafka_multiplex_bz",
    BRONZE,
    MESSAGE_FIELDS | {"date": "date", "week_part": "string"} | LINEAGE_COLUMNS,
    partition_by=("topic", "week_part"),
    free_text=("topic",),
)

USERS = TableSpec(
    "users",
    SILVER,
    {
        "user_id": "bigint",
        "device_id": "bigint",
        "mac_address": "string",
        "registration_timestamp": "timestamp",
    },
    shard_by="user_id",
)
GYM_LOGS = TableSpec(
    "gym_logs",
    SILVER,
    {
        "mac_address": "string",
        "gym": "bigint",
        "login": "timestamp",
        "logout": "timestamp",
        "duration_minutes": "double",
    },
)
USER_PROFILE = TableSpec(
    "user_profile",
    SILVER,
    {
        "user_id": "bigint",
        "dob": "date",
        "sex": "string",
        "gender": "string",
        "first_name": "string",
        "last_name": "string",
        "street_address": "string",
        "city": "string",
        "state": "string",
        "zip": "int",
        "updated": "timestamp",
    },
    shard_by="user_id",
)
HEART_RATE = TableSpec(
    "heart_rate", SILVER, READING_COLUMNS | {"valid": "boolean"}, shard_by="time"
)
USER_BINS = TableSpec("user_bins", SILVER, {"user_id": "bigint"} | DEMOGRAPHIC_COLUMNS)
WORKOUTS = TableSpec(
    "workouts",
    SILVER,
    {
        "user_id": "bigint",
        "workout_id": "int",
        "time": "timestamp",
        "action": "string",
        "session_id": "int",
    },
)
COMPLETED_WORKOUTS = TableSpec("completed_workouts", SILVER, SESSION_COLUMNS)
WORKOUT_BPM = TableSpec(
    "workout_bpm",
    SILVER,
    SESSION_COLUMNS | {"time": "timestamp", "heartrate": "double"},
)
DATE_LOOKUP = TableSpec(
    "date_lookup",
    SILVER,
    {
        "date": "date",
        "week": "int",
        "year": "int",
        "month": "int",
        "dayofweek": "int",
        "dayofmonth": "int",
        "dayofyear": "int",
        "week_part": "string",
    },
)
CALENDAR_FIELDS = dict.fromkeys(DATE_LOOKUP.columns, "string")

WORKOUT_BPM_SUMMARY = TableSpec(
    "workout_bpm_summary",
    GOLD,
    SESSION_ID_COLUMNS | DEMOGRAPHIC_COLUMNS | BPM_STATS_COLUMNS,
    shard_by="user_id",
)
GYM_SUMMARY_VIEW = "gym_summary"
GYM_SUMMARY_COLUMNS = (
    "date",
    "gym",
    "mac_address",
    "workout_id",
    "session_id",
    "minutes_in_gym",
    "minutes_exercising",
)

WORKOUT_REJECTS = TableSpec(
    "workout_rejects", SUPPORT, MESSAGE_FIELDS | LINEAGE_COLUMNS
)
# Populated only while a rebuild is in progress or waiting to be resumed.
MATCHED_READINGS = TableSpec(
    "matched_readings", SUPPORT, WORKOUT_BPM.columns | {"copies": "bigint"}
)
PROFILE_HISTORY = TableSpec(
    "user_profile_history",
    SUPPORT,
    {
        "user_id": "bigint",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
        "dob": "date",
        "gender": "string",
        "city": "string",
        "state": "string",
    },
)
DEVICE_SKETCHES = TableSpec(
    "daily_device_sketches",
    SUPPORT,
    {"date": "date", "readings": "bigint", "devices": "binary"},
)

CORE_TABLES = (
    REGISTERED_USERS_BZ,
    GYM_LOGINS_BZ,
    MESSAGES_BZ,
    USERS,
    GYM_LOGS,
    USER_PROFILE,
    HEART_RATE,
    USER_BINS,
    WORKOUTS,
    COMPLETED_WORKOUTS,
    WORKOUT_BPM,
    DATE_LOOKUP,
    WORKOUT_BPM_SUMMARY,
)
LAYER_BY_TABLE = {table.name: table.layer for table in CORE_TABLES} | {
    GYM_SUMMARY_VIEW: GOLD
}
