"""Topic schemas and payload parsing for the multiplexed message log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.payloads import parse_json_object
from pulselake.functions.times import (
    time_from_fractional_seconds,
    time_from_millis,
    time_from_seconds,
)
from pulselake.operators.frames import Columns, to_ddl, flatten_struct

BPM = "bpm"
WORKOUT = "workout"
USER_INFO = "user_info"

# Payload schema for each topic.
PAYLOAD_FIELDS: dict[str, Columns] = {
    BPM: {"device_id": "bigint", "time": "bigint", "heartrate": "double"},
    WORKOUT: {
        "user_id": "bigint",
        "workout_id": "int",
        "timestamp": "double",
        "action": "string",
        "session_id": "int",
    },
    USER_INFO: {
        "user_id": "bigint",
        "update_type": "string",
        "timestamp": "double",
        "dob": "string",
        "sex": "string",
        "gender": "string",
        "first_name": "string",
        "last_name": "string",
        "address": "struct<street_address: string, city: string, state: string, zip: int>",
    },
}
RELAYED_FIELDS = {"topic": "string", "value": "string", "timestamp": "bigint"}

_CANONICAL_READING_PATTERN = (
    r'^\{"device_id":[1-9]\d*,"time":[1-9]\d*,"heartrate":[1-9]\d*\.\d+\}\z'
)
_CANONICAL_READING_STRUCT_SQL = """struct(
    try_cast(substring_index(substring_index(value, ',', 1), ':', -1) AS bigint) AS device_id,
    try_cast(substring_index(substring_index(value, ',', 2), ':', -1) AS bigint) AS time,
    cast(substring_index(substring_index(value, ':', -1), '}', 1) AS double) AS heartrate
)"""


def parse_topic(
    messages: DataFrame, topic: str, keep_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse the messages that exactly match `topic`, returning `keep_cols` followed by the payload fields."""
    topic_df = messages.filter(F.col("topic") == topic)
    return flatten_struct(
        _parse_canonical_reading(topic_df) if topic == BPM else topic_df,
        _parse_payload(topic),
        keep_cols,
    )


def with_payloads(messages: DataFrame) -> DataFrame:
    """Parse all topics in one scan, adding a struct column named after each topic that is null for other topics."""
    payloads = [
        F.when(F.col("topic") == topic, _parse_payload(topic)).alias(topic)
        for topic in PAYLOAD_FIELDS
    ]
    return flatten_struct(
        _parse_canonical_reading(messages), F.struct(*payloads), messages.columns
    )


def event_time(topic: str, payload: Column | None = None) -> Column:
    """Return the sender's event time from `payload`, or from the `parse_topic` output columns if it is omitted."""
    field, to_timestamp = (
        ("time", time_from_seconds)
        if topic == BPM
        else ("timestamp", time_from_fractional_seconds)
    )
    return to_timestamp(F.col(field) if payload is None else payload[field])


def _parse_canonical_reading(messages: DataFrame) -> DataFrame:
    """Add `_plain` with the fields of canonically formatted readings and `_other` with the raw text of other messages.

    Readings make up 90% of the log and nearly all use the canonical format. Extracting their values with
    string functions is twice as fast as JSON parsing, so only other formats fall back to the JSON parser.
    """
    parsed_df = messages.withColumn(
        "_plain",
        F.when(
            F.col("value").rlike(_CANONICAL_READING_PATTERN),
            F.expr(_CANONICAL_READING_STRUCT_SQL),
        ),
    )
    return parsed_df.withColumn("_other", F.when(F.isnull("_plain"), F.col("value")))


def _parse_payload(topic: str) -> Column:
    schema_ddl = to_ddl(PAYLOAD_FIELDS[topic])
    if topic == BPM:
        return F.when(F.isnull("_other"), F.col("_plain")).otherwise(
            parse_json_object("_other", schema_ddl)
        )
    return parse_json_object("value", schema_ddl)


def unwrap_relayed(
    relay_messages: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract the messages relayed by phone gateways from their envelopes, dropping those without a topic."""
    inner_message = parse_json_object("value", to_ddl(RELAYED_FIELDS))
    unwrapped_df = flatten_struct(
        relay_messages, inner_message, ["key", "partition", "offset", *keep_cols]
    ).filter(F.col("topic").isNotNull())
    return unwrapped_df.withColumn(
        "event_time", time_from_millis(F.col("timestamp"))
    ).drop("timestamp")
