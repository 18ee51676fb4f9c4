"""Quality checks for invalid, missing, duplicate and late messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.nulls import all_null, all_not_null
from pulselake.functions.times import (
    HOUR,
    iso_week,
    seconds_between,
    time_from_seconds,
    utc_date,
)
from pulselake.operators.copies import COPIES
from pulselake.operators.quantiles import percentile_from_ranks, rank_values
from pulselake.operators.scans import RunningAggregate, FrameEnd, add_running_aggregates
from pulselake.plans.profiles import UPDATE_TYPES
from pulselake.plans.workouts import START, STOP
from pulselake.sources.messages import (
    BPM,
    PAYLOAD_FIELDS,
    USER_INFO,
    WORKOUT,
    event_time,
    with_payloads,
)
from pulselake.storage.schemas import SUPPORT, TableSpec

QUARANTINE = TableSpec(
    "message_quarantine",
    SUPPORT,
    {
        "topic": "string",
        "partition": "bigint",
        "offset": "bigint",
        "value": "string",
        "source_file": "string",
        "reason": "string",
    },
)

LATE_AFTER_SECONDS = HOUR


def _rejection_reason(topic: str, is_valid_value: Column) -> Column:
    payload = F.col(topic)
    fields = PAYLOAD_FIELDS[topic]
    return (
        F.when(all_null(*(payload[name] for name in fields)), "unreadable")
        .when(
            ~all_not_null(*(payload[name] for name in fields if name.endswith("_id"))),
            "missing_id",
        )
        .when(event_time(topic, payload).isNull(), "missing_time")
        .when(~F.coalesce(is_valid_value, F.lit(False)), "bad_value")
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, each with the first applicable rejection reason."""
    topic = F.col("topic")
    reason = (
        F.when(topic == BPM, _rejection_reason(BPM, F.col(BPM).heartrate > 0))
        .when(
            topic == WORKOUT,
            _rejection_reason(WORKOUT, F.col(WORKOUT).action.isin(START, STOP)),
        )
        .when(
            topic == USER_INFO,
            _rejection_reason(
                USER_INFO, F.col(USER_INFO).update_type.isin(*UPDATE_TYPES)
            ),
        )
        .otherwise("unknown_topic")
    )
    validated = with_payloads(messages).withColumn("reason", reason)
    return validated.filter(F.col("reason").isNotNull()).select(*QUARANTINE.columns)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count redelivered messages and offset gaps per topic and log partition.

    Offsets are packed into 64-bit bitmap words before the shuffle, reducing its size by up to 64x.
    A gap is then a run of zeros within a word, or the distance to the previous word's last set bit.
    """
    partition_keys = ["topic", "partition"]
    bitmap_words = (
        messages.filter(all_not_null(*partition_keys, "offset"))
        .groupBy(*partition_keys, F.shiftright("offset", 6).alias("word"))
        .agg(
            F.count("*").alias("messages"),
            F.expr("bit_or(shiftleft(1L, int(`offset` & 63)))").alias("bits"),
        )
    )
    bit_string = F.bin("bits")
    inner_gaps = F.regexp_extract_all(bit_string, F.lit("(0+)1"))
    word_stats = bitmap_words.select(
        *partition_keys,
        "messages",
        F.bit_count("bits").alias("offsets"),
        (F.col("word") * 64 + F.length(F.substring_index(bit_string, "1", -1))).alias(
            "first"
        ),
        (F.col("word") * 64 + (F.length(bit_string) - 1)).alias("last"),
        F.size(inner_gaps).alias("gaps"),
        F.length(F.array_max(inner_gaps)).alias("longest"),
    )
    with_prev_offset = add_running_aggregates(
        word_stats,
        partition_keys,
        ["first"],
        F.shiftright("first", 22),
        before=RunningAggregate(F.max, "last", FrameEnd.PREVIOUS),
    )
    gap_before = F.col("first") - F.col("before") - 1
    return with_prev_offset.groupBy(*partition_keys).agg(
        F.sum("messages").alias("messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.sum("messages") - F.sum("offsets")).alias("redelivered"),
        (F.sum("gaps") + F.count_if(gap_before > 0)).alias("gaps"),
        (F.max("last") - F.min("first") + 1 - F.sum("offsets")).alias("missing"),
        F.max(F.greatest("longest", gap_before, F.lit(0))).alias("longest_gap"),
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Summarize the delay from event time to arrival in the log, per topic and ISO week of arrival."""
    arrival_ts = time_from_seconds(F.col("timestamp"))
    event_ts = F.coalesce(
        *(event_time(topic, F.col(topic)) for topic in PAYLOAD_FIELDS)
    )
    delay = F.col("delay")
    delays = with_payloads(
        messages.filter(F.col("topic").isin(*PAYLOAD_FIELDS))
    ).select(
        "topic",
        iso_week(utc_date(arrival_ts)).alias("iso_week"),
        seconds_between(event_ts, arrival_ts).alias("delay"),
    )
    group_keys = ["topic", "iso_week"]
    return (
        rank_values(delays, group_keys, "delay", block_width=HOUR)
        .groupBy(*group_keys)
        .agg(
            F.sum(COPIES).alias("messages"),
            F.sum(F.when(delay < 0, F.col(COPIES)).otherwise(0)).alias("early"),
            F.sum(F.when(delay > LATE_AFTER_SECONDS, F.col(COPIES)).otherwise(0)).alias(
                "late"
            ),
            percentile_from_ranks("delay", 99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
