"""Parse heart-rate readings and match them to users and sessions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.bands import is_plausible
from pulselake.functions.nulls import all_not_null
from pulselake.functions.times import DAY, time_bucket_start
from pulselake.operators.copies import (
    COPIES,
    collapse_duplicates,
    get_copy_count,
    expand_duplicates,
)
from pulselake.operators.intervals import interval_join
from pulselake.operators.joins import lookup_join
from pulselake.operators.scans import as_of
from pulselake.plans.users import join_user_device
from pulselake.sources.messages import BPM, parse_topic, event_time
from pulselake.storage.schemas import READING_COLUMNS


def parse_bpm_payloads(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse `device_id`, `time` and `heartrate` from all heart-rate messages, including invalid ones."""
    return parse_topic(messages, BPM, keep).select(
        "device_id", event_time(BPM).alias("time"), "heartrate", *keep
    )


def has_heart_rate() -> Column:
    """Return whether the heart rate is positive. Bands send null, zero or less when they have no measurement."""
    return F.coalesce(F.col("heartrate") > 0, F.lit(False))


def heart_rate(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return readings with a positive heart rate, flagged `valid` if the rate is plausible."""
    readings = parse_bpm_payloads(messages, keep).filter(has_heart_rate())
    return readings.select(
        *READING_COLUMNS, is_plausible(F.col("heartrate")).alias("valid"), *keep
    )


def drop_missing_device_or_time(readings: DataFrame) -> DataFrame:
    """Drop readings with a null `device_id` or `time`."""
    return readings.filter(all_not_null("device_id", "time"))


def filter_plausible_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings with a non-null device and time, keeping duplicates."""
    return (
        drop_missing_device_or_time(readings).filter("valid").select(*READING_COLUMNS)
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by device and time, keeping the highest heart rate."""
    return readings.groupBy("device_id", "time").agg(
        F.max("heartrate").alias("heartrate")
    )


def user_readings(readings: DataFrame, users: DataFrame) -> DataFrame:
    """Join distinct plausible readings to every user registered to the device."""
    user_devices = users.select("user_id", "device_id").dropna()
    return lookup_join(
        filter_plausible_readings(readings).distinct(), user_devices, ["device_id"]
    ).select("user_id", *READING_COLUMNS)


def join_session_readings(
    readings: DataFrame, users: DataFrame, sessions: DataFrame, *user_cols: str
) -> DataFrame:
    """Join each session to the readings from its user's device between its start and end, inclusive.

    `user_cols` are extra columns of `users` to include. If the readings may contain duplicates, use
    `join_counted_session_readings`.
    """
    matched = interval_join(
        readings, join_user_device(sessions, users, *user_cols), ["device_id"]
    )
    return matched.select(
        *sessions.columns, *user_cols, *readings.drop("device_id").columns
    )


def join_counted_session_readings(
    readings: DataFrame, users: DataFrame, sessions: DataFrame, *user_cols: str
) -> DataFrame:
    """Run `join_session_readings` on collapsed readings. `copies` is the reading count times the session count."""
    counted = collapse_duplicates(
        drop_missing_device_or_time(readings), *READING_COLUMNS
    ).withColumnRenamed(COPIES, "repeats")
    matched = join_session_readings(counted, users, sessions, *user_cols)
    return matched.withColumn(COPIES, F.col("repeats") * get_copy_count(sessions)).drop(
        "repeats"
    )


def workout_bpm(
    readings: DataFrame,
    users: DataFrame,
    completed_workouts: DataFrame,
    checkpoint: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join each reading to every completed workout that contains it, for all users of its device.

    The collapsed join result passes through `checkpoint` before `copies` is expanded into duplicate rows.
    """
    return expand_duplicates(
        checkpoint(join_counted_session_readings(readings, users, completed_workouts))
    )


def compute_bpm_stats(
    df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute the min, mean and max `heartrate` and the reading count per key."""
    copies = get_copy_count(df)
    return df.groupBy(*keys).agg(
        F.min("heartrate").alias("min_bpm"),
        (F.sum(F.col("heartrate") * copies) / F.sum(copies)).alias("avg_bpm"),
        F.max("heartrate").alias("max_bpm"),
        F.sum(copies).alias("num_recordings"),
        *extra_aggs,
    )


def aggregate_readings_by_owner(
    readings: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Aggregate readings by device and its most recently registered user as of the reading time.

    Ownership can change only on days when the device was registered. Readings from other days are
    pre-aggregated to one row per device and day before the as-of join.
    """
    valid_registrations = registrations.select(
        "device_id", "registration_timestamp", "user_id"
    ).dropna()
    owners = valid_registrations.groupBy("device_id", "registration_timestamp").agg(
        F.max("user_id").alias("user_id")
    )
    registration_days = valid_registrations.select(
        "device_id",
        time_bucket_start("registration_timestamp", DAY).alias("day"),
        F.lit(True).alias("handed_over"),
    ).distinct()

    per_timestamp = (
        drop_missing_device_or_time(readings)
        .groupBy("device_id", "time")
        .agg(F.count("*").alias("readings"), F.sum("heartrate").alias("beats"))
        .withColumn("day", time_bucket_start("time", DAY))
    )
    pre_aggregated = (
        lookup_join(per_timestamp, registration_days, ["device_id", "day"], "left")
        .groupBy(
            "device_id",
            F.when(F.col("handed_over"), F.col("time"))
            .otherwise(F.col("day"))
            .alias("at"),
        )
        .agg(
            F.sum("readings").alias("readings"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("beats").alias("beats"),
        )
    )
    return (
        as_of(pre_aggregated, owners, ["device_id"], "at", "registration_timestamp")
        .groupBy("device_id", "user_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            (F.sum("beats") / F.sum("readings")).alias("avg_bpm"),
        )
    )
