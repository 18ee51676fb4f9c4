"""User profiles built from the profile change data capture (CDC) stream."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.demographics import age_group, calendar_age, day_count_age
from pulselake.functions.text import birth_date
from pulselake.functions.times import HOUR, time_bucket_index, utc_date
from pulselake.operators.ranking import get_max_row_per_key
from pulselake.operators.scans import (
    RunningAggregate,
    FrameEnd,
    as_of,
    add_running_aggregates,
)
from pulselake.sources.messages import USER_INFO, parse_topic, event_time
from pulselake.storage.schemas import USER_PROFILE

DELETE = "delete"
UPDATE_TYPES = ("new", "update", DELETE)

# Sort order for a user's changes. The raw payload is the final tie-breaker, which makes it deterministic.
CHANGE_ORDER = ("updated", "offset", "value")


def profile_changes(
    messages: DataFrame, keep: Sequence[str] = ("offset", "value")
) -> DataFrame:
    """Parse and flatten profile changes that have a user id, with the message columns in `keep` first."""
    return (
        parse_topic(messages, USER_INFO, keep)
        .filter(F.col("user_id").isNotNull())
        .select(
            *keep,
            "update_type",
            "user_id",
            "dob",
            "sex",
            "gender",
            "first_name",
            "last_name",
            "address.*",
            event_time(USER_INFO).alias("updated"),
        )
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each user's latest change, including deletes, by event time rather than arrival order."""
    return get_max_row_per_key(changes, ["user_id"], CHANGE_ORDER)


def is_profile_upsert() -> Column:
    """Return whether a change upserts the profile. Deletes and changes with a null type remove it."""
    return F.coalesce(F.col("update_type") != DELETE, F.lit(False))


def to_profiles(changes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert changes to the profile table schema, plus any `extra_cols`."""
    return changes.withColumn("dob", birth_date("dob")).select(
        *USER_PROFILE.columns, *extra_cols
    )


def get_current_profiles(changes: DataFrame) -> DataFrame:
    """Return the current profile of each user whose latest change is an upsert."""
    return to_profiles(get_latest_changes(changes).filter(is_profile_upsert()))


def get_deleted_users(changes: DataFrame) -> DataFrame:
    """Return the ids of users whose latest change is an explicit delete."""
    latest = get_latest_changes(changes.select("user_id", "update_type", *CHANGE_ORDER))
    return latest.filter(F.col("update_type") == DELETE).select("user_id")


def user_bins(profiles: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Return each user's age group on `as_of_date`, with the demographic dimensions used in reports."""
    age_bin = age_group(day_count_age("dob", F.lit(as_of_date)))
    return profiles.select(
        "user_id", age_bin.alias("age_group"), "gender", "city", "state"
    )


def build_calendar_age_bins(profiles: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Bin users by calendar age, with null ages as "unknown", and flag differences from `user_bins`."""
    reference_date = F.lit(as_of_date)
    with_age = profiles.withColumn("age", calendar_age(F.col("dob"), reference_date))
    age_bin = F.when(F.col("age").isNull(), "unknown").otherwise(
        age_group(F.col("age"))
    )
    differs = age_bin != age_group(day_count_age("dob", reference_date))
    return with_age.select(
        "user_id", "age", age_bin.alias("age_group"), differs.alias("differs")
    )


def build_profile_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 demographics history. Each version is valid until the user's next change of any type."""
    timestamped = changes.filter(F.col("updated").isNotNull()).select(
        "user_id", "update_type", "dob", "gender", "city", "state", *CHANGE_ORDER
    )
    versions = add_running_aggregates(
        get_max_row_per_key(timestamped, ["user_id", "updated"], CHANGE_ORDER).drop(
            "offset", "value"
        ),
        ["user_id"],
        ["updated"],
        time_bucket_index("updated", HOUR),
        backwards=True,
        valid_to=RunningAggregate(F.min, "updated", FrameEnd.PREVIOUS),
    )
    return versions.filter(is_profile_upsert()).select(
        "user_id",
        F.col("updated").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        birth_date("dob").alias("dob"),
        "gender",
        "city",
        "state",
    )


def join_demographics_at_start(sessions: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich each session with the user's profile version and age as of its start time."""
    starts = sessions.drop("end_time")
    matched = as_of(
        starts, history.drop("is_current"), ["user_id"], "start_time", "valid_from"
    )
    is_valid = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("start_time"))
    profile_cols = {
        "profile_from": F.col("valid_from"),
        "age": day_count_age("dob", utc_date("start_time")),
        **{name: F.col(name) for name in ("gender", "city", "state")},
    }
    return matched.select(
        *starts.columns,
        *(F.when(is_valid, col).alias(name) for name, col in profile_cols.items()),
    )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label merged profiles as inserted, updated, unchanged or deleted. Deleted profiles have null attributes."""
    attributes = F.struct(*after.drop("user_id").columns)
    joined = before.select("user_id", attributes.alias("old")).join(
        after.select("user_id", attributes.alias("new")), "user_id", "full"
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return joined.select("user_id", "new.*", outcome.alias("outcome"))
