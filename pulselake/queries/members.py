"""Reports on users, their profiles and their engagement."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulselake.plans import engagement, profiles, users
from pulselake.queries.derived import REPORT_DATE, DerivedTables
from pulselake.sources.snapshot import Source
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import PROFILE_HISTORY


def user_info_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return all profile changes, flattened, with each one's partition and offset in the message log."""
    return profiles.profile_changes(
        DerivedTables(spark, source).messages, keep=["partition", "offset"]
    )


def user_bins_calendar_age(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Bin users by calendar age and identify those that the day-count rule assigns to a different bin."""
    return profiles.build_calendar_age_bins(
        DerivedTables(spark, source).profiles, as_of_date
    )


def user_profile_history(spark: SparkSession, source: Source) -> DataFrame:
    """Store and return every version of each user's demographics with its validity period (SCD Type 2)."""
    history = profiles.build_profile_history(
        DerivedTables(spark, source).profile_changes
    )
    return Lakehouse.scratch(spark).store(PROFILE_HISTORY, history)


def session_demographics_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join each session to its user's age and demographics as of the session start."""
    tables = DerivedTables(spark, source)
    return profiles.join_demographics_at_start(
        tables.sessions, profiles.build_profile_history(tables.profile_changes)
    )


def shared_band_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts linked by shared or reassigned bands, whose readings could be misattributed."""
    return users.group_users_by_shared_band(
        DerivedTables(spark, source).typed_registrations
    )


def workout_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's streaks of consecutive workout days."""
    return engagement.compute_streaks(DerivedTables(spark, source).sessions)


def registration_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each weekly registration cohort that works out in each subsequent week."""
    tables = DerivedTables(spark, source)
    return engagement.compute_cohort_retention(
        tables.typed_registrations, tables.sessions
    )
