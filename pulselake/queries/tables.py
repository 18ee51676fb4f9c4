"""Queries that write each Bronze, Silver and Gold table and return its stored contents."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulselake.jobs.bronze import load_feed
from pulselake.jobs.setup import create_gym_summary_view
from pulselake.jobs.silver_gold import rebuild_heart_rate, workout_tables
from pulselake.plans.calendar import date_lookup
from pulselake.plans.readings import workout_bpm
from pulselake.plans.workouts import listed_workouts
from pulselake.queries.derived import REPORT_DATE, DerivedTables
from pulselake.queries.replay import create_bulk_lakehouse, restore_landing
from pulselake.sources.landing import extract_file_name
from pulselake.sources.snapshot import Source
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.scratch import materialize


def _ingest(spark: SparkSession, source: Source, table: schemas.TableSpec) -> DataFrame:
    bronze_df = load_feed(
        Lakehouse.scratch(spark), restore_landing(spark, source), table
    )
    return bronze_df.withColumn("file_name", extract_file_name("source_file")).drop(
        *schemas.LINEAGE_COLUMNS
    )


def ingest_registrations_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the registration files into Bronze, one row per data line with its source file name."""
    return _ingest(spark, source, schemas.REGISTERED_USERS_BZ)


def ingest_gym_logins_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the gym check-in files into Bronze, one row per data line with its source file name."""
    return _ingest(spark, source, schemas.GYM_LOGINS_BZ)


def ingest_multiplex_json(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the message files for all topics into Bronze, partitioned by topic and week."""
    return _ingest(spark, source, schemas.MESSAGES_BZ)


def silver_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest registration for each user, with typed columns."""
    return Lakehouse.scratch(spark).store(
        schemas.USERS, DerivedTables(spark, source).users
    )


def silver_gym_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Return every gym check-in with parsed timestamps and its duration in minutes."""
    return Lakehouse.scratch(spark).store(
        schemas.GYM_LOGS, DerivedTables(spark, source).gym_logs
    )


def silver_user_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current profile for each user, excluding deleted profiles."""
    return Lakehouse.scratch(spark).store(
        schemas.USER_PROFILE, DerivedTables(spark, source).profiles
    )


def silver_user_bins(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Return the age group, gender and location of every user with a profile."""
    return Lakehouse.scratch(spark).store(
        schemas.USER_BINS, DerivedTables(spark, source, as_of_date).user_bins
    )


def silver_workouts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typed workout events and write malformed messages to a rejects table."""
    with workout_tables(DerivedTables(spark, source).messages) as tables:
        events, _rejects = Lakehouse.scratch(spark).store_all(tables)
    return events


def silver_completed_workouts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each workout start to every stop with the same session key."""
    completed_df = listed_workouts(DerivedTables(spark, source).workouts)
    return Lakehouse.scratch(spark).store(schemas.COMPLETED_WORKOUTS, completed_df)


def silver_heart_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return all readings with a positive heart rate, each with a plausibility flag."""
    return rebuild_heart_rate(
        create_bulk_lakehouse(spark), DerivedTables(spark, source).messages
    )


def silver_workout_bpm(spark: SparkSession, source: Source) -> DataFrame:
    """Join each reading to every completed workout of its device's users that spans the reading time."""
    derived = DerivedTables(spark, source)
    matched_df = workout_bpm(
        derived.heart_rate, derived.users, materialize(derived.counted_workouts)
    )
    return Lakehouse.scratch(spark).store(schemas.WORKOUT_BPM, matched_df)


def silver_date_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source calendar with each column cast to its declared type."""
    return Lakehouse.scratch(spark).store(
        schemas.DATE_LOOKUP, date_lookup(DerivedTables(spark, source).calendar)
    )


def gold_workout_bpm_summary(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Return the minimum, mean and maximum heart rate per session, with user demographics."""
    summary = DerivedTables(spark, source, as_of_date).summary
    return Lakehouse.scratch(spark).store(schemas.WORKOUT_BPM_SUMMARY, summary)


def create_gym_summary_lakehouse(derived: DerivedTables) -> Lakehouse:
    """Create a scratch lakehouse with the gym summary view and its three underlying Silver tables."""
    lakehouse = Lakehouse.scratch(derived.spark)
    lakehouse.store_all(
        {
            schemas.USERS: derived.users,
            schemas.GYM_LOGS: derived.gym_logs,
            schemas.COMPLETED_WORKOUTS: listed_workouts(derived.workouts),
        }
    )
    create_gym_summary_view(lakehouse)
    return lakehouse


def gold_gym_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return minutes in the gym and minutes exercising for every session started during a visit."""
    return create_gym_summary_lakehouse(DerivedTables(spark, source)).read(
        schemas.GYM_SUMMARY_VIEW
    )
