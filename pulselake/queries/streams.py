"""Streaming queries replayed from a snapshot in load order, restarting from their checkpoints at each cutoff."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.nulls import all_not_null
from pulselake.jobs.bronze import FEEDS_BY_TABLE
from pulselake.operators.frames import union_by_name
from pulselake.queries.derived import DerivedTables
from pulselake.queries.replay import (
    DEFAULT_CUTOFF,
    create_bulk_lakehouse,
    restore_landing_batches,
    replay_stream,
)
from pulselake.sources.landing import extract_file_name
from pulselake.sources.snapshot import Snapshot, Source
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import USERS
from pulselake.streaming.alerts import AlertsStream
from pulselake.streaming.base import TableStream
from pulselake.streaming.pipeline import run_streams
from pulselake.streaming.readings import (
    HeartRateStream,
    WearPeriodsStream,
    WindowsStream,
)
from pulselake.streaming.sessions import SessionRatesStream, SessionsStream
from pulselake.streaming.users import ProfilesStream, UsersStream

Cutoffs = Sequence[dt.datetime]


def _replay_messages(
    stream: type[TableStream], spark: SparkSession, source: Source, pauses: Cutoffs
) -> DataFrame:
    return replay_stream(
        stream, create_bulk_lakehouse(spark), Snapshot(spark, source).messages, pauses
    )


def stream_bronze_ingest(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Stream the landing files into Bronze and return the total and complete row counts per file."""
    lakehouse = Lakehouse.scratch(spark)
    for landing in restore_landing_batches(spark, source, pauses):
        run_streams(lakehouse, landing)
    per_file_counts = [
        lakehouse.read(table)
        .groupBy(F.lit(table).alias("table_name"), "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(all_not_null(*feed.fields)).alias("complete_rows"),
        )
        for table, feed in FEEDS_BY_TABLE.items()
    ]
    file_name = extract_file_name("source_file").alias("file_name")
    return union_by_name(*per_file_counts).select(
        "table_name", file_name, "row_count", "complete_rows"
    )


def stream_users_merge(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Build the users table from the registration stream, keeping the first record seen for each user."""
    return replay_stream(
        UsersStream,
        Lakehouse.scratch(spark),
        Snapshot(spark, source).registrations,
        pauses,
    )


def stream_user_profile_cdc(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Build the profile table by applying the CDC stream."""
    return _replay_messages(ProfilesStream, spark, source, pauses)


def stream_heart_rate_dedup(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Build the heart-rate table, deduplicated to one reading per device and second."""
    return _replay_messages(HeartRateStream, spark, source, pauses)


def stream_completed_workouts(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Build sessions of up to 24 hours, writing each once both its start and stop events have arrived."""
    return _replay_messages(SessionsStream, spark, source, pauses)


def stream_workout_bpm(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Compute heart-rate statistics per streamed session, using the snapshot's users as a static lookup."""
    derived = DerivedTables(spark, source)
    lakehouse = create_bulk_lakehouse(spark)
    lakehouse.store(USERS, derived.users)
    return replay_stream(SessionRatesStream, lakehouse, derived.messages, pauses)


def stream_bpm_windows(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Compute heart-rate statistics per device and five-minute window, including late readings."""
    return _replay_messages(WindowsStream, spark, source, pauses)


def stream_wear_periods(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Sessionize each device's readings into wear periods, splitting on gaps of more than ten minutes."""
    return _replay_messages(WearPeriodsStream, spark, source, pauses)


def stream_implausible_bpm_alerts(
    spark: SparkSession, source: Source, pauses: Cutoffs = (DEFAULT_CUTOFF,)
) -> DataFrame:
    """Detect runs of three or more consecutive implausible readings per device."""
    return _replay_messages(AlertsStream, spark, source, pauses)
