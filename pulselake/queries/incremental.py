"""Incremental jobs: start from the rows loaded before the `pause` cutoff, then merge in the rest."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.jobs.bronze import append_to_bronze
from pulselake.jobs.merges import merge_new_users, merge_profile_changes
from pulselake.jobs.summary_refresh import refresh_summary
from pulselake.operators.joins import lookup_join
from pulselake.plans.profiles import classify_merge_outcomes, profile_changes
from pulselake.queries.derived import REPORT_DATE
from pulselake.queries.replay import (
    DEFAULT_CUTOFF,
    create_bulk_lakehouse,
    split_into_batches,
)
from pulselake.sources.snapshot import Snapshot, Source
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import (
    MESSAGES_BZ,
    SESSION_KEY,
    USER_PROFILE,
    USERS,
    WORKOUT_BPM_SUMMARY,
)
from pulselake.storage.scratch import materialize


def users_merge_insert_only(
    spark: SparkSession, source: Source, pause: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge later registrations into the users table and return it with new users flagged `inserted`."""
    initial_batch, incremental_batch = split_into_batches(
        Snapshot(spark, source).registrations, [pause]
    )
    lakehouse = Lakehouse.scratch(spark)
    merge_new_users(lakehouse, initial_batch)
    existing_users = materialize(
        lakehouse.read(USERS.name).select("user_id", F.lit(False).alias("inserted"))
    )
    merge_new_users(lakehouse, incremental_batch)
    merged = lookup_join(
        lakehouse.read(USERS.name),
        existing_users,
        ["user_id"],
        "left",
        nulls_match=True,
    )
    return merged.fillna(True, ["inserted"])


def user_profile_cdc_merge(
    spark: SparkSession, source: Source, pause: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge later CDC changes into the profiles and return each profile with its merge outcome."""
    initial_batch, incremental_batch = split_into_batches(
        Snapshot(spark, source).messages, [pause]
    )
    lakehouse = Lakehouse.scratch(spark)
    merge_profile_changes(lakehouse, profile_changes(initial_batch))
    previous_profiles = materialize(lakehouse.read(USER_PROFILE.name))
    merge_profile_changes(lakehouse, profile_changes(incremental_batch))
    return classify_merge_outcomes(previous_profiles, lakehouse.read(USER_PROFILE.name))


def multiplex_partition_reload(
    spark: SparkSession, source: Source, pause: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarize each partition of the Bronze message table after an incremental load and a retry of that load."""
    initial_batch, incremental_batch = split_into_batches(
        Snapshot(spark, source).messages, [pause]
    )
    lakehouse = Lakehouse.scratch(spark)
    for batch in (initial_batch, incremental_batch, incremental_batch):
        append_to_bronze(lakehouse, MESSAGES_BZ, batch)
    return (
        lakehouse.read(MESSAGES_BZ.name)
        .groupBy(*MESSAGES_BZ.partition_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("load_time") >= F.lit(pause)).alias("added_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def gold_summary_incremental_refresh(
    spark: SparkSession,
    source: Source,
    pause: dt.datetime = DEFAULT_CUTOFF,
    as_of_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Refresh the session summary incrementally and return it with each session's previous recording count."""
    snapshot = Snapshot(spark, source)
    lakehouse = create_bulk_lakehouse(spark)
    initial_feeds, incremental_feeds = zip(
        split_into_batches(snapshot.registrations, [pause]),
        split_into_batches(snapshot.messages, [pause]),
    )
    refresh_summary(lakehouse, *initial_feeds, as_of_date)
    previous_recordings = F.col("num_recordings").alias("previous_recordings")
    previous_summary = materialize(
        lakehouse.read(WORKOUT_BPM_SUMMARY.name).select(
            *SESSION_KEY, previous_recordings
        )
    )
    refresh_summary(lakehouse, *incremental_feeds, as_of_date)
    return lakehouse.read(WORKOUT_BPM_SUMMARY.name).join(
        previous_summary, list(SESSION_KEY), "left"
    )
