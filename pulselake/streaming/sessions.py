"""Streams that pair workout events into sessions and compute heart-rate statistics per session."""

from pyspark.sql import DataFrame

from pulselake.functions.times import DAY, HOUR, time_bucket_start, add_duration
from pulselake.operators.concurrent import run_concurrently
from pulselake.operators.frames import add_pushdown_barrier, union_by_name
from pulselake.operators.intervals import interval_join
from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import filter_by_keys, split_candidate_matches
from pulselake.plans.readings import (
    compute_bpm_stats,
    heart_rate,
    drop_missing_device_or_time,
)
from pulselake.plans.users import join_user_device
from pulselake.plans.workouts import (
    pair_sessions_within,
    filter_session_events,
    parse_workout_events,
)
from pulselake.sources.messages import BPM, WORKOUT
from pulselake.storage.merges import apply_changes, insert_missing
from pulselake.storage.schemas import (
    BPM_STATS_COLUMNS,
    READING_COLUMNS,
    SESSION_COLUMNS,
    SESSION_KEY,
    SUPPORT,
    USERS,
    WORKOUTS,
    TableSpec,
)
from pulselake.storage.table import Table
from pulselake.streaming.base import BatchJournal, TableStream

MAX_SESSION_SECONDS = DAY

LIVE_SESSIONS = TableSpec(
    "live_sessions", SUPPORT, SESSION_COLUMNS, shard_by="start_time"
)
LIVE_SESSION_EVENTS = TableSpec(
    "live_session_events", SUPPORT, WORKOUTS.columns, shard_by="time"
)

SESSION_RATES = TableSpec(
    "live_session_bpm",
    SUPPORT,
    SESSION_COLUMNS | BPM_STATS_COLUMNS,
    shard_by="start_time",
)
SESSION_RATE_EVENTS = TableSpec(
    "live_session_bpm_events", SUPPORT, WORKOUTS.columns, shard_by="time"
)
SESSION_RATE_READINGS = TableSpec(
    "live_session_bpm_readings", SUPPORT, READING_COLUMNS, shard_by="time"
)


def _get_distinct_events(batch_df: DataFrame) -> DataFrame:
    return (
        filter_session_events(parse_workout_events(batch_df))
        .dropna(subset=["time"])
        .distinct()
    )


def _get_distinct_readings(batch_df: DataFrame) -> DataFrame:
    return (
        drop_missing_device_or_time(heart_rate(batch_df))
        .select(*READING_COLUMNS)
        .distinct()
    )


def _get_nearby_shards(table: Table, df: DataFrame) -> set[int]:
    """Return the shards within the maximum session duration of any `time` in `df`."""
    return table.shards_spanning(
        df,
        add_duration("time", -MAX_SESSION_SECONDS),
        add_duration("time", MAX_SESSION_SECONDS),
    )


class SessionsStream(TableStream):
    """Appends a session once its start event and a stop event within 24 hours have arrived, in either order."""

    target = LIVE_SESSIONS
    histories = (LIVE_SESSION_EVENTS,)
    topics = (WORKOUT,)

    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        history_table = self.lakehouse.table(LIVE_SESSION_EVENTS)
        # A replay appends duplicates. This is safe because pairing uses only distinct events.
        new_events_df = _merge_with_history(
            history_table, journal.keep("events", _get_distinct_events(batch_df))
        )
        related_events_df = filter_by_keys(
            history_table.read(_get_nearby_shards(history_table, new_events_df)),
            new_events_df,
            SESSION_KEY,
        )
        sessions_df = journal.keep(
            "sessions", pair_sessions_within(related_events_df, MAX_SESSION_SECONDS)
        )
        insert_missing(self.table, sessions_df, list(SESSION_COLUMNS))


class SessionRatesStream(TableStream):
    """Maintains heart-rate statistics per session, regardless of whether readings or events arrive first.

    Each batch recomputes the sessions that have a new event or reading. All data for those sessions
    lies within 24 hours of the new rows. Devices are looked up in the stored `users` table; if the
    user is not there yet, the session gets no statistics until its next event or reading.
    """

    target = SESSION_RATES
    histories = (SESSION_RATE_EVENTS, SESSION_RATE_READINGS)
    topics = (BPM, WORKOUT)

    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        events_table = self.lakehouse.table(SESSION_RATE_EVENTS)
        readings_table = self.lakehouse.table(SESSION_RATE_READINGS)
        # A replay appends duplicates. This is safe because only distinct events and readings are used.
        new_events_df, new_readings_df = run_concurrently(
            self.lakehouse.spark,
            lambda: _merge_with_history(
                events_table, journal.keep("events", _get_distinct_events(batch_df))
            ),
            lambda: _merge_with_history(
                readings_table,
                journal.keep("readings", _get_distinct_readings(batch_df)),
            ),
        )
        shards = _get_nearby_shards(
            events_table,
            union_by_name(new_events_df.select("time"), new_readings_df.select("time")),
        )
        users_df = journal.keep(
            "users",
            _get_affected_users(
                self.lakehouse.table(USERS).read(), new_events_df, new_readings_df
            ),
        )
        user_events_df = filter_by_keys(
            events_table.read(shards), users_df, ["user_id"]
        )
        candidate_sessions_df = join_user_device(
            pair_sessions_within(user_events_df, MAX_SESSION_SECONDS), users_df
        )
        affected_sessions_df = journal.keep(
            "sessions",
            _get_affected_sessions(
                candidate_sessions_df, new_events_df, new_readings_df
            ),
        )

        candidate_readings_df, _ = split_candidate_matches(
            readings_table.read(shards), affected_sessions_df, ["device_id"]
        )
        stats_df = compute_bpm_stats(
            interval_join(
                candidate_readings_df, affected_sessions_df, ["device_id"]
            ).distinct(),
            list(SESSION_COLUMNS),
        )
        apply_changes(
            self.table, journal.keep("stats", stats_df), list(SESSION_COLUMNS)
        )


def _merge_with_history(history_table: Table, df: DataFrame) -> DataFrame:
    history_table.append(df)
    return df


def _get_affected_users(
    users_df: DataFrame, new_events_df: DataFrame, new_readings_df: DataFrame
) -> DataFrame:
    """Return users who have a new event or whose device has a new reading."""
    user_devices_df = users_df.select("user_id", "device_id")
    return union_by_name(
        filter_by_keys(user_devices_df, new_events_df, ["user_id"]),
        filter_by_keys(user_devices_df, new_readings_df, ["device_id"]),
    ).distinct()


def _get_affected_sessions(
    sessions_df: DataFrame, new_events_df: DataFrame, new_readings_df: DataFrame
) -> DataFrame:
    """Return sessions that have a new event or overlap an hour with a new reading.

    Joining on hourly buckets avoids shuffling individual readings. It may match extra sessions, which are safe to recompute.
    """
    sessions_df = add_pushdown_barrier(sessions_df)
    reading_hours_df = new_readings_df.select(
        "device_id", time_bucket_start("time", HOUR).alias("time")
    ).distinct()
    hour_aligned_df = sessions_df.withColumn(
        "since", time_bucket_start("start_time", HOUR)
    )
    return union_by_name(
        lookup_join(
            sessions_df,
            new_events_df.select(*SESSION_KEY).distinct(),
            SESSION_KEY,
            "left_semi",
        ),
        interval_join(
            reading_hours_df, hour_aligned_df, ["device_id"], start="since"
        ).select(*sessions_df.columns),
    ).distinct()
