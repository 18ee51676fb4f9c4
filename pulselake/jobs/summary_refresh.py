"""Refreshes the session summary incrementally.

Each message is parsed once into typed append-only logs, sharded by day for readings and by user or device otherwise.
A refresh recomputes only the session keys affected by new rows, reading only the days those sessions span. Session
metrics are stored separately from demographics, so a profile change does not require scanning any readings.
"""

import datetime as dt
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame

from pulselake.functions.times import HOUR, time_bucket_start
from pulselake.operators.concurrent import run_concurrently
from pulselake.operators.frames import add_pushdown_barrier, union_by_name
from pulselake.operators.intervals import interval_join
from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import filter_by_keys, split_candidate_matches
from pulselake.plans import gold, profiles, readings, users, workouts
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.merges import append_load, apply_changes, compute_changes
from pulselake.storage.schemas import (
    SESSION_KEY,
    SUPPORT,
    WORKOUT_BPM_SUMMARY,
    TableSpec,
)
from pulselake.storage.scratch import staged

_LOAD_TIME_COLUMNS = {"load_time": "timestamp"}
_PROFILE_CHANGE_COLUMNS = schemas.USER_PROFILE.columns | {
    "dob": "string",
    "update_type": "string",
    "offset": "bigint",
    "value": "string",
}
_DEVICE_OWNER_COLUMNS = {"device_id": "bigint", "user_id": "bigint"}
REGISTRATION_LOG = TableSpec(
    "summary_registrations",
    SUPPORT,
    schemas.USERS.columns | _LOAD_TIME_COLUMNS,
    shard_by="user_id",
)
DEVICE_OWNER_LOG = TableSpec(
    "summary_device_holders",
    SUPPORT,
    _DEVICE_OWNER_COLUMNS | _LOAD_TIME_COLUMNS,
    shard_by="device_id",
)
CHANGE_LOG = TableSpec(
    "summary_profile_changes",
    SUPPORT,
    _PROFILE_CHANGE_COLUMNS | _LOAD_TIME_COLUMNS,
    shard_by="user_id",
)
EVENT_LOG = TableSpec(
    "summary_workout_events",
    SUPPORT,
    schemas.WORKOUTS.columns | _LOAD_TIME_COLUMNS,
    shard_by="user_id",
)
READING_LOG = TableSpec(
    "summary_readings",
    SUPPORT,
    schemas.READING_COLUMNS | _LOAD_TIME_COLUMNS,
    shard_by="time",
)
SESSION_METRICS = TableSpec(
    "summary_figures",
    SUPPORT,
    schemas.SESSION_ID_COLUMNS | schemas.BPM_STATS_COLUMNS,
    shard_by="user_id",
)


def refresh_summary(
    lakehouse: Lakehouse,
    registrations_df: DataFrame,
    messages_df: DataFrame,
    as_of_date: dt.date,
) -> None:
    """Update `workout_bpm_summary` from newly loaded Bronze rows. The first call populates the table.

    Only changed rows are inserted, updated or deleted, so the refresh is idempotent. Users unaffected by
    the new rows keep the age group from their last refresh.
    """
    parsed_dfs = {
        REGISTRATION_LOG: users.typed_registrations(registrations_df),
        CHANGE_LOG: profiles.profile_changes(
            messages_df, ["offset", "value", *_LOAD_TIME_COLUMNS]
        ),
        EVENT_LOG: workouts.parse_workout_events(messages_df, list(_LOAD_TIME_COLUMNS)),
        READING_LOG: readings.heart_rate(messages_df, list(_LOAD_TIME_COLUMNS)),
    }
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        staging_tasks = (
            partial(stage, df.select(*spec.columns)) for spec, df in parsed_dfs.items()
        )
        new_dfs = dict(
            zip(
                parsed_dfs,
                run_concurrently(lakehouse.spark, *staging_tasks),
                strict=True,
            )
        )
        new_dfs[DEVICE_OWNER_LOG] = new_dfs[REGISTRATION_LOG]
        run_concurrently(
            lakehouse.spark,
            *(
                partial(append_load, lakehouse.table(spec), df)
                for spec, df in new_dfs.items()
            )
        )

        affected_users_df = stage(_get_affected_users(lakehouse, new_dfs))
        owners_df = stage(
            users.get_latest_users(
                _read_by_shard_keys(lakehouse, REGISTRATION_LOG, affected_users_df)
            ).select(*_DEVICE_OWNER_COLUMNS)
        )
        events_df = stage(_read_by_shard_keys(lakehouse, EVENT_LOG, owners_df))
        sessions_df = stage(_get_affected_sessions(events_df, owners_df, new_dfs))
        _refresh_session_metrics(lakehouse, sessions_df, owners_df, events_df)
        changed_users_df = stage(
            union_by_name(
                sessions_df.select("user_id"), new_dfs[CHANGE_LOG].select("user_id")
            ).distinct()
        )
        user_bins_df = profiles.user_bins(
            profiles.get_current_profiles(
                _read_by_shard_keys(lakehouse, CHANGE_LOG, changed_users_df)
            ),
            as_of_date,
        )
        summary_df = gold.join_demographics(
            _read_by_shard_keys(lakehouse, SESSION_METRICS, changed_users_df),
            user_bins_df,
        )
        _apply_session_diff(
            lakehouse,
            WORKOUT_BPM_SUMMARY,
            _read_by_shard_keys(lakehouse, WORKOUT_BPM_SUMMARY, changed_users_df),
            summary_df,
        )


def _read_by_shard_keys(
    lakehouse: Lakehouse, spec: TableSpec, keys_df: DataFrame
) -> DataFrame:
    """Read the rows whose shard key (user or device ID) appears in `keys_df`."""
    return filter_by_keys(
        lakehouse.table(spec).read_beside(keys_df), keys_df, [spec.shard_by]
    )


def _apply_session_diff(
    lakehouse: Lakehouse, spec: TableSpec, old_df: DataFrame, new_df: DataFrame
) -> None:
    with staged(compute_changes(old_df, new_df)) as changes_df:
        apply_changes(lakehouse.table(spec), changes_df, SESSION_KEY)


def _get_affected_users(
    lakehouse: Lakehouse, new_dfs: dict[TableSpec, DataFrame]
) -> DataFrame:
    """Return the users who have a new registration or event, or who ever owned a device with a new reading."""
    source_dfs = (
        _read_by_shard_keys(lakehouse, DEVICE_OWNER_LOG, new_dfs[READING_LOG]),
        new_dfs[REGISTRATION_LOG],
        new_dfs[EVENT_LOG],
    )
    return union_by_name(*(df.select("user_id") for df in source_dfs)).distinct()


def _get_affected_sessions(
    events_df: DataFrame, owners_df: DataFrame, new_dfs: dict[TableSpec, DataFrame]
) -> DataFrame:
    """Return time ranges of sessions with a new event, a new reading in an hour they span, or a possible new device."""
    session_ranges_df = add_pushdown_barrier(workouts.session_extents(events_df))
    reading_hours_df = (
        new_dfs[READING_LOG]
        .select("device_id", time_bucket_start("time", HOUR).alias("time"))
        .distinct()
    )
    hour_aligned_df = users.join_user_device(session_ranges_df, owners_df).withColumn(
        "since", time_bucket_start("start_time", HOUR)
    )
    return union_by_name(
        lookup_join(
            session_ranges_df,
            new_dfs[EVENT_LOG].select(*SESSION_KEY).distinct(),
            SESSION_KEY,
            "left_semi",
        ),
        lookup_join(
            session_ranges_df,
            new_dfs[REGISTRATION_LOG].select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        ),
        interval_join(
            reading_hours_df, hour_aligned_df, ["device_id"], start="since"
        ).select(*session_ranges_df.columns),
    ).distinct()


def _refresh_session_metrics(
    lakehouse: Lakehouse,
    sessions_df: DataFrame,
    owners_df: DataFrame,
    events_df: DataFrame,
) -> None:
    reading_log = lakehouse.table(READING_LOG)
    readings_df = reading_log.read(
        reading_log.shards_spanning(sessions_df, "start_time", "end_time")
    )
    candidates_df, _ = split_candidate_matches(readings_df, owners_df, ["device_id"])
    new_metrics_df = gold.compute_stats_from_events(
        candidates_df, owners_df, filter_by_keys(events_df, sessions_df, SESSION_KEY)
    )
    old_metrics_df = filter_by_keys(
        lakehouse.table(SESSION_METRICS).read_beside(sessions_df),
        sessions_df,
        SESSION_KEY,
    )
    _apply_session_diff(lakehouse, SESSION_METRICS, old_metrics_df, new_metrics_df)
