"""Gold-layer workout BPM and gym summaries, and the dashboard aggregates built on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import DAY
from pulselake.operators.copies import (
    COPIES,
    collapse_duplicates,
    collapse_duplicates_sql,
    expand_duplicates_sql,
)
from pulselake.operators.intervals import HOURLY_BUCKETING
from pulselake.operators.joins import lookup_join
from pulselake.plans.readings import (
    compute_bpm_stats,
    join_counted_session_readings,
    join_session_readings,
)
from pulselake.plans.workouts import build_weighted_intervals
from pulselake.storage.schemas import (
    GYM_SUMMARY_COLUMNS,
    READING_COLUMNS,
    SESSION_KEY,
    WORKOUT_BPM_SUMMARY,
)

GYM_SUMMARY_ORDER = (
    "date",
    "gym",
    "mac_address",
    "session_id",
    "workout_id",
    "minutes_in_gym",
    "minutes_exercising",
)


def join_demographics(stats_df: DataFrame, user_bins_df: DataFrame) -> DataFrame:
    """Join session statistics to user demographics, dropping sessions whose user has no profile."""
    return lookup_join(stats_df, user_bins_df, ["user_id"]).select(
        *WORKOUT_BPM_SUMMARY.columns
    )


def _scale_recordings_by_pairs(stats_df: DataFrame) -> DataFrame:
    return stats_df.withColumn(
        "num_recordings", F.col("num_recordings") * F.col("pairs")
    )


def workout_bpm_summary(
    workout_bpm_df: DataFrame, completed_df: DataFrame, user_bins_df: DataFrame
) -> DataFrame:
    """Build per-session heart rate statistics, with demographics, for users who have a profile.

    `num_recordings` counts each reading once per completed workout with the same session key, so duplicate
    start and stop events inflate it; `deduplicated_summary` avoids this. The readings and workouts are each
    aggregated to one row per session before the join.
    """
    pair_counts_df = collapse_duplicates(completed_df, *SESSION_KEY).withColumnRenamed(
        COPIES, "pairs"
    )
    stats_df = compute_bpm_stats(workout_bpm_df, SESSION_KEY).join(
        pair_counts_df, list(SESSION_KEY)
    )
    return join_demographics(_scale_recordings_by_pairs(stats_df), user_bins_df)


def compute_stats_from_events(
    readings_df: DataFrame, users_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Compute the `workout_bpm_summary` statistics for every session key, including users without a profile."""
    weighted_df = join_counted_session_readings(
        readings_df, users_df, build_weighted_intervals(events_df)
    )
    return _scale_recordings_by_pairs(
        compute_bpm_stats(weighted_df, [*SESSION_KEY, "pairs"])
    ).drop("pairs")


def build_summary_from_events(
    readings_df: DataFrame,
    users_df: DataFrame,
    events_df: DataFrame,
    user_bins_df: DataFrame,
) -> DataFrame:
    """Build the same rows as `workout_bpm_summary` from events, skipping the intermediate Silver tables."""
    return join_demographics(
        compute_stats_from_events(readings_df, users_df, events_df), user_bins_df
    )


def deduplicated_summary(
    readings_df: DataFrame,
    users_df: DataFrame,
    session_bounds_df: DataFrame,
    user_bins_df: DataFrame,
) -> DataFrame:
    """Build the session summary, counting each distinct timestamp and heart rate once per session key."""
    deduplicated_df = join_session_readings(
        readings_df.select(*READING_COLUMNS).distinct(), users_df, session_bounds_df
    )
    return join_demographics(
        compute_bpm_stats(deduplicated_df, SESSION_KEY), user_bins_df
    )


def _counted_gym_summary_sql(digits: int) -> str:
    """Return the gym summary SQL template over `{users}` and the counted `{visits}` and `{sessions}`.

    Stored views require SQL text. The joins mirror `lookup_join` and `interval_join`, so
    a heavily used gym pass does not skew a single task.
    """
    return f"""
        SELECT
            date_from_unix_date(int(unix_seconds(visit.login) div {DAY})) AS date,
            visit.gym,
            visit.mac_address,
            session.workout_id,
            session.session_id,
            round((unix_seconds(visit.logout) - unix_seconds(visit.login)) / 60, {digits})
                AS minutes_in_gym,
            round((unix_seconds(session.end_time) - unix_seconds(session.start_time)) / 60, {digits})
                AS minutes_exercising,
            visit.{COPIES} * session.{COPIES} AS {COPIES}
        FROM {{sessions}} AS session
        JOIN {{users}} AS member
            ON member.user_id <=> session.user_id AND member.user_id IS NOT NULL
        JOIN (SELECT *, explode({HOURLY_BUCKETING.ticks("login", "logout")}) AS tick FROM {{visits}}) AS visit
            ON visit.mac_address = member.mac_address
            AND {HOURLY_BUCKETING.slot("visit.tick")} = {HOURLY_BUCKETING.slot(HOURLY_BUCKETING.tick("session.start_time"))}
            AND session.start_time BETWEEN visit.login AND visit.logout
    """


def gym_summary(
    gym_logs_df: DataFrame,
    users_df: DataFrame,
    completed_df: DataFrame,
    digits: int = 0,
) -> DataFrame:
    """Join each visit to the counted workouts its device's users started during it, returning a counted DataFrame.

    Both durations are in minutes, rounded to `digits` decimals. A workout that ends after the visit counts in full.
    """
    query = _counted_gym_summary_sql(digits)
    return gym_logs_df.sparkSession.sql(
        query,
        visits=collapse_duplicates(gym_logs_df),
        users=users_df,
        sessions=completed_df,
    )


def gym_summary_view_sql(
    gym_logs_table: str, users_table: str, completed_table: str, digits: int = 0
) -> str:
    """Return the SQL equivalent of `gym_summary` over the named tables, with duplicates expanded."""
    counted_query = _counted_gym_summary_sql(digits).format(
        visits=collapse_duplicates_sql(gym_logs_table),
        users=users_table,
        sessions=collapse_duplicates_sql(completed_table),
    )
    return expand_duplicates_sql(counted_query, GYM_SUMMARY_COLUMNS)


def build_demographic_cube(summary_df: DataFrame) -> DataFrame:
    """Aggregate a session summary into a cube over age group, gender and state.

    `level` is the grouping ID, with one bit per rolled-up column, and distinguishes subtotals from actual nulls.
    Each user has one set of demographics, so pre-aggregating by user avoids a distinct count per grouping set.
    """
    dimensions = ("age_group", "gender", "state")
    user_totals_df = summary_df.groupBy("user_id", *dimensions).agg(
        F.count("*").alias("sessions"),
        F.sum("num_recordings").alias("recordings"),
        F.sum(F.col("avg_bpm") * F.col("num_recordings")).alias("beats"),
        F.max("max_bpm").alias("max_bpm"),
    )
    cube_df = user_totals_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.count("*").alias("users"),
        F.sum("sessions").alias("sessions"),
        F.sum("recordings").alias("recordings"),
        (F.sum("beats") / F.sum("recordings")).alias("avg_bpm"),
        F.max("max_bpm").alias("max_bpm"),
    )
    return cube_df.select("level", *cube_df.drop("level").columns)
