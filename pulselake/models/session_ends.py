"""Estimate workout end times from heart-rate readings, for sessions with a missing stop event."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    add_duration,
)
from pulselake.operators.frames import add_pushdown_barrier
from pulselake.operators.intervals import interval_join
from pulselake.operators.joins import lookup_join
from pulselake.plans.users import join_user_device
from pulselake.plans.wear import MAX_WEAR_GAP_SECONDS, wear_periods
from pulselake.storage.scratch import materialize

MAX_SESSION_SECONDS = DAY
# An estimate counts as correct if it is within this many seconds of the recorded end.
TOLERANCE_SECONDS = 120

_CANDIDATE_LAGS = range(-120, 121, 15)
_MIN_LAG_Z_SCORE = 4


def estimate_session_ends(
    readings: DataFrame, users: DataFrame, starts: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """Return `estimated_end` for sessions with no `recorded_end` and, as a backtest, for all from `cutoff` onwards.

    Each session uses the user's readings from its start until the first gap of over ten minutes, capped at one day.
    The effort ends at the last reading in the upper half of those readings' heart-rate range. Devices sample
    intermittently, so the true end is slightly later; this lag is fitted on sessions that ended before `cutoff`.
    Sessions with no such readings get a null estimate.
    """
    distinct_starts_df = starts.select("user_id", "start_time").distinct()
    efforts_df = _get_last_effort_times(
        add_pushdown_barrier(readings.distinct()),
        join_user_device(distinct_starts_df, users),
    )
    sessions_df = materialize(
        lookup_join(starts, efforts_df, ["user_id", "start_time"], "left")
    )
    lag = _fit_lag(sessions_df.filter(F.col("end_time") < F.lit(cutoff)))
    inference_df = sessions_df.filter(
        F.isnull("end_time") | (F.col("start_time") >= F.lit(cutoff))
    )
    estimated_df = inference_df.withColumn(
        "estimated_end", _estimate_end_time(lag)
    ).drop("effort")
    return estimated_df.withColumnRenamed("end_time", "recorded_end")


def _get_last_effort_times(readings: DataFrame, starts: DataFrame) -> DataFrame:
    """Return `effort` per user and start: the time of the last elevated reading within the same wear period."""
    wear_df = wear_periods(readings).select(
        "device_id",
        "period_end",
        add_duration("period_start", -MAX_WEAR_GAP_SECONDS).alias("lead_in"),
    )
    matched_df = interval_join(
        starts,
        wear_df,
        ["device_id"],
        time="start_time",
        start="lead_in",
        end="period_end",
    )
    bounded_df = matched_df.withColumn(
        "end_time",
        F.least("period_end", add_duration("start_time", MAX_SESSION_SECONDS)),
    )
    keys = ["user_id", "start_time"]
    rates_df = (
        interval_join(readings, bounded_df, ["device_id"])
        .groupBy(*keys, "heartrate")
        .agg(F.max("time").alias("time"))
    )
    by_session = Window.partitionBy(*keys)
    midrange_df = rates_df.withColumn(
        "midway",
        (F.min("heartrate").over(by_session) + F.max("heartrate").over(by_session)) / 2,
    )
    return (
        midrange_df.filter(F.col("heartrate") >= F.col("midway"))
        .groupBy(*keys)
        .agg(F.max("time").alias("effort"))
    )


def _estimate_end_time(lag: int) -> Column:
    capped_end = F.least(
        add_duration("effort", lag), add_duration("start_time", MAX_SESSION_SECONDS)
    )
    return F.when(F.isnotnull("effort"), F.greatest(capped_end, "start_time"))


def _fit_lag(completed_sessions: DataFrame) -> int:
    """Return the most accurate lag among those significantly better than zero lag, or 0 if there is none."""

    def is_correct(lag: int) -> Column:
        return (
            F.abs(micros_between(_estimate_end_time(lag), "end_time"))
            <= TOLERANCE_SECONDS * MICROS_PER_SECOND
        ).cast("int")

    changes = F.array(
        *(
            F.struct(F.lit(lag), is_correct(lag) - is_correct(0))
            for lag in _CANDIDATE_LAGS
        )
    )
    outcomes_df = (
        completed_sessions.select(F.inline(changes))
        .toDF("lag", "change")
        .filter(F.col("change") != 0)
    )
    gains = outcomes_df.groupBy("lag").agg(F.sum("change"), F.count("*")).collect()
    significant_gains = [
        (gain, lag)
        for lag, gain, num_changed in gains
        if gain > _MIN_LAG_Z_SCORE * num_changed**0.5
    ]
    return max(significant_gains, default=(0, 0))[1]
