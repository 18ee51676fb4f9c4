"""Reports on workout sessions and heart rates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulselake.plans import estimates, fitness, gold, readings
from pulselake.plans.workouts import get_latest_events
from pulselake.queries.derived import REPORT_DATE, DerivedTables
from pulselake.sources.snapshot import Source
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import DEVICE_SKETCHES, SESSION_KEY


def latest_workout_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest event per user and workout type, including ties."""
    return get_latest_events(DerivedTables(spark, source).workouts)


def completed_workouts_paired(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each workout start with the next stop, avoiding negative durations and join fan-out."""
    return DerivedTables(spark, source).sessions


def user_bpm_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct plausible readings for each user."""
    return DerivedTables(spark, source).user_readings


def bpm_device_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each device's readings by its owner as of the reading time."""
    derived = DerivedTables(spark, source)
    return readings.aggregate_readings_by_owner(
        derived.heart_rate, derived.typed_registrations
    )


def session_bpm_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute heart-rate statistics per session, including users without a profile."""
    return readings.compute_bpm_stats(
        DerivedTables(spark, source).counted_workout_bpm, SESSION_KEY
    )


def workout_bpm_summary_dedup(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Return the session summary deduplicated so that each reading is counted once."""
    return DerivedTables(spark, source, as_of_date).deduplicated_summary


def demographic_bpm_cube(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Aggregate workout heart rate for every combination of age group, gender and state, with subtotals."""
    return gold.build_demographic_cube(
        DerivedTables(spark, source, as_of_date).deduplicated_summary
    )


def session_heart_rate_zones(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Compute the time spent in each age-based heart-rate zone per session."""
    derived = DerivedTables(spark, source)
    return fitness.time_in_zones(
        derived.heart_rate,
        derived.users,
        derived.sessions,
        derived.profiles,
        as_of_date,
    )


def weekly_training_load(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Compare each user's weekly zone-weighted exercise minutes with their recent weeks."""
    return fitness.training_load(session_heart_rate_zones(spark, source, as_of_date))


def heart_rate_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the drop in heart rate in the minutes after each session."""
    derived = DerivedTables(spark, source)
    return fitness.recovery(derived.heart_rate, derived.users, derived.sessions)


def daily_resting_heart_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each user's daily heart rate outside workouts, with their baseline from the preceding week."""
    derived = DerivedTables(spark, source)
    return fitness.resting_rates(derived.heart_rate, derived.users, derived.sessions)


def approx_active_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate daily and seven-day active device counts from stored daily sketches."""
    sketches = estimates.build_daily_device_sketches(
        DerivedTables(spark, source).heart_rate
    )
    return estimates.estimate_active_devices(
        Lakehouse.scratch(spark).store(DEVICE_SKETCHES, sketches)
    )


def approx_bpm_percentiles(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Compute approximate workout heart-rate percentiles per age group and gender."""
    derived = DerivedTables(spark, source, as_of_date)
    return estimates.compute_bpm_percentiles(
        derived.heart_rate, derived.users, derived.workouts, derived.user_bins
    )
