"""Reports on gym visits."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulselake.jobs.export import export_gym_summary
from pulselake.plans import gyms
from pulselake.plans.calendar import date_lookup
from pulselake.plans.exposure import trace_exposure
from pulselake.queries.derived import DerivedTables
from pulselake.sources.snapshot import Source
from pulselake.storage.scratch import create_scratch_folder

OUTBREAK_DATE = dt.date(2023, 1, 2)


def gym_summary_sorted_export(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Export the gym summary as files globally sorted by date, gym, band and session."""
    destination = destination or f"{create_scratch_folder(spark, 'export')}/gym_summary"
    return export_gym_summary(
        DerivedTables(spark, source).counted_gym_summary, destination
    )


def gym_visit_exercise_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minutes actually spent exercising during each visit."""
    tables = DerivedTables(spark, source)
    return gyms.compute_exercise_per_visit(tables.visits, tables.users, tables.sessions)


def sessions_outside_gym(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions that started outside any visit and are therefore excluded from the gym summary."""
    tables = DerivedTables(spark, source)
    return gyms.sessions_outside_gym(tables.sessions, tables.users, tables.gym_logs)


def overlapping_gym_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Find visits that started while the same band was still checked in. These double-count sessions."""
    return gyms.find_overlapping_visits(DerivedTables(spark, source).visits)


def gym_weekly_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate visits, visitors and visit duration per gym and calendar week."""
    tables = DerivedTables(spark, source)
    return gyms.compute_weekly_usage(tables.visits, date_lookup(tables.calendar))


def gym_peak_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each gym's daily peak of concurrent visits and when it was reached."""
    return gyms.compute_peak_occupancy(DerivedTables(spark, source).visits)


def top_exercisers_per_gym(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten bands by exercise minutes per gym and month."""
    return gyms.get_top_exercisers(DerivedTables(spark, source).counted_gym_summary)


def gym_exposure_tracing(
    spark: SparkSession, source: Source, from_date: dt.date = OUTBREAK_DATE
) -> DataFrame:
    """Trace contacts from the visitors on `from_date` to find each band's earliest possible exposure to infection."""
    return trace_exposure(DerivedTables(spark, source).visits, from_date)
