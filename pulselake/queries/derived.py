"""Silver and Gold DataFrames derived from a snapshot without writing any tables."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pulselake.plans import gold, gyms, profiles, readings, users, workouts
from pulselake.sources.snapshot import Snapshot, Source

# Default as-of date for calculating ages in snapshot reports.
REPORT_DATE = dt.date(2023, 1, 31)


class DerivedTables(Snapshot):
    """Lazy plans over a snapshot, so that a query computes only what it uses."""

    def __init__(
        self, spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
    ) -> None:
        super().__init__(spark, source)
        self.as_of_date = as_of_date

    @cached_property
    def typed_registrations(self) -> DataFrame:
        return users.typed_registrations(self.registrations)

    @cached_property
    def users(self) -> DataFrame:
        return users.get_latest_users(self.typed_registrations)

    @cached_property
    def gym_logs(self) -> DataFrame:
        return gyms.gym_logs(self.gym_logins)

    @cached_property
    def visits(self) -> DataFrame:
        return gyms.get_valid_visits(self.gym_logs)

    @cached_property
    def profile_changes(self) -> DataFrame:
        return profiles.profile_changes(self.messages)

    @cached_property
    def profiles(self) -> DataFrame:
        return profiles.get_current_profiles(self.profile_changes)

    @cached_property
    def user_bins(self) -> DataFrame:
        return profiles.user_bins(self.profiles, self.as_of_date)

    @cached_property
    def workouts(self) -> DataFrame:
        return workouts.parse_workout_events(self.messages)

    @cached_property
    def counted_workouts(self) -> DataFrame:
        return workouts.completed_workouts(self.workouts)

    @cached_property
    def sessions(self) -> DataFrame:
        return workouts.build_paired_sessions(self.workouts)

    @cached_property
    def session_extents(self) -> DataFrame:
        return workouts.session_extents(self.workouts)

    @cached_property
    def heart_rate(self) -> DataFrame:
        return readings.heart_rate(self.messages)

    @cached_property
    def user_readings(self) -> DataFrame:
        return readings.user_readings(self.heart_rate, self.users)

    @cached_property
    def counted_workout_bpm(self) -> DataFrame:
        """The readings for each session key, weighted by the number of completed workouts that contain them."""
        return readings.join_counted_session_readings(
            self.heart_rate,
            self.users,
            workouts.build_weighted_intervals(self.workouts),
        )

    @cached_property
    def session_readings(self) -> DataFrame:
        """The distinct plausible readings of each paired session."""
        return readings.join_session_readings(
            readings.filter_plausible_readings(self.heart_rate).distinct(),
            self.users,
            self.sessions,
        )

    @cached_property
    def summary(self) -> DataFrame:
        return gold.build_summary_from_events(
            self.heart_rate, self.users, self.workouts, self.user_bins
        )

    @cached_property
    def deduplicated_summary(self) -> DataFrame:
        return gold.deduplicated_summary(
            self.heart_rate, self.users, self.session_extents, self.user_bins
        )

    @cached_property
    def counted_gym_summary(self) -> DataFrame:
        return gold.gym_summary(self.gym_logs, self.users, self.counted_workouts)
