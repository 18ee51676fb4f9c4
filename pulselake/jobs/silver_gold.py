"""Rebuilds the Silver tables and both Gold outputs."""

import datetime as dt
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.jobs.setup import create_gym_summary_view, ensure_set_up
from pulselake.operators.copies import collapse_duplicates
from pulselake.plans import calendar, gold, gyms, profiles, readings, users, workouts
from pulselake.quality.audits import audit_tables
from pulselake.sources.landing import CALENDAR, read_feed
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import TableSpec
from pulselake.storage.scratch import cached

AUDITED_TABLES = (
    "users",
    "gym_logs",
    "user_bins",
    "completed_workouts",
    "workout_bpm",
    "date_lookup",
    "workout_bpm_summary",
    "gym_summary",
)
REBUILT_TABLES = (*AUDITED_TABLES, "user_profile", "workouts")


@dataclass(frozen=True)
class RawFeeds:
    """The raw input DataFrames for the Silver layer."""

    registrations: DataFrame
    gym_logins: DataFrame
    messages: DataFrame
    calendar: DataFrame | None

    @classmethod
    def stored(cls, lakehouse: Lakehouse, landing: str | None = None) -> "RawFeeds":
        """Read the Bronze tables, and read the calendar directly from the `landing` folder if one is given."""
        return cls(
            lakehouse.table(schemas.REGISTERED_USERS_BZ).read(),
            lakehouse.table(schemas.GYM_LOGINS_BZ).read(),
            lakehouse.table(schemas.MESSAGES_BZ).read(),
            read_feed(lakehouse.spark, landing, CALENDAR) if landing else None,
        )


def run_silver_gold(
    lakehouse: Lakehouse,
    raw_feeds: RawFeeds,
    as_of_date: dt.date,
    keep: Collection[str] = (),
) -> DataFrame:
    """Rebuild Silver, then Gold, with ages as of `as_of_date`, and return the audit.

    The run stops at the first failure, so Gold is never built from partially refreshed Silver tables.
    """
    ensure_set_up(lakehouse)
    rebuild_silver(lakehouse, raw_feeds, as_of_date, keep)
    rebuild_gold(lakehouse)
    return audit_tables(lakehouse, AUDITED_TABLES)


def rebuild_silver(
    lakehouse: Lakehouse,
    raw_feeds: RawFeeds,
    as_of_date: dt.date,
    keep: Collection[str] = (),
) -> None:
    """Overwrite the Silver tables in three steps, each reading the tables written by earlier steps.

    Skips the stream-maintained tables named in `keep`, and skips `date_lookup` if `raw_feeds` has no calendar.
    """

    def read_table(spec: TableSpec) -> DataFrame:
        return lakehouse.read(spec.name)

    base_dfs = {
        schemas.USERS: users.get_latest_users(
            users.typed_registrations(raw_feeds.registrations)
        ),
        schemas.GYM_LOGS: gyms.gym_logs(raw_feeds.gym_logins),
        schemas.USER_PROFILE: profiles.get_current_profiles(
            profiles.profile_changes(raw_feeds.messages)
        ),
    }
    if raw_feeds.calendar is not None:
        base_dfs[schemas.DATE_LOOKUP] = calendar.date_lookup(raw_feeds.calendar)
    with workout_tables(raw_feeds.messages) as workout_dfs:
        lakehouse.store_all(
            {
                spec: df
                for spec, df in (base_dfs | workout_dfs).items()
                if spec.name not in keep
            }
        )
    lakehouse.store_all(
        {
            schemas.USER_BINS: profiles.user_bins(
                read_table(schemas.USER_PROFILE), as_of_date
            ),
            schemas.COMPLETED_WORKOUTS: workouts.listed_workouts(
                read_table(schemas.WORKOUTS)
            ),
        }
    )
    workout_bpm_df = readings.workout_bpm(
        readings.heart_rate(raw_feeds.messages),
        read_table(schemas.USERS),
        collapse_duplicates(read_table(schemas.COMPLETED_WORKOUTS)),
        partial(lakehouse.checkpoint, schemas.MATCHED_READINGS),
    )
    lakehouse.store(schemas.WORKOUT_BPM, workout_bpm_df)


def rebuild_heart_rate(lakehouse: Lakehouse, messages: DataFrame) -> DataFrame:
    """Overwrite and return `heart_rate`. It has its own job because it is the largest table and unused by Gold."""
    return lakehouse.store(schemas.HEART_RATE, readings.heart_rate(messages))


def rebuild_gold(lakehouse: Lakehouse) -> None:
    """Rebuild the session summary from the stored Silver tables and create the gym summary view."""
    input_specs = (schemas.WORKOUT_BPM, schemas.COMPLETED_WORKOUTS, schemas.USER_BINS)
    summary_df = gold.workout_bpm_summary(
        *(lakehouse.read(spec.name) for spec in input_specs)
    )
    lakehouse.store(schemas.WORKOUT_BPM_SUMMARY, summary_df)
    create_gym_summary_view(lakehouse)


@contextmanager
def workout_tables(messages: DataFrame) -> Iterator[dict[TableSpec, DataFrame]]:
    """Parse workout messages once and yield valid rows for `workouts` and rejected ones for `workout_rejects`."""
    with cached(workouts.parse_events_with_rejects(messages)) as parsed_df:
        yield {
            schemas.WORKOUTS: parsed_df.filter(F.isnull("rejected")),
            schemas.WORKOUT_REJECTS: parsed_df.filter(F.isnotnull("rejected")).select(
                "rejected.*"
            ),
        }
