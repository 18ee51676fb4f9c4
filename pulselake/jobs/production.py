"""End-to-end jobs from landing files to Gold, for a scheduler to trigger when files arrive."""

import datetime as dt
import logging
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.jobs.bronze import (
    BRONZE_TABLES,
    FEEDS_BY_TABLE,
    bronze_is_current,
    run_bronze,
)
from pulselake.jobs.setup import ensure_set_up
from pulselake.jobs.silver_gold import REBUILT_TABLES, RawFeeds, run_silver_gold
from pulselake.jobs.summary_refresh import refresh_summary
from pulselake.session import tuned_for_rebuilds
from pulselake.storage.compaction import TARGET_FILE_BYTES, compact
from pulselake.storage.files import SharedPath
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.progress import resuming
from pulselake.storage.schemas import (
    MATCHED_READINGS,
    MESSAGES_BZ,
    REGISTERED_USERS_BZ,
    USERS,
    WORKOUT_BPM_SUMMARY,
    WORKOUT_REJECTS,
    TableSpec,
)
from pulselake.storage.table import Table
from pulselake.streaming.pipeline import STREAM_BY_TABLE
from pulselake.streaming.users import ProfilesStream, UsersStream

log = logging.getLogger(__name__)


def batch_job_lease(
    lakehouse: Lakehouse, *table_names: str
) -> AbstractContextManager[None]:
    """Return a lease that locks out all other batch jobs, but only the streams that write to `table_names`."""
    return lakehouse.lease("batch-job", *table_names)


def run_landing_to_gold(
    lakehouse: Lakehouse, landing: str, as_of_date: dt.date
) -> DataFrame:
    """Load Bronze, then rebuild Silver and Gold. Audit each task and return the final audit.

    If Bronze fails, nothing else runs. A run that stopped after Bronze resumes from Silver, unless
    the landing folder has changed in the meantime.
    """
    with batch_job_lease(lakehouse, *FEEDS_BY_TABLE, *REBUILT_TABLES):
        if bronze_is_current(lakehouse, landing):
            log.info("Bronze already holds the files of %s", landing)
        else:
            run_bronze(lakehouse, landing)
        return run_silver_gold(
            lakehouse, RawFeeds.stored(lakehouse, landing), as_of_date
        )


def run_rebuild(
    lakehouse: Lakehouse,
    bronze_dfs: Mapping[TableSpec, DataFrame],
    calendar_df: DataFrame,
    as_of_date: dt.date,
    delivery_id: str,
) -> DataFrame:
    """Overwrite the Bronze tables with `bronze_dfs`, rebuild Silver and Gold, and return the audit.

    `delivery_id` identifies the input rows and calendar, and must change when they do. Retrying a failed run with
    the same delivery ID and date writes only the unfinished tables.
    """
    with batch_job_lease(
        lakehouse, *FEEDS_BY_TABLE, *REBUILT_TABLES
    ), tuned_for_rebuilds(lakehouse.spark):
        ensure_set_up(lakehouse)
        # Setup does not register these tables, and without a metastore a new process would treat them as missing.
        for spec in (WORKOUT_REJECTS, MATCHED_READINGS):
            lakehouse.table(spec)
        with resuming(lakehouse, f"{as_of_date} {delivery_id}") as resumable_lakehouse:
            stored_dfs = resumable_lakehouse.store_all(
                {spec: bronze_dfs[spec] for spec in BRONZE_TABLES}
            )
            return run_silver_gold(
                resumable_lakehouse, RawFeeds(*stored_dfs, calendar_df), as_of_date
            )


def run_with_streamed_users(
    lakehouse: Lakehouse, landing: str, as_of_date: dt.date
) -> DataFrame:
    """Run the pipeline like `run_landing_to_gold`, but maintain `users` with an insert-only streaming merge.

    The stream resumes from its checkpoint and catches up before any table downstream of `users` is built.
    """
    with batch_job_lease(lakehouse, *FEEDS_BY_TABLE, *REBUILT_TABLES):
        run_bronze(lakehouse, landing)
        UsersStream(lakehouse, skip_replaced=True).catch_up()
        return run_silver_gold(
            lakehouse,
            RawFeeds.stored(lakehouse, landing),
            as_of_date,
            keep=[USERS.name],
        )


def run_gold_refresh(
    lakehouse: Lakehouse, as_of_date: dt.date, landing: str | None = None
) -> DataFrame:
    """Rebuild Silver and Gold from the stored Bronze tables and return the audit. Streams may keep running.

    A Silver table is skipped if its stream has ever run. The calendar is reloaded only if a `landing`
    folder is given.
    """
    streamed_tables = [
        stream.target.name
        for stream in (UsersStream, ProfilesStream)
        if stream.has_run(lakehouse)
    ]
    with batch_job_lease(
        lakehouse, *(name for name in REBUILT_TABLES if name not in streamed_tables)
    ):
        return run_silver_gold(
            lakehouse,
            RawFeeds.stored(lakehouse, landing),
            as_of_date,
            keep=streamed_tables,
        )


def run_compaction(
    lakehouse: Lakehouse, spec: TableSpec, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Merge a table's small files. It is refused for a table that a stream follows, which would read them again."""
    if any(
        stream.default_source is spec and stream.has_run(lakehouse)
        for stream in STREAM_BY_TABLE.values()
    ):
        raise ValueError(
            f"a stream follows {spec.name} and would take its compacted files for new rows"
        )
    with batch_job_lease(lakehouse, spec.name), lakehouse.delivery(spec):
        compact(lakehouse.table(spec), target_bytes)


def run_summary_refresh(lakehouse: Lakehouse, as_of_date: dt.date) -> None:
    """Refresh the session summary with the rows that the Bronze streams have added since the last refresh.

    High-water marks are committed last, so a failed refresh can be retried.
    """
    sources = [lakehouse.table(spec) for spec in (REGISTERED_USERS_BZ, MESSAGES_BZ)]
    if not all(source.is_stream_owned() for source in sources):
        raise ValueError(
            "a refresh needs Bronze to be filled by streams: after a batch load every row looks new"
        )
    with batch_job_lease(lakehouse, WORKOUT_BPM_SUMMARY.name):
        registrations_mark, messages_mark = high_water_marks = [
            _HighWaterMark(source) for source in sources
        ]
        if any(mark.newest is not None for mark in high_water_marks):
            refresh_summary(
                lakehouse, registrations_mark.unread, messages_mark.unread, as_of_date
            )
            for mark in high_water_marks:
                mark.advance()


class _HighWaterMark:
    """Tracks the latest `load_time` of a Bronze table that the session summary includes."""

    def __init__(self, table: Table) -> None:
        self._note = SharedPath(
            table.spark,
            table.settings.folder("jobs", "summary_bookmarks", table.spec.name),
        )
        last_processed_micros = (
            int(self._note.read_text()) if self._note.exists() else 0
        )
        unprocessed_df = table.read().filter(
            F.col("load_time") > F.timestamp_micros(F.lit(last_processed_micros))
        )
        self.newest = unprocessed_df.agg(F.max(F.unix_micros("load_time"))).first()[0]
        # Pin the upper bound so that later loads from a running stream are deferred to the next refresh.
        self.unread = unprocessed_df.filter(
            F.col("load_time")
            <= F.timestamp_micros(F.lit(self.newest or last_processed_micros))
        )

    def advance(self) -> None:
        if self.newest is not None:
            self._note.write_text(str(self.newest))
