"""Streams that maintain the `users` and `user_profile` tables."""

from pyspark.sql import DataFrame

from pulselake.jobs.merges import APPLIED_CHANGES, merge_profile_changes
from pulselake.plans.profiles import profile_changes
from pulselake.plans.users import get_first_loaded_users, typed_registrations
from pulselake.sources.messages import USER_INFO
from pulselake.storage.merges import insert_missing
from pulselake.storage.schemas import REGISTERED_USERS_BZ, USER_PROFILE, USERS
from pulselake.streaming.base import BatchJournal, TableStream


class UsersStream(TableStream):
    """Inserts new users and never updates existing rows.

    Users are deduplicated against the target table, so batch replays and checkpoint resets create no duplicates.
    """

    target = USERS
    default_source = REGISTERED_USERS_BZ
    needs_load_order = True

    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        insert_missing(
            self.table,
            get_first_loaded_users(typed_registrations(batch_df)),
            ["user_id"],
        )


class ProfilesStream(TableStream):
    """Upserts and deletes profiles from change events, which may arrive out of order."""

    target = USER_PROFILE
    histories = (APPLIED_CHANGES,)
    topics = (USER_INFO,)

    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        merge_profile_changes(self.lakehouse, profile_changes(batch_df))
