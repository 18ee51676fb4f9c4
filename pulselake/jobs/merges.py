"""Merges a batch of registrations or profile changes into the stored Silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import filter_by_keys
from pulselake.plans.profiles import (
    CHANGE_ORDER,
    to_profiles,
    get_latest_changes,
    is_profile_upsert,
)
from pulselake.plans.users import get_latest_users, typed_registrations
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.merges import DELETED, apply_changes, insert_missing
from pulselake.storage.schemas import SUPPORT, USER_PROFILE, USERS, TableSpec
from pulselake.storage.scratch import staged

APPLIED_CHANGES = TableSpec(
    "applied_profile_changes",
    SUPPORT,
    {
        "user_id": "bigint",
        "updated": "timestamp",
        "offset": "bigint",
        "value": "string",
    },
    shard_by="user_id",
)


def merge_new_users(lakehouse: Lakehouse, registrations_df: DataFrame) -> None:
    """Insert new users from a batch of raw registrations. Existing users are never updated."""
    insert_missing(
        lakehouse.table(USERS),
        get_latest_users(typed_registrations(registrations_df)),
        ["user_id"],
    )


def merge_profile_changes(lakehouse: Lakehouse, changes_df: DataFrame) -> None:
    """Apply a batch of profile changes to `user_profile` as inserts, updates and deletes.

    Stale changes are detected against a log of applied changes that includes deletes, so earlier messages
    are never re-read and a stale change cannot restore a deleted user. The log is written last, so a retry
    after a failure between the two writes reapplies the same changes.
    Profiles must be maintained by this merge from the start, because a full rebuild does not log its changes.
    """
    applied_table = lakehouse.table(APPLIED_CHANGES)
    with (
        staged(get_latest_changes(changes_df)) as incoming_df,
        staged(
            _drop_stale_changes(incoming_df, applied_table.read_beside(incoming_df))
        ) as new_changes_df,
    ):
        profiles_df = to_profiles(new_changes_df, (~is_profile_upsert()).alias(DELETED))
        apply_changes(lakehouse.table(USER_PROFILE), profiles_df, ["user_id"])
        applied_table.append(new_changes_df)


def _drop_stale_changes(incoming_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    sort_key = F.struct(*CHANGE_ORDER)
    latest_applied_df = (
        filter_by_keys(applied_df, incoming_df, ["user_id"])
        .groupBy("user_id")
        .agg(F.max(sort_key).alias("applied"))
    )
    joined_df = lookup_join(incoming_df, latest_applied_df, ["user_id"], "left")
    return joined_df.filter(
        F.col("applied").isNull() | (sort_key > F.col("applied"))
    ).drop("applied")
