"""Masking, tagging, redacting and erasing personal data."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.governance import anonymity, masks, tags
from pulselake.governance.footprint import data_footprint
from pulselake.governance.policy import MAC_TABLES, PERSONAL_DATA, UNMASKED_GROUPS
from pulselake.governance.pseudonyms import pseudonymise
from pulselake.governance.sql_access import run_masked_query
from pulselake.jobs.erasure import erase_users
from pulselake.jobs.pseudonymous_copy import copy_with_pseudonyms
from pulselake.operators.copies import collapse_duplicates
from pulselake.operators.frames import create_literal_df
from pulselake.operators.joins import lookup_join
from pulselake.plans.profiles import get_deleted_users
from pulselake.plans.readings import workout_bpm
from pulselake.plans.workouts import listed_workouts
from pulselake.queries.derived import REPORT_DATE, DerivedTables
from pulselake.queries.replay import create_bulk_lakehouse
from pulselake.queries.tables import create_gym_summary_lakehouse
from pulselake.sources.messages import unwrap_relayed
from pulselake.sources.snapshot import Source
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse

ANALYSTS = "analysts"
# For dry runs only, where the copy is discarded on application exit. A real copy takes its secret from the caller.
DEMO_SECRET = "rehearsal"

# Probes what a reader can infer about a table's MAC addresses by filtering, grouping and joining on them.
_MAC_PROBE_SQL = """
    SELECT '{name}', count(*), count(DISTINCT mac_address), count_if(mac_address LIKE '%0'), count(is_registered)
    FROM {name} LEFT JOIN (SELECT DISTINCT mac_address, true AS is_registered FROM users) USING (mac_address)
"""


def _get_mac_tables(tables: DerivedTables) -> dict[schemas.TableSpec, DataFrame]:
    return {
        schemas.REGISTERED_USERS_BZ: tables.registrations,
        schemas.GYM_LOGINS_BZ: tables.gym_logins,
        schemas.USERS: tables.users,
        schemas.GYM_LOGS: tables.gym_logs,
    }


def masked_mac_tables(
    spark: SparkSession,
    source: Source,
    reader_groups: Sequence[str] = (*UNMASKED_GROUPS, ANALYSTS),
) -> DataFrame:
    """Report the MAC addresses visible to each reader group in the four tables that contain them."""
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.store_all(_get_mac_tables(DerivedTables(spark, source)))
    masks.apply_masks(lakehouse)
    return masks.audit_mac_visibility(lakehouse, reader_groups)


def masked_gym_summary(
    spark: SparkSession, source: Source, groups: Sequence[str] = (ANALYSTS,)
) -> DataFrame:
    """Return the gym summary as a member of `groups` sees it: joined on full MAC addresses, then masked."""
    lakehouse = create_gym_summary_lakehouse(DerivedTables(spark, source))
    masks.create_mask_function(lakehouse)
    return masks.read_masked_table(lakehouse, schemas.GYM_SUMMARY_VIEW, groups)


def governed_sql_access(spark: SparkSession, source: Source) -> DataFrame:
    """Report what each reader group can infer about the MAC addresses in each table through ad hoc SQL."""
    tables = DerivedTables(spark, source)
    lakehouse = create_gym_summary_lakehouse(tables)
    lakehouse.store_all(
        {
            schemas.REGISTERED_USERS_BZ: tables.registrations,
            schemas.GYM_LOGINS_BZ: tables.gym_logins,
        }
    )
    masks.apply_masks(lakehouse)
    statement = "UNION ALL".join(
        _MAC_PROBE_SQL.format(name=name)
        for name in (*MAC_TABLES, schemas.GYM_SUMMARY_VIEW)
    )
    groups_by_reader = {group: [group] for group in (*UNMASKED_GROUPS, ANALYSTS)} | {
        "anonymous": []
    }
    results = [
        (name, *row)
        for name in groups_by_reader
        for row in run_masked_query(
            lakehouse, statement, groups_by_reader[name]
        ).collect()
    ]
    count_columns = dict.fromkeys(
        ("row_count", "addresses", "probe_rows", "matched_rows"), "bigint"
    )
    return create_literal_df(
        spark, {"reader": "string", "object_name": "string"} | count_columns, results
    )


def pseudonymised_test_copy_job(
    spark: SparkSession,
    source: Source,
    as_of_date: dt.date = REPORT_DATE,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Copy pseudonymised Silver tables to a test database and return each user's pseudonyms and Gold metrics there."""
    tables = DerivedTables(spark, source, as_of_date)
    target = Lakehouse.scratch(spark, env="test")
    silver = {
        schemas.USERS: tables.users,
        schemas.GYM_LOGS: tables.gym_logs,
        schemas.USER_BINS: tables.user_bins,
        schemas.COMPLETED_WORKOUTS: listed_workouts(tables.workouts),
        schemas.WORKOUT_BPM: workout_bpm(
            tables.heart_rate, tables.users, tables.counted_workouts
        ),
    }
    copy_with_pseudonyms(silver, target, secret)
    per_user = target.read(schemas.WORKOUT_BPM_SUMMARY.name).groupBy("user_id")
    session_counts = per_user.agg(
        F.count("*").alias("sessions"), F.sum("num_recordings").alias("recordings")
    )
    gym_row_counts = (
        target.read(schemas.GYM_SUMMARY_VIEW)
        .groupBy("mac_address")
        .agg(F.count("*").alias("gym_rows"))
    )
    source_users = tables.users.select(
        F.col("user_id").alias("source_user_id"), "user_id", "device_id", "mac_address"
    )
    with_sessions = lookup_join(
        pseudonymise(source_users, secret), session_counts, ["user_id"], "left"
    )
    return lookup_join(with_sessions, gym_row_counts, ["mac_address"], "left").fillna(
        0, ["sessions", "recordings", "gym_rows"]
    )


def pii_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """Tag the PII columns, then list them from the catalog with the values each contains."""
    tables = DerivedTables(spark, source)
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.store_all(
        _get_mac_tables(tables) | {schemas.USER_PROFILE: tables.profiles}
    )
    tags.apply_tags(lakehouse)
    return tags.build_pii_catalogue(lakehouse)


def redact_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the profiles for each clearance level, redacting the columns tagged above that level."""
    return tags.redact_per_clearance(
        DerivedTables(spark, source).profiles, PERSONAL_DATA[schemas.USER_PROFILE.name]
    )


def erase_deleted_users(spark: SparkSession, source: Source) -> DataFrame:
    """Store the Silver tables, erase the users who deleted their profile, and report the row counts."""
    tables = DerivedTables(spark, source)
    lakehouse = create_bulk_lakehouse(spark)
    users, readings, events, _ = lakehouse.store_all(
        {
            schemas.USERS: tables.users,
            schemas.HEART_RATE: tables.heart_rate,
            schemas.WORKOUTS: tables.workouts,
            schemas.GYM_LOGS: tables.gym_logs,
        }
    )
    completed_workouts = lakehouse.store(
        schemas.COMPLETED_WORKOUTS, listed_workouts(events)
    )
    lakehouse.store(
        schemas.WORKOUT_BPM,
        workout_bpm(readings, users, collapse_duplicates(completed_workouts)),
    )
    return erase_users(lakehouse, get_deleted_users(tables.profile_changes))


def user_data_footprint(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows of each type that can be traced to each user, including deleted users."""
    tables = DerivedTables(spark, source)
    return data_footprint(
        tables.typed_registrations,
        tables.messages,
        unwrap_relayed(tables.relayed),
        tables.gym_logs,
    )


def reidentification_risk(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """List the session summary's demographic combinations and flag those shared by too few users (k-anonymity)."""
    return anonymity.reidentification_risk(
        DerivedTables(spark, source, as_of_date).summary
    )
