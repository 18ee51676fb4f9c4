"""Data quality reports for the ingested data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators.frames import union_by_name
from pulselake.plans.estimates import find_heavy_senders
from pulselake.plans.workouts import count_session_pairs, find_unpaired_sessions
from pulselake.quality import conformance, deliveries, message_log, readings
from pulselake.quality.audits import audit_landing
from pulselake.quality.expectations import (
    CountCheck,
    check_counts,
    build_delivery_checks,
)
from pulselake.queries.derived import DerivedTables
from pulselake.queries.replay import restore_landing
from pulselake.sources.messages import unwrap_relayed
from pulselake.sources.snapshot import Snapshot, Source
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse


def landing_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit the files in the landing folder by feed, including files that match no feed."""
    return audit_landing(spark, restore_landing(spark, source))


def bronze_schema_conformance(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw string values that fail to cast to their declared types."""
    snapshot = Snapshot(spark, source)
    return union_by_name(
        conformance.count_cast_failures(
            snapshot.registrations, schemas.DECLARED_REGISTRATIONS, "registered_users"
        ),
        conformance.count_cast_failures(
            snapshot.gym_logins, schemas.DECLARED_GYM_LOGINS, "gym_logins"
        ),
        conformance.count_cast_failures(
            snapshot.calendar, schemas.DATE_LOOKUP.columns, "date_lookup_raw"
        ),
    )


def bronze_count_expectations(
    spark: SparkSession,
    source: Source,
    checks: Sequence[CountCheck] = (),
    fail: bool = False,
) -> DataFrame:
    """Validate row counts per table and topic against `checks`, which default to the counts for one delivery."""
    snapshot = Snapshot(spark, source)
    tables = {
        schemas.REGISTERED_USERS_BZ.name: snapshot.registrations,
        schemas.GYM_LOGINS_BZ.name: snapshot.gym_logins,
        schemas.MESSAGES_BZ.name: snapshot.messages,
    }
    return check_counts(
        tables.__getitem__, checks or build_delivery_checks(), fail=fail
    )


def load_volume_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each feed's daily load volume with its baseline and flag missing, low and high loads."""
    snapshot = Snapshot(spark, source)
    return deliveries.compute_load_volumes(
        snapshot.registrations, snapshot.gym_logins, snapshot.messages
    )


def redelivered_files(spark: SparkSession, source: Source) -> DataFrame:
    """Report the duplicate message rate of each loaded file. Duplicates inflate the session summary."""
    return deliveries.count_duplicate_deliveries(Snapshot(spark, source).messages)


def unwrap_relay_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the messages relayed by phone gateways from their envelopes."""
    return unwrap_relayed(Snapshot(spark, source).relay_messages)


def message_quarantine(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine invalid messages from all topics, with their failure reasons, for later repair."""
    invalid_df = message_log.find_invalid_messages(Snapshot(spark, source).messages)
    return Lakehouse.scratch(spark).store(message_log.QUARANTINE, invalid_df)


def offset_gap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing and redelivered messages per topic and log partition."""
    return message_log.find_offset_gaps(Snapshot(spark, source).messages)


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the delay between event time and log arrival time, per topic and week."""
    return message_log.compute_arrival_delays(Snapshot(spark, source).messages)


def approx_heavy_senders(spark: SparkSession, source: Source) -> DataFrame:
    """Find the devices and users that send roughly 1% or more of a topic's messages."""
    return find_heavy_senders(Snapshot(spark, source).messages)


def unpaired_workout_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions whose start and stop events do not form exactly one valid pair."""
    return find_unpaired_sessions(DerivedTables(spark, source).workouts)


def join_match_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report join matches between the session summary's inputs, to diagnose an empty or inflated summary."""
    derived = DerivedTables(spark, source)
    return readings.audit_summary_joins(
        derived.counted_workout_bpm,
        count_session_pairs(derived.workouts),
        derived.user_bins,
    )


def bpm_reading_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Report where heart-rate messages are dropped before reaching Gold, per load date."""
    derived = DerivedTables(spark, source)
    return readings.build_reading_funnel(
        derived.messages, derived.users, derived.session_extents, derived.profiles
    )


def device_vendor_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rate of unusable and implausible readings per device vendor."""
    derived = DerivedTables(spark, source)
    return readings.compute_vendor_quality(
        derived.messages, derived.typed_registrations
    )
