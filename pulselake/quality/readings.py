"""Quality checks for heart-rate readings: where they are dropped before Gold, and error rates by band vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.bands import is_plausible, vendor_prefix
from pulselake.functions.nulls import all_not_null
from pulselake.functions.times import utc_date
from pulselake.operators.copies import COPIES, collapse_duplicates
from pulselake.operators.frames import add_pushdown_barrier, union_by_name
from pulselake.operators.intervals import trim_overlaps, interval_join
from pulselake.operators.joins import lookup_join, compute_join_cardinality
from pulselake.plans.readings import parse_bpm_payloads, has_heart_rate
from pulselake.plans.users import join_user_device
from pulselake.storage.schemas import SESSION_KEY


def build_reading_funnel(
    messages: DataFrame,
    users: DataFrame,
    session_extents: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Count every heart-rate message once, by load date and by the first step that drops it.

    One join matches the readings against two sets of intervals per device: all its sessions, and the sessions
    of users with a profile. A reading in the second set also matches the first, so it is subtracted from that count.
    """
    with_profile = profiles.select("user_id", F.lit("in_gold").alias("cover"))
    device_sessions = join_user_device(
        session_extents, users.join(with_profile, "user_id", "left"), "cover"
    )
    labeled_sessions = device_sessions.withColumn(
        "cover", F.explode(F.array_compact(F.array(F.lit("no_profile"), "cover")))
    )
    intervals = trim_overlaps(
        labeled_sessions, ["device_id", "cover"], "start_time", "end_time"
    )

    payloads = parse_bpm_payloads(messages, ["load_time"]).withColumn(
        "load_date", utc_date("load_time")
    )
    rejection_reason = F.when(~has_heart_rate(), "no_rate").when(
        ~all_not_null("device_id", "time"), "incomplete"
    )
    valid_time = F.when(F.isnull(rejection_reason), F.col("time")).alias("time")
    readings = collapse_duplicates(
        payloads, "device_id", valid_time, "load_date", rejection_reason.alias("fault")
    )
    outcome = F.coalesce("fault", "cover", F.lit("outside_session")).alias("fate")
    per_device = collapse_duplicates(
        interval_join(readings, intervals, ["device_id"], how="left"),
        "load_date",
        "device_id",
        outcome,
    )

    # An unknown device has no sessions, so its readings can be classified after aggregation.
    devices = users.select("device_id", F.lit(True).alias("known")).distinct()
    is_unknown_device = (F.col("fate") == "outside_session") & F.col("known").isNull()
    outcome_count = F.struct(
        F.when(is_unknown_device, "unknown_device")
        .otherwise(F.col("fate"))
        .alias("fate"),
        COPIES,
    )
    overlap_correction = F.when(F.col("fate") == "in_gold", -F.col(COPIES)).alias(
        COPIES
    )
    return (
        lookup_join(per_device, devices, ["device_id"], "left")
        .select(
            "load_date",
            F.inline(
                F.array(
                    outcome_count,
                    F.struct(F.lit("no_profile").alias("fate"), overlap_correction),
                )
            ),
        )
        .groupBy("load_date", "fate")
        .agg(F.sum(COPIES).alias("messages"))
        .filter(F.col("messages") > 0)
    )


def audit_summary_joins(
    workout_bpm: DataFrame, completed_workouts: DataFrame, user_bins: DataFrame
) -> DataFrame:
    """Report the join cardinality between in-session readings and the session summary's two other inputs."""
    per_session = add_pushdown_barrier(collapse_duplicates(workout_bpm, *SESSION_KEY))
    joins = {
        "completed_workouts": (completed_workouts, SESSION_KEY),
        "user_bins": (user_bins, ["user_id"]),
    }
    return union_by_name(
        *(
            compute_join_cardinality(per_session, right, join_keys).select(
                F.lit(join_name).alias("link"), "*"
            )
            for join_name, (right, join_keys) in joins.items()
        )
    )


def compute_vendor_quality(messages: DataFrame, registrations: DataFrame) -> DataFrame:
    """Compute each band vendor's share of readings with a missing or implausible heart rate."""
    per_device = (
        parse_bpm_payloads(messages)
        .filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~has_heart_rate()).alias("unusable"),
            F.count_if(has_heart_rate() & ~is_plausible(F.col("heartrate"))).alias(
                "implausible"
            ),
        )
    )
    vendors = registrations.groupBy("device_id").agg(
        vendor_prefix(F.min("mac_address")).alias("vendor")
    )
    totals = [
        F.sum(name).alias(name) for name in ("messages", "unusable", "implausible")
    ]
    return (
        lookup_join(per_device, vendors, ["device_id"], "left")
        .groupBy("vendor")
        .agg(F.count("*").alias("devices"), *totals)
        .withColumn(
            "bad_share", (F.col("unusable") + F.col("implausible")) / F.col("messages")
        )
    )
