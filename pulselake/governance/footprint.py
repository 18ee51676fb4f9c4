"""Per-user record counts for data subject access requests and deletion audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import union_by_name
from pulselake.operators.joins import lookup_join
from pulselake.plans.profiles import CHANGE_ORDER, DELETE, profile_changes
from pulselake.plans.readings import parse_bpm_payloads
from pulselake.plans.workouts import parse_workout_events

_COUNT_COLUMNS = (
    "registrations",
    "profile_changes",
    "workout_events",
    "readings",
    "gym_visits",
)


def data_footprint(
    registrations: DataFrame,
    messages: DataFrame,
    relayed_messages: DataFrame,
    gym_logs: DataFrame,
) -> DataFrame:
    """Count the records of each type attributable to each user, and flag users who deleted their profile.

    All stored records count, including duplicates, unwrapped `relayed_messages` and readings with no heart rate.
    Readings and visits are attributed to every user who ever registered the device, since they could belong to
    any of them. They are pre-aggregated by device before the join to users.
    """

    def count_by_device_owner(
        df: DataFrame, join_key: str, count_column: str
    ) -> DataFrame:
        device_owners = registrations.select("user_id", join_key).distinct()
        return lookup_join(
            device_owners,
            df.groupBy(join_key).agg(F.count("*").alias(count_column)),
            [join_key],
        ).drop(join_key)

    all_messages = union_by_name(
        messages.select("topic", "value", "offset"),
        relayed_messages.select("topic", "value"),
    )
    changes = profile_changes(all_messages)
    events = parse_workout_events(all_messages)
    readings = parse_bpm_payloads(all_messages)
    sortable_change = F.struct(*CHANGE_ORDER, "update_type").alias("change")
    partial_counts = union_by_name(
        registrations.select("user_id", F.lit(1).alias("registrations")),
        changes.select("user_id", F.lit(1).alias("profile_changes"), sortable_change),
        events.groupBy("user_id").agg(F.count("*").alias("workout_events")),
        count_by_device_owner(readings, "device_id", "readings"),
        count_by_device_owner(gym_logs, "mac_address", "gym_visits"),
    )
    return (
        partial_counts.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
            F.max("change").update_type.alias("last_change")
        )
        .fillna(0, _COUNT_COLUMNS)
        .select(
            "user_id",
            *_COUNT_COLUMNS,
            F.col("last_change").eqNullSafe(DELETE).alias("deleted")
        )
    )
