"""Contact tracing based on overlapping gym visits."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import HOUR, add_duration, time_bucket_index, utc_date
from pulselake.operators.frames import union_by_name
from pulselake.operators.joins import lookup_join
from pulselake.operators.scans import RunningAggregate, add_running_aggregates
from pulselake.storage.scratch import IterationCheckpointer, materialize

INCUBATION_SECONDS = 48 * HOUR


def trace_exposure(
    visits_df: DataFrame,
    from_date: dt.date,
    incubation_seconds: int = INCUBATION_SECONDS,
) -> DataFrame:
    """Compute the earliest possible exposure time for each device.

    The sources are the devices that log in on the first day with any login on or after `from_date`. Starting
    `incubation_seconds` after its exposure, a device exposes everyone in the same gym at the same time. Each
    iteration propagates one hop from the devices whose exposure time was just updated, until convergence.
    """
    start_day = (
        visits_df.filter(utc_date("login") >= from_date)
        .agg(F.min(utc_date("login")))
        .first()[0]
    )
    start_day = F.lit(start_day).cast("date")
    visits_df = materialize(visits_df.filter(utc_date("logout") >= start_day))
    sources_df = (
        visits_df.filter(utc_date("login") == start_day)
        .groupBy("mac_address")
        .agg(
            F.min("login").alias("exposed_at"),
            F.lit(True).alias("moved"),
            F.lit(True).alias("is_source"),
        )
    )

    checkpointer = IterationCheckpointer(visits_df.sparkSession, "exposure")
    exposed_df = checkpointer.advance(sources_df)
    while (
        min_updated_exposure := exposed_df.filter("moved")
        .agg(F.min(F.unix_seconds("exposed_at")))
        .first()[0]
    ) is not None:
        reachable_df = visits_df.filter(
            F.col("logout")
            > F.timestamp_seconds(F.lit(min_updated_exposure + incubation_seconds))
        )
        candidates_df = union_by_name(
            exposed_df.drop("moved"),
            _find_earlier_contacts(reachable_df, exposed_df, incubation_seconds),
        )
        current_exposure = F.min("exposed_at")
        earliest_contact = F.min("contact_at")
        exposed_df = checkpointer.advance(
            candidates_df.groupBy("mac_address").agg(
                F.least(current_exposure, earliest_contact).alias("exposed_at"),
                F.coalesce(
                    earliest_contact < current_exposure, current_exposure.isNull()
                ).alias("moved"),
                (F.count_if("is_source") > 0).alias("is_source"),
            )
        )
    return exposed_df.drop("moved")


def _find_earlier_contacts(
    visits_df: DataFrame, exposed_df: DataFrame, incubation_seconds: int
) -> DataFrame:
    """Find the first contact with a just-updated contagious device for each visit that could give an earlier exposure.

    This avoids a self-join on visits. Of the contagious intervals that end after a login, only the one that
    starts first matters, and a single backward scan of the gym's timeline finds it for every login.
    """
    contagious_from = F.greatest(
        "login", add_duration("exposed_at", incubation_seconds)
    )
    can_transmit = F.col("moved") & (contagious_from < F.col("logout"))
    is_at_risk = F.col("exposed_at").isNull() | (F.col("login") < F.col("exposed_at"))
    null_timestamp = F.lit(None).cast("timestamp")
    visit_events = F.array(
        F.when(
            can_transmit,
            F.struct(
                F.col("logout").alias("at"), contagious_from.alias("contagious_from")
            ),
        ),
        F.when(
            is_at_risk,
            F.struct(
                F.col("login").alias("at"), null_timestamp.alias("contagious_from")
            ),
        ),
    )
    timeline_df = (
        lookup_join(visits_df, exposed_df, ["mac_address"], "left")
        .select("gym", "mac_address", "logout", F.inline(visit_events))
        .filter(F.col("at").isNotNull())
    )
    is_login = F.col("contagious_from").isNull()
    running_df = add_running_aggregates(
        timeline_df,
        ["gym"],
        ["at", is_login],
        time_bucket_index("at", HOUR),
        backwards=True,
        danger_from=RunningAggregate(F.min, "contagious_from"),
    )
    contacts_df = running_df.filter(is_login & (F.col("danger_from") < F.col("logout")))
    return contacts_df.select(
        "mac_address", F.greatest("at", "danger_from").alias("contact_at")
    )
