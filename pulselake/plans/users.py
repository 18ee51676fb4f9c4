"""Registrations, users and user-to-device mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.bands import is_well_formed_mac
from pulselake.functions.times import time_from_seconds
from pulselake.operators.components import connected_components
from pulselake.operators.frames import conform_to_schema, add_pushdown_barrier
from pulselake.operators.joins import lookup_join
from pulselake.operators.ranking import get_max_row_per_key
from pulselake.storage.schemas import DECLARED_REGISTRATIONS, USERS

# Sort order for a user's registrations, so that deduplication does not depend on input row order.
_REGISTRATION_ORDER = ("registration_timestamp", "device_id", "mac_address")


def typed_registrations(raw: DataFrame) -> DataFrame:
    """Normalize raw registrations to a numeric user id, a lowercase MAC address and a parsed timestamp."""
    typed = conform_to_schema(
        raw, dict(raw.dtypes) | DECLARED_REGISTRATIONS, "registrations"
    )
    return typed.withColumns(
        {
            "mac_address": F.lower("mac_address"),
            "registration_timestamp": time_from_seconds(
                F.col("registration_timestamp")
            ),
        }
    )


def get_latest_users(registrations: DataFrame) -> DataFrame:
    """Return each user's latest typed registration. All null (unparseable) ids are treated as one user."""
    return get_max_row_per_key(
        registrations.select(*USERS.columns), ["user_id"], _REGISTRATION_ORDER
    )


def get_first_loaded_users(registrations: DataFrame) -> DataFrame:
    """Return each user's latest typed registration within their earliest load."""
    order_by = (-F.unix_micros("load_time"), *_REGISTRATION_ORDER)
    first_loaded = get_max_row_per_key(
        registrations.select(*USERS.columns, "load_time"), ["user_id"], order_by
    )
    return first_loaded.drop("load_time")


def join_user_device(df: DataFrame, users: DataFrame, *user_cols: str) -> DataFrame:
    """Add `device_id` and any `user_cols` from `users`, dropping rows whose user has no device.

    Adding the device to the small sessions table, rather than the user to the large readings table,
    avoids a shuffle of the readings.
    """
    user_devices = users.select("user_id", "device_id", *user_cols).filter(
        F.col("device_id").isNotNull()
    )
    return lookup_join(df, user_devices, ["user_id"])


def group_users_by_shared_band(registrations: DataFrame) -> DataFrame:
    """Group users into connected components linked by a shared device id or well-formed MAC address.

    Each user of a band is linked only to that band's minimum user id, so the edge count is linear
    rather than quadratic in the number of users per band.
    """
    with_user_id = registrations.filter(F.col("user_id").isNotNull())
    mac = F.col("mac_address")
    band_ids = F.array_compact(
        F.array(F.col("device_id").cast("string"), F.when(is_well_formed_mac(mac), mac))
    )
    user_bands = add_pushdown_barrier(
        with_user_id.select("user_id", F.explode(band_ids).alias("band")).distinct()
    )
    min_user_ids = user_bands.groupBy("band").agg(
        F.min("user_id").alias("first_holder")
    )
    roots = connected_components(
        lookup_join(user_bands, min_user_ids, ["band"]), "user_id", "first_holder"
    )

    members = (
        with_user_id.select("user_id")
        .distinct()
        .join(roots, F.col("user_id") == F.col("node"), "left")
    )
    grouped = members.select("user_id", F.coalesce("root", "user_id").alias("group_id"))
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return lookup_join(grouped, sizes, ["group_id"], "left").fillna(1, ["group_size"])
