"""K-anonymity checks on the demographic columns of the session summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import add_pushdown_barrier
from pulselake.operators.joins import lookup_join
from pulselake.storage.schemas import DEMOGRAPHIC_COLUMNS


def reidentification_risk(summary_df: DataFrame, min_users: int = 5) -> DataFrame:
    """Count users per demographic group, with and without city, and flag groups smaller than `min_users`."""
    user_sessions_df = summary_df.groupBy("user_id", *DEMOGRAPHIC_COLUMNS).count()
    group_counts_df = add_pushdown_barrier(
        user_sessions_df.groupBy(*DEMOGRAPHIC_COLUMNS).agg(
            F.count("*").alias("users"),
            F.sum("count").alias("sessions"),
            (F.count("*") < min_users).alias("at_risk"),
        )
    )
    # Each user has one city, so summing across cities does not double-count users.
    non_city_columns = [column for column in DEMOGRAPHIC_COLUMNS if column != "city"]
    without_city_df = group_counts_df.groupBy(*non_city_columns).agg(
        F.sum("users").alias("users_without_city")
    )
    return lookup_join(
        group_counts_df, without_city_df, non_city_columns, nulls_match=True
    )
