"""User engagement metrics: workout streaks and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import start_of_week, utc_date
from pulselake.operators.frames import add_pushdown_barrier
from pulselake.operators.joins import lookup_join


def compute_streaks(sessions_df: DataFrame) -> DataFrame:
    """Count each user's streaks of consecutive active days and find the longest, breaking ties by earliest start.

    The window processes one row per user and day, regardless of the number of sessions.
    """
    active_days_df = sessions_df.select(
        "user_id", utc_date("start_time").alias("date")
    ).distinct()
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = F.date_sub(
        "date", F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    )
    streaks_df = (
        active_days_df.withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    return streaks_df.groupBy("user_id").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        F.min_by("first", F.struct(-F.col("days"), "first")).alias("longest_start"),
        F.max("last").alias("last_active"),
    )


def compute_cohort_retention(
    registrations_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Compute the share of each weekly registration cohort that works out in that week and each later week."""
    cohorts_df = add_pushdown_barrier(
        registrations_df.dropna(subset=["user_id", "registration_timestamp"])
        .groupBy("user_id")
        .agg(
            start_of_week(utc_date(F.min("registration_timestamp"))).alias(
                "cohort_week"
            )
        )
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_users")
    )
    active_weeks_df = sessions_df.select(
        "user_id", start_of_week(utc_date("start_time")).alias("week")
    ).distinct()
    active_counts_df = (
        lookup_join(active_weeks_df, cohorts_df, ["user_id"])
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    retention = (F.col("active_users") / F.col("cohort_users")).alias("retention")
    return active_counts_df.join(cohort_sizes_df, "cohort_week").select(
        "cohort_week", "week_no", "cohort_users", "active_users", retention
    )
