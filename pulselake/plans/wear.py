"""Sessionize device readings into continuous wear periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import seconds_between, time_bucket_index

MAX_WEAR_GAP_SECONDS = 600


def wear_periods(readings: DataFrame) -> DataFrame:
    """Group each device's readings into continuous wear periods.

    Readings in the same ten-minute bucket are always within the maximum gap, so they are pre-aggregated
    to one row. This limits each device to 144 rows a day regardless of its reading volume.
    """
    buckets = readings.groupBy(
        "device_id", time_bucket_index("time", MAX_WEAR_GAP_SECONDS)
    ).agg(
        F.min("time").alias("period_start"),
        F.max("time").alias("period_end"),
        F.count("*").alias("readings"),
    )
    return merge_wear_periods(buckets)


def merge_wear_periods(periods: DataFrame) -> DataFrame:
    """Merge each device's periods that overlap or are at most `MAX_WEAR_GAP_SECONDS` apart."""
    device_window = Window.partitionBy("device_id").orderBy("period_start")
    max_prior_end = F.max("period_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = (
        seconds_between(max_prior_end, "period_start") > MAX_WEAR_GAP_SECONDS
    )
    return (
        periods.withColumn("after_gap", is_new_period)
        .withColumn("period", F.count_if("after_gap").over(device_window))
        .groupBy("device_id", "period")
        .agg(
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
            F.sum("readings").alias("readings"),
        )
        .drop("period")
    )
