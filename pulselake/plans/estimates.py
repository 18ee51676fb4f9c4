"""Estimates from small, mergeable sketches and histograms whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.nulls import all_not_null
from pulselake.functions.times import utc_date
from pulselake.operators.quantiles import percentile_from_ranks, rank_values
from pulselake.plans.readings import (
    join_counted_session_readings,
    drop_missing_device_or_time,
)
from pulselake.plans.workouts import build_weighted_intervals

# 2^14 registers give a standard error of about 0.8%.
DEVICE_SKETCH_BITS = 14
TRAILING_DAYS = 7

BPM_PERCENTILES = {"p05_bpm": 5, "p50_bpm": 50, "p95_bpm": 95}

# With this many counters, the error in a sender's count is under 0.05% of the topic's message count.
MAX_TRACKED_SENDERS = 10_000
HEAVY_SENDER_THRESHOLD = 0.009
_SKETCH_MERGE_GROUPS = 1000


def build_daily_device_sketches(readings_df: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of device IDs for each UTC date."""
    return (
        drop_missing_device_or_time(readings_df)
        .groupBy(utc_date("time").alias("date"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("device_id", DEVICE_SKETCH_BITS).alias("devices"),
        )
    )


def estimate_active_devices(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct device counts from the daily sketches."""
    exploded_df = sketches_df.withColumn(
        "day", F.explode(F.sequence("date", F.date_add("date", TRAILING_DAYS - 1)))
    )
    is_same_day = F.col("day") == F.col("date")
    totals_df = exploded_df.groupBy("day").agg(
        F.sum(F.when(is_same_day, F.col("readings"))).alias("readings"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("devices"))).alias(
            "daily_devices"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("weekly_devices"),
    )
    return totals_df.filter(F.col("readings").isNotNull()).withColumnRenamed(
        "day", "date"
    )


def compute_bpm_percentiles(
    readings_df: DataFrame,
    users_df: DataFrame,
    events_df: DataFrame,
    user_bins_df: DataFrame,
) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of workout heart rate per age group and gender.

    Uses a histogram of distinct heart rates. Devices report to 0.1 BPM, so it is no larger than a
    quantile sketch, but is exact and supports weights. Demographics are joined to the sessions
    first, which avoids an extra join on the readings.
    """
    keys = ["age_group", "gender"]
    heart_rates_df = join_counted_session_readings(
        readings_df,
        users_df.join(user_bins_df, "user_id"),
        build_weighted_intervals(events_df),
        *keys,
    )
    ranked_df = rank_values(heart_rates_df, keys, "heartrate", block_width=1)
    return ranked_df.groupBy(*keys).agg(
        F.max("group_size").alias("readings"),
        *(
            percentile_from_ranks("heartrate", percent).alias(name)
            for name, percent in BPM_PERCENTILES.items()
        ),
    )


def find_heavy_senders(
    messages_df: DataFrame, min_share: float = HEAVY_SENDER_THRESHOLD
) -> DataFrame:
    """Find the keys estimated to have sent at least `min_share` of their topic's messages, in a single pass.

    The default is just under 1% so that no key with a true share of 1% is missed. Each input partition
    produces one sketch per topic. Sketches are merged in two stages so that no task has to read them all.
    """
    sketches_df = (
        messages_df.filter(all_not_null("topic", "key"))
        .groupBy("topic", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {MAX_TRACKED_SENDERS})").alias(
                "sketch"
            ),
            F.count("*").alias("seen"),
        )
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_SENDERS})"
    top_senders = F.expr(
        f"approx_top_k_estimate({merged_sketch_sql}, {min(int(2 / min_share), MAX_TRACKED_SENDERS)})"
    )
    topics_df = sketches_df.groupBy("topic").agg(
        top_senders.alias("senders"), F.sum("seen").alias("topic_messages")
    )
    senders_df = topics_df.select(
        "topic",
        F.inline("senders").alias("key", "estimated_messages"),
        "topic_messages",
    )
    return senders_df.filter(
        F.col("estimated_messages") >= F.col("topic_messages") * min_share
    )
