"""Detect missing nightly loads, volume anomalies and duplicate deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import utc_date
from pulselake.operators.frames import union_by_name
from pulselake.sources.messages import PAYLOAD_FIELDS

VOLUME_BASELINE_DAYS = 7
# A load is anomalous if it is larger or smaller than the baseline by more than this factor.
VOLUME_ANOMALY_FACTOR = 2


def compute_load_volumes(
    registrations: DataFrame, gym_logins: DataFrame, messages: DataFrame
) -> DataFrame:
    """Compare each feed's daily row count with its median over the previous week.

    Dates run from the feed's first load to the latest load of any feed. Unlike fixed expected counts, the
    rolling baseline adapts to growth. A day without rows is `missing`, however long the outage has lasted.
    The window functions process only one row per feed and day.
    """
    loaded = union_by_name(
        registrations.select(F.lit("registered_users").alias("feed"), "load_time"),
        gym_logins.select(F.lit("gym_logins").alias("feed"), "load_time"),
        messages.filter(F.col("topic").isin(*PAYLOAD_FIELDS)).select(
            F.col("topic").alias("feed"), "load_time"
        ),
    )
    load_counts = loaded.groupBy("feed", utc_date("load_time").alias("day")).count()
    fill_end_date = F.date_sub(
        F.lead("day").over(Window.partitionBy("feed").orderBy("day")), 1
    )
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("load_date")
        .rowsBetween(-VOLUME_BASELINE_DAYS, -1)
    )
    daily = (
        load_counts.withColumn(
            "until", F.coalesce(fill_end_date, F.max("day").over(Window.partitionBy()))
        )
        .withColumn("load_date", F.explode(F.sequence("day", "until")))
        .withColumn(
            "row_count",
            F.when(F.col("load_date") == F.col("day"), F.col("count")).otherwise(0),
        )
        .withColumn("usual_rows", F.percentile("row_count", 0.5).over(baseline_window))
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull() | (baseline == 0), "no_baseline")
        .when(row_count * VOLUME_ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * VOLUME_ANOMALY_FACTOR, "high")
        .otherwise("usual")
    )
    return daily.select(
        "feed", "load_date", "row_count", "usual_rows", status.alias("status")
    )


def count_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Count messages with a non-null payload, and the duplicates among them, per source file.

    Messages are keyed by topic and payload, so retries with a new offset also count as duplicates. The
    first delivery is the one with the earliest load time, with ties broken by file name.
    """
    delivered = messages.filter(F.col("value").isNotNull())
    first_deliveries = delivered.groupBy("topic", "value").agg(
        F.min(F.struct("load_time", "source_file")).alias("first")
    )
    partial_counts = union_by_name(
        delivered.groupBy("source_file").agg(
            F.count("*").alias("messages"), F.count("*").alias("repeats")
        ),
        first_deliveries.select("first.source_file", F.lit(-1).alias("repeats")),
    )
    per_file = partial_counts.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in ("messages", "repeats"))
    )
    return per_file.withColumn("repeated_share", F.col("repeats") / F.col("messages"))
