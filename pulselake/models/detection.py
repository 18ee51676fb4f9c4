"""Detect exercise from heart rate alone, to recover workouts with a missing start or stop event."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.times import (
    DAY,
    time_bucket_start,
    add_duration,
    time_bucket_index,
)
from pulselake.models.logistic import fit_logistic_regression
from pulselake.operators.intervals import flag_covered
from pulselake.storage.scratch import materialize

WINDOW_SECONDS = 300
CONTEXT_SECONDS = 600


def detect_workouts(
    user_readings: DataFrame, sessions: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """Score each user's five-minute windows from `cutoff` onwards with a model trained on earlier windows.

    Sessions provide only the `in_workout` label. Features come from the window's mean heart rate and the readings
    in the ten minutes before and after it, which distinguish a warm-up from a cool-down. This context is
    truncated only at the cutoff, to keep later readings from leaking into training.
    """
    windows_df = (
        flag_covered(user_readings, sessions, ["user_id"], "in_workout")
        .groupBy(
            "user_id", time_bucket_start("time", WINDOW_SECONDS).alias("window_start")
        )
        .agg(
            F.avg("heartrate").alias("avg_bpm"),
            F.bool_or("in_workout").alias("in_workout"),
        )
    )
    is_training = F.col("window_start") < F.lit(cutoff)
    features_df = materialize(
        add_context_features(
            windows_df.withColumn("earlier", is_training), ["user_id", "earlier"]
        )
    )
    features = [
        F.col("avg_bpm"),
        *(F.col(f"windows_{side}") for side in ("before", "after")),
        *(F.col(f"bpm_{side}") - F.col("avg_bpm") for side in ("before", "after")),
    ]
    score = fit_logistic_regression(
        features_df.filter(is_training), features, "in_workout", penalty=0.001
    )
    return features_df.filter(~is_training).select(
        *windows_df.columns, score.alias("score")
    )


def add_context_features(windows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the window count and mean heart rate for the ten minutes before and after each window, per key.

    Rows are partitioned by day to bound partition size. Windows near midnight are replicated into the adjacent day.
    """
    first_day, last_day = (
        time_bucket_index(add_duration("window_start", sign * CONTEXT_SECONDS), DAY)
        for sign in (-1, 1)
    )
    replicated_df = windows.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    by_day = Window.partitionBy(*keys, "day").orderBy("second")
    frames = {
        "before": by_day.rangeBetween(-CONTEXT_SECONDS, -1),
        "after": by_day.rangeBetween(1, CONTEXT_SECONDS),
    }
    counts = {
        f"windows_{side}": F.count("*").over(frame) for side, frame in frames.items()
    }
    means = {
        f"bpm_{side}": F.coalesce(F.avg("avg_bpm").over(frame), "avg_bpm")
        for side, frame in frames.items()
    }
    features_df = replicated_df.withColumn(
        "second", F.unix_seconds("window_start")
    ).withColumns(counts | means)
    return features_df.filter(
        F.col("day") == time_bucket_index("window_start", DAY)
    ).drop("day", "second")
