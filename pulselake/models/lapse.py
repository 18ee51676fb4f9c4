"""Predict churn: which recently active users will stop working out."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import DAY, MICROS_PER_SECOND, micros_between
from pulselake.models.logistic import fit_logistic_regression
from pulselake.storage.scratch import materialize

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14


def predict_lapse(sessions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Score users active in the four weeks before `cutoff` by their risk of having no session in the next two weeks.

    The model is trained with the cutoff shifted back two weeks, so all training labels are known by `cutoff`.
    Later sessions are used only to compute the `lapsed` column for evaluation.
    """
    day = F.col("day")
    is_recent = (day >= -LOOKBACK_DAYS) & (day < 0)
    days_from_cutoff = micros_between(F.lit(cutoff), "start_time") / (
        DAY * MICROS_PER_SECOND
    )
    features_df = materialize(
        sessions.select(
            "user_id", "start_time", F.explode(F.lit([True, False])).alias("training")
        )
        .withColumn(
            "day",
            days_from_cutoff + F.when(F.col("training"), HORIZON_DAYS).otherwise(0),
        )
        .groupBy("user_id", "training")
        .agg(
            F.count_if(is_recent).alias("recent_sessions"),
            F.count_if((day >= -7) & (day < 0)).alias("last_week_sessions"),
            (-F.max(F.when(is_recent, day))).alias("idle_days"),
            (F.count_if((day >= 0) & (day < HORIZON_DAYS)) == 0).alias("lapsed"),
        )
        .filter(F.col("recent_sessions") > 0)
    )
    features = [
        F.log("recent_sessions"),
        F.log1p("last_week_sessions"),
        F.col("idle_days"),
    ]
    score = fit_logistic_regression(
        features_df.filter("training"), features, "lapsed", penalty=0.02
    )
    return features_df.filter(~F.col("training")).select(
        "user_id", "recent_sessions", "lapsed", score.alias("score")
    )
