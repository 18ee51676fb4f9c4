"""Predict a session's mean heart rate from the user's age and the workout type."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.demographics import day_count_age
from pulselake.operators.joins import lookup_join
from pulselake.storage.schemas import SESSION_KEY
from pulselake.storage.scratch import materialize


def predict_expected_bpm(
    summary: DataFrame, profiles: DataFrame, as_of_date: dt.date
) -> DataFrame:
    """Predict each session's `expected_bpm` by least squares, with an intercept per workout type and one age slope.

    The slope is the pooled within-type covariance divided by the pooled within-type variance. The fit is
    therefore a single aggregation that is exact for any number of types and needs no design matrix.
    """
    ages_df = profiles.filter(F.col("dob") <= as_of_date).select(
        "user_id", day_count_age("dob", F.lit(as_of_date)).alias("age")
    )
    sessions_df = materialize(
        lookup_join(summary, ages_df, ["user_id"]).select(
            *SESSION_KEY, "age", "avg_bpm"
        )
    )

    # Workout types with one distinct age cannot inform the slope, even if rounding makes their variance non-zero.
    weight = F.when(F.min("age") < F.max("age"), F.count("*"))
    stats_df = sessions_df.groupBy("workout_id").agg(
        F.avg("age").alias("mean_age"),
        F.avg("avg_bpm").alias("mean_bpm"),
        (weight * F.covar_pop("age", "avg_bpm")).alias("covariation"),
        (weight * F.var_pop("age")).alias("variation"),
    )
    slope = stats_df.agg(F.sum("covariation") / F.sum("variation")).first()[0] or 0.0
    expected = F.col("mean_bpm") + slope * (F.col("age") - F.col("mean_age"))
    return lookup_join(sessions_df, stats_df, ["workout_id"]).select(
        *sessions_df.columns, expected.alias("expected_bpm")
    )
