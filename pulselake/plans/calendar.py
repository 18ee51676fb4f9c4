"""The date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import conform_to_schema
from pulselake.storage.schemas import DATE_LOOKUP


def date_lookup(raw_df: DataFrame) -> DataFrame:
    """Cast the raw calendar to its schema. An invalid value becomes null without affecting the rest of the row."""
    return conform_to_schema(raw_df, DATE_LOOKUP.columns, "calendar")


def get_week_per_date(dates_df: DataFrame) -> DataFrame:
    """Return one `week_part` per `date`, so duplicate dates cannot cause join fan-out."""
    return dates_df.groupBy("date").agg(F.min("week_part").alias("week_part"))
