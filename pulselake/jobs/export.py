"""Exports the gym summary for reporting."""

from pyspark.sql import DataFrame

from pulselake.operators.ranking import add_global_row_number
from pulselake.plans.gold import GYM_SUMMARY_ORDER


def export_gym_summary(gym_summary_df: DataFrame, output_path: str) -> DataFrame:
    """Write the summary to a new Parquet folder, globally sorted by `position` in file name order.

    Returns the exported rows. An existing folder is never overwritten.
    """
    numbered_df = add_global_row_number(gym_summary_df, GYM_SUMMARY_ORDER, "position")
    numbered_df.repartitionByRange("position").sortWithinPartitions(
        "position"
    ).write.parquet(output_path)
    return gym_summary_df.sparkSession.read.schema(numbered_df.schema).parquet(
        output_path
    )
