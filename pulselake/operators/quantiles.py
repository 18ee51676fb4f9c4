"""Exact quantiles for groups of any size.

Spark's exact `percentile` holds each group's distinct values in one task's memory. Instead, `rank_values`
ranks each distinct value within its group, and quantiles are computed as plain aggregates over the ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators.copies import COPIES, collapse_duplicates
from pulselake.operators.scans import RunningAggregate, FrameEnd, add_running_aggregates


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: float
) -> DataFrame:
    """Return one row per group and distinct non-null value, with `copies`, `last_rank` and `group_size`.

    Only values within `block_width` of each other are sorted in the same task.
    """
    return add_running_aggregates(
        collapse_duplicates(df.filter(F.col(value_col).isNotNull()), *keys, value_col),
        keys,
        [value_col],
        F.floor(F.col(value_col) / block_width),
        last_rank=RunningAggregate(F.sum, COPIES),
        group_size=RunningAggregate(F.sum, COPIES, FrameEnd.END),
    )


def percentile_from_ranks(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least `percent` percent of the group at or below it."""
    return F.min(
        F.when(
            F.col("last_rank") * 100 >= F.col("group_size") * percent, F.col(value_col)
        )
    )


def median_from_ranks(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values in even-sized groups."""
    upper_median = F.min(
        F.when(F.col("last_rank") * 2 > F.col("group_size"), F.col(value_col))
    )
    return (percentile_from_ranks(value_col, 50) + upper_median) / 2
