"""Point-in-interval range joins on timestamps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.times import HOUR, add_duration, time_bucket_index
from pulselake.operators.scans import RunningAggregate, FrameEnd, add_running_aggregates


@dataclass(frozen=True)
class TimeBucketing:
    """Cyclic time bucketing that turns a range join into an equi-join on a time slot.

    Joining on the key alone would compare every point of a hot key with all its intervals in one task.
    Instead, time is divided into buckets, each mapped to a slot modulo `slots`. A point has one slot and an
    interval is replicated to every slot it overlaps, so each match is found exactly once and a hot key is
    spread across all slots. Because slot numbers wrap, even an interval spanning centuries due to a faulty
    clock produces at most `slots` rows. The methods return SQL strings so stored views can use them too.
    """

    slot_seconds: int = HOUR
    slots: int = 1024

    def tick(self, time: str) -> str:
        """Return SQL for the bucket index of `time`, counted from the epoch."""
        return f"(unix_seconds({time}) div {self.slot_seconds})"

    def ticks(self, start: str, end: str) -> str:
        """Return SQL for an interval's bucket index array, capped at `slots`; null for reversed or null bounds."""
        last_bucket = f"least({self.tick(end)}, {self.tick(start)} + {self.slots - 1})"
        return f"CASE WHEN {start} <= {end} THEN sequence({self.tick(start)}, {last_bucket}) END"

    def slot(self, bucket_index: str) -> str:
        """Return SQL that maps a bucket index to its slot."""
        return f"pmod({bucket_index}, {self.slots})"


HOURLY_BUCKETING = TimeBucketing()


def interval_join(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    time: str = "time",
    start: str = "start_time",
    end: str = "end_time",
    how: str = "inner",
    include_end: bool = True,
    wheel: TimeBucketing = HOURLY_BUCKETING,
) -> DataFrame:
    """Join each point to every interval with the same keys that contains it (inner, left, semi or anti).

    Nulls and reversed intervals never match. The two sides must not share column names other than the join keys.
    """
    aliases = {key: f"_span_{key}" for key in keys}
    bucketed_df = intervals_df.withColumnsRenamed(aliases).withColumn(
        "_tick", F.explode(F.expr(wheel.ticks(start, end)))
    )
    join_conditions = [
        *(F.col(key) == F.col(alias) for key, alias in aliases.items()),
        F.expr(wheel.slot(wheel.tick(time))) == F.expr(wheel.slot("_tick")),
        F.col(start) <= F.col(time),
        F.col(time) <= F.col(end) if include_end else F.col(time) < F.col(end),
    ]
    return points_df.join(bucketed_df, join_conditions, how).drop(
        "_tick", *aliases.values()
    )


def trim_overlaps(
    intervals_df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Trim each key's closed intervals so they cover the same time without overlapping."""
    longest_df = (
        intervals_df.filter(F.col(start) <= F.col(end))
        .groupBy(*keys, start)
        .agg(F.max(end).alias(end))
    )
    running_df = add_running_aggregates(
        longest_df,
        keys,
        [start],
        time_bucket_index(start, HOUR),
        _reach=RunningAggregate(F.max, end, FrameEnd.PREVIOUS),
    )
    trimmed_df = running_df.withColumn(
        start, F.greatest(start, add_duration("_reach", micros=1))
    )
    return trimmed_df.filter(F.col(start) <= F.col(end)).drop("_reach")


def flag_covered(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    time: str = "time",
    start: str = "start_time",
    end: str = "end_time",
) -> DataFrame:
    """Add a boolean `flag_col` marking points that fall within any closed interval with the same keys.

    Overlaps are trimmed first, so each point matches at most one interval and is never duplicated.
    """
    disjoint_df = trim_overlaps(intervals_df, keys, start, end).withColumnsRenamed(
        {start: "_from", end: "_until"}
    )
    joined_df = interval_join(
        points_df, disjoint_df, keys, time=time, start="_from", end="_until", how="left"
    )
    return joined_df.withColumn(flag_col, F.col("_from").isNotNull()).drop(
        "_from", "_until"
    )
