"""Parse workout events and pair them into sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.nulls import all_null, all_not_null
from pulselake.functions.times import HOUR, add_duration, time_bucket_index
from pulselake.operators.copies import (
    COPIES,
    split_counts,
    collapse_duplicates,
    expand_without_shuffle,
)
from pulselake.operators.frames import add_pushdown_barrier
from pulselake.operators.joins import ROWS_PER_TILE, tiled_join
from pulselake.operators.ranking import get_max_rows_with_ties
from pulselake.operators.scans import RunningAggregate, FrameEnd, add_running_aggregates
from pulselake.sources.messages import WORKOUT, parse_topic, event_time
from pulselake.storage.schemas import SESSION_KEY, WORKOUT_REJECTS, WORKOUTS

START, STOP = "start", "stop"


def _parse_messages(messages: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
    return parse_topic(messages, WORKOUT, keep).withColumn("time", event_time(WORKOUT))


def parse_workout_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse workout messages into typed rows, dropping those where every parsed field is null."""
    return (
        _parse_messages(messages, keep)
        .filter(~all_null(*WORKOUTS.columns))
        .select(*WORKOUTS.columns, *keep)
    )


def parse_events_with_rejects(messages: DataFrame) -> DataFrame:
    """Parse all workout messages, preserving those that `parse_workout_events` drops in a `rejected` struct."""
    parsed = _parse_messages(
        messages, [F.struct(*WORKOUT_REJECTS.columns).alias("original")]
    )
    return parsed.select(
        *WORKOUTS.columns,
        F.when(all_null(*WORKOUTS.columns), F.col("original")).alias("rejected"),
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per user and workout type, including ties."""
    return get_max_rows_with_ties(events, ["user_id", "workout_id"], "time")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return start and stop events with no nulls in the session key."""
    return events.filter(all_not_null(*SESSION_KEY) & F.col("action").isin(START, STOP))


def _count_events(events: DataFrame) -> DataFrame:
    return add_pushdown_barrier(
        collapse_duplicates(
            filter_session_events(events), *SESSION_KEY, "time", "action"
        )
    )


def _copies_if(action: str) -> Column:
    return F.when(F.col("action") == action, F.col(COPIES))


def completed_workouts(events: DataFrame) -> DataFrame:
    """Pair every start with every stop per session key, including pairs with reversed or null times.

    Duplicate events are collapsed before the join, so they multiply `copies` rather than the row count.
    Use this only when the pairs themselves are needed: `count_session_pairs` and
    `build_weighted_intervals` aggregate without materializing them.
    """
    return _pairs_to_workouts(
        tiled_join(_count_events(events), SESSION_KEY, F.col("action") == START)
    )


def listed_workouts(events: DataFrame) -> DataFrame:
    """Return `completed_workouts` with duplicates expanded. Tiles are sized by `copies` to avoid shuffling pairs."""
    chunks = split_counts(_count_events(events), ROWS_PER_TILE // 16)
    pairs = tiled_join(
        chunks, SESSION_KEY, F.col("action") == START, weight=F.col(COPIES)
    )
    return expand_without_shuffle(_pairs_to_workouts(pairs))


def _pairs_to_workouts(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        *SESSION_KEY,
        F.col("left.time").alias("start_time"),
        F.col("right.time").alias("end_time"),
        (F.col(f"left.{COPIES}") * F.col(f"right.{COPIES}")).alias(COPIES),
    )


def count_session_pairs(events: DataFrame) -> DataFrame:
    """Return each session key in `completed_workouts` with its pair count (starts * stops) as `copies`."""
    pair_count = F.sum(_copies_if(START)) * F.sum(_copies_if(STOP))
    return (
        _count_events(events)
        .groupBy(*SESSION_KEY)
        .agg(pair_count.alias(COPIES))
        .dropna()
    )


def build_weighted_intervals(events: DataFrame) -> DataFrame:
    """Split the time covered by `completed_workouts` into disjoint weighted intervals per session key.

    The number of pairs covering a timestamp is (starts at or before it) * (stops at or after it).
    That product is the interval's `copies`, and `pairs` is the key's total pair count. As a result, n starts
    and n stops produce at most 2n rows instead of n * n, and a reading matches at most one of them.
    """
    # Session ends are inclusive, so a stop takes effect one microsecond after its timestamp.
    effective_time = F.when(F.col("action") == START, F.col("time")).otherwise(
        add_duration("time", micros=1)
    )
    has_time = F.col("at").isNotNull()
    running_totals = add_running_aggregates(
        _count_events(events).withColumn("at", effective_time),
        SESSION_KEY,
        ["at"],
        time_bucket_index("at", HOUR),
        start_time=RunningAggregate(F.max, "at", FrameEnd.PREVIOUS),
        started=RunningAggregate(
            F.sum, F.when(has_time, _copies_if(START)), FrameEnd.PREVIOUS
        ),
        stopped=RunningAggregate(
            F.sum, F.when(has_time, _copies_if(STOP)), FrameEnd.PREVIOUS
        ),
        timed_stops=RunningAggregate(
            F.sum, F.when(has_time, _copies_if(STOP)), FrameEnd.END
        ),
        starts=RunningAggregate(F.sum, _copies_if(START), FrameEnd.END),
        stops=RunningAggregate(F.sum, _copies_if(STOP), FrameEnd.END),
    )
    remaining_stops = F.col("timed_stops") - F.coalesce("stopped", F.lit(0))
    return running_totals.select(
        *SESSION_KEY,
        "start_time",
        add_duration("at", micros=-1).alias("end_time"),
        (F.col("started") * remaining_stops).alias(COPIES),
        (F.col("starts") * F.col("stops")).alias("pairs"),
    ).filter(F.col(COPIES) > 0)


def session_extents(events: DataFrame) -> DataFrame:
    """Return the interval from the first start to the last stop for each session key.

    This equals the union of the key's completed workouts, computed without pairing events.
    """
    extents = (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(F.when(F.col("action") == START, F.col("time"))).alias("start_time"),
            F.max(F.when(F.col("action") == STOP, F.col("time"))).alias("end_time"),
        )
    )
    return extents.filter(F.col("start_time") <= F.col("end_time"))


def build_paired_sessions(events: DataFrame) -> DataFrame:
    """Pair each distinct start with the earliest stop at or after it, avoiding reversed pairs and fan-out."""
    return build_started_sessions(events).filter(F.col("end_time").isNotNull())


def build_started_sessions(events: DataFrame) -> DataFrame:
    """Return the sessions from `build_paired_sessions`, plus unmatched starts with a null `end_time`."""
    action_flags = (
        filter_session_events(events)
        .filter(F.col("time").isNotNull())
        .groupBy(*SESSION_KEY, F.col("time").alias("start_time"))
        .agg(
            *(
                F.bool_or(F.col("action") == action).alias(action)
                for action in (START, STOP)
            )
        )
    )
    with_end_time = add_running_aggregates(
        action_flags,
        SESSION_KEY,
        ["start_time"],
        time_bucket_index("start_time", HOUR),
        backwards=True,
        end_time=RunningAggregate(F.min, F.when(F.col(STOP), F.col("start_time"))),
    )
    return with_end_time.filter(START).drop(START, STOP)


def pair_sessions_within(events: DataFrame, max_seconds: int) -> DataFrame:
    """Pair distinct starts and stops per session key where the stop is 0 to `max_seconds` after the start."""
    is_start = F.col("action") == START
    bucket = time_bucket_index("time", max_seconds)
    # Buckets are `max_seconds` wide, so a stop can match starts in its own bucket or the previous one.
    join_buckets = F.explode(F.sequence(bucket - (~is_start).cast("int"), bucket))
    pairs = tiled_join(
        _count_events(events).withColumn("period", join_buckets),
        [*SESSION_KEY, "period"],
        is_start,
    )
    within_limit = F.col("end_time").between(
        F.col("start_time"), add_duration("start_time", max_seconds)
    )
    return _pairs_to_workouts(pairs).filter(within_limit).drop(COPIES)


def find_unpaired_sessions(events: DataFrame) -> DataFrame:
    """Return session keys without exactly one start followed by one stop, with the reason in `problem`."""
    is_start = F.col("action") == START
    per_key = (
        filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.count_if(is_start).alias("starts"),
            F.count_if(~is_start).alias("stops"),
            F.max(F.when(is_start, F.col("time"))).alias("start_time"),
            F.max(F.when(~is_start, F.col("time"))).alias("end_time"),
        )
    )
    problem = (
        F.when(F.col("starts") == 0, "no_start")
        .when(F.col("stops") == 0, "no_stop")
        .when(F.greatest("starts", "stops") > 1, "repeated")
        .when(~all_not_null("start_time", "end_time"), "no_time")
        .when(F.col("end_time") < F.col("start_time"), "reversed")
    )
    return per_key.select(
        *SESSION_KEY, "starts", "stops", problem.alias("problem")
    ).dropna(subset=["problem"])
