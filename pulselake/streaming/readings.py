"""Streams that deduplicate and aggregate heart-rate readings per device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.bands import is_plausible
from pulselake.functions.times import (
    DAY,
    time_bucket_start,
    seconds_between,
    add_duration,
)
from pulselake.operators.frames import add_pushdown_barrier, union_by_name
from pulselake.operators.ranking import get_max_row_per_key
from pulselake.operators.sieve import filter_by_keys
from pulselake.plans.readings import (
    compute_bpm_stats,
    heart_rate,
    drop_missing_device_or_time,
)
from pulselake.plans.wear import MAX_WEAR_GAP_SECONDS, merge_wear_periods, wear_periods
from pulselake.sources.messages import BPM
from pulselake.storage.merges import apply_changes, compute_changes, insert_missing
from pulselake.storage.schemas import BPM_STATS_COLUMNS, HEART_RATE, SUPPORT, TableSpec
from pulselake.streaming.base import BatchJournal, TableStream

WINDOW_SECONDS = 300

BPM_WINDOWS = TableSpec(
    "bpm_windows",
    SUPPORT,
    {"device_id": "bigint", "window_start": "timestamp"}
    | BPM_STATS_COLUMNS
    | {"implausible": "bigint"},
    shard_by="window_start",
)
WEAR_PERIODS = TableSpec(
    "wear_periods",
    SUPPORT,
    {
        "device_id": "bigint",
        "period_start": "timestamp",
        "period_end": "timestamp",
        "readings": "bigint",
    },
    shard_by="period_end",
)
LONG_WEAR_PERIODS = TableSpec(
    "long_wear_periods", SUPPORT, WEAR_PERIODS.columns, shard_by="device_id"
)


class HeartRateStream(TableStream):
    """Inserts one reading per device and second into `heart_rate`, preferring the earliest load, then the highest rate."""

    target = HEART_RATE
    topics = (BPM,)
    needs_load_order = True

    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        merge_keys = ["device_id", "time"]
        new_readings_df = drop_missing_device_or_time(
            heart_rate(batch_df, ["load_time"])
        ).drop("valid")
        deduplicated_df = get_max_row_per_key(
            new_readings_df, merge_keys, [-F.unix_micros("load_time"), "heartrate"]
        ).drop("load_time")
        flagged_df = deduplicated_df.withColumn(
            "valid", is_plausible(F.col("heartrate"))
        )
        insert_missing(self.table, journal.keep("readings", flagged_df), merge_keys)


class WindowsStream(TableStream):
    """Aggregates readings per device into five-minute event-time windows, with no limit on lateness."""

    target = BPM_WINDOWS
    topics = (BPM,)

    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        merge_keys = ["device_id", "window_start"]
        windowed_df = drop_missing_device_or_time(heart_rate(batch_df)).withColumn(
            "window_start", time_bucket_start("time", WINDOW_SECONDS)
        )
        new_stats_df = journal.keep(
            "arrived",
            compute_bpm_stats(
                windowed_df,
                merge_keys,
                F.count_if(~F.col("valid")).alias("implausible"),
            ),
        )
        existing_stats_df = filter_by_keys(
            self.table.read_beside(new_stats_df), new_stats_df, merge_keys
        )
        num_recordings = F.col("num_recordings")
        merged_stats_df = (
            union_by_name(existing_stats_df, new_stats_df)
            .groupBy(*merge_keys)
            .agg(
                F.min("min_bpm").alias("min_bpm"),
                (
                    F.sum(F.col("avg_bpm") * num_recordings) / F.sum(num_recordings)
                ).alias("avg_bpm"),
                F.max("max_bpm").alias("max_bpm"),
                F.sum(num_recordings).alias("num_recordings"),
                F.sum("implausible").alias("implausible"),
            )
        )
        apply_changes(self.table, journal.keep("windows", merged_stats_df), merge_keys)


class WearPeriodsStream(TableStream):
    """Sessionizes each device's readings into wear periods, split at gaps of more than ten minutes.

    A reading can extend or merge periods but never split one, so the periods are the only state needed. They are
    sharded by end time, which is almost always within a day of any reading in the period. The few longer periods
    are also stored by device, so a batch reads only the days around its own readings, however late they arrive.
    """

    target = WEAR_PERIODS
    topics = (BPM,)

    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        long_periods_table = self.lakehouse.table(LONG_WEAR_PERIODS)
        merge_keys = ["device_id", "period_start"]
        new_periods_df = journal.keep(
            "arrived", wear_periods(drop_missing_device_or_time(heart_rate(batch_df)))
        )
        scan_bounds = add_duration("period_start", -MAX_WEAR_GAP_SECONDS), add_duration(
            "period_end", MAX_WEAR_GAP_SECONDS + DAY
        )
        is_long = seconds_between("period_start", "period_end") > DAY
        short_periods_df = self.table.read(
            self.table.shards_spanning(new_periods_df, *scan_bounds)
        ).filter(~is_long)
        candidates_df = add_pushdown_barrier(
            filter_by_keys(
                union_by_name(
                    short_periods_df, long_periods_table.read_beside(new_periods_df)
                ),
                new_periods_df,
                ["device_id"],
            )
        )
        changes_df = journal.keep(
            "changes",
            compute_changes(
                candidates_df,
                merge_wear_periods(union_by_name(candidates_df, new_periods_df)),
            ),
        )
        apply_changes(self.table, changes_df, merge_keys)
        apply_changes(long_periods_table, changes_df.filter(is_long), merge_keys)
