"""Alerts for devices that report consecutive implausible heart rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions.bands import is_plausible
from pulselake.functions.times import DAY, time_bucket_start
from pulselake.operators.frames import union_by_name
from pulselake.operators.intervals import interval_join
from pulselake.operators.sieve import filter_by_keys
from pulselake.plans.readings import (
    heart_rate,
    deduplicate_readings,
    drop_missing_device_or_time,
)
from pulselake.sources.messages import BPM
from pulselake.storage.merges import apply_changes, compute_changes
from pulselake.storage.schemas import READING_COLUMNS, SUPPORT, TableSpec
from pulselake.streaming.base import BatchJournal, TableStream

MIN_ALERT_READINGS = 3

_RUN_COLUMNS = {
    "device_id": "bigint",
    "first_time": "timestamp",
    "last_time": "timestamp",
    "readings": "bigint",
    "min_bpm": "double",
    "max_bpm": "double",
}
ALERTS = TableSpec("bpm_alerts", SUPPORT, _RUN_COLUMNS, shard_by="first_time")
ALERT_READINGS = TableSpec(
    "bpm_alert_readings", SUPPORT, READING_COLUMNS, shard_by="time"
)
# Edge runs are the first and last run per device and day. They may continue into other days.
EDGE_RUNS = TableSpec(
    "bpm_alert_edge_runs",
    SUPPORT,
    _RUN_COLUMNS | {"day": "timestamp", "implausible": "boolean"},
    shard_by="day",
)
# Alerts built from edge runs, sharded by device so that an alert can be looked up from any day it spans.
CHAINED_ALERTS = TableSpec(
    "bpm_chained_alerts", SUPPORT, _RUN_COLUMNS, shard_by="device_id"
)

_DEVICE_DAY = ["device_id", "day"]
_ALERT_KEY = ["device_id", "first_time"]


class AlertsStream(TableStream):
    """Maintains an alert for each run of three or more implausible readings, with corrections for late data.

    A run can span any time gap, and a late reading can create, extend or split one. Each batch recomputes the
    affected days, which resolves the runs contained in them. Other days matter only for devices with an implausible
    run at the edge of an affected day or spanning it. Edge runs (at most two per day) are chained only for those devices.
    """

    target = ALERTS
    histories = (ALERT_READINGS,)
    topics = (BPM,)

    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        history_table, edges_table, chained_table = map(
            self.lakehouse.table, (ALERT_READINGS, EDGE_RUNS, CHAINED_ALERTS)
        )
        new_readings_df = journal.keep(
            "arrived",
            deduplicate_readings(drop_missing_device_or_time(heart_rate(batch_df))),
        )
        # A replay appends duplicates. This is safe because deduplication keeps only the highest rate per second.
        history_table.append(new_readings_df)

        affected_days_df = _with_day(new_readings_df, "time").select(*_DEVICE_DAY)
        affected_readings_df = filter_by_keys(
            _with_day(history_table.read_beside(new_readings_df), "time"),
            affected_days_df,
            _DEVICE_DAY,
        )
        runs_df = journal.keep("runs", _compute_daily_runs(affected_readings_df))
        new_edges_df = runs_df.filter("at_edge")
        old_edges_df = filter_by_keys(
            edges_table.read_beside(runs_df), runs_df, _DEVICE_DAY
        )
        stale_devices_df = journal.keep(
            "doubtful",
            _find_devices_to_recompute(
                union_by_name(old_edges_df, new_edges_df),
                chained_table.read_beside(runs_df),
            ),
        )
        apply_changes(edges_table, new_edges_df, _DEVICE_DAY)

        candidate_alerts_df = _with_day(
            self.table.read(self.table.shards_spanning(runs_df, "day", "day")),
            "first_time",
        )
        old_alerts_df = filter_by_keys(candidate_alerts_df, runs_df, _DEVICE_DAY).drop(
            "day"
        )
        new_alerts_df = runs_df.filter(~F.col("at_edge"))
        if not stale_devices_df.isEmpty():
            chains_df = _merge_adjacent_runs(
                filter_by_keys(edges_table.read(), stale_devices_df, ["device_id"]),
                ["device_id"],
                "day",
            )
            old_chains_df = journal.keep(
                "old",
                filter_by_keys(
                    chained_table.read_beside(stale_devices_df),
                    stale_devices_df,
                    ["device_id"],
                ),
            )
            new_chains_df = journal.keep("new", chains_df.filter(_is_alert()))
            apply_changes(
                chained_table, compute_changes(old_chains_df, new_chains_df), _ALERT_KEY
            )
            old_alerts_df = union_by_name(old_alerts_df, old_chains_df).distinct()
            new_alerts_df = union_by_name(new_alerts_df, new_chains_df)
        apply_changes(
            self.table,
            journal.keep("changes", compute_changes(old_alerts_df, new_alerts_df)),
            _ALERT_KEY,
        )


def _with_day(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("day", time_bucket_start(time_col, DAY))


def _find_devices_to_recompute(
    edge_runs_df: DataFrame, chained_alerts_df: DataFrame
) -> DataFrame:
    """Return devices with an edge run that is implausible or starts within a chained alert."""
    run_starts_df = edge_runs_df.select("device_id", F.col("first_time").alias("time"))
    overlapping_df = interval_join(
        run_starts_df,
        chained_alerts_df,
        ["device_id"],
        start="first_time",
        end="last_time",
        how="semi",
    )
    return (
        union_by_name(edge_runs_df.filter("implausible"), overlapping_df)
        .select("device_id")
        .distinct()
    )


def _is_alert() -> Column:
    return F.col("implausible") & (F.col("readings") >= MIN_ALERT_READINGS)


def _compute_daily_runs(readings_df: DataFrame) -> DataFrame:
    """Return the alerts per device and day, plus the first and last run, which may continue into other days."""
    single_reading_runs_df = deduplicate_readings(readings_df).select(
        "device_id",
        time_bucket_start("time", DAY).alias("day"),
        (~is_plausible(F.col("heartrate"))).alias("implausible"),
        F.col("time").alias("first_time"),
        F.col("time").alias("last_time"),
        F.lit(1).alias("readings"),
        F.col("heartrate").alias("min_bpm"),
        F.col("heartrate").alias("max_bpm"),
    )
    runs_df = _merge_adjacent_runs(
        single_reading_runs_df, ["device_id", "day"], "first_time"
    )
    last_run = F.max("run").over(Window.partitionBy("device_id", "day"))
    is_edge_run = (F.col("run") == 0) | (F.col("run") == last_run)
    return (
        runs_df.withColumn("at_edge", is_edge_run)
        .filter(F.col("at_edge") | _is_alert())
        .drop("run")
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Merge adjacent runs with the same `implausible` flag across periods, numbering them per key from 0 in `run`.

    Runs with the same `period_col` value are never merged, because runs between them may have been filtered out.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    same_flag, same_period = (
        F.col(name) == F.lag(name).over(window) for name in ("implausible", period_col)
    )
    return (
        runs_df.withColumn("turns", ~same_flag | same_period)
        .withColumn("run", F.count_if("turns").over(window))
        .groupBy(*keys, "run", "implausible")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("readings").alias("readings"),
            F.min("min_bpm").alias("min_bpm"),
            F.max("max_bpm").alias("max_bpm"),
        )
    )
