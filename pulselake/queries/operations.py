"""Dry runs of lakehouse operations on a snapshot: live refreshes, failed rebuilds, relayed messages and compaction."""

import datetime as dt
from collections.abc import Iterator
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.jobs.bronze import BRONZE_TABLES, append_to_bronze, merge_relayed
from pulselake.jobs.production import run_compaction, run_gold_refresh, run_rebuild
from pulselake.jobs.setup import set_up, validate
from pulselake.operators.concurrent import run_concurrently
from pulselake.operators.frames import (
    create_literal_df,
    get_shuffle_partitions,
    union_by_name,
)
from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import split_candidate_matches
from pulselake.queries.derived import REPORT_DATE
from pulselake.queries.replay import DEFAULT_CUTOFF, split_into_batches
from pulselake.sources.landing import with_partition_columns
from pulselake.sources.snapshot import Snapshot, Source
from pulselake.storage.compaction import (
    TARGET_FILE_BYTES,
    extract_partition_folder,
    collect_file_stats,
)
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import (
    MESSAGES_BZ,
    USERS,
    WORKOUT_BPM,
    WORKOUT_BPM_SUMMARY,
    TableSpec,
)
from pulselake.storage.scratch import materialize
from pulselake.storage.table import Table
from pulselake.streaming.pipeline import await_caught_up, running_streams

_INJECTED_FAILURE_MESSAGE = "write failed on purpose, as a recovery drill"
# Tables checked by the recovery drill, mapped to the column that identifies a row's sender.
_SENDER_COLUMN_BY_TABLE = {
    MESSAGES_BZ: "key",
    WORKOUT_BPM: "user_id",
    WORKOUT_BPM_SUMMARY: "user_id",
}
_LOADS_PER_WRITE = 500


def _get_bronze_frames(snapshot: Snapshot) -> dict[TableSpec, DataFrame]:
    feeds = (
        snapshot.registrations,
        snapshot.gym_logins,
        with_partition_columns(snapshot.messages),
    )
    return dict(zip(BRONZE_TABLES, feeds, strict=True))


def live_gold_refresh_job(
    spark: SparkSession,
    source: Source,
    pause: dt.datetime = DEFAULT_CUTOFF,
    as_of_date: dt.date = REPORT_DATE,
    interval: str = "200 milliseconds",
) -> DataFrame:
    """Return the session summary after each of two refreshes, run while a stream merges registrations into users."""
    lakehouse = Lakehouse.scratch(spark)
    summaries = []
    set_up(lakehouse)
    batches_by_table = {
        spec: split_into_batches(df, [pause])
        for spec, df in _get_bronze_frames(Snapshot(spark, source)).items()
    }
    with running_streams(lakehouse, None, [USERS.name], interval) as streams:
        for refresh_number in (1, 2):
            for spec, batches in batches_by_table.items():
                append_to_bronze(lakehouse, spec, batches[refresh_number - 1])
            await_caught_up(streams)
            run_gold_refresh(lakehouse, as_of_date)
            summary = lakehouse.read(WORKOUT_BPM_SUMMARY.name)
            summaries.append(
                materialize(summary.select(F.lit(refresh_number).alias("refresh"), "*"))
            )
    return union_by_name(*summaries)


class _FailingLakehouse(Lakehouse):
    """A lakehouse wrapper that injects a failure into the last task of every write to one table."""

    def __init__(self, lakehouse: Lakehouse, failing_spec: TableSpec) -> None:
        super().__init__(lakehouse.spark, lakehouse.settings)
        self._doomed = failing_spec

    def table(self, spec: TableSpec) -> Table:
        return (
            _FailingTable(self.spark, self.settings, spec)
            if spec is self._doomed
            else super().table(spec)
        )


class _FailingTable(Table):
    def laid_out(self, rows: DataFrame, *, rebalance: bool = True) -> DataFrame:
        output_df = super().laid_out(rows, rebalance=rebalance)
        column_name, dtype = output_df.dtypes[0]
        return union_by_name(
            output_df,
            self.spark.range(0, 1, 1, 1).select(
                F.raise_error(_INJECTED_FAILURE_MESSAGE).cast(dtype).alias(column_name)
            ),
        )


def _run_recovery_drill(
    lakehouse: Lakehouse, snapshot: Snapshot, pause: dt.datetime, as_of_date: dt.date
) -> Iterator[str]:
    """Run the drill's rebuilds in order, yielding each stage name when its run ends. A failed run is resumed."""
    full_feeds = _get_bronze_frames(snapshot)
    initial_feeds = {
        spec: split_into_batches(df, [pause])[0] for spec, df in full_feeds.items()
    }
    run_rebuild(lakehouse, initial_feeds, snapshot.calendar, as_of_date, "earlier")
    yield "initial"
    for failing_spec in _SENDER_COLUMN_BY_TABLE:
        try:
            run_rebuild(
                _FailingLakehouse(lakehouse, failing_spec),
                full_feeds,
                snapshot.calendar,
                as_of_date,
                "everything",
            )
        except (PySparkException, Py4JJavaError) as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            yield f"{failing_spec.layer}_failed"
        else:
            raise RuntimeError(
                f"a run succeeded although its write to {failing_spec.name} failed"
            )
    run_rebuild(lakehouse, full_feeds, snapshot.calendar, as_of_date, "everything")
    yield "recovered"


def _count_visible_rows(
    reader: Lakehouse, stage: str, spec: TableSpec
) -> tuple[str, str, int, int]:
    counts = (
        reader.read(spec.name)
        .agg(F.count("*"), F.count_distinct(_SENDER_COLUMN_BY_TABLE[spec]))
        .first()
    )
    return stage, spec.name, *counts


def failed_rebuild_recovery_job(
    spark: SparkSession,
    source: Source,
    pause: dt.datetime = DEFAULT_CUTOFF,
    as_of_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Fail a rebuild mid-write at each layer, and count the rows visible to a new Spark session after every run."""
    lakehouse, results = Lakehouse.scratch(spark), []
    set_up(lakehouse)
    for stage in _run_recovery_drill(
        lakehouse, Snapshot(spark, source), pause, as_of_date
    ):
        reader = Lakehouse(spark.newSession(), lakehouse.settings)
        validate(reader)
        results += run_concurrently(
            reader.spark,
            *(
                partial(_count_visible_rows, reader, stage, spec)
                for spec in _SENDER_COLUMN_BY_TABLE
            ),
        )
    columns = {
        "stage": "string",
        "table_name": "string",
        "row_count": "bigint",
        "senders": "bigint",
    }
    return create_literal_df(spark, columns, results)


def relayed_messages_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Return the Bronze messages after merging in those received only via a phone gateway, flagged `relayed`."""
    snapshot = Snapshot(spark, source)
    lakehouse = Lakehouse.scratch(spark)
    join_keys = ["topic", "value"]
    lakehouse.store(MESSAGES_BZ, with_partition_columns(snapshot.messages))
    inserted = merge_relayed(lakehouse, snapshot.relayed).select(
        *join_keys, F.lit(True).alias("relayed")
    )
    candidates, unmatched = split_candidate_matches(
        lakehouse.table(MESSAGES_BZ).read().drop("date"), inserted, join_keys
    )
    return union_by_name(
        unmatched, lookup_join(candidates, inserted, join_keys, "left")
    ).fillna(False, ["relayed"])


def _simulate_per_load_appends(table: Table, rows: DataFrame) -> None:
    """Reproduce the file layout of one append per load. Each load gets its own tasks, so one write covers many."""
    load_micros = F.unix_micros("load_time")
    pending_loads = rows.select(load_micros.alias("load")).distinct().orderBy("load")
    while loads := [load for (load,) in pending_loads.take(_LOADS_PER_WRITE)]:
        tasks_per_load = -(-get_shuffle_partitions(table.spark) // len(loads))
        partition_id = (
            F.array_position(F.lit(loads), load_micros) - 1
        ) * tasks_per_load + F.pmod(F.hash(*rows.columns), F.lit(tasks_per_load))
        repartitioned = rows.filter(
            load_micros.between(loads[0], loads[-1])
        ).repartitionById(len(loads) * tasks_per_load, partition_id.cast("int"))
        table.write_as_dealt(repartitioned, overwrite=False)
        pending_loads = pending_loads.filter(F.col("load") > loads[-1])


def bronze_compaction_job(
    spark: SparkSession, source: Source, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Report file statistics for each Bronze message partition after nightly appends and again after compaction."""
    lakehouse = Lakehouse.scratch(spark)
    table = lakehouse.table(MESSAGES_BZ)
    _simulate_per_load_appends(
        table, with_partition_columns(Snapshot(spark, source).messages)
    )
    stats_before = collect_file_stats(table)
    run_compaction(lakehouse, MESSAGES_BZ, target_bytes)
    file_stats = []
    for folder, after in collect_file_stats(table).items():
        before = stats_before[folder]
        file_stats.append(
            (
                folder,
                before.count,
                before.total_bytes,
                after.count,
                0 if after == before else after.largest_bytes,
            )
        )
    stats_columns = dict.fromkeys(
        ("files_before", "bytes_before", "files_after", "largest_bytes"), "bigint"
    )
    per_partition = table.read(with_file=True).groupBy(
        *MESSAGES_BZ.partition_by,
        extract_partition_folder(table, "file").alias("folder"),
    )
    partition_counts = per_partition.agg(
        F.count("*").alias("row_count"), F.count_distinct("load_time").alias("loads")
    )
    return partition_counts.join(
        create_literal_df(spark, {"folder": "string"} | stats_columns, file_stats),
        "folder",
    ).drop("folder")
