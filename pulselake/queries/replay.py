"""Replay a snapshot's rows and files through the jobs, unchanged and in their original arrival order."""

import datetime as dt
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.sources.archive import restore_files
from pulselake.sources.snapshot import Snapshot, Source
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import SUPPORT, TableSpec
from pulselake.storage.scratch import create_scratch_folder
from pulselake.streaming.base import TableStream

# By default, a replay is split into two batches at this arrival time.
DEFAULT_CUTOFF = dt.datetime(2023, 1, 4, tzinfo=dt.UTC)


def create_bulk_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create a scratch lakehouse with weekly shards, for bulk loads that each span weeks of readings."""
    return Lakehouse.scratch(spark, shard_days=7)


def split_into_batches(
    df: DataFrame, pauses: Sequence[dt.datetime], arrival_col: str = "load_time"
) -> list[DataFrame]:
    """Split `df` into consecutive batches by arrival time, using `pauses` as exclusive cutoffs."""
    cutoff_filters = [
        F.lit(False),
        *(F.col(arrival_col) < F.lit(cutoff) for cutoff in sorted(pauses)),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(cutoff_filters)
    ]


def restore_landing_batches(
    spark: SparkSession, source: Source, pauses: Sequence[dt.datetime]
) -> Iterator[str]:
    """Restore the snapshot's landing files into one new folder, yielding its path after each batch."""
    landing = create_scratch_folder(spark, "landing")
    for batch_df in split_into_batches(
        Snapshot(spark, source).landing_lines, pauses, "landed_at"
    ):
        restore_files(batch_df, landing)
        yield landing


def restore_landing(spark: SparkSession, source: Source) -> str:
    """Restore all of the snapshot's landing files into a new folder and return its path."""
    return next(restore_landing_batches(spark, source, []))


def replay_stream(
    stream: type[TableStream],
    lakehouse: Lakehouse,
    df: DataFrame,
    pauses: Sequence[dt.datetime],
) -> DataFrame:
    """Replay `df` through a stream, restarting from its checkpoint for each batch, and return the target table."""
    subscribed_df = stream.subscribed(df)
    feed = lakehouse.table(
        TableSpec("replayed_feed", SUPPORT, dict(subscribed_df.dtypes))
    )
    for batch_df in split_into_batches(subscribed_df, pauses):
        feed.append(batch_df)
        stream(lakehouse, feed).catch_up()
    return lakehouse.table(stream.target).read()
