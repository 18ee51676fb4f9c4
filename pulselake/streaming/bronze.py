"""Streaming ingestion of newly landed files into the Bronze tables."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from pulselake.jobs.bronze import BRONZE_TABLES, FEEDS_BY_TABLE
from pulselake.jobs.setup import set_up
from pulselake.sources.landing import copy_awkward_files, stream_feed
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.scratch import create_scratch_folder
from pulselake.streaming.base import POLL_INTERVAL, with_trigger

COPY_STREAM_NAME = "landed_copies"


def start_bronze_streams(
    lakehouse: Lakehouse,
    landing: str,
    continuous: bool = False,
    interval: str = POLL_INTERVAL,
) -> list[StreamingQuery]:
    """Start or resume one stream per feed. Spark's file sink commits each landed file exactly once.

    If `continuous`, an extra stream is started first. At every `interval`, it copies files whose names the feed
    streams cannot read. Once streaming has started, the streams own the tables and the batch load refuses to write to them.
    """
    set_up(lakehouse)
    spark = lakehouse.spark
    settings = lakehouse.settings
    copies_dir = settings.folder(COPY_STREAM_NAME)
    copy_new_files = partial(
        copy_awkward_files, spark, landing, copies_dir, FEEDS_BY_TABLE.values()
    )
    copy_new_files()
    queries = []
    if continuous:
        rate_writer = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
            .writeStream
        )
        copy_writer = rate_writer.foreachBatch(
            lambda _batch_df, _batch_id: copy_new_files()
        ).queryName(lakehouse.qualified(COPY_STREAM_NAME))
        queries.append(
            with_trigger(copy_writer, True, interval).start(
                checkpointLocation=create_scratch_folder(spark, "ticks")
            )
        )
    for table in map(lakehouse.table, BRONZE_TABLES):
        feed_df = stream_feed(
            spark,
            landing,
            copies_dir,
            FEEDS_BY_TABLE[table.spec.name],
            settings.max_files_per_trigger,
        )
        writer = (
            table.laid_out(feed_df)
            .writeStream.format("parquet")
            .partitionBy(*table.partition_columns)
        )
        writer = writer.option(
            "checkpointLocation", settings.folder("checkpoints", table.spec.name)
        )
        queries.append(
            with_trigger(writer.queryName(table.name), continuous, interval).toTable(
                table.name
            )
        )
    return queries
