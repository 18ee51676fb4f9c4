"""Base class and shared utilities for streams that maintain tables.

Readings can arrive weeks late and device clocks can be years ahead, so any watermark would drop valid data.
Without a watermark, Spark's state store would grow without bound. These streams store their state in sharded
tables instead, and each micro-batch reads and rewrites only the affected shards.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulselake.storage.compaction import compact
from pulselake.storage.files import SharedPath
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import MESSAGES_BZ, TableSpec
from pulselake.storage.table import Table

POLL_INTERVAL = "10 seconds"
BATCHES_PER_COMPACTION = 100
_MAX_EXTRA_FILES_PER_SHARD = 6
# Spark cannot prune columns through `foreachBatch`, so unused columns are dropped beforehand.
_UNUSED_COLUMNS = ("key", "partition", "timestamp", "date", "week_part", "source_file")


def with_trigger(
    writer: DataStreamWriter, continuous: bool, interval: str = POLL_INTERVAL
) -> DataStreamWriter:
    """Set a processing-time trigger of `interval` if `continuous`, otherwise an available-now trigger."""
    return (
        writer.trigger(processingTime=interval)
        if continuous
        else writer.trigger(availableNow=True)
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


class BatchJournal:
    """Write-ahead log of a micro-batch's intermediate results, retained until Spark commits the batch.

    After a failure, Spark replays the batch against tables that may already contain part of it. Changes
    computed from a table are therefore persisted before they are applied. A replay reapplies the
    persisted changes instead of double-counting the batch.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._prefix = prefix
        self._made: list[SharedPath] = []

    def keep(self, step: str, rows: DataFrame) -> DataFrame:
        """Persist `rows` unless `step` has already completed for this batch, then return the persisted result."""
        marker_path = SharedPath(self._spark, f"{self._prefix}-{step}")
        attempt_id = marker_path.read_text() if marker_path.exists() else ""
        if not attempt_id:
            attempt_id = uuid.uuid4().hex
            rows.write.parquet(f"{marker_path}-{attempt_id}")
            marker_path.write_text(attempt_id)
            self._made += [
                marker_path,
                SharedPath(self._spark, f"{marker_path}-{attempt_id}"),
            ]
        return self._spark.read.schema(rows.schema).parquet(
            f"{marker_path}-{attempt_id}"
        )

    def discard(self) -> None:
        """Delete the files written by this journal instance."""
        for path in self._made:
            path.remove()
        self._made.clear()


class TableStream(ABC):
    """Streams a Bronze table from the beginning and merges each micro-batch into `self.table`."""

    target: ClassVar[TableSpec]
    # History tables that every batch appends to.
    histories: ClassVar[tuple[TableSpec, ...]] = ()
    default_source: ClassVar[TableSpec] = MESSAGES_BZ
    # Topics to read. If empty, no topic filter is applied.
    topics: ClassVar[tuple[str, ...]] = ()
    # Whether each load must be merged in full and in `load_time` order.
    needs_load_order: ClassVar[bool] = False

    def __init__(
        self,
        lakehouse: Lakehouse,
        source: Table | None = None,
        *,
        skip_replaced: bool = False,
    ) -> None:
        """Set `skip_replaced` if the source is reloaded between runs. Otherwise a missing file fails the stream."""
        self.lakehouse = lakehouse
        self.source = source or lakehouse.table(self.default_source)
        self.table = lakehouse.table(self.target)
        self.checkpoint = lakehouse.settings.folder("checkpoints", self.target.name)
        self._skip_replaced = skip_replaced
        self._finished: BatchJournal | None = None

    @classmethod
    def has_run(cls, lakehouse: Lakehouse) -> bool:
        """Return whether this stream has a checkpoint in the lakehouse."""
        return SharedPath(
            lakehouse.spark, lakehouse.settings.folder("checkpoints", cls.target.name)
        ).exists()

    @classmethod
    def subscribed(cls, rows: DataFrame) -> DataFrame:
        """Filter source rows to the subscribed topics and drop unused columns."""
        filtered_df = (
            rows.filter(F.col("topic").isin(*cls.topics)) if cls.topics else rows
        )
        return filtered_df.drop(*_UNUSED_COLUMNS)

    @abstractmethod
    def merge(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        """Merge a micro-batch into the tables. Must be idempotent when called with the same journal."""

    def start(
        self, continuous: bool = False, interval: str = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start or resume the stream. Unless `continuous`, it stops after processing all available data."""
        self._finished = None
        source_df = self.source.read_stream(
            with_file=self.needs_load_order, skip_replaced=self._skip_replaced
        )
        writer = self.subscribed(source_df).writeStream.queryName(self.table.name)
        writer = writer.option("checkpointLocation", self.checkpoint)
        return with_trigger(
            writer.foreachBatch(self._on_batch), continuous, interval
        ).start()

    def catch_up(self) -> DataFrame:
        """Merge all data that has arrived since the last run and return the target table's rows."""
        self.start().awaitTermination()
        self._discard_committed()
        return self.table.read()

    def compact(self) -> None:
        """Compact the small files appended by micro-batches. The stream also calls this periodically."""
        for spec in (self.target, *self.histories):
            compact(self.lakehouse.table(spec), spare_files=_MAX_EXTRA_FILES_PER_SHARD)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._discard_committed()
        journal = BatchJournal(
            self.lakehouse.spark, f"{self.checkpoint}/journal/{batch_id}"
        )
        if self.needs_load_order:
            self._merge_whole_loads(batch_df, journal)
        else:
            self.merge(batch_df, journal)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self.compact()
        self._finished = journal

    def _discard_committed(self) -> None:
        if self._finished:
            self._finished.discard()

    def _merge_whole_loads(self, batch_df: DataFrame, journal: BatchJournal) -> None:
        """Merge the batch along with unprocessed rows from any other file, up to the batch's latest `load_time`.

        A state file stores the last fully merged load time and that batch's earliest file modification time. Later
        loads were written later, so older files are skipped. Rows merged early are no-ops when the stream delivers them.
        """
        state_path = SharedPath(self.lakehouse.spark, f"{self.checkpoint}/merged_loads")
        state = (
            [int(value) for value in state_path.read_text().split()]
            if state_path.exists()
            else []
        )
        load_time = F.col("load_time")
        mtime = F.unix_micros("modified")
        batch_files, max_load_time, min_mtime = batch_df.agg(
            F.collect_set("file"), F.max(F.unix_micros(load_time)), F.min(mtime)
        ).first()
        if max_load_time is None or (state and max_load_time <= state[0]):
            self.merge(batch_df, journal)
            return
        self.lakehouse.await_delivery(self.source.spec)
        is_pending = (load_time <= F.timestamp_micros(F.lit(max_load_time))) & ~F.col(
            "file"
        ).isin(batch_files)
        if state:
            is_pending &= (load_time > F.timestamp_micros(F.lit(state[0]))) & (
                mtime >= state[1]
            )
        self.merge(
            batch_df.unionByName(
                self.subscribed(self.source.read(with_file=True)).filter(is_pending)
            ),
            journal,
        )
        state_path.write_text(f"{max_load_time} {min_mtime}")
