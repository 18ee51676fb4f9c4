"""Intermediate results written to the cluster's shared storage, where they survive executor loss.

All data is written to new, uniquely named folders under `spark.checkpoint.dir`. Only those folders
are deleted, either when they are no longer needed or when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pulselake.storage.files import SharedPath


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = SharedPath(
        spark, f"{_get_shared_root(spark)}/pulselake-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_at_exit()
    return str(folder)


def _write_and_reload(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return them as a scan with exact size statistics and no lineage."""
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, 'rows')}/rows"
    )


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the staged copy when the block exits.

    Pass `reader` to read it with another session, since a stateful stream's micro-batch session has AQE disabled.
    """
    folder = SharedPath(
        rows.sparkSession, create_scratch_folder(rows.sparkSession, "staged")
    )
    try:
        yield _write_and_reload(rows, f"{folder}/rows", reader)
    finally:
        folder.remove()
        folder.forget_at_exit()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest version."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark, purpose)
        self._count = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` as the new state. The previous state is deleted and can no longer be read."""
        state_df = _write_and_reload(rows, f"{self._folder}/{self._count}")
        if self._count:
            SharedPath(self._spark, f"{self._folder}/{self._count - 1}").remove()
        self._count += 1
        return state_df
