"""Compaction of the small files that appends create in a table's partitions."""

from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.operators.frames import create_literal_df
from pulselake.storage.table import Table

TARGET_FILE_BYTES = 128 * 2**20

# Maximum number of partitions per write, which limits the size of the broadcast file plan.
_PARTITIONS_PER_WRITE = 2_000


class PartitionFileStats(NamedTuple):
    """Data file statistics for one partition. `first` is the first file's path, which changes on every rewrite."""

    count: int
    total_bytes: int
    largest_bytes: int
    first: str


def extract_partition_folder(table: Table, path_col: str) -> Column:
    """Extract the table's partition folder from the file path in `path_col`."""
    return F.regexp_extract(
        path_col,
        rf"/({'/'.join(f'{name}=[^/]*' for name in table.partition_columns)})/[^/]+$",
        1,
    )


def collect_file_stats(table: Table) -> dict[str, PartitionFileStats]:
    """Return file statistics by partition folder, using only the file listing."""
    files_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.location)
    )
    stats_df = files_df.groupBy(extract_partition_folder(table, "path")).agg(
        F.count("*"), F.sum("length"), F.max("length"), F.min("path")
    )
    return {folder: PartitionFileStats(*stats) for folder, *stats in stats_df.collect()}


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, *, spare_files: int = 0
) -> None:
    """Compact partitions that exceed their target file count, based on `target_bytes`, by more than `spare_files`.

    Rows are distributed evenly across the new files, so a large partition is rewritten by many tasks. A partition is
    swapped only after all its new files are complete, so a failure never loses or duplicates rows. A stream reading
    the table would treat the compacted files as new data.
    """
    file_stats = collect_file_stats(table)
    target_counts = {
        folder: ceil(stats.total_bytes / target_bytes)
        for folder, stats in file_stats.items()
    }
    to_compact = sorted(
        folder
        for folder in file_stats
        if file_stats[folder].count > target_counts[folder] + spare_files
    )
    for start in range(0, len(to_compact), _PARTITIONS_PER_WRITE):
        _rewrite_partitions(
            table,
            {
                folder: target_counts[folder]
                for folder in to_compact[start : start + _PARTITIONS_PER_WRITE]
            },
        )


def _rewrite_partitions(table: Table, target_counts: dict[str, int]) -> None:
    *task_offsets, num_tasks = accumulate(target_counts.values(), initial=0)
    plan_schema = {"_folder": "string", "_files": "int", "_first": "int"}
    plan_df = create_literal_df(
        table.spark,
        plan_schema,
        zip(target_counts, target_counts.values(), task_offsets, strict=True),
    )
    df = table.read_folders(target_counts, with_file=True).withColumn(
        "_folder", extract_partition_folder(table, "file")
    )
    task_id = F.col("_first") + F.pmod(F.hash("file", *table.spec.columns), "_files")
    table.write_as_dealt(
        df.join(F.broadcast(plan_df), "_folder").repartitionById(num_tasks, task_id),
        overwrite=True,
    )
