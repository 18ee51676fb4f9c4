"""List and copy the files in a folder, including those that Spark's readers cannot access.

Spark ignores empty files, in-progress uploads and names that begin with `.` or `_`, and Hadoop cannot open
names that contain a colon. These functions use `pyarrow.fs` inside Spark tasks. They are self-contained so that
they can run on executors without this package installed.
"""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from pulselake.operators.frames import get_shuffle_partitions
from pulselake.storage.files import SharedPath


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List `folder` non-recursively, one row per file with `file_name`, `bytes` and `modified` (epoch nanoseconds)."""
    if not SharedPath(spark, folder).exists():
        raise FileNotFoundError(f"the folder {folder} does not exist")
    uri = SharedPath(spark, folder).arrow_uri
    schema = pa.schema(
        {"file_name": pa.string(), "bytes": pa.int64(), "modified": pa.int64()}
    )

    def scan_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        entries = [
            entry for entry in fs.get_file_info(FileSelector(root)) if entry.is_file
        ]
        fields = ("base_name", "size", "mtime_ns")
        yield pa.record_batch(
            [[getattr(entry, field) for entry in entries] for field in fields],
            schema=schema,
        )

    return spark.range(0, 1, 1, 1).mapInArrow(
        scan_folder, "file_name string, bytes bigint, modified bigint"
    )


def copy_files(manifest_df: DataFrame, source: str, target: str) -> None:
    """Copy each `file_name` in the `source` folder to its relative `path` in `target`, skipping existing files.

    Each copy is written to a temporary path and then renamed, so retries and readers never see a partial file.
    """
    spark = manifest_df.sparkSession
    uris = [SharedPath(spark, folder).arrow_uri for folder in (source, target)]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_root), (target_fs, target_root) = map(
            FileSystem.from_uri, uris
        )
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{target_root}/{row['path']}"
                temp_path = f"{target_root}/.{uuid4().hex}"
                if not target_fs.get_file_info(path).is_file:
                    target_fs.create_dir(path.rpartition("/")[0])
                    with (
                        source_fs.open_input_stream(
                            f"{source_root}/{row['file_name']}", compression=None
                        ) as reader,
                        target_fs.open_output_stream(
                            temp_path, compression=None
                        ) as writer,
                    ):
                        writer.upload(reader)
                    target_fs.move(temp_path, path)
            yield batch

    partitioned_df = manifest_df.select("file_name", "path").repartition(
        get_shuffle_partitions(spark), "path"
    )
    partitioned_df.mapInArrow(copy_partition, partitioned_df.schema).write.format(
        "noop"
    ).mode("append").save()
