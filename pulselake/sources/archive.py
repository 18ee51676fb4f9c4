"""Restore a landing folder that was archived as a table with one row per line."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.storage.files import SharedPath

_LINES_PER_BLOCK = 256
# Spark readers ignore folders whose names begin with a dot.
_IN_PROGRESS_MARKER = ".restoring"


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write each archived `file_name` to `folder` as UTF-8, with its lines ordered by `line_no`.

    A file can have only one writer, so its lines are first sorted and concatenated into blocks in parallel.
    The writer streams those blocks out, so no file has to fit in memory. Each file is staged in a hidden
    folder and then moved into place, so retries and readers never see a partial file.
    """
    SharedPath(lines.sparkSession, f"{folder}/{_IN_PROGRESS_MARKER}").make_folder()
    uri = SharedPath(lines.sparkSession, folder).arrow_uri

    # Self-contained so that it can run on executors without this package installed.
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        blocks = (
            block
            for batch in batches
            for block in zip(batch["file_name"].to_pylist(), batch["text"])
        )
        for name, file_blocks in groupby(blocks, key=itemgetter(0)):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is not a plain file name")
            temp_path = f"{root}/{_IN_PROGRESS_MARKER}/{uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, text in file_blocks:
                    stream.write(text.as_buffer())
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"file_name": [name]})

    sorted_blocks = (
        _group_lines_into_blocks(lines)
        .repartition("file_name")
        .sortWithinPartitions("file_name", "block")
    )
    sorted_blocks.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("block")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line"))).line
    return lines.groupBy("file_name", block).agg(
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text")
    )
