"""Applies NumPy functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pulselake.operators.frames import Columns, to_ddl, get_unused_column_name
from pulselake.shipping import ship_package

SLICE_BYTES = 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and cap the Arrow batch size unless the session already sets it.

    Several copies of each batch are held off-heap, so Spark's default size uses hundreds of megabytes.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 8 * SLICE_BYTES)


def _iter_and_release_memory(batches: Iterator) -> Iterator:
    """Yield all batches, then release unused Arrow memory, which reused workers would otherwise hold while idle."""
    yield from batches
    pa.default_memory_pool().release_unused()


def sanitise_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `slice_size` text bytes or list elements. Individual values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + slice_size, side="right")),
        )
        yield slice(start, stop)
        start = stop


def annotate(
    df: DataFrame,
    input_column: Column,
    output_columns: Columns,
    func: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add `output_columns` by applying `func`, which returns one array per column, to slices of `input_column`.

    Existing columns with the same names are replaced. All others stay in the JVM unchanged. No shuffle is needed.
    """
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(to_ddl(output_columns))
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_and_release_memory(batches):
            for batch_slice in iter_slices(batch, slice_size):
                results = zip(func(batch[batch_slice]), arrow_fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [_to_arrow_array(array, field.type) for array, field in results],
                    fields=arrow_fields,
                )

    result_column = get_unused_column_name(df, "_result")
    # Unpack with a generator expression so that a downstream filter on an output column does not re-evaluate the UDF.
    unpacked = F.inline(F.array(result_column))
    return (
        df.select("*", compute_columns(input_column).alias(result_column))
        .drop(*output_columns)
        .select("*", unpacked)
        .drop(result_column)
    )


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_batches(
    df: DataFrame,
    output_columns: Columns,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. Each result it yields must hold one array per output column."""
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(to_ddl(output_columns))
    arrow_schema = pa.schema(list(to_arrow_type(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in func(_iter_and_release_memory(batches)):
            typed_arrays = [
                _to_arrow_array(array, field.type)
                for array, field in zip(arrays, arrow_schema, strict=True)
            ]
            yield pa.record_batch(typed_arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
