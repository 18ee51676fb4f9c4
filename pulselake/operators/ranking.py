"""Top-row selection and row numbering."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.operators.copies import COPIES, collapse_duplicates, expand_duplicates
from pulselake.operators.frames import add_pushdown_barrier
from pulselake.operators.joins import lookup_join
from pulselake.operators.scans import RunningAggregate, add_running_aggregates
from pulselake.storage.scratch import materialize


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the maximum row per key by `order_by`, preferring non-null values. Null keys form their own group.

    This uses partial aggregation, so each input partition shuffles only one row per key.
    """
    return _select_row_per_key(df, keys, F.max_by, order_by)


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by `order_by`. Like `get_max_row_per_key`, this prefers non-null values."""
    return _select_row_per_key(
        df,
        keys,
        F.min_by,
        [sort_key for name in order_by for sort_key in (F.isnull(name), name)],
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[Column | str],
) -> DataFrame:
    payload = F.struct(*df.drop(*keys).columns)
    selected_df = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_best")
    )
    return selected_df.select(*keys, "_best.*").select(*df.columns)


def get_max_rows_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows tied for their key's maximum `value_col`. A key with only null values keeps all its rows."""
    counted_df = add_pushdown_barrier(collapse_duplicates(df))
    max_values_df = counted_df.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    return expand_duplicates(
        lookup_join(
            counted_df, max_values_df, [*keys, value_col], "left_semi", nulls_match=True
        )
    )


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1.

    Spark recognises this pattern and limits each input partition to `n` rows per key before the
    shuffle, for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000 by default).
    """
    numbered_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return numbered_df.filter(F.col(row_number_col) <= n)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], row_number_col: str
) -> DataFrame:
    """Number all rows from 1 by `order_by` ascending, nulls first, without a single-partition sort.

    Distinct rows are range-partitioned and numbered in parallel. Range boundaries come from sampling,
    so the partitions are materialized first to keep a retry from choosing different boundaries.
    """
    partitioned_df = materialize(
        collapse_duplicates(df)
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    offsets_df = add_running_aggregates(
        partitioned_df,
        [],
        order_by,
        F.col("_range"),
        _last=RunningAggregate(F.sum, COPIES),
    )
    row_number = (F.col("_last") + 1 - F.col("_nth")).alias(row_number_col)
    return expand_duplicates(offsets_df, "_nth").select(
        row_number, *df.drop(COPIES).columns
    )
