"""Running aggregates and as-of joins that avoid processing an entire key in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulselake.functions.nulls import all_not_null
from pulselake.functions.times import HOUR, time_bucket_index
from pulselake.operators.frames import add_pushdown_barrier, union_by_name


class FrameEnd(Enum):
    """Upper bound of a running aggregate's window frame."""

    PREVIOUS = -1
    CURRENT = Window.currentRow
    END = Window.unboundedFollowing


@dataclass(frozen=True)
class RunningAggregate:
    """A running `F.sum`, `F.min` or `F.max` of `value`. It is null before the first value."""

    aggregate: Callable[[str], Column]
    value: Column | str
    upto: FrameEnd = FrameEnd.CURRENT


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block_id: Column,
    *,
    backwards: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, equivalent to a window partitioned by `keys` and sorted by `order_by`.

    `block_id` splits each key into contiguous blocks and must be non-decreasing along `order_by`. Block totals
    are accumulated first. Each block is then aggregated independently, seeded by a carry row with the total
    of all preceding blocks. A task therefore processes one block, or one row per block, regardless of key size.

    `df` is read twice, so it should end in a shuffle, such as the one in `collapse_duplicates`.
    """
    direction = F.desc if backwards else F.asc
    across_blocks = Window.partitionBy(*keys).orderBy(direction("_block"))
    within_block = Window.partitionBy(*keys, "_block").orderBy(
        F.desc("_carry"), *map(direction, order_by)
    )
    unbounded_columns = [
        name for name, spec in aggregates.items() if spec.upto is FrameEnd.END
    ]

    def aggregate_over(window: WindowSpec, name: str, frame_end: FrameEnd) -> Column:
        return (
            aggregates[name]
            .aggregate(name)
            .over(window.rowsBetween(Window.unboundedPreceding, frame_end.value))
        )

    values_df = df.select("*", block_id, *(spec.value for spec in aggregates.values()))
    blocks_df = add_pushdown_barrier(values_df.toDF(*df.columns, "_block", *aggregates))
    carry_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
        .withColumns(
            {
                name: aggregate_over(
                    across_blocks,
                    name,
                    FrameEnd.END if name in unbounded_columns else FrameEnd.PREVIOUS,
                )
                for name in aggregates
            }
        )
        .dropna("all", subset=list(aggregates))
        .withColumn("_carry", F.lit(True))
    )
    return (
        union_by_name(blocks_df.drop(*unbounded_columns), carry_df)
        .withColumns(
            {
                name: aggregate_over(within_block, name, spec.upto)
                for name, spec in aggregates.items()
            }
        )
        .filter(F.isnull("_carry"))
        .select(*df.columns, *aggregates)
    )


def as_of(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to the latest version of its key with `valid_from_col` at or before `time_col`.

    Version columns are null if there is no match. Ties go to the version with the greatest remaining columns.
    Rows and versions are merged in time order, which avoids pairing each row with every version of its key.
    """
    version = F.struct(
        valid_from_col, *versions_df.drop(*keys, valid_from_col).columns
    ).alias("_new")
    timeline_df = union_by_name(
        df.withColumn("_at", F.col(time_col)),
        versions_df.filter(all_not_null(*keys, valid_from_col)).select(
            *keys, F.col(valid_from_col).alias("_at"), version
        ),
    )
    is_input_row = F.isnull("_new")
    running_df = add_running_aggregates(
        timeline_df,
        keys,
        ["_at", is_input_row],
        time_bucket_index("_at", HOUR),
        _valid=RunningAggregate(F.max, "_new"),
    )
    return running_df.filter(is_input_row).select(*df.columns, "_valid.*")
