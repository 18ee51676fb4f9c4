"""Skew-resistant equi-joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.nulls import all_not_null
from pulselake.operators.copies import get_copy_count
from pulselake.operators.frames import (
    add_pushdown_barrier,
    get_shuffle_partitions,
    union_by_name,
    get_unused_column_name,
)

ROWS_PER_TILE = 256


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key (inner, left, semi or anti).

    Adaptive query execution (AQE) broadcasts a side that is small at runtime and otherwise splits skewed
    partitions, but only if the join sits directly on two shuffles of its own. A plain join against a
    side just grouped by the join key reuses that partitioning and cannot be split. Null-safe equality
    partitions by expressions other than the bare key, so this join can be. Consecutive lookups on the
    same keys would share a shuffle again, so join the lookup tables first and do a single lookup.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(*keys))
    aliases = {key: get_unused_column_name(df, f"_lookup_{key}") for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def tiled_join(
    df: DataFrame,
    keys: Sequence[str],
    is_left: Column,
    rows_per_tile: int = ROWS_PER_TILE,
    weight: Column | int = 1,
) -> DataFrame:
    """Join the `is_left` rows of a deduplicated `df` to the rest, returning `keys` plus `left` and `right` structs.

    A key that is frequent on both sides has a small input but a huge output, so AQE does not detect the skew.
    Each key is therefore split into a grid of tiles, each with a total `weight` of about `rows_per_tile` per side.
    Rows are salted along their own axis and replicated along the other, so each pair joins in exactly one tile.
    """
    payload = F.struct(*df.drop(*keys).columns).alias("row")
    is_left_row = F.col("is_left")
    projection = [
        *keys,
        is_left.alias("is_left"),
        F.lit(weight).alias("weight"),
        payload,
    ]
    tagged_df = add_pushdown_barrier(df.filter(all_not_null(*keys)).select(*projection))
    axes = {"height": is_left_row, "width": ~is_left_row}
    tile_counts = (
        F.ceil(F.sum(F.when(side_filter, F.col("weight"))) / rows_per_tile).alias(axis)
        for axis, side_filter in axes.items()
    )
    grid_sizes_df = (
        tagged_df.groupBy(*keys).agg(*tile_counts).filter(F.greatest(*axes) > 1)
    )

    salted_df = lookup_join(tagged_df, grid_sizes_df, keys, "left")
    for axis, side_filter in axes.items():
        num_tiles = F.greatest(axis, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("row"), num_tiles))
        salted_df = salted_df.withColumn(
            axis,
            F.explode(
                F.when(side_filter, salt).otherwise(F.sequence(F.lit(0), num_tiles - 1))
            ),
        )

    def repartition_side(side_filter: Column, alias: str) -> DataFrame:
        # An explicit partition count directly below the join stops AQE from coalescing tiles whose input is small.
        side_df = (
            add_pushdown_barrier(salted_df)
            .filter(side_filter)
            .select(*keys, *axes, F.col("row").alias(alias))
        )
        return side_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, *axes
        )

    return (
        repartition_side(is_left_row, "left")
        .join(repartition_side(~is_left_row, "right"), [*keys, *axes])
        .drop(*axes)
    )


def compute_join_cardinality(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of inner join cardinality statistics from per-key counts, without running the join."""
    key_counts_df = (
        union_by_name(
            left_df.select(*keys, get_copy_count(left_df).alias("l")),
            right_df.select(*keys, get_copy_count(right_df).alias("r")),
        )
        .groupBy(*keys)
        .agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    )
    is_matched = all_not_null(*keys, "l", "r")
    counts = {
        "left_rows": F.col("l"),
        "right_rows": F.col("r"),
        "joined_rows": F.when(is_matched, F.col("l") * F.col("r")),
        "left_unmatched": F.when(~is_matched, F.col("l")),
        "right_unmatched": F.when(~is_matched, F.col("r")),
    }
    return key_counts_df.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        )
    )
