"""Represent duplicate rows as a single row with a count.

Redeliveries can make one row a large share of a table, and joins multiply the duplicates on both sides.
Duplicates also compress to almost nothing, so adaptive query execution (AQE) misses the skewed partition.
A *counted* DataFrame has a `copies` column instead. Operators that use `get_copy_count` accept both forms.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import get_shuffle_partitions

COPIES = "copies"

# A row with more copies than this is a hot row, and its expansion is distributed across tasks.
_HOT_ROW_THRESHOLD = 10_000
_COPIES_PER_BUCKET = 100


def get_copy_count(df: DataFrame) -> Column:
    """Return the `copies` column, or a literal 1 if `df` is not counted."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1).cast("bigint")


def collapse_duplicates(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one counted row per distinct value of `keys`, which default to all columns."""
    return df.groupBy(*(keys or df.drop(COPIES).columns)).agg(
        F.sum(get_copy_count(df)).alias(COPIES)
    )


def split_counts(counted_df: DataFrame, size: int) -> DataFrame:
    """Split each counted row into chunks of at most `size` copies, with each chunk's offset in `_before`."""
    chunks_df = counted_df.selectExpr(
        "*", f"explode(sequence(0, {COPIES} - 1, {size})) AS _before"
    )
    return chunks_df.withColumn(COPIES, F.expr(f"least({COPIES} - _before, {size})"))


def expand_without_shuffle(
    counted_df: DataFrame, copy_number_col: str = "_copy"
) -> DataFrame:
    """Expand counted rows without a shuffle. Use when the copies are already balanced across partitions."""
    return counted_df.selectExpr(
        "*", f"explode(sequence(1, {COPIES})) AS {copy_number_col}"
    ).drop(COPIES, "_copy")


def expand_duplicates(
    counted_df: DataFrame, copy_number_col: str | None = None
) -> DataFrame:
    """Expand a counted DataFrame to one row per copy, optionally numbering each row's copies from 1.

    Only hot rows are split into chunks and repartitioned; other rows are not shuffled. Handling hot rows
    separately runs the last stage of `counted_df` a second time.
    """
    is_hot = F.col(COPIES) > _HOT_ROW_THRESHOLD
    hot_df = split_counts(counted_df.filter(is_hot), _HOT_ROW_THRESHOLD)
    repartitioned_df = hot_df.repartition(
        get_shuffle_partitions(counted_df.sparkSession), *hot_df.columns
    )
    expanded_df = expand_without_shuffle(
        counted_df.filter(~is_hot)
        .withColumn("_before", F.lit(0))
        .union(repartitioned_df),
        "_in_chunk",
    )
    number_columns = (
        {copy_number_col: F.col("_before") + F.col("_in_chunk")}
        if copy_number_col
        else {}
    )
    return expanded_df.withColumns(number_columns).drop("_before", "_in_chunk")


def collapse_duplicates_sql(table: str) -> str:
    """Return a subquery equivalent to `collapse_duplicates`, for use in stored views."""
    return f"(SELECT *, count(*) AS {COPIES} FROM {table} GROUP BY ALL)"


def expand_duplicates_sql(counted_query: str, columns: Sequence[str]) -> str:
    """Return the SQL equivalent of `expand_duplicates` over `counted_query`, for use in stored views.

    A view cannot know the reader's cluster size, so AQE sizes the shuffles for hot rows. AQE works from byte size,
    so each bucket carries an incompressible hash that makes the task count scale with the number of copies.
    """
    column_list = ", ".join(columns)
    buckets_query = (
        f"SELECT *, '' AS lot FROM counted WHERE {COPIES} > {_HOT_ROW_THRESHOLD}"
    )
    for size in (_HOT_ROW_THRESHOLD, _COPIES_PER_BUCKET):
        buckets_query = f"""
            SELECT /*+ REBALANCE(lot) */ {column_list}, least({COPIES} - skipped, {size}) AS {COPIES},
                sha2(string(xxhash64({column_list}, lot, skipped)), 256) AS lot
            FROM ({buckets_query}) LATERAL VIEW explode(sequence(0, {COPIES} - 1, {size})) AS skipped"""
    return f"""
        WITH counted AS ({counted_query})
        SELECT {column_list}
        FROM (
            SELECT {column_list}, {COPIES} FROM counted WHERE {COPIES} <= {_HOT_ROW_THRESHOLD}
            UNION ALL SELECT {column_list}, {COPIES} FROM ({buckets_query})
        ) LATERAL VIEW explode(sequence(1, {COPIES})) AS copy"""
