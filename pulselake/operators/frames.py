"""Small helpers for transforming and validating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.text import strict_cast

Columns = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""


class SchemaError(ValueError):
    """Raised when required columns are missing from a DataFrame or have the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format `columns` as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def require_columns(
    df: DataFrame, expected: Columns | Iterable[str], dataset_name: str
) -> DataFrame:
    """Return `df`, or raise `SchemaError` listing all missing columns and, if types are given, type mismatches."""
    actual_types = dict(df.dtypes)
    errors = []
    for name in expected:
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif isinstance(expected, Mapping) and actual_types[name] != expected[name]:
            errors.append(f"{name} is {actual_types[name]}, not {expected[name]}")
    if errors:
        raise SchemaError(f"{dataset_name}: {'; '.join(errors)}")
    return df


def conform_to_schema(df: DataFrame, schema: Columns, dataset_name: str) -> DataFrame:
    """Select the columns in `schema` and cast them to their declared types. Invalid values become null."""
    actual_types = dict(require_columns(df, list(schema), dataset_name).dtypes)
    casts = {
        name: (
            strict_cast(F.col(name), target_type)
            if actual_types[name] == "string"
            else F.col(name).try_cast(target_type)
        )
        for name, target_type in schema.items()
        if actual_types[name] != target_type
    }
    return df.withColumns(casts).select(*schema)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Prevent downstream filters and column pruning from being pushed down into `df`.

    Pushdown is expensive in two cases. A filter on a parsed column repeats the parse. Also, branches of
    a plan reuse a shuffle only if their subplans are identical, so pushing different filters into each
    branch makes each one recompute the input.
    """
    return df.selectExpr("inline(array(struct(*)))")


def flatten_struct(
    df: DataFrame, struct: Column, keep_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Select `keep_columns` and the fields of an expensive `struct`, using a barrier to evaluate it once per row."""
    struct_df = df.select(*keep_columns, struct.alias("_struct"))
    return struct_df.selectExpr("*", "inline(array(_struct))").drop("_struct")


def compute_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows, including duplicates, without shuffling them."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count} {hash_sum}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose output is much larger than its input.

    Uses one partition per core or `spark.sql.shuffle.partitions`, whichever is greater.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike `createDataFrame`, this needs no Python worker."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(structs.cast(f"array<struct<{to_ddl(columns)}>>"))
    )
