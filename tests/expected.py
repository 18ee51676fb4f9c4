"""Helpers for comparing Spark results with each query's DuckDB reference SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pulselake.queries import sql

TOLERANCE = 1e-9

SNAPSHOT_TABLES = (
    "registered_users",
    "gym_logins",
    "multiplex_messages",
    "relay_messages",
    "relay_backlog",
    "date_lookup_raw",
    "landing_lines",
)


def run_reference_query(query_name: str, snapshot_dir: str) -> pa.Table:
    """Run the named DuckDB reference query against the snapshot in `snapshot_dir`."""
    with duckdb.connect() as connection:
        for table in SNAPSHOT_TABLES:
            connection.read_parquet(
                str(Path(snapshot_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql.statement(query_name)).to_arrow_table()


def strip_time_zones(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and make every column nullable."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples with timezone-naive UTC timestamps."""
    table = strip_time_zones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    result: DataFrame | pa.Table,
    expected: Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that `result` contains exactly the expected rows, including duplicates, in any order."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
