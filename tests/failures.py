"""Simulated outages, for testing how jobs and streams recover."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from pulselake.operators.frames import union_by_name
from pulselake.storage.table import Table


class Outage(RuntimeError):
    """A failure that a test has caused on purpose."""


@contextmanager
def failing_writes(name: str) -> Iterator[None]:
    """Within the block, every write to the table `name` raises `Outage` instead."""

    def guarded(write):
        def attempt(table: Table, *args, **kwargs):
            if table.spec.name == name:
                raise Outage(f"cannot write {name}")
            write(table, *args, **kwargs)

        return attempt

    with pytest.MonkeyPatch.context() as patch:
        for write in (Table.replace, Table.append):
            patch.setattr(Table, write.__name__, guarded(write))
        yield


@contextmanager
def task_failing_in_mid_write(name: str) -> Iterator[None]:
    """The block must fail, because the task that writes the table `name` does so after writing all its rows."""
    laid_out = Table.laid_out

    def with_a_failing_last_row(table: Table, *args, **kwargs):
        rows = laid_out(table, *args, **kwargs)
        column, kind = rows.dtypes[0]
        failing = table.spark.range(1).select(
            F.raise_error("disk full").cast(kind).alias(column)
        )
        return (
            union_by_name(rows, failing).coalesce(1)
            if table.spec.name == name
            else rows
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk full"
    ):
        patch.setattr(Table, "laid_out", with_a_failing_last_row)
        yield
