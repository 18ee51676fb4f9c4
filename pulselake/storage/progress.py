"""Tracks the tables a run has completed, so that a retry after a failure can skip them."""

import hashlib
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pulselake.storage.files import SharedPath
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import TableSpec
from pulselake.storage.table import Table

log = logging.getLogger(__name__)


@contextmanager
def resuming(lakehouse: Lakehouse, version: str) -> Iterator[Lakehouse]:
    """Yield a lakehouse for a resumable run that writes each table once. `version` must uniquely identify the input.

    If the previous run of this version failed, the tables it completed are skipped. All tables are rebuilt
    after a successful run, when the version changes, or if any completed table has since been modified.
    """
    run = _CheckpointedLakehouse(lakehouse, version)
    if not run.is_undisturbed():
        run.forget()
    yield run
    run.forget()
    run.empty_checkpoints()


class _CheckpointedLakehouse(Lakehouse):
    """Writes a completion marker for each stored table to shared storage, where later sessions can read it."""

    def __init__(self, lakehouse: Lakehouse, version: str) -> None:
        super().__init__(lakehouse.spark, lakehouse.settings)
        self._lakehouse = lakehouse
        self._version = version
        self._checkpoints: list[TableSpec] = []
        markers = {
            name: self._receipt(name).read_text()
            for name in self._receipt().modification_times()
        }
        self._finished = {name: digest for name, digest in markers.items() if digest}

    def _receipt(self, *parts: str) -> SharedPath:
        return SharedPath(
            self.spark, self.settings.folder("jobs", "finished_tables", *parts)
        )

    def _digest(self, name: str) -> str:
        """Hash the version and the table's file paths. Every write creates new file names, so this detects changes."""
        return hashlib.sha256(
            "\n".join([self._version, *sorted(self.read(name).inputFiles())]).encode()
        ).hexdigest()

    def is_undisturbed(self) -> bool:
        return all(
            self.has(name) and self._digest(name) == digest
            for name, digest in self._finished.items()
        )

    def forget(self) -> None:
        for name in self._finished:
            self._receipt(name).write_text("")
        self._finished.clear()

    def empty_checkpoints(self) -> None:
        for table in map(self.table, self._checkpoints):
            table.replace(table.read().limit(0))

    def checkpoint(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        self._checkpoints.append(spec)
        return self.store(spec, df)

    def table(self, spec: TableSpec) -> Table:
        return self._lakehouse.table(spec)

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.name in self._finished:
            log.info(
                "%s was finished before the last run failed", self.qualified(spec.name)
            )
            return self.table(spec).read()
        stored_df = self._lakehouse.store(spec, df)
        self._finished[spec.name] = self._digest(spec.name)
        self._receipt(spec.name).write_text(self._finished[spec.name])
        return stored_df
