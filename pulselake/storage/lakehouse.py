"""The database that holds one deployment's tables."""

import logging
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial
from typing import Any, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pulselake.functions.text import sql_string_literal
from pulselake.operators.concurrent import run_concurrently
from pulselake.settings import Settings
from pulselake.storage.files import SharedPath
from pulselake.storage.lease import await_release, exclusive_run
from pulselake.storage.schemas import TableSpec
from pulselake.storage.scratch import create_scratch_folder
from pulselake.storage.table import Table, drop_layout_columns

log = logging.getLogger(__name__)


class Lakehouse:
    """Provides access to the tables of one database. Constructing it has no side effects."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = replace(settings, root=str(SharedPath(spark, settings.root)))

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: Any) -> Self:
        """Create an empty lakehouse in shared scratch storage. Its files are deleted when the application exits."""
        database = f"scratch_{uuid.uuid4().hex}"
        return cls(
            spark,
            Settings(
                create_scratch_folder(spark, "lakehouse"), database=database, **settings
            ),
        )

    def qualified(self, name: str) -> str:
        """Return the fully qualified name of a table, view or function in this database."""
        return f"{self.settings.namespace}.{name}"

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(self.settings.namespace)

    def create(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.settings.namespace} "
            f"LOCATION {sql_string_literal(self.settings.folder('tables'))} "
            f"WITH DBPROPERTIES ('environment' = {sql_string_literal(self.settings.env)})"
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating it if it does not exist."""
        if not self.exists():
            self.create()
        table = Table(self.spark, self.settings, spec)
        table.create()
        return table

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        table = self.table(spec)
        table.replace(df)
        log.info("replaced %s", table.name)
        return table.read()

    def store_all(self, dfs_by_spec: Mapping[TableSpec, DataFrame]) -> list[DataFrame]:
        """Run `store` concurrently for several tables, which must not depend on each other."""
        return run_concurrently(
            self.spark,
            *(partial(self.store, spec, df) for spec, df in dfs_by_spec.items()),
        )

    def checkpoint(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Return an expensive intermediate result. A resumable run persists it in the `spec` table until it succeeds."""
        return df

    def lease(self, *names: str) -> AbstractContextManager[None]:
        """Hold exclusive write leases on the named tables for the duration of a block, or raise `LeaseHeldError`."""
        return exclusive_run(self.spark, self.settings.folder("jobs", "leases"), names)

    def delivery(self, spec: TableSpec) -> AbstractContextManager[None]:
        """Return the lease to hold while appending a load to a table, since its files do not appear atomically."""
        return self.lease(f"{spec.name}-delivery")

    def await_delivery(self, spec: TableSpec) -> None:
        """Wait for any in-progress load into the table to finish."""
        await_release(
            self.spark, self.settings.folder("jobs", "leases"), f"{spec.name}-delivery"
        )

    def has(self, name: str) -> bool:
        """Return whether the named table or view exists in the database."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table or view. Raises if it does not exist."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return drop_layout_columns(self.spark.table(self.qualified(name)))

    def read_if_present(self, name: str) -> DataFrame | None:
        """Like `read`, but return None if the table, the view or the view's underlying table is missing."""
        if not self.has(name):
            return None
        try:
            return self.read(name)
        except AnalysisException as error:
            if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                return None
            raise

    def properties(self, name: str) -> dict[str, str]:
        """Return the properties of a table or view."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )

    def set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        """Set the given table properties, leaving all others unchanged."""
        assignments = ", ".join(
            f"{sql_string_literal(key)} = {sql_string_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({assignments})"
        )
