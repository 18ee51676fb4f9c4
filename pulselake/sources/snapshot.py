"""Point-in-time snapshot of the raw feeds, with one table per feed."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators.frames import Columns, require_columns
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse

Source = str | Mapping[str, DataFrame]
"""A folder containing `<table>.parquet` for each feed, or a mapping of table name to DataFrame."""

_ARCHIVE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
    "landed_at": "timestamp",
}


def read_stored_feeds(lakehouse: Lakehouse) -> Source:
    """Read the feeds stored in a lakehouse. Relayed messages are only stored unwrapped; pending files are not stored."""
    messages = lakehouse.read(schemas.MESSAGES_BZ.name)
    return {
        "registered_users": lakehouse.read(schemas.REGISTERED_USERS_BZ.name),
        "gym_logins": lakehouse.read(schemas.GYM_LOGINS_BZ.name),
        "multiplex_messages": messages,
        "relay_messages": messages.limit(0),
        "relay_backlog": messages.limit(0),
        "date_lookup_raw": lakehouse.read(schemas.DATE_LOOKUP.name),
    }


class Snapshot:
    """Lazily reads each source table, raising an error that lists any missing columns."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self._source = source

    def _read(self, table_name: str, columns: Columns) -> DataFrame:
        if not isinstance(self._source, Mapping):
            df = self.spark.read.parquet(f"{self._source}/{table_name}.parquet")
        elif table_name in self._source:
            df = self._source[table_name]
        else:
            raise LookupError(
                f"this query needs {table_name}, but its source has only {', '.join(self._source)}"
            )
        require_columns(df, list(columns), table_name)
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in columns.items()
            )
        )

    @cached_property
    def registrations(self) -> DataFrame:
        return self._read(
            "registered_users", schemas.REGISTRATION_FIELDS | schemas.LINEAGE_COLUMNS
        )

    @cached_property
    def gym_logins(self) -> DataFrame:
        return self._read(
            "gym_logins", schemas.GYM_LOGIN_FIELDS | schemas.LINEAGE_COLUMNS
        )

    @cached_property
    def messages(self) -> DataFrame:
        return self._read(
            "multiplex_messages", schemas.MESSAGE_FIELDS | schemas.LINEAGE_COLUMNS
        )

    @cached_property
    def relay_messages(self) -> DataFrame:
        return self._read(
            "relay_messages", schemas.MESSAGE_FIELDS | schemas.LINEAGE_COLUMNS
        )

    @cached_property
    def relayed(self) -> DataFrame:
        """All messages forwarded by phone gateways, including their buffered backlog."""
        return self.relay_messages.union(
            self._read(
                "relay_backlog", schemas.MESSAGE_FIELDS | schemas.LINEAGE_COLUMNS
            )
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return self._read("date_lookup_raw", schemas.CALENDAR_FIELDS)

    @cached_property
    def landing_lines(self) -> DataFrame:
        """Raw lines of the files that were still pending ingestion in the landing folder."""
        return self._read("landing_lines", _ARCHIVE_COLUMNS)
