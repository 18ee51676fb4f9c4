"""Orchestration of the Bronze ingestion streams and their downstream streams."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery

from pulselake.jobs.bronze import FEEDS_BY_TABLE
from pulselake.storage.lakehouse import Lakehouse
from pulselake.streaming.alerts import AlertsStream
from pulselake.streaming.base import POLL_INTERVAL, TableStream, await_all
from pulselake.streaming.bronze import COPY_STREAM_NAME, start_bronze_streams
from pulselake.streaming.readings import (
    HeartRateStream,
    WearPeriodsStream,
    WindowsStream,
)
from pulselake.streaming.sessions import SessionRatesStream, SessionsStream
from pulselake.streaming.users import ProfilesStream, UsersStream

# Stream class for each target table. `users` comes first because session statistics use it to look up devices.
STREAM_BY_TABLE: dict[str, type[TableStream]] = {
    stream_cls.target.name: stream_cls
    for stream_cls in (
        UsersStream,
        ProfilesStream,
        HeartRateStream,
        SessionsStream,
        SessionRatesStream,
        WindowsStream,
        WearPeriodsStream,
        AlertsStream,
    )
}


def _get_stream_classes(tables: Sequence[str]) -> list[type[TableStream]]:
    if unknown_tables := sorted(set(tables) - set(STREAM_BY_TABLE)):
        raise ValueError(f"no stream keeps {', '.join(unknown_tables)}")
    return [
        stream_cls for table, stream_cls in STREAM_BY_TABLE.items() if table in tables
    ]


@contextmanager
def running_streams(
    lakehouse: Lakehouse,
    landing: str | None,
    tables: Sequence[str] = (),
    interval: str = POLL_INTERVAL,
) -> Iterator[list[StreamingQuery]]:
    """Run the streams for Bronze and `tables` until the context exits, polling for files at every `interval`.

    Without a `landing` directory, Bronze ingestion is left to another writer. Only the tables that the streams
    write are leased, so batch jobs can refresh the others concurrently.
    """
    stream_classes = _get_stream_classes(tables)
    with lakehouse.lease(*tables, *(FEEDS_BY_TABLE if landing else ())):
        queries = (
            start_bronze_streams(lakehouse, landing, True, interval) if landing else []
        )
        try:
            for stream_cls in stream_classes:
                queries.append(stream_cls(lakehouse).start(True, interval))
            yield queries
        finally:
            for query in queries:
                query.stop()


def await_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Wait for each running query, in order, to process all available data."""
    for query in queries:
        # Wait twice: the first wait may end on a trigger that listed its files just before the wait began.
        for _ in range(2):
            if query.name.endswith(COPY_STREAM_NAME):
                _await_next_batch(query)
            else:
                query.processAllAvailable()


def _await_next_batch(query: StreamingQuery) -> None:
    """Wait for the next micro-batch of a rate-source query, which never runs out of input."""

    def get_last_batch_id() -> int | None:
        return (progress := query.lastProgress) and progress["batchId"]

    initial_batch_id = get_last_batch_id()
    while get_last_batch_id() == initial_batch_id and not query.awaitTermination(0.2):
        pass


def run_streams(
    lakehouse: Lakehouse,
    landing: str,
    tables: Sequence[str] = (),
    continuous: bool = False,
    interval: str = POLL_INTERVAL,
) -> None:
    """Ingest newly landed files into Bronze and update the downstream `tables`.

    By default, each stream processes the available data and stops, one after another. If `continuous`, they
    run concurrently, polling for files at every `interval`, until one fails or they are stopped.
    """
    stream_classes = _get_stream_classes(tables)
    if continuous:
        with running_streams(lakehouse, landing, tables, interval) as queries:
            await_all(queries)
    else:
        with lakehouse.lease(*tables, *FEEDS_BY_TABLE):
            await_all(start_bronze_streams(lakehouse, landing))
            for stream_cls in stream_classes:
                stream_cls(lakehouse).catch_up()
