"""File-based distributed leases that allow only one run at a time to write to a table."""

import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pulselake.storage.files import SharedPath

LEASE_SECONDS = 120.0


class LeaseHeldError(RuntimeError):
    """Raised when another run holds one of the requested leases."""


def _parse_lease_name(file_name: str) -> str:
    return file_name.rpartition(".")[0]


@contextmanager
def exclusive_run(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    lease_seconds: float = LEASE_SECONDS,
) -> Iterator[None]:
    """Hold the leases for `names` in `folder` for the duration of the block, or raise `LeaseHeldError`.

    A run writes its own lease file per name, proceeds only if it then finds no competing unexpired lease, and renews
    its files with a heartbeat. The leases of a killed run expire after `lease_seconds` and need no cleanup.
    Expiry is based only on the file system's clock.
    """
    names, run_id, released = set(names), uuid.uuid4().hex, threading.Event()
    lease_files = {
        f"{name}.{run_id}": SharedPath(spark, f"{folder}/{name}.{run_id}")
        for name in names
    }
    app_id = spark.sparkContext.applicationId

    def write_lease_files() -> None:
        for lease_file in lease_files.values():
            lease_file.write_text(app_id)

    def renew_leases() -> None:
        while not released.wait(lease_seconds / 4):
            write_lease_files()

    write_lease_files()
    renewal_thread = threading.Thread(
        target=renew_leases, name="lease-renewer", daemon=True
    )
    renewal_thread.start()
    try:
        mtimes = SharedPath(spark, folder).modification_times()
        now = max(map(mtimes.pop, lease_files), default=0)
        conflicts = [
            file_name
            for file_name, mtime in mtimes.items()
            if _parse_lease_name(file_name) in names and now - mtime < lease_seconds
        ]
        if conflicts:
            raise LeaseHeldError(f"another run holds {folder}/{conflicts[0]}")
        yield
    finally:
        released.set()
        renewal_thread.join()
        for lease_file in lease_files.values():
            lease_file.remove()


def await_release(
    spark: SparkSession, folder: str, name: str, lease_seconds: float = LEASE_SECONDS
) -> None:
    """Wait until the current holders of the lease `name` release it or let it expire."""
    list_mtimes = SharedPath(spark, folder).modification_times
    held_leases = {
        file_name for file_name in list_mtimes() if _parse_lease_name(file_name) == name
    }
    while held_leases and any(
        time.time() - mtime < lease_seconds
        for file_name, mtime in list_mtimes().items()
        if file_name in held_leases
    ):
        time.sleep(0.2)
