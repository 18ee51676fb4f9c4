"""Helpers for checking which data files a job reads and rewrites."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pulselake.storage.lakehouse import Lakehouse


def list_data_files(lakehouse: Lakehouse, table: str = "*") -> set[Path]:
    """Return the Parquet files of the given table, or of all tables by default."""
    return set(
        Path(lakehouse.settings.folder("tables").removeprefix("file:")).glob(
            f"{table}/**/*.parquet"
        )
    )


@contextmanager
def off_limits(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any read fails, then assert that none was removed by a rewrite."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists(), f"{file} was rewritten"
        file.write_bytes(content)
