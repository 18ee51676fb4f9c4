"""Single-file operations on any file system Spark is configured for."""

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        hadoop_path = self._hadoop_class("Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{name}")

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The URI for accessing this path with `pyarrow.fs` inside a task."""
        return self.uri.replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def modification_times(self) -> dict[str, float]:
        """Map entry names to modification times in epoch seconds; empty if the folder is missing. For small folders only."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def entry_like(self, pattern: str) -> str | None:
        """Return the name of one entry in this folder that matches a glob pattern, or None."""
        statuses = (
            self._fs.listStatus(self._path, self._hadoop_class("GlobFilter")(pattern))
            if self.exists()
            else []
        )
        return statuses[0].getPath().getName() if len(statuses) else None

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths under this folder that match a glob pattern."""
        statuses = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return [
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        ]

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def forget_at_exit(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
