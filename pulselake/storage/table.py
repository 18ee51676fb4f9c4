"""A Parquet table with a declared schema, registered in the Spark catalog.

Every table is partitioned, even if only into shard 0, and uses dynamic partition overwrite. Spark stages the new
files and swaps them in only after all tasks have succeeded, so a failed write leaves the existing rows intact.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions.text import sql_string_literal
from pulselake.functions.times import DAY, time_bucket_index
from pulselake.operators.frames import Columns, to_ddl, require_columns
from pulselake.settings import Settings
from pulselake.storage.files import SharedPath
from pulselake.storage.schemas import TableSpec

SHARD = "shard"

# Epoch seconds of 2010 and 2060. Timestamps outside this range come from faulty clocks and are clamped to the
# first or last shard, so that outliers cannot create daily partitions spanning thousands of years.
_SHARD_EPOCH_RANGE = (1_262_304_000, 2_840_140_800)
# Id ranges are numbered modulo this value, which likewise caps the partition count for sparse ids.
_ID_SHARDS = 16_384

# Producer text is used as a partition value only if it matches this pattern. Other values go in a hidden column.
_SAFE_PARTITION_VALUE_PATTERN = (
    r"^(?=.{1,100}\z)[A-Za-z][A-Za-z0-9]*(?:[_.-][A-Za-z0-9]+)*\z"
)
_OTHER_FOLDER, _IN_FULL = "~other", "_in_full"
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StreamOwnedError(RuntimeError):
    """Raised when a batch job tries to write to a table owned by a streaming file sink."""


def drop_layout_columns(df: DataFrame) -> DataFrame:
    """Drop the hidden layout columns and replace placeholder partition values with their original text.

    Uses a union rather than a conditional column so that filters on the text still get partition pruning.
    """
    for hidden_col in [name for name in df.columns if name.endswith(_IN_FULL)]:
        name = hidden_col.removesuffix(_IN_FULL)
        is_placeholder = F.col(name).eqNullSafe(_OTHER_FOLDER)
        df = (
            df.filter(~is_placeholder)
            .union(df.filter(is_placeholder).withColumn(name, F.col(hidden_col)))
            .drop(hidden_col)
        )
    return df.drop(SHARD)


def get_shard_folders(shards: Iterable[int]) -> list[str]:
    """Return the partition folders for the given shards."""
    return [f"{SHARD}={shard}" for shard in shards]


class Table:
    """Creates, reads and writes one table. Readers and writers see only its declared columns."""

    def __init__(
        self, spark: SparkSession, settings: Settings, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.spec = spec
        self.name = f"{settings.namespace}.{spec.name}"
        self.location = settings.folder("tables", spec.name)
        self.partition_columns: Columns = {
            name: spec.columns[name] for name in spec.partition_by
        } or {SHARD: "int"}
        self._by_time = spec.columns.get(spec.shard_by) == "timestamp"
        self._shard_size = self._recorded_shard_size() if spec.shard_by else 0
        data_columns = {
            name: dtype
            for name, dtype in spec.columns.items()
            if name not in self.partition_columns
        }
        self._stored: Columns = (
            data_columns
            | {name + _IN_FULL: "string" for name in spec.free_text}
            | self.partition_columns
        )

    def _recorded_shard_size(self) -> int:
        """Return the days or ids per shard, as recorded from the settings when the table was first used.

        Merging with a different shard size would look up keys in the wrong shard and duplicate them.
        """
        layout_file = SharedPath(
            self.spark, self.settings.folder("layouts", self.spec.name)
        )
        if not layout_file.exists():
            layout_file.write_text(
                str(
                    self.settings.shard_days
                    if self._by_time
                    else self.settings.shard_ids
                )
            )
        return int(layout_file.read_text())

    def _path(self, *parts: str) -> SharedPath:
        return SharedPath(self.spark, "/".join([self.location, *parts]))

    def is_stream_owned(self) -> bool:
        """Return whether a streaming file sink writes to the table, which makes it append-only."""
        return self._path("_spark_metadata").exists()

    def create(self) -> None:
        """Create the table if it does not exist. Any files already at its location become part of the table."""
        if self.spark.catalog.tableExists(self.name):
            return
        folder = self._path()
        if not folder.exists():
            folder.make_folder()
            self._declare_at(self.location)
        elif self.is_stream_owned():
            # A table created directly over a stream's commit log would lose its schema and partitions.
            self._declare_at(f"{self.location}/_nothing")
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(self.location)}"
            )
        else:
            self._declare_at(self.location)
            self.spark.catalog.recoverPartitions(self.name)

    def _declare_at(self, location: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self._stored)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(self.partition_columns)}) "
            f"LOCATION {sql_string_literal(location)}"
        )

    def folders(self) -> list[str]:
        """List the existing partition folders, relative to the table's location."""
        return self._path().matches(
            "/".join(f"{name}=*" for name in self.partition_columns)
        )

    def shard_of(self, value: Column | str | None) -> Column:
        """Compute the shard for a value of the shard column, or 0 if the table is unsharded."""
        if not self._shard_size:
            return F.lit(0)
        if self._by_time:
            shard_seconds = self._shard_size * DAY
            min_shard, max_shard = (
                F.lit(bound // shard_seconds) for bound in _SHARD_EPOCH_RANGE
            )
            return F.least(
                F.greatest(time_bucket_index(value, shard_seconds), min_shard),
                max_shard,
            ).cast("int")
        return F.pmod(
            F.floor(F.zeroifnull(value) / self._shard_size), F.lit(_ID_SHARDS)
        ).cast("int")

    def shards_holding(self, rows: DataFrame) -> set[int]:
        """Return the shards that `rows` belong to. Their number is bounded by `_SHARD_EPOCH_RANGE` or `_ID_SHARDS`."""
        return (
            self.shards_spanning(rows, self.spec.shard_by, self.spec.shard_by)
            if self._shard_size
            else {0}
        )

    def shards_spanning(
        self, intervals_df: DataFrame, start: Column | str, end: Column | str
    ) -> set[int]:
        """Return the shards of a time-sharded table that overlap any interval in `intervals_df`."""
        bounds_df = intervals_df.select(
            self.shard_of(start).alias("first"), self.shard_of(end).alias("last")
        )
        shard_ranges = bounds_df.groupBy("first").agg(F.max("last")).collect()
        return set().union(*(range(first, last + 1) for first, last in shard_ranges))

    def read(
        self, shards: Collection[int] | None = None, *, with_file: bool = False
    ) -> DataFrame:
        """Read the table, or only the given `shards`. `with_file` adds the file metadata columns `file` and `modified`."""
        return self.read_folders(
            None if shards is None else get_shard_folders(shards), with_file=with_file
        )

    def read_folders(
        self, folders: Collection[str] | None, *, with_file: bool = False
    ) -> DataFrame:
        """Like `read`, but for the given partition folders, or all partitions if None."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return self._declared(
            df if folders is None else df.filter(self._folder().isin(sorted(folders))),
            with_file,
        )

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` would be written to."""
        if len(self.folders()) < 2:
            return self.read()
        folders_df = (
            rows.withColumns(self._layout())
            .select(*self.partition_columns)
            .distinct()
            .select(self._folder())
        )
        return self.read_folders([folder for (folder,) in folders_df.collect()])

    def read_stream(
        self, *, with_file: bool = False, skip_replaced: bool = False
    ) -> DataFrame:
        """Stream the table from the beginning. A missing file fails the micro-batch unless `skip_replaced` is set."""
        reader = self.spark.readStream.option("ignoreMissingFiles", skip_replaced)
        if self.settings.max_files_per_trigger:
            reader = reader.option(
                "maxFilesPerTrigger", self.settings.max_files_per_trigger
            )
        return self._declared(reader.table(self.name), with_file)

    def _declared(self, df: DataFrame, with_file: bool) -> DataFrame:
        file_columns = {
            "file": F.col("_metadata.file_path"),
            "modified": F.col("_metadata.file_modification_time"),
        }
        extra_columns = file_columns if with_file else {}
        return drop_layout_columns(df.withColumns(extra_columns)).select(
            *self.spec.columns, *extra_columns
        )

    def replace(self, rows: DataFrame, folders: Iterable[str] | None = None) -> None:
        """Overwrite the table, or the given partition `folders`, with `rows`, which may read from the data being replaced.

        The old rows stay readable until the write completes. The declared schema, tags and masks are preserved.
        """
        self._refuse_if_stream_owned()
        folders = self.folders() if folders is None else folders
        old_files = {
            folder: self._path(folder).entry_like("*.parquet") for folder in folders
        }
        self.laid_out(rows).write.insertInto(self.name, overwrite=True)
        for folder, old_file in old_files.items():
            if old_file and self._path(folder, old_file).exists():
                self._overwrite_with_nothing(folder)

    def _overwrite_with_nothing(self, folder: str) -> None:
        """Empty a partition with a static overwrite, since a dynamic overwrite skips partitions that receive no rows."""
        partition_values = dict(part.split("=") for part in folder.split("/"))
        literals = {
            name: "NULL" if value == _HIVE_NULL_PARTITION else sql_string_literal(value)
            for name, value in partition_values.items()
        }
        partition_spec = ", ".join(
            f"{name} = {literal}" for name, literal in literals.items()
        )
        nulls = ", ".join(
            "NULL" for name in self._stored if name not in partition_values
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files without modifying existing ones."""
        self._refuse_if_stream_owned()
        self.laid_out(rows).write.insertInto(self.name)

    def write_as_dealt(self, rows: DataFrame, *, overwrite: bool) -> None:
        """Append to or overwrite the target partitions without rebalancing, writing one file per task and partition."""
        self._refuse_if_stream_owned()
        self.laid_out(rows, rebalance=False).write.insertInto(self.name, overwrite)

    def _refuse_if_stream_owned(self) -> None:
        if self.is_stream_owned():
            raise StreamOwnedError(
                f"{self.name} belongs to a stream, whose commit log would hide other writes"
            )

    def laid_out(self, rows: DataFrame, *, rebalance: bool = True) -> DataFrame:
        """Project `rows` to the storage schema. Rebalancing gives small partitions few files and large ones many tasks."""
        require_columns(rows, self.spec.columns, f"rows for {self.name}")
        output_df = rows.withColumns(self._layout()).select(*self._stored)
        has_partition_key = self.spec.partition_by or self.spec.shard_by
        return (
            output_df.hint("rebalance", *self.partition_columns)
            if rebalance and has_partition_key
            else output_df
        )

    def _layout(self) -> dict[str, Column]:
        """Build the expressions that derive the layout columns from the declared columns."""
        layout_columns = (
            {} if self.spec.partition_by else {SHARD: self.shard_of(self.spec.shard_by)}
        )
        for name in self.spec.free_text:
            is_unsafe = ~F.col(name).rlike(_SAFE_PARTITION_VALUE_PATTERN)
            layout_columns[name] = F.when(is_unsafe, _OTHER_FOLDER).otherwise(
                F.col(name)
            )
            layout_columns[name + _IN_FULL] = F.when(is_unsafe, F.col(name))
        return layout_columns

    def _folder(self) -> Column:
        """Build an expression for the partition folder of a stored row."""
        partition_values = (
            F.coalesce(F.col(name).cast("string"), F.lit(_HIVE_NULL_PARTITION))
            for name in self.partition_columns
        )
        return F.format_string(
            "/".join(f"{name}=%s" for name in self.partition_columns), *partition_values
        )
