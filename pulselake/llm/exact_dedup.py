"""Exact deduplication with stateful Structured Streaming, using only DataFrame operations.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null counts as empty.

For each digest, the RocksDB state store holds the id and locator (file and row index) of the first document seen.
There is no watermark, so state is never evicted. A later document with the same digest is a candidate duplicate:
both texts are fetched by locator and compared in full before it is added to the first document's group. Texts are
never stored in state, and only those involved in a digest match are shuffled.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from pulselake.operators.frames import union_by_name, get_unused_column_name
from pulselake.operators.joins import lookup_join
from pulselake.operators.sieve import split_candidate_matches, exclude_keys
from pulselake.storage.files import SharedPath
from pulselake.storage.scratch import materialize, create_scratch_folder, staged

_ROCKSDB_CONF_PREFIX = "spark.sql.streaming.stateStore.rocksdb"
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Share one memory budget across an executor's stores, unload them between batches, and disable disk preallocation.
    f"{_ROCKSDB_CONF_PREFIX}.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    f"{_ROCKSDB_CONF_PREFIX}.allowFAllocate": "false",
}
# Matches any whitespace run except a single space, which is already normalised.
_COLLAPSIBLE_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_HITS_PER_COMPARISON = 64
_MAX_FILES_BY_NAME = 10_000


def normalise_text(text: str) -> Column:
    """Normalise a text column for comparison: collapse ASCII whitespace and replace null with an empty string."""
    return F.regexp_replace(
        F.coalesce(F.col(text).cast("string"), F.lit("")), _COLLAPSIBLE_WHITESPACE, " "
    )


def _locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class ExactDeduplicator:
    """Incrementally deduplicates the Parquet file or directory `source`, persisting its state in `folder`.

    The source is append-only: files may be added between `catch_up` calls or sessions, but not modified or deleted.
    Without a `folder`, state lasts for the lifetime of the application. Lowering `digest_bytes` shrinks the state
    and makes hash collisions more likely; results are unaffected because colliding texts are compared byte for byte.

    Null and empty texts are equal. The row with the smallest id in each duplicate group is kept, with null ids
    sorted last and ties broken by storage order. An empty source produces no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        *,
        key: str = "doc_id",
        text: str = "text",
        digest_bytes: int = 16,
        max_files_per_batch: int = 5_000,
    ) -> None:
        self.spark = spark
        self.source = source.rstrip("/")
        self.key = key
        self.text = text
        self.folder = folder or create_scratch_folder(spark, "exact-dedup")
        self._digest_bytes = digest_bytes
        self._max_files = max_files_per_batch
        self._schema = spark.read.parquet(source).schema

    @classmethod
    def of_rows(cls, docs: DataFrame, **options: str | int) -> "ExactDeduplicator":
        """Create a deduplicator for any DataFrame, writing it to Parquet first so that its rows have locators."""
        source = f"{create_scratch_folder(docs.sparkSession, 'documents')}/rows"
        void_casts = {
            name: F.lit(None).cast("string")
            for name, dtype in docs.dtypes
            if dtype == "void"
        }
        docs.withColumns(void_casts).write.parquet(source)
        return cls(docs.sparkSession, source, **options)

    def catch_up(self) -> "ExactDeduplicator":
        """Ingest all new source files exactly once, even after a failure."""
        incoming = self._arrivals()
        self._run(
            incoming.writeStream.format("parquet").option(
                "path", f"{self.folder}/arrivals"
            ),
            "arrivals",
        )
        ingested = self._stream_reader(incoming.schema).parquet(
            f"{self.folder}/arrivals"
        )
        with_digest = ingested.withColumn(
            "digest", F.substring("sha256", 1, self._digest_bytes)
        )
        # `seen_at` is the micro-batch timestamp, so a later batch never replaces a digest's first document.
        first_seen = F.min(F.struct(F.col("seen_at"), "id", "locator")).alias("first")
        timestamped = with_digest.withColumn("seen_at", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(
            first_seen, F.count("*").alias("seen")
        )
        self._run(
            union_by_name(with_digest, state)
            .writeStream.outputMode("update")
            .foreachBatch(self._assign),
            "groups",
        )
        return self

    def _stream_reader(self, schema: StructType) -> DataStreamReader:
        return self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self._max_files
        )

    def _arrivals(self) -> DataFrame:
        # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
        is_file = SharedPath(self.spark, self.source).is_file()
        path = re.sub(r"([^/]+)$", r"{\1}", self.source) if is_file else self.source
        # Without recursiveFileLookup, a batch re-reads all its files for each file name that contains a bracket.
        source_df = self._stream_reader(self._schema).parquet(
            path, recursiveFileLookup=True
        )
        sha256 = F.unhex(F.sha2(normalise_text(self.text), 256))
        return source_df.select(
            F.col(self.key).alias("id"),
            _locator(source_df).alias("locator"),
            sha256.alias("sha256"),
        )

    def _run(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/progress/{checkpoint_name}"
        ).trigger(availableNow=True)
        with _temporary_spark_conf(self.spark, _ROCKSDB_STATE_STORE_CONF):
            query = writer.start()
        query.awaitTermination()

    def _assign(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each document's group assignment. The micro-batch holds both documents and their digests' state rows."""
        with staged(batch_df, self.spark) as staged_df:
            new_docs = staged_df.filter(F.isnull("seen")).select(
                "id", "locator", "sha256", "digest"
            )
            state = staged_df.filter(F.col("seen") > 1).select(
                "digest", F.col("first.locator").alias("group"), "seen"
            )
            grouped = lookup_join(new_docs, state, ["digest"], "left").withColumn(
                "group", F.coalesce("group", "locator")
            )
            with staged(grouped.drop("digest")) as members:
                collisions = self._collisions(
                    members.filter(F.col("group") != F.col("locator"))
                )
                verified = members.drop("seen").join(collisions, "locator", "left")
                verified.write.parquet(
                    f"{self.folder}/members/batch={batch_id}", mode="overwrite"
                )

    def _collisions(self, candidates: DataFrame) -> DataFrame:
        """Return the `locator` and full text (`variant`) of candidates that differ from their digest's first document.

        Large groups are salted into buckets, each with its own copy of the first document's text.
        """
        salt = F.pmod(
            F.xxhash64("locator"), F.ceil(F.col("seen") / _HITS_PER_COMPARISON)
        )
        salted = candidates.select("locator", "group", salt.alias("lot"))
        first_docs = (
            salted.select("group", "lot")
            .distinct()
            .withColumn("locator", F.col("group"))
        )
        texts = self._fetch(
            candidates.select(F.explode(F.array("locator", "group")).alias("locator"))
        )
        bucket_window = Window.partitionBy("group", "lot").orderBy(
            F.col("locator") != F.col("group")
        )
        compared = lookup_join(
            union_by_name(salted, first_docs), texts, ["locator"]
        ).withColumn("first", F.first("text").over(bucket_window))
        return compared.filter(F.col("text") != F.col("first")).select(
            "locator", F.col("text").alias("variant")
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalised texts at `locators`. The result may include a few false positives.

        Reads files by path if there are at most `_MAX_FILES_BY_NAME`, and scans the whole source otherwise.
        """
        paths_df = locators.select(
            F.url_decode(F.replace("locator.file", F.lit("+"), F.lit("%2B")))
        ).distinct()
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
            for (path,) in paths_df.take(_MAX_FILES_BY_NAME + 1)
        ]
        reader = self.spark.read.schema(StructType([self._schema[self.text]]))
        source_df = (
            reader.parquet(*paths)
            if len(paths) <= _MAX_FILES_BY_NAME
            else reader.parquet(self.source)
        )
        texts = source_df.select(
            _locator(source_df).alias("locator"), F.col(self.text).alias("text")
        )
        candidates, _ = split_candidate_matches(texts, locators, ["locator"])
        return candidates.withColumn("text", normalise_text("text"))

    def _judged(self) -> DataFrame:
        locator_type = "struct<file: string, row: bigint>"
        key_type = self._schema[self.key].dataType.simpleString()
        schema = f"id {key_type}, locator {locator_type}, sha256 binary, `group` {locator_type}, variant string"
        SharedPath(self.spark, f"{self.folder}/members").make_folder()
        members = self.spark.read.schema(schema).parquet(f"{self.folder}/members")
        canonical_row = F.min(F.struct(F.isnull("id"), "id", "locator")).alias("stays")
        duplicate_groups = (
            members.groupBy("group", "variant")
            .agg(canonical_row, F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        joined = lookup_join(
            members, duplicate_groups, ["group", "variant"], "left", nulls_match=True
        )
        return joined.withColumn(
            "kept", F.isnull("size") | (F.col("stays.locator") == F.col("locator"))
        )

    def verdicts(self) -> DataFrame:
        """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` of every row ingested so far."""
        return self._judged().select(
            F.col("id").alias(self.key),
            F.coalesce("stays.id", "id").alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            "kept",
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows with all columns, excluding the duplicates identified so far."""
        source_df = self.spark.read.schema(self._schema).parquet(self.source)
        locator_col = get_unused_column_name(source_df, "_locator")
        duplicates = materialize(
            self._judged()
            .filter(~F.col("kept"))
            .select(F.col("locator").alias(locator_col))
        )
        return exclude_keys(
            source_df.withColumn(locator_col, _locator(source_df)),
            duplicates,
            [locator_col],
        ).drop(locator_col)
