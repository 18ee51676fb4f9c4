"""Spark session configuration for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect only performance and display, not results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions, Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting the readings when the build side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Each task writes only a few partitions, so use concurrent writers to avoid sorting by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Parsing costs far more per byte than Spark assumes, so parallelize even small batches.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a few months of daily shards on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Unlike INT96, this type has column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch generates more classes than the default cache size of 100, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each stream has its own class loader and cannot share compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The defaults that reduce the per-row cost of large joins and writes and can be set at runtime.
_REBUILD_CONFIG_KEYS = (
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
    "spark.sql.maxConcurrentOutputFileWriters",
    "spark.sql.parquet.outputTimestampType",
)


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("pulselake").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned_for_rebuilds(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune an existing session for large joins and writes, preserving explicitly set values."""
    unset_keys = [
        key for key in _REBUILD_CONFIG_KEYS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, SESSION_DEFAULTS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
