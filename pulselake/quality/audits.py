"""Row and file count audits for stored tables and the landing folder."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.operators.frames import create_literal_df, union_by_name
from pulselake.sources.landing import FEEDS, name_matches
from pulselake.sources.listing import list_files
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import LAYER_BY_TABLE, SUPPORT

log = logging.getLogger(__name__)

IGNORED = "ignored"


def audit_tables(
    lakehouse: Lakehouse, table_names: Iterable[str], *, count_files: bool = False
) -> DataFrame:
    """Return `table_name`, `layer`, `row_count` and optionally the source `file_count` for each table.

    Missing tables have null counts to distinguish them from empty ones. All tables are counted
    eagerly in one query, so the result is a snapshot unaffected by later writes.
    """
    count_exprs = {"row_count": F.count("*")} | (
        {"file_count": F.count_distinct("source_file")} if count_files else {}
    )
    required_cols = ["source_file"] if count_files else []
    tables = {name: lakehouse.read_if_present(name) for name in table_names}
    tagged_dfs = [
        df.select(F.lit(name).alias("name"), *required_cols)
        for name, df in tables.items()
        if df is not None
    ]
    count_rows = (
        union_by_name(*tagged_dfs).groupBy("name").agg(*count_exprs.values()).collect()
        if tagged_dfs
        else []
    )
    counts_by_table = {name: counts for name, *counts in count_rows}

    audit_rows = []
    for name, df in tables.items():
        if df is None:
            counts = [None] * len(count_exprs)
            log.warning("%s is missing", name)
        else:
            counts = counts_by_table.get(name, [0] * len(count_exprs))
            log.info("%s holds %d rows", name, counts[0])
        audit_rows.append((name, LAYER_BY_TABLE.get(name, SUPPORT), *counts))
    schema = {"table_name": "string", "layer": "string"} | dict.fromkeys(
        count_exprs, "bigint"
    )
    return create_literal_df(lakehouse.spark, schema, audit_rows)


def audit_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return landing file counts and sizes per feed. Files that match no feed are reported as `ignored`."""
    feed_matches = [
        F.when(name_matches(F.col("file_name"), feed.pattern), feed.name)
        for feed in FEEDS
    ]
    files = list_files(spark, landing_dir).select(
        F.coalesce(*feed_matches, F.lit(IGNORED)).alias("dataset"), "bytes"
    )
    datasets = create_literal_df(
        spark, {"dataset": "string"}, [*([feed.name] for feed in FEEDS), [IGNORED]]
    )
    totals = (
        union_by_name(files, datasets)
        .groupBy("dataset")
        .agg(
            F.count("bytes").alias("files"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_bytes"),
        )
    )
    return totals.fillna(0)
