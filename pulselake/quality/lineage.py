"""Reconcile volumes from the landing folder to Gold and identify where data has stalled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import create_literal_df, union_by_name
from pulselake.quality.audits import audit_tables
from pulselake.sources.landing import GYM_LOGINS, name_matches
from pulselake.sources.listing import list_files
from pulselake.storage.lakehouse import Lakehouse

_FILE_METRICS = {"gym_login_files": GYM_LOGINS.pattern, "bpm_files": "*bpm_*.json"}
_ROW_METRICS = (
    "gym_logins_bz",
    "registered_users_bz",
    "users",
    "gym_logs",
    "workout_bpm",
    "workout_bpm_summary",
    "gym_summary",
)
_RECONCILIATION_COLUMNS = {"metric": "string", "tier": "string", "total": "bigint"}


def build_reconciliation_report(lakehouse: Lakehouse, landing_dir: str) -> DataFrame:
    """Snapshot landing file counts and table row counts for each layer. Missing tables have a null total."""
    count_exprs = [
        F.count_if(name_matches(F.col("file_name"), pattern))
        for pattern in _FILE_METRICS.values()
    ]
    file_counts = list_files(lakehouse.spark, landing_dir).agg(*count_exprs).first()
    file_metrics = [
        (metric, "raw", total) for metric, total in zip(_FILE_METRICS, file_counts)
    ]
    table_metrics = audit_tables(lakehouse, _ROW_METRICS).toDF(*_RECONCILIATION_COLUMNS)
    return union_by_name(
        create_literal_df(lakehouse.spark, _RECONCILIATION_COLUMNS, file_metrics),
        table_metrics,
    )


def diagnose_lineage(report: DataFrame) -> DataFrame:
    """Summarize a reconciliation report as one row whose `status` names the first layer that data did not reach."""

    def total_if(condition: Column) -> Column:
        return F.when(condition, F.col("total"))

    tier = F.col("tier")
    volumes = report.agg(
        F.sum(total_if(tier == "raw")).alias("raw_files"),
        F.sum(total_if(tier == "bronze")).alias("bronze_rows"),
        F.min(total_if(F.col("metric").isin("gym_logs", "workout_bpm"))).alias(
            "silver_rows"
        ),
        F.min(total_if(tier == "gold")).alias("gold_rows"),
        F.bool_or(F.col("total").isNull()).alias("incomplete"),
    )
    status = (
        F.when(F.col("incomplete"), "table_missing")
        .when(F.col("gold_rows") > 0, "healthy")
        .when(F.col("raw_files") == 0, "no_raw_files")
        .when(F.col("bronze_rows") == 0, "bronze_skipped")
        .when(F.col("silver_rows") == 0, "silver_dropped")
        .otherwise("gold_dropped")
    )
    return volumes.withColumn("status", status).drop("incomplete")
