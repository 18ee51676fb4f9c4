"""End-to-end dry runs of the batch jobs on a snapshot."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.jobs.bronze import run_bronze
from pulselake.jobs.production import (
    batch_job_lease,
    run_landing_to_gold,
    run_with_streamed_users,
)
from pulselake.jobs.setup import list_database_objects, set_up
from pulselake.jobs.silver_gold import (
    RawFeeds,
    rebuild_gold,
    rebuild_silver,
    run_silver_gold,
)
from pulselake.operators.frames import union_by_name
from pulselake.quality.lineage import build_reconciliation_report, diagnose_lineage
from pulselake.queries.derived import REPORT_DATE
from pulselake.queries.replay import (
    DEFAULT_CUTOFF,
    restore_landing_batches,
    restore_landing,
)
from pulselake.sources.archive import restore_files
from pulselake.sources.landing import with_partition_columns
from pulselake.sources.snapshot import Snapshot, Source
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.scratch import create_scratch_folder


def lakehouse_setup(spark: SparkSession, source: Source) -> DataFrame:
    """Set up a database, load Bronze and rerun setup, then list its objects to show that setup is idempotent."""
    snapshot = Snapshot(spark, source)
    lakehouse = Lakehouse.scratch(spark)
    set_up(lakehouse)
    lakehouse.store(schemas.REGISTERED_USERS_BZ, snapshot.registrations)
    lakehouse.store(schemas.GYM_LOGINS_BZ, snapshot.gym_logins)
    lakehouse.store(schemas.MESSAGES_BZ, with_partition_columns(snapshot.messages))
    set_up(lakehouse)
    return list_database_objects(lakehouse)


def bronze_ingest_job(
    spark: SparkSession, source: Source, pause: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Run the Bronze job on the files landed before `pause`, then on all files, and return the last audit."""
    lakehouse = Lakehouse.scratch(spark)
    audits = [
        run_bronze(lakehouse, landing)
        for landing in restore_landing_batches(spark, source, [pause])
    ]
    return audits[-1]


def silver_gold_job(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Build all Silver and Gold objects using the snapshot as Bronze, and return the audit."""
    snapshot = Snapshot(spark, source)
    raw_feeds = RawFeeds(
        snapshot.registrations,
        snapshot.gym_logins,
        snapshot.messages,
        snapshot.calendar,
    )
    return run_silver_gold(Lakehouse.scratch(spark), raw_feeds, as_of_date)


def landing_to_gold_job(
    spark: SparkSession,
    source: Source,
    pause: dt.datetime = DEFAULT_CUTOFF,
    as_of_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Run the production job on two file batches, restarting the second after Bronze, and return the Gold summary."""
    lakehouse = Lakehouse.scratch(spark)
    batches = restore_landing_batches(spark, source, [pause])
    run_landing_to_gold(lakehouse, next(batches), as_of_date)

    landing = next(batches)
    with batch_job_lease(lakehouse):
        run_bronze(lakehouse, landing)
    restarted = Lakehouse(spark, lakehouse.settings)
    run_landing_to_gold(restarted, landing, as_of_date)
    return restarted.read(schemas.WORKOUT_BPM_SUMMARY.name)


def incremental_users_gold_job(
    spark: SparkSession,
    source: Source,
    pause: dt.datetime = DEFAULT_CUTOFF,
    as_of_date: dt.date = REPORT_DATE,
) -> DataFrame:
    """Process two file batches through to Gold with a streaming merge into users, and return the gym summary."""
    lakehouse = Lakehouse.scratch(spark)
    for landing in restore_landing_batches(spark, source, [pause]):
        run_with_streamed_users(lakehouse, landing, as_of_date)
    return lakehouse.read(schemas.GYM_SUMMARY_VIEW)


def lineage_balance_sheet(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Process the landed files through every layer and reconcile the data volume at each."""
    lakehouse = Lakehouse.scratch(spark)
    landing = restore_landing(spark, source)
    run_landing_to_gold(lakehouse, landing, as_of_date)
    return build_reconciliation_report(lakehouse, landing)


def lineage_diagnosis(
    spark: SparkSession, source: Source, as_of_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Report which layer the data has reached after each stage of a run, from an empty database to Gold."""
    lakehouse = Lakehouse.scratch(spark)
    landing = create_scratch_folder(spark, "landing")
    diagnoses = []

    def record_diagnosis(stage: str) -> None:
        diagnoses.append(
            diagnose_lineage(build_reconciliation_report(lakehouse, landing)).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    set_up(lakehouse)
    record_diagnosis("setup")
    restore_files(Snapshot(spark, source).landing_lines, landing)
    record_diagnosis("landed")
    run_bronze(lakehouse, landing)
    record_diagnosis("bronze")
    rebuild_silver(lakehouse, RawFeeds.stored(lakehouse, landing), as_of_date)
    record_diagnosis("silver")
    rebuild_gold(lakehouse)
    record_diagnosis("gold")
    return union_by_name(*diagnoses)
