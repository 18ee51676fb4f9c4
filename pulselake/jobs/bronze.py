"""Loads landing files into the Bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.jobs.setup import set_up
from pulselake.operators.joins import lookup_join
from pulselake.operators.ranking import get_min_row_per_key
from pulselake.operators.sieve import split_candidate_matches
from pulselake.quality.audits import audit_tables
from pulselake.sources import landing as feeds
from pulselake.sources.messages import unwrap_relayed
from pulselake.storage.files import SharedPath
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.merges import append_load
from pulselake.storage.schemas import (
    GYM_LOGINS_BZ,
    LINEAGE_COLUMNS,
    MESSAGES_BZ,
    REGISTERED_USERS_BZ,
    TableSpec,
)
from pulselake.storage.scratch import materialize, staged

BRONZE_TABLES = (REGISTERED_USERS_BZ, GYM_LOGINS_BZ, MESSAGES_BZ)
FEEDS_BY_TABLE = {
    REGISTERED_USERS_BZ.name: feeds.REGISTRATIONS,
    GYM_LOGINS_BZ.name: feeds.GYM_LOGINS,
    MESSAGES_BZ.name: feeds.MESSAGES,
}


def _receipt(lakehouse: Lakehouse) -> SharedPath:
    """Return the marker file that stores the landing folder fingerprint of the last complete Bronze load."""
    return SharedPath(
        lakehouse.spark, lakehouse.settings.folder("jobs", "bronze_receipt")
    )


def load_feed(lakehouse: Lakehouse, landing: str, spec: TableSpec) -> DataFrame:
    """Overwrite one Bronze table from its feed's landing files and return the stored rows."""
    _receipt(lakehouse).write_text("")
    return lakehouse.store(
        spec, feeds.read_feed(lakehouse.spark, landing, FEEDS_BY_TABLE[spec.name])
    )


def run_bronze(lakehouse: Lakehouse, landing: str) -> DataFrame:
    """Set up the database, overwrite the three Bronze tables and return their audit.

    The run stops at the first feed that fails.
    """
    set_up(lakehouse)
    fingerprint = feeds.fingerprint_folder(lakehouse.spark, landing)
    for spec in BRONZE_TABLES:
        load_feed(lakehouse, landing, spec)
    _receipt(lakehouse).write_text(fingerprint)
    return audit_bronze(lakehouse)


def bronze_is_current(lakehouse: Lakehouse, landing: str) -> bool:
    """Return whether the last load completed and the landing folder is unchanged since it started."""
    marker_path = _receipt(lakehouse)
    return marker_path.exists() and marker_path.read_text() == feeds.fingerprint_folder(
        lakehouse.spark, landing
    )


def audit_bronze(lakehouse: Lakehouse) -> DataFrame:
    """Return the row and source file counts of each Bronze table, with nulls for a missing table."""
    table_names = [spec.name for spec in BRONZE_TABLES]
    return audit_tables(lakehouse, table_names, count_files=True).drop("layer")


def append_to_bronze(lakehouse: Lakehouse, spec: TableSpec, df: DataFrame) -> None:
    """Append a load of new and late-arriving rows to a Bronze table, partitioning messages by topic and week.

    Existing files are not rewritten, duplicates within the load are kept, and a retry appends only missing rows.
    """
    with lakehouse.delivery(spec):
        append_load(
            lakehouse.table(spec),
            feeds.with_partition_columns(df) if spec is MESSAGES_BZ else df,
        )


def merge_relayed(lakehouse: Lakehouse, relayed_df: DataFrame) -> DataFrame:
    """Insert messages relayed by phone gateways that are not already stored, and return the inserted rows.

    Messages are deduplicated on topic and payload, keeping the earliest loaded copy. Stored messages are
    scanned once, and only candidate matches for the relayed messages are shuffled.
    """
    table = lakehouse.table(MESSAGES_BZ)
    dedup_keys = ["topic", "value"]
    unwrapped_df = unwrap_relayed(relayed_df, list(LINEAGE_COLUMNS)).filter(
        (F.col("topic") != "") & F.isnotnull("value")
    )
    order_by = ("load_time", "event_time", "partition", "offset", "key", "source_file")
    with lakehouse.delivery(MESSAGES_BZ), staged(
        get_min_row_per_key(unwrapped_df, dedup_keys, order_by)
    ) as deduped_df:
        candidates_df, _ = split_candidate_matches(
            table.read().select(*dedup_keys), deduped_df, dedup_keys
        )
        new_df = lookup_join(
            deduped_df, candidates_df.distinct(), dedup_keys, "left_anti"
        )
        inserts_df = materialize(
            feeds.with_partition_columns(
                new_df.withColumn("timestamp", F.unix_seconds("event_time"))
            )
        )
        table.append(inserts_df)
    return inserts_df.select(*MESSAGES_BZ.columns)
