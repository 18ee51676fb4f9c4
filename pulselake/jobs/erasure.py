"""Propagates profile deletions to the Silver tables that still hold the deleted users' data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.concurrent import run_concurrently
from pulselake.operators.frames import create_literal_df
from pulselake.operators.joins import lookup_join
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.merges import delete_keys
from pulselake.storage.schemas import TableSpec
from pulselake.storage.scratch import materialize, staged

# The column that links a row to its user, for each table subject to erasure other than `users`.
ERASURE_KEY_BY_TABLE = {
    schemas.HEART_RATE: "device_id",
    schemas.GYM_LOGS: "mac_address",
    schemas.WORKOUT_BPM: "user_id",
    schemas.COMPLETED_WORKOUTS: "user_id",
    schemas.WORKOUTS: "user_id",
}
_REPORT_COLUMNS = {
    "table_name": "string",
    "rows_before": "bigint",
    "rows_erased": "bigint",
    "rows_after": "bigint",
}


def erase_users(lakehouse: Lakehouse, deleted_users_df: DataFrame) -> DataFrame:
    """Delete the users in `deleted_users_df` from the Silver tables and return each table's row counts.

    A device's readings and gym visits are deleted only if no remaining user owns it. The job is idempotent.
    """
    with staged(
        deleted_users_df.select("user_id", F.lit(True).alias("leaves")).distinct()
    ) as deleted_ids_df:
        owners_df = lookup_join(
            lakehouse.read(schemas.USERS.name), deleted_ids_df, ["user_id"], "left"
        )

        def erase_from_table(spec: TableSpec, key: str) -> tuple[str, int, int, int]:
            flagged_keys_df = owners_df.groupBy(key).agg(
                F.every(F.col("leaves").isNotNull()).alias("leaves")
            )
            keys_to_delete_df = (
                deleted_ids_df
                if key == "user_id"
                else materialize(flagged_keys_df.filter("leaves"))
            )
            table = lakehouse.table(spec)
            count_before = table.read().count()
            delete_keys(table, keys_to_delete_df, [key])
            count_after = table.read().count()
            return spec.name, count_before, count_before - count_after, count_after

        report = run_concurrently(
            lakehouse.spark,
            *(
                partial(erase_from_table, spec, key)
                for spec, key in ERASURE_KEY_BY_TABLE.items()
            )
        )
        # `users` maps devices to their owners, so delete from it last to keep a failed run retryable.
        report.append(erase_from_table(schemas.USERS, "user_id"))
    return create_literal_df(lakehouse.spark, _REPORT_COLUMNS, report)
