"""Populates a test environment with Silver data in which user and device identifiers are pseudonymised."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pulselake.governance.pseudonyms import pseudonymise
from pulselake.jobs.setup import ensure_set_up
from pulselake.jobs.silver_gold import rebuild_gold
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import TableSpec

TABLES_TO_COPY = (
    schemas.USERS,
    schemas.GYM_LOGS,
    schemas.USER_BINS,
    schemas.COMPLETED_WORKOUTS,
    schemas.WORKOUT_BPM,
)


def copy_with_pseudonyms(
    silver_dfs: Mapping[TableSpec, DataFrame], target: Lakehouse, secret: str
) -> None:
    """Write pseudonymised copies of `TABLES_TO_COPY` to `target` and build Gold there from the copies alone.

    All joins produce the same metrics as on the source data. Neither the secret nor any mapping is stored.
    """
    ensure_set_up(target)
    target.store_all(
        {spec: pseudonymise(silver_dfs[spec], secret) for spec in TABLES_TO_COPY}
    )
    rebuild_gold(target)
