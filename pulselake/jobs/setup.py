"""Creates and validates the database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.governance.masks import (
    MAC_MASK_PROPERTY,
    MASK_FUNCTION,
    apply_masks,
    get_column_masks,
)
from pulselake.governance.policy import MAC_TABLES
from pulselake.governance.tags import apply_tags, get_column_tags
from pulselake.operators.frames import create_literal_df
from pulselake.plans.gold import gym_summary_view_sql
from pulselake.quality.audits import audit_tables
from pulselake.storage import schemas
from pulselake.storage.lakehouse import Lakehouse


class SetupError(RuntimeError):
    """Raised when the database or an object that setup creates is missing."""


def set_up(lakehouse: Lakehouse) -> None:
    """Create the database and its tables, view, masks and tags where missing, then validate the result.

    Existing rows are never modified, so this is safe to call at the start of every job.
    """
    for spec in schemas.CORE_TABLES:
        lakehouse.table(spec)
    create_gym_summary_view(lakehouse)
    apply_masks(lakehouse)
    apply_tags(lakehouse)
    validate(lakehouse)


def ensure_set_up(lakehouse: Lakehouse) -> None:
    """Set up the database only if validation fails, for example in a new session without a metastore."""
    try:
        validate(lakehouse)
    except SetupError:
        set_up(lakehouse)


def create_gym_summary_view(lakehouse: Lakehouse, decimal_places: int = 0) -> None:
    """Create or replace the gym summary view over the Silver tables, with the same mask as `gym_logs`."""
    table_names = [
        lakehouse.qualified(spec.name)
        for spec in (schemas.GYM_LOGS, schemas.USERS, schemas.COMPLETED_WORKOUTS)
    ]
    query = gym_summary_view_sql(*table_names, decimal_places)
    lakehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {lakehouse.qualified(schemas.GYM_SUMMARY_VIEW)} "
        f"TBLPROPERTIES ('{MAC_MASK_PROPERTY}' = '{MASK_FUNCTION}') AS {query}"
    )


def validate(lakehouse: Lakehouse) -> None:
    """Check that the database, its objects and its masks exist, and raise `SetupError` listing any that do not."""
    namespace = lakehouse.settings.namespace
    if not lakehouse.exists():
        raise SetupError(f"the database {namespace} is missing")
    missing = [name for name in schemas.LAYER_BY_TABLE if not lakehouse.has(name)]
    missing += [
        f"the mask on {name}"
        for name in MAC_TABLES
        if name not in missing and not get_column_masks(lakehouse, name)
    ]
    if not lakehouse.spark.catalog.functionExists(lakehouse.qualified(MASK_FUNCTION)):
        missing.append(f"the function {MASK_FUNCTION}")
    if missing:
        raise SetupError(f"{namespace} lacks {', '.join(missing)}")


def list_database_objects(lakehouse: Lakehouse) -> DataFrame:
    """Return every table and view in the database with its layer, kind, row count and tagged column count."""
    spark = lakehouse.spark

    def list_object_names(object_type: str) -> list[str]:
        objects_df = spark.sql(
            f"SHOW {object_type} IN {lakehouse.settings.namespace}"
        ).filter(~F.col("isTemporary"))
        return [name for _, name, _ in objects_df.collect()]

    view_names = list_object_names("VIEWS")
    rows = [
        (
            name,
            layer,
            "view" if name in view_names else "table",
            row_count,
            len(get_column_tags(lakehouse, name)),
        )
        for name, layer, row_count in audit_tables(
            lakehouse, list_object_names("TABLES")
        ).collect()
    ]
    columns = {
        "object_name": "string",
        "layer": "string",
        "kind": "string",
        "row_count": "bigint",
        "tagged_columns": "int",
    }
    return create_literal_df(spark, columns, rows)
