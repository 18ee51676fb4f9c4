"""PII column tags, stored as table properties named `tag.<column>.<tag>`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.governance.policy import PERSONAL_DATA, SENSITIVITIES, Tag
from pulselake.operators.frames import create_literal_df, union_by_name
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import LAYER_BY_TABLE

_CATALOGUE_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "pii": "boolean",
    "sensitivity": "string",
    "data_class": "string",
    "filled_values": "bigint",
}


def apply_tags(
    lakehouse: Lakehouse, policy: Mapping[str, Mapping[str, Tag]] = PERSONAL_DATA
) -> None:
    """Set the `pii`, `sensitivity` and `data_class` tags on each column in the policy. Idempotent."""
    for table_name, column_tags in policy.items():
        properties = {
            f"tag.{column}.{name}": value
            for column, tag in column_tags.items()
            for name, value in {"pii": "true", **tag._asdict()}.items()
        }
        lakehouse.set_properties(table_name, properties)


def get_column_tags(lakehouse: Lakehouse, table_name: str) -> dict[str, Tag]:
    """Return a table's tags from the catalog, keyed by column name."""
    properties = lakehouse.properties(table_name)
    pii_columns = [
        key.split(".")[1]
        for key in properties
        if key.startswith("tag.") and key.endswith(".pii")
    ]
    return {
        column: Tag(*(properties[f"tag.{column}.{name}"] for name in Tag._fields))
        for column in pii_columns
    }


def build_pii_catalogue(lakehouse: Lakehouse) -> DataFrame:
    """List every tagged column in the catalog with its non-null count, scanning each table once."""
    catalogue_dfs = [create_literal_df(lakehouse.spark, _CATALOGUE_COLUMNS, [])]
    for table_name in filter(lakehouse.has, LAYER_BY_TABLE):
        entries = [
            F.struct(*map(F.lit, (table_name, column, True, *tag)), F.count(column))
            for column, tag in get_column_tags(lakehouse, table_name).items()
        ]
        if entries:
            counts_df = lakehouse.read(table_name).agg(
                F.array(*entries).alias("entries")
            )
            catalogue_dfs.append(
                counts_df.select(F.inline("entries")).toDF(*_CATALOGUE_COLUMNS)
            )
    return union_by_name(*catalogue_dfs)


def redact(
    df: DataFrame, tags: Mapping[str, Tag], clearance: Column | str
) -> DataFrame:
    """Null out columns whose sensitivity exceeds `clearance`. An unknown clearance redacts all tagged columns."""
    clearance = F.lit(clearance)

    def redact_column(column: str) -> Column:
        allowed_clearances = SENSITIVITIES[
            SENSITIVITIES.index(tags[column].sensitivity) :
        ]
        return F.when(clearance.isin(*allowed_clearances), F.col(column))

    return df.withColumns(
        {column: redact_column(column) for column in df.columns if column in tags}
    )


def redact_per_clearance(df: DataFrame, tags: Mapping[str, Tag]) -> DataFrame:
    """Return one copy of each row per `clearance` level, redacted for that level."""
    exploded_df = df.select(
        F.explode(F.lit(list(SENSITIVITIES))).alias("clearance"), "*"
    )
    return redact(exploded_df, tags, F.col("clearance"))
