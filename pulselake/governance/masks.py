"""Dynamic masking of MAC addresses, using a SQL function attached to columns by the table property `mask.<column>`.

Values are stored unmasked and masked as the last step of a read, because a join on masked addresses would match
all devices from the same vendor. Spark has no notion of a reader's groups, so the caller supplies them. Readers
who must not see full addresses should be served only through `read_masked_table` and `run_masked_query`.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.bands import VENDOR_PREFIX_LENGTH
from pulselake.governance.policy import MAC_TABLES, MASK_SUFFIX, UNMASKED_GROUPS
from pulselake.operators.frames import union_by_name
from pulselake.storage.lakehouse import Lakehouse

MASK_FUNCTION = "mask_mac_address"
_MASK_PROPERTY_PREFIX = "mask."
MAC_MASK_PROPERTY = f"{_MASK_PROPERTY_PREFIX}mac_address"
_MASKED_MAC_SQL = f"left({{mac}}, {VENDOR_PREFIX_LENGTH}) || '{MASK_SUFFIX}'"


def create_mask_function(lakehouse: Lakehouse) -> None:
    """Create the SQL function `mask_mac_address(mac, reader_groups)`."""
    unmasked_groups_sql = ", ".join(map(repr, UNMASKED_GROUPS))
    lakehouse.spark.sql(
        f"CREATE OR REPLACE FUNCTION {lakehouse.qualified(MASK_FUNCTION)}"
        "(mac STRING, reader_groups ARRAY<STRING>) RETURNS STRING "
        f"RETURN if(arrays_overlap(reader_groups, array({unmasked_groups_sql})), mac, "
        f"{_MASKED_MAC_SQL.format(mac='mac')})"
    )


def apply_masks(lakehouse: Lakehouse) -> None:
    """Create the mask function and attach it to every table containing MAC addresses. Idempotent."""
    create_mask_function(lakehouse)
    for table_name in MAC_TABLES:
        lakehouse.set_properties(table_name, {MAC_MASK_PROPERTY: MASK_FUNCTION})


def get_column_masks(lakehouse: Lakehouse, table_name: str) -> dict[str, str]:
    """Return the mask function name for each masked column of a table or view."""
    properties = lakehouse.properties(table_name)
    return {
        key.removeprefix(_MASK_PROPERTY_PREFIX): value
        for key, value in properties.items()
        if key.startswith(_MASK_PROPERTY_PREFIX)
    }


def _build_mask_expressions(
    lakehouse: Lakehouse, table_name: str, groups: Column
) -> dict[str, Column]:
    masks = get_column_masks(lakehouse, table_name)
    if table_name in MAC_TABLES and not masks:
        raise PermissionError(
            f"{table_name} has no mask attached; set the database up before serving it"
        )
    return {
        column: F.call_function(
            lakehouse.qualified(function_name), F.col(column), groups
        )
        for column, function_name in masks.items()
    }


def read_masked_table(
    lakehouse: Lakehouse, table_name: str, groups: Iterable[str]
) -> DataFrame:
    """Read all columns of a table or view, applying its column masks for a member of `groups`."""
    groups_array = F.array(*map(F.lit, groups)).cast("array<string>")
    return lakehouse.read(table_name).withColumns(
        _build_mask_expressions(lakehouse, table_name, groups_array)
    )


def mask_for_groups(df: DataFrame, groups: Iterable[str]) -> DataFrame:
    """Mask `mac_address` in a result computed from unmasked data, unless one of `groups` is exempt."""
    if "mac_address" not in df.columns or set(groups) & set(UNMASKED_GROUPS):
        return df
    return df.withColumn(
        "mac_address", F.expr(_MASKED_MAC_SQL.format(mac="mac_address"))
    )


def audit_mac_visibility(
    lakehouse: Lakehouse, reader_groups: Sequence[str]
) -> DataFrame:
    """Count rows by masked table, reader group and the MAC address value visible to that group."""

    def audit_table(table_name: str) -> DataFrame:
        counts_df = lakehouse.read(table_name).groupBy("mac_address").count()
        per_group_df = counts_df.withColumn(
            "reader_group", F.explode(F.lit(list(reader_groups)))
        )
        masks = _build_mask_expressions(lakehouse, table_name, F.array("reader_group"))
        return per_group_df.withColumns({**masks, "table_name": F.lit(table_name)})

    visibility_df = union_by_name(*map(audit_table, MAC_TABLES))
    return visibility_df.groupBy("table_name", "reader_group", "mac_address").agg(
        F.sum("count").alias("row_count")
    )
