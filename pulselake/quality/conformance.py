"""Schema conformance checks for values lost when casting raw string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.text import strict_cast
from pulselake.operators.frames import Columns, to_ddl, require_columns

_REPORT_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "declared_type": "string",
    "row_count": "bigint",
    "null_values": "bigint",
    "lost_values": "bigint",
}


def count_cast_failures(
    df: DataFrame, declared_schema: Columns, table_name: str
) -> DataFrame:
    """Count nulls and cast failures for each string column declared as another type, in a single scan.

    Raises an error listing any declared columns missing from `df`.
    """
    actual_types = dict(require_columns(df, list(declared_schema), table_name).dtypes)
    column_stats = [
        F.struct(
            *map(F.lit, (table_name, name, target_type)),
            F.count("*"),
            F.count_if(F.col(name).isNull()),
            F.count(name) - F.count(strict_cast(F.col(name), target_type)),
        )
        for name, target_type in declared_schema.items()
        if actual_types[name] == "string" and target_type != "string"
    ]
    report = F.array(*column_stats).cast(f"array<struct<{to_ddl(_REPORT_COLUMNS)}>>")
    return df.agg(report.alias("report")).select(F.inline("report"))
