"""Runs user-supplied SQL with column masks applied on every read.

The statement runs in an isolated session where each table name resolves to a masked temporary view, so filters,
joins, aggregations and subqueries never see restricted values. It is first analysed against empty placeholder
views: if its plan still scans stored data, the statement bypasses those views and is rejected.
"""

import re
from collections.abc import Iterable

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from pulselake.governance.masks import read_masked_table
from pulselake.operators.frames import create_literal_df
from pulselake.storage.lakehouse import Lakehouse
from pulselake.storage.schemas import LAYER_BY_TABLE

# Matches a scan of stored data or a call to arbitrary code in an analysed plan string.
_MASK_BYPASS_PATTERN = re.compile(
    r"^[\s:+|-]*(?:\w*Table)?Relation|ScriptTransformation|(?:reflect|java_method)\(",
    re.MULTILINE,
)
_STRING_LITERAL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""


def run_masked_query(
    lakehouse: Lakehouse, statement: str, groups: Iterable[str] = ()
) -> DataFrame:
    """Run a single SQL query on the Bronze, Silver and Gold objects, masked for a member of `groups`.

    Raises PermissionError if the statement is not a single query, or if it reads files or another database.
    """
    session, groups = _create_isolated_session(lakehouse.spark), list(groups)
    isolated_lakehouse, statement = Lakehouse(
        session, lakehouse.settings
    ), _strip_database_prefix(statement, lakehouse)
    referenced_tables = [
        name
        for name in LAYER_BY_TABLE
        if name in statement.lower() and isolated_lakehouse.has(name)
    ]
    masked_tables = {
        name: read_masked_table(isolated_lakehouse, name, groups)
        for name in referenced_tables
    }
    for name, df in masked_tables.items():
        create_literal_df(session, dict(df.dtypes), []).createTempView(name)
    try:
        session._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except ParseException as error:
        raise PermissionError(
            f"only a single query is allowed: {error.getMessage()}"
        ) from None
    if _MASK_BYPASS_PATTERN.search(
        session.sql(statement)._jdf.queryExecution().analyzed().treeString()
    ):
        raise PermissionError(
            "a query may read only the tables and views of this database"
        )
    for name, df in masked_tables.items():
        df.createOrReplaceTempView(name)
    return session.sql(statement)


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration and no temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    # A truncated plan string could hide a scan from the mask bypass check.
    session.conf.unset("spark.sql.maxPlanStringLength")
    return session


def _strip_database_prefix(statement: str, lakehouse: Lakehouse) -> str:
    """Remove this lakehouse's catalog and database qualifiers from table references in the statement."""
    settings = lakehouse.settings
    qualifier_pattern = rf"(?<![\w`.])(?:`?{settings.catalog}`?\s*\.\s*)?`?{settings.database_name}`?\s*\.\s*"
    return re.sub(
        f"({_STRING_LITERAL})|{qualifier_pattern}",
        r"\1",
        statement.rstrip("; \t\r\n"),
        flags=re.IGNORECASE,
    )
