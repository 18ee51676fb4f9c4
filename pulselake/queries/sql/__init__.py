"""Reference implementations of the queries in plain DuckDB SQL over the snapshot's tables.

These statements favour readability over speed and share no code with the Spark plans; the tests compare
the two. A file may begin with `-- uses: a, b` to read other files' results as tables. An entry of the form
`t=a` overrides table `t` with `a`, and the original table remains available as `main.t`. Within a file,
`{{a}}` inlines statement `a` as a subquery, with its overrides scoped to that subquery. Timestamps are
timezone-naive UTC.
"""

import re
from importlib.resources import files

_USES_PREFIX = "-- uses:"


def has_sql_file(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a self-contained SELECT for `name`, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(table: str, query_name: str) -> None:
        if table in ctes:
            return
        sql = files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in (
                    line.removeprefix(_USES_PREFIX).replace(" ", "").split(",")
                ):
                    alias, _, override = dependency.partition("=")
                    add_cte(alias, override or alias)
        ctes[table] = re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"({statement(match[1])})", sql
        )

    add_cte(name, name)
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
