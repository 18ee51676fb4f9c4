"""Row count expectations for Bronze loads."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import union_by_name
from pulselake.storage.schemas import GYM_LOGINS_BZ, MESSAGES_BZ, REGISTERED_USERS_BZ


class ExpectationError(RuntimeError):
    """Raised when a table does not have the expected row count."""


@dataclass(frozen=True)
class CountCheck:
    """A check that exactly `expected` rows of `table` match the SQL `condition`."""

    name: str
    table: str
    expected: int
    condition: str = "true"


def build_delivery_checks(num_sets: int = 1) -> list[CountCheck]:
    """Build the row count checks for a load of one or two standard delivery sets."""
    if num_sets not in (1, 2):
        raise ValueError("row counts are known for one or two delivered sets")
    # Cumulative row counts after the first and second sets.
    tables = {
        "registered_users": (REGISTERED_USERS_BZ, (5, 10)),
        "gym_logins": (GYM_LOGINS_BZ, (8, 16)),
    }
    topics = {"user_info": (7, 13), "workout": (16, 32), "bpm": (253801, 507602)}
    return [
        *(
            CountCheck(name, table.name, counts[num_sets - 1])
            for name, (table, counts) in tables.items()
        ),
        *(
            CountCheck(
                name, MESSAGES_BZ.name, counts[num_sets - 1], f"topic = '{name}'"
            )
            for name, counts in topics.items()
        ),
    ]


def check_counts(
    read_table: Callable[[str], DataFrame],
    checks: Sequence[CountCheck],
    *,
    fail: bool = False,
) -> DataFrame:
    """Return one result row per check, loading each table with `read_table` and scanning it once.

    If `fail` is true and any checks fail, raises `ExpectationError` listing all of them.
    """
    exprs_by_table = defaultdict(list)
    for check in checks:
        exprs_by_table[check.table].append(
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.lit(check.expected).cast("bigint").alias("expected"),
                F.count_if(F.expr(check.condition)).alias("actual"),
            )
        )
    counts = union_by_name(
        *(
            read_table(table).agg(F.array(*exprs).alias("checks"))
            for table, exprs in exprs_by_table.items()
        )
    )
    difference = F.col("actual") - F.col("expected")
    report = counts.select(F.inline("checks")).withColumns(
        {"difference": difference, "passed": difference == 0}
    )
    if fail and (failed := report.filter(~F.col("passed")).collect()):
        details = (
            f"{row.check_name}: expected {row.expected}, found {row.actual}"
            for row in failed
        )
        raise ExpectationError("; ".join(details))
    return report
