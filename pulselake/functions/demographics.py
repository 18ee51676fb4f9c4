"""Age calculation and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

# Reporting age groups, and the inclusive lower bound of each group after the first.
AGE_GROUPS = ("under 18", "18-34", "35-49", "50-64", "65+")
AGE_EDGES = (18, 35, 50, 65)


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bucket `value` using ascending `edges` as exclusive upper bounds. Overflow and nulls get the last label."""
    if not edges or len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bins need rising edges and one more label than edges")
    return F.coalesce(
        *(F.when(value < edge, label) for edge, label in zip(edges, labels)),
        F.lit(labels[-1])
    )


def age_group(age: Column) -> Column:
    """Map an age to its reporting group. A null age maps to the oldest group."""
    return bucketize(age, AGE_EDGES, AGE_GROUPS)


def day_count_age(dob: Column | str, as_of_date: Column) -> Column:
    """Return the age on `as_of_date` in whole 365.25-day years; negative if `dob` is later."""
    return F.floor(F.datediff(as_of_date, dob) / DAYS_PER_YEAR).cast("int")


def calendar_age(dob: Column, as_of_date: Column) -> Column:
    """Return the age in calendar years on `as_of_date`, counting a birthday on that date; null if `dob` is later."""

    def month_day_key(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    is_before_birthday = (month_day_key(as_of_date) < month_day_key(dob)).cast("int")
    return F.when(
        dob <= as_of_date, F.year(as_of_date) - F.year(dob) - is_before_birthday
    )
