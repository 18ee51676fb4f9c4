"""Null checks across multiple columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: Column | str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def all_null(*columns: Column | str) -> Column:
    """Check whether all the given columns are null."""
    return reduce(and_, map(F.isnull, columns))
