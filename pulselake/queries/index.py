"""Query discovery and date parameter parsing."""

import datetime as dt
import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from pulselake.queries import (
    gyms,
    incremental,
    jobs,
    members,
    models,
    operations,
    privacy,
    quality,
    streams,
    tables,
    workouts,
)
from pulselake.sources.snapshot import Source

Query = Callable[[SparkSession, Source], DataFrame]

_MODULES = (
    tables,
    jobs,
    incremental,
    operations,
    streams,
    members,
    workouts,
    gyms,
    quality,
    privacy,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function of `(spark, source)` defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    }


def get_date_parameters(query: Query) -> dict[str, dt.date]:
    """Return the defaults of a query's date and datetime parameters, keyed by name."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, dt.date)
    }


def parse_date_arguments(
    query: Query, assignments: Iterable[str]
) -> dict[str, dt.date]:
    """Parse strings like `pause=2024-05-01` into query keyword arguments. Datetime parameters get midnight UTC."""
    defaults = get_date_parameters(query)
    arguments = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(f"{query.__name__} has no date named {name}")
        parsed_date = dt.date.fromisoformat(value)
        is_datetime = isinstance(defaults[name], dt.datetime)
        arguments[name] = (
            dt.datetime.combine(parsed_date, dt.time(), dt.UTC)
            if is_datetime
            else parsed_date
        )
    return arguments
