"""The ready-made queries by name, for callers that are handed a name as text."""

from collections.abc import Callable
from inspect import Parameter, getdoc, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from watchmill.plans import (
    audience,
    binge,
    catalogue,
    logs,
    predictions,
    repairs,
    streams,
    warehouse,
    watch_time,
    whole_jobs,
)

_MODULES = (
    whole_jobs,
    logs,
    catalogue,
    repairs,
    warehouse,
    watch_time,
    binge,
    audience,
    streams,
    predictions,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_summary(name: str) -> str:
    """One line on what the query called ``name`` returns."""
    return getdoc(QUERIES[name]).splitlines()[0]


def get_query_parameters(name: str) -> list[Parameter]:
    """What the query called ``name`` takes beyond the session and the data folder. All of it is optional."""
    return list(signature(QUERIES[name]).parameters.values())[2:]
