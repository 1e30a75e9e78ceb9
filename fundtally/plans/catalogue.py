"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fundtally.plans import (
    estimates,
    feeds,
    holdings,
    loads,
    performance,
    prices,
    reconciliation,
    reports,
    streams,
)

_MODULES = (
    reports,
    reconciliation,
    performance,
    prices,
    holdings,
    feeds,
    loads,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def accepts_destination(query_name: str) -> bool:
    """Return whether the query accepts a `destination` argument for its output."""
    return "destination" in inspect.signature(QUERIES[query_name]).parameters
