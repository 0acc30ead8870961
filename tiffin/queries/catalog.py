"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.queries import (
    couriers,
    estimates,
    feed,
    integrity,
    ledger,
    loads,
    partners,
    pay,
    settlement,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ledger,
    settlement,
    loads,
    couriers,
    partners,
    feed,
    integrity,
    pay,
    streams,
    estimates,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
